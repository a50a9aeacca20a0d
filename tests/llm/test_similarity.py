"""Jaccard join, decontamination and fingerprints against brute force on small texts."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from claimflow.llm.decontamination import find_benchmark_passages
from claimflow.llm.jaccard_join import one_of_each_class, similarity_classes
from claimflow.llm.order_minhash import likeness, order_minhash, with_next

DRAW = random.Random(4)


def words(n):
    return [f"w{DRAW.randrange(5000)}" for _ in range(n)]


def changed(text, n):
    out = list(text)
    for i in DRAW.sample(range(len(out)), n):
        out[i] = f"new{i}"
    return out


def corpus():
    """Made-up texts: groups of near copies, exact copies, short and empty ones."""
    texts = []
    for _ in range(12):
        base = words(120)
        texts += [base, changed(base, 1), changed(base, 2), changed(base, 5), base]
    return [(i, " ".join(t)) for i, t in enumerate(texts)] + [(100, None), (101, ""), (102, "one two"), (103, "One, two!"), (103, "One, two!"), (104, "x")]


def sets(rows):
    out = []
    for _, text in rows:
        w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        k = min(5, len(w))
        out.append(frozenset(tuple(w[i : i + k]) for i in range(len(w) - k + 1)) if k else frozenset())
    return out


def test_links_equal_brute_force_also_when_buckets_are_split(spark):
    rows = corpus()
    own = sets(rows)
    links = dict.fromkeys(own, 0)
    for a, b in combinations(links, 2):
        if a and b and len(a & b) >= 0.8 * len(a | b):
            links[a] += 1
            links[b] += 1
    want = sorted((i, links[s], own.count(s)) for (i, _), s in zip(rows, own, strict=True))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for bucket in (4096, 2):
        assert sorted((r.doc_id, r.links, r.copies) for r in similarity_classes(df, bucket=bucket).collect()) == want


def test_one_row_of_each_class_stays(spark):
    rows = corpus()
    df = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, links string")
    classes = {r.class_id for r in similarity_classes(df).collect()}
    kept = one_of_each_class(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == sorted(classes)
    assert one_of_each_class(df.limit(0)).count() == 0


def test_passages_equal_brute_force(spark):
    long, short = words(30), ["rare", "pair"]
    items = [(1, " ".join(long)), (2, " ".join(long[5:20])), (3, "Rare pair"), (4, None), (5, "?!"), (1, " ".join(long))]
    texts = [" ".join(words(20) + long[3:16] + words(5)), " ".join(long[3:12]), "a RARE, pair b", None, "", " ".join(words(40)), " ".join(short * 3000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    items = spark.createDataFrame(items, "item_id long, text string")
    for block in (2_000_000, 3):
        got = {r.doc_id: (r.n_words, r.hit_words, r.hit_items) for r in find_benchmark_passages(docs, items, block=block).collect()}
        assert got[0] == (38, list(range(20, 33)), ["1", "2"])
        assert got[1] == (9, [], []) and got[2] == (4, [1, 2], ["3"]) and got[3] == got[4] == (0, [], [])
        assert got[5] == (40, [], []) and got[6] == (6000, list(range(6000)), ["3"])
    assert find_benchmark_passages(docs, items.limit(0)).filter(F.size("hit_words") > 0).count() == 0


def test_fingerprints_follow_edits_and_order(spark):
    base = words(400)
    rows = [("same", base), ("edited", base[:300] + words(100)), ("halves swapped", base[200:] + base[:200]), ("other", words(400)), ("reversed", base[::-1])]
    df = spark.createDataFrame([(n, " ".join(t), " ".join(base)) for n, t in rows] + [("empty", None, "")], "name string, a string, b string")
    near = {r.name: r.near for r in df.select("name", likeness(order_minhash(F.col("a")), order_minhash(F.col("b"))).alias("near")).collect()}
    assert near["same"] == near["empty"] == 1 and near["other"] == near["reversed"] == 0
    assert 0 < near["halves swapped"] < 0.8 and 0.2 < near["edited"] < 1


def test_next_row_in_descending_order(spark):
    rows = [(i, f"t{i}") for i in (5, 1, 9, 7, 3)] + [(None, "none")]
    got = {r.id: r.next.text for r in with_next(spark.createDataFrame(rows, "id long, text string"), "id", {}).collect()}
    assert got == {9: "t7", 7: "t5", 5: "t3", 3: "t1", 1: "none", None: "t9"}


def test_links_of_a_large_group_of_near_copies_equal_brute_force(spark):
    # made-up texts: copies of one text with a word changed in each, most pairs just above the threshold
    base = words(110)
    rows = [(i, " ".join([*base[: i % 110], f"own{i}", *base[i % 110 + 1 :]])) for i in range(220)]
    own = sets(rows)
    want = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in own) - 1 for i, a in enumerate(own)}
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.links for r in similarity_classes(df, bucket=40).collect()} == want
