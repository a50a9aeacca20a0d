"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from claimflow.llm.frames import stored
from claimflow.llm.spelling import near_words, spelling_variants

DRAW = random.Random(11)
SCHEMA = "doc_id bigint, text string, n bigint, word string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def typo(word):
    i = DRAW.randrange(len(word))
    return DRAW.choice([word[:i] + word[i + 1 :], word[:i] + DRAW.choice("abé÷ÿ") + word[i:], word[:i] + DRAW.choice("abxÉ") + word[i + 1 :]])


def made_up_texts():
    """Made-up words of few letters, so that many are near, with slips, long runs and odd texts."""
    stems = ["".join(DRAW.choices("abcé", k=DRAW.randrange(4, 9))) for _ in range(60)]
    words = [w for s in stems for w in [s] * DRAW.randrange(2, 30) + [typo(s)] * DRAW.randrange(0, 9) + [typo(typo(s))] * 3]
    DRAW.shuffle(words)
    rows = [(i, DRAW.choice([" ", "-", "1", " €"]).join(words[i::40]).upper() if i % 9 == 0 else " ".join(words[i::40])) for i in range(40)]
    rows += [(i, "kette " * 7 + "ketten " * 3 + "kettenn") for i in range(60, 66)]
    long = "xy" * 100 + "z"
    return rows + [(50, None), (51, ""), (None, "abcab cabca"), (52, f"{long} {long} {long}a {long}a"), (53, f"{long} {long}a aaaaaa aaaaaaa"), (54, "aaaaaa aaaaaaa " * 5), (54, "aaaaaa aaaaaaa " * 5)]


def test_variants_equal_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    df = spark.createDataFrame([(*r, 1, "other") for r in rows], SCHEMA).repartition(4)
    found = [tuple(r) for r in spelling_variants(df).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    wanted = expected(rows)
    assert len(wanted) > 80 and sum(1 for w in wanted if w[1]) > 20 and any(w[1] != w[2] for w in wanted if w[1])
    assert len(found) == len(set(found)) and set(found) == wanted


def test_every_single_edit_is_found(spark):
    words = {"".join(DRAW.choices("ab", k=k)) for k in (5, 6, 7) for _ in range(150)}
    df = spark.createDataFrame([(w, 3) for w in sorted(words)], "word string, n bigint")
    found = {(r["word"], r["near"]) for r in near_words(df).collect()}
    assert found == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_no_table_of_words_is_broadcast(spark):
    words = stored(spark.createDataFrame([("kette", 9), ("ketten", 3)], "word string, n bigint"), "words")
    variants = spelling_variants(spark.createDataFrame([(1, "kette " * 9 + "ketten " * 3, 1, "x")], SCHEMA))
    for df in (near_words(words), variants):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "x")]])
def test_no_words(spark, rows):
    assert spelling_variants(spark.createDataFrame(rows, SCHEMA)).count() == 0
