"""Keyed merges, change feeds, ordinals and sampling on small hand-made tables."""

from pyspark.sql import functions as F

from claimflow.operators.changes import current_state, diff_snapshots, fold_totals, signed_deltas, totals_view
from claimflow.operators.keyed import latest_per_key, upsert
from claimflow.operators.ordering import permute_columns, row_ordinal, sample_rows, shuffle_rows
from claimflow.operators.quality import DROP, KEEP, Rule, apply_rules, violation_counts


def test_latest_per_key_null_safe_and_order(spark):
    rows = [(None, 1, "old"), (None, 2, "new"), (1, 5, "a"), (1, None, "null-seq"), (1, 5, "a")]
    df = spark.createDataFrame(rows, "k int, seq int, v string")
    got = {(r.k, r.v) for r in latest_per_key(df, ["k"], ["seq"]).collect()}
    assert got == {(None, "new"), (1, "a")}


def test_upsert_is_idempotent_with_null_keys(spark):
    target = spark.createDataFrame([(1, None, "t1"), (2, 2, "t2")], "a int, b int, v string")
    source = spark.createDataFrame([(1, None, "s1", "extra")], "a int, b int, v string, x string")
    once = upsert(target, source, ["a", "b"])
    twice = upsert(once, source, ["a", "b"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert {r.v for r in once.collect()} == {"s1", "t2"}
    plain = upsert(target, source, ["a", "b"], null_safe=False)
    assert plain.count() == 3


def test_diff_then_replay_gives_after(spark):
    before = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "k int, v string")
    after = spark.createDataFrame([(1, "x"), (2, "z"), (4, "w"), (3, None)], "k int, v string")
    d = diff_snapshots(before, after, ["k"], version=F.lit(2).cast("bigint"), timestamp=F.current_timestamp())
    kinds = sorted((r.k, r._change_type) for r in d.collect())
    assert kinds == [(2, "update_postimage"), (2, "update_preimage"), (4, "insert")]
    base = before.withColumn("_change_type", F.lit("insert")).withColumn("_commit_version", F.lit(1).cast("bigint")).withColumn(
        "_commit_timestamp", F.current_timestamp()
    )
    replayed = current_state(base.unionByName(d), ["k"]).select("k", "v")
    assert sorted(map(tuple, replayed.collect()), key=str) == sorted(map(tuple, after.collect()), key=str)


def test_totals_follow_moves_and_disappear(spark):
    changes = spark.createDataFrame(
        [("a", 10, "insert"), ("a", 10, "update_preimage"), ("b", 10, "update_postimage"), ("c", None, "insert")],
        "city string, amount int, _change_type string",
    )
    empty = spark.createDataFrame([], "city string, _sum bigint, _nonnull bigint, _rows bigint")
    totals = totals_view(fold_totals(empty, signed_deltas(changes, ["city"], "amount"), ["city"]), ["city"], "claim_amount")
    assert {(r.city, r.claim_amount) for r in totals.collect()} == {("b", 10), ("c", None)}


def test_rules_count_before_drop(spark):
    df = spark.createDataFrame([(1, "YES"), (None, "NO"), (3, "?"), (4, None)], "p int, r string")
    rules = [Rule("valid_p", F.col("p").isNotNull(), DROP), Rule("valid_r", F.col("r").isin("YES", "NO"), KEEP)]
    counts = {r.rule_name: (r.checked_rows, r.failed_rows) for r in violation_counts(df, rules).collect()}
    assert counts == {"valid_p": (4, 1), "valid_r": (4, 2)}
    assert apply_rules(df, rules).count() == 3


def test_ordinals_and_shuffles_cover_1_to_n(spark):
    # Repeated rows on purpose: copies must still get distinct numbers.
    df = spark.createDataFrame([(i % 3, "same") for i in range(50)], "a int, b string").repartition(4)
    for out, col in ((row_ordinal(df, "n"), "n"), (shuffle_rows(df, 7, "p"), "p")):
        nums = sorted(r[col] for r in out.collect())
        assert nums == list(range(1, 51))
        assert sorted(map(tuple, out.drop(col).collect())) == sorted(map(tuple, df.collect()))
    a = {tuple(r) for r in shuffle_rows(df, 7, "p").collect()}
    b = {tuple(r) for r in shuffle_rows(df.repartition(3), 7, "p").collect()}
    assert a == b


def test_sample_is_reproducible_and_bounded(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(40)], "a int, b string")
    s1 = sorted(map(tuple, sample_rows(df, 10, 3).collect()))
    s2 = sorted(map(tuple, sample_rows(df.repartition(5), 10, 3).collect()))
    assert s1 == s2 and len(s1) == 10
    assert sample_rows(df, 100, 3).count() == 40


def test_permute_keeps_each_column_multiset(spark):
    df = spark.createDataFrame([(i, i % 4, None if i % 5 == 0 else f"v{i}") for i in range(30)], "a int, b int, c string")
    out = permute_columns(df, ["b", "c"], 11)
    for c in ("a", "b", "c"):
        assert sorted((r[c] for r in out.collect()), key=str) == sorted((r[c] for r in df.collect()), key=str)
