"""Seeded random orders, permutations and keys follow from values alone."""

from collections import Counter

from claimflow.operators import ordering
from claimflow.operators.ordering import permute_columns, random_six_digit_keys, row_ordinal, shuffle_rows


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(a, b) for a in (None, "x", "y") for b in (None, "x", "y")] * 4
    df = spark.createDataFrame(rows, "a string, b string")
    first = sorted(map(tuple, shuffle_rows(df.repartition(1), 5).collect()), key=str)
    again = sorted(map(tuple, shuffle_rows(df.repartition(7, "b"), 5).collect()), key=str)
    assert first == again and sorted(r[2] for r in first) == list(range(1, 37))


def test_permuted_columns_are_independent(spark):
    rows = [(i, f"a{i % 4}", f"b{i % 4}") for i in range(400)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    out = [tuple(r) for r in permute_columns(df, ["a", "b"], 3).collect()]
    assert len({(a, b) for _, a, b in out}) == 16  # 4 before: a and b went together
    assert Counter(a for _, a, _ in out) == Counter(a for _, a, _ in rows)
    assert sorted(out) == sorted(map(tuple, permute_columns(df.repartition(5), ["a", "b"], 3).collect()))


def test_repeated_rows_get_different_keys(spark):
    df = spark.createDataFrame([("1", "x")] * 50, "k string, v string")
    keys = [r.k for r in random_six_digit_keys(df, ["k"], 9).collect()]
    assert len(set(keys)) >= 49 and all(100_000 <= k <= 999_999 for k in keys)


def test_numbering_does_not_move_rows_again(spark):
    df = spark.createDataFrame([(i, "x") for i in range(40)], "id int, v string").repartition(4)
    plan = row_ordinal(df)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning(_pid" not in plan.split("BroadcastExchange")[0]


def test_permuting_sorts_no_other_columns(spark, monkeypatch):
    sorted_columns = []
    number_rows = ordering.number_rows

    def seen(df, name, order=None):
        if order:
            sorted_columns.extend(df.columns)
        return number_rows(df, name, order)

    monkeypatch.setattr(ordering, "number_rows", seen)
    rows = spark.range(60).selectExpr("id % 7 AS a", "id % 5 AS b", "id % 3 AS rest", "id AS other")
    got = ordering.permute_columns(rows, ["a", "b"], 3)
    for kept in (["a"], ["b"], ["rest", "other"]):
        assert sorted(got.select(*kept).collect()) == sorted(rows.select(*kept).collect())
    assert "a" in sorted_columns and not {"rest", "other"} & set(sorted_columns)
