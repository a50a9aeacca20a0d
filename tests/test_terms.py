"""Terms of a text are counted from tokens that are found once."""

from claimflow.plans.model import fit_vocabulary, term_counts


def test_terms_count_repeats_and_pairs(spark):
    rows = spark.createDataFrame([(1, "12 A Elm Elm St"), (2, None), (3, "x elm")], "id int, place string")  # made-up places
    got = {(r.id, r.term): r.tf for r in term_counts(rows, "place").collect()}
    first = {"12": 1, "elm": 2, "st": 1, "12 elm": 1, "elm elm": 1, "elm st": 1}
    assert got == {(1, term): n for term, n in first.items()} | {(3, "elm"): 1}
    assert fit_vocabulary(rows, "place", size=2)[0] == ["elm", "12"]


def test_tokens_are_found_once_for_each_row(spark):
    rows = spark.createDataFrame([("1 elm st",)], "place string")
    plan = term_counts(rows, "place")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
