"""A new model version replaces every prediction; a back-test sees only what was known."""

from pyspark.sql import functions as F

from claimflow import claims
from claimflow.plans.features import changed_features_join_silver_batch, response_batch
from claimflow.plans.model import ForestParams
from claimflow.plans.model_changes import backtest, rescore_gold
from claimflow.plans.silver import SPLIT_INSTANT, typed_claims
from claimflow.sources.tables import materialize


def test_rescoring_keeps_every_claim_and_shows_changes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    # one stump over few inputs against a small forest
    weak, better = ForestParams(num_trees=1, max_depth=1, feature_fraction=0.02), ForestParams(num_trees=9, max_depth=4)
    got = rescore_gold(spark, folder, weak, better).collect()
    gold = changed_features_join_silver_batch(spark, folder).select(*claims.KEY).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(map(tuple, gold))
    assert all(r.changed == (r.previous_prediction != r.prediction) for r in got)
    assert any(r.changed for r in got) and {r.prediction for r in got} == {0, 1}


def test_backtest_counts_each_later_label_once_and_ignores_later_deliveries(spark, data_root):
    folder = f"{data_root}/sf0.001"
    typed, labels = materialize(typed_claims(spark, folder)), response_batch(spark, folder)
    small = ForestParams(num_trees=5)
    weeks = {r.week_start: r for r in backtest(typed, labels, SPLIT_INSTANT, small).collect()}
    assert weeks and all(w.weekday() == 0 for w in weeks)
    assert all(r.tp + r.fp + r.tn + r.fn == r.rows and r.tp + r.fn == r.positives for r in weeks.values())
    last = max(weeks)
    earlier = typed.where(F.col("arrived_at") < F.to_timestamp(F.lit(f"{last} 00:00:00 UTC")))
    assert {r.week_start for r in backtest(earlier, labels, SPLIT_INSTANT, small).collect()} == set(weeks) - {last}
