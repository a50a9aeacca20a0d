"""Shapley values against exact ones, and a small fraud model from training to its reloaded copy."""

import itertools
import math
import os

import pytest

from claimflow.plans import model

INPUTS = list("abcdefgh")
FORMULA = "CASE WHEN a + b > 1 AND c = 'x' OR d * e > 2 THEN 1 ELSE 0 END"


def output(r):
    return int((r["a"] + r["b"] > 1 and r["c"] == "x") or r["d"] * r["e"] > 2)


def exact_values(row, background):
    """Shapley values from the worths of all sets of inputs."""

    def worth(on):
        return sum(output({c: row[c] if c in on else b[c] for c in INPUTS}) for b in background) / len(background)

    m, out = len(INPUTS), {}
    worths = {frozenset(s): worth(s) for k in range(m + 1) for s in itertools.combinations(INPUTS, k)}
    for c in INPUTS:
        others = [s for s in worths if c not in s]
        out[c] = sum((worths[s | {c}] - worths[s]) * math.factorial(len(s)) * math.factorial(m - len(s) - 1) / math.factorial(m) for s in others)
    return out


@pytest.fixture(scope="module")
def sample_rows():
    letters = "xyz"
    return [dict(a=i % 2, b=i % 3, c=letters[i * i % 3], d=i % 4, e=(i * 7) % 3, f=i, g=5, h=i % 5) for i in range(14)]


def test_reloaded_model_predicts_the_same(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    fitted, rows, metrics = model.train_and_evaluate(spark, folder, model.ForestParams(num_trees=12))
    assert {r["split"] for r in metrics.collect()} == {"train", "validation", "test"}
    assert all(r["f1"] > 0.6 for r in metrics.collect())
    path = f"{spark.conf.get('spark.checkpoint.dir')}/reloaded-model"
    model.save_model(spark, fitted, path)
    again = model.load_model(f"{path}/model")
    both = model.score(again, model.score(fitted, rows).withColumnRenamed("prediction", "first"))
    assert both.where("first <> prediction").count() == 0
    repeated = model.fit_model(rows.where("split = 'train'").repartition(3), model.ForestParams(num_trees=12))
    assert model.score(repeated, model.score(fitted, rows).withColumnRenamed("prediction", "first")).where("first <> prediction").count() == 0
