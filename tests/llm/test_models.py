"""Toxicity, quality and the language model on small made-up texts, and the pipeline on odd rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimflow.llm import class_lm
from claimflow.llm.class_lm import score_texts
from claimflow.llm.quality import score_quality, train, word_vectors
from claimflow.llm.toxicity import Lexicon, distinct_texts, fold, learn_lexicon, match, weigh

DRAW = random.Random(8)


def prose(n):
    return " ".join(DRAW.choice("river stone cloud paper green walk seven light under table".split()) + str(DRAW.randrange(9)) for _ in range(n))


def test_folding_and_exceptions():
    automaton = Lexicon({" idiot ": 2.0, " scumb": 1.0}).automaton()
    assert [weigh(automaton, fold(t))[0] for t in ("An 1dіot!", "IDIOTS", "scumbags, scumbag", "")] == [1, 0, 2, 0]
    assert weigh(Lexicon({" trash ": 2.0}).automaton(), fold("the trash can, such trash")) == (1, 2.0)


def test_lexicon_is_learned(spark):
    rows = [(f"{prose(30)} {w} {prose(20)}", 1) for w in ("vilebag", "vilebox", "grubby") for _ in range(15)] + [(prose(50), 0) for _ in range(200)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    tests = spark.createDataFrame([(1, "you vilebug " + prose(9)), (2, prose(40)), (3, None), (4, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in match(tests, lexicon).collect()}
    assert score[1] > 0.5 > score[2] and score[3] == score[4] < 0.5
    assert match(tests, learn_lexicon(spark.createDataFrame([], "text string, label int"))).filter("score < 0.5").count() == 4


def test_quality_tells_shouting_from_prose(spark):
    rows = [(prose(40), 1) for _ in range(150)] + [(prose(40).upper().replace(" ", "!! "), 0) for _ in range(150)]
    df = spark.createDataFrame(rows, "text string, label int")
    vectors = word_vectors(df)
    network = train(df, vectors)
    tests = spark.createDataFrame([(1, prose(60)), (0, prose(60).upper().replace(" ", "!! ")), (2, None), (3, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_quality(tests, vectors, network).collect()}
    assert score[1] > 0.8 and score[0] < 0.2 and score[2] == score[3]


def test_language_model_counts_and_mass(spark):
    rows = [(i, prose(30)) for i in range(60)] + [(60, None), (61, ""), (62, "Never SEEN never")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in score_texts(df, F.col("doc_id") < 50).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    seen = Counter(w for i in range(50) for w in tokens[i])
    total = sum(seen.values())
    for i, own in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own))
        assert math.isfinite(got[i].score) and got[i].score < 0
    assert score_texts(df.limit(0), F.col("doc_id") < 50).count() == 0
    assert {r.n_known for r in score_texts(df, F.lit(False)).collect()} == {0}


def test_word_probabilities_add_up_after_every_class():
    draw = np.random.default_rng(3)
    pairs, mass = draw.integers(0, 90, (class_lm.CLASSES, class_lm.CLASSES)), draw.integers(1, 50, class_lm.CLASSES)
    assert (10 ** class_lm.pair_scores(pairs, mass) @ mass) == pytest.approx(1)


def test_rare_words_choose_classes_by_their_company(spark, monkeypatch):
    # few words are held by every task, so that names and verbs are rare ones that differ in what stands before them
    monkeypatch.setattr(class_lm.vocabulary, "__defaults__", (5,))
    names, verbs = [f"name{i}" for i in range(40)], [f"verb{i}" for i in range(40)]
    rows = [(i, " ".join(f"the {DRAW.choice(names)} will {DRAW.choice(verbs)} ." for _ in range(20))) for i in range(150)]
    df = spark.createDataFrame(rows + [(200, "the name1 will verb1 ."), (201, "the verb1 will name1 ."), (202, "the stranger will x .")], "doc_id long, text string")
    score = {r.doc_id: r for r in score_texts(df, F.col("doc_id") < 150).collect()}
    assert score[200].base_score == pytest.approx(score[201].base_score) and score[200].score > score[201].score + 2
    assert score[200].score > score[200].base_score and score[202].n_known == 4


def test_pipeline_accepts_odd_rows(spark, tmp_path):
    texts = [*(prose(40) for _ in range(30)), None, "", "x " * 20_000]
    rows = [(i, t, None, "s", len(t or ""), "clash") for i, t in enumerate(texts)] + [(3, texts[3], None, "s", 1, "clash"), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect() if r.doc_id is not None and r.doc_id < 30)
    assert kept == [i for i in range(30) if i != 5]


def test_lexicon_is_learned_from_balanced_labels(spark):
    # made-up words stand for insults
    rows = [(f"{prose(20)} vilebag {prose(20)}", 1) for _ in range(60)] + [(prose(40), 0) for _ in range(60)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    tests = spark.createDataFrame([(1, "you vilebag " + prose(9)), (2, prose(40))], "doc_id long, text string")
    score = {r.doc_id: r.score for r in match(tests, lexicon).collect()}
    assert score[1] > 0.5 > score[2]


@pytest.mark.parametrize("times", [{"scum": 100, "scumbag": 60, "scummy": 30}, {"scum": 40, "scumbag": 60}, {"scum": 2, "scumbag": 98}])
def test_lexicon_matches_every_form_of_a_word(spark, times):
    # made-up texts: each toxic one holds a single form; a harmless word has the same first letters as another insult
    toxic = [f"{prose(20)} {w} {prose(9)}" for w, n in times.items() for _ in range(n)] + [f"{prose(20)} idiot {prose(9)}" for _ in range(60)]
    other = [f"{prose(20)} {w} {prose(9)}" for w in ("idiom", "stone", "stone", "stone") for _ in range(100)]
    lexicon = learn_lexicon(spark.createDataFrame([(t, 1) for t in toxic] + [(t, 0) for t in other], "text string, label int"))
    found = {w: weigh(lexicon.automaton(), fold(w))[0] for w in (*times, "idiot", "idiom")}
    assert found == dict.fromkeys(times, 1) | {"idiot": 1, "idiom": 0}


def test_short_texts_count_once_each_however_they_are_batched(spark):
    # made-up comments: 40 different ones, each given twice
    rows = [(f"you vile{i}", 1) for i in range(40)] * 2 + [("", 0), ("", 0)]
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "text string, label int").repartition(parts)
        assert sorted(r.text for r in distinct_texts(df).collect()) == sorted({t for t, _ in rows})
