"""Fraud model: encoders, random forest, stratified split, training flow and scoring.

Everything is a distributed Spark job. The fitted model is a ``PipelineModel``
made only of built-in stages (SQL transformers, imputer, string indexer, one-hot
encoder, tokenizer, n-grams, a count vectorizer built from a fitted vocabulary,
element-wise IDF scaling, L2 normalizer, assembler, slicer, standard scaler, random
forest), so ``PipelineModel.load`` needs no custom classes.

Encoders fit on the training rows only. TF-IDF follows the common text-mining
convention: lower-cased tokens of two or more word characters, 1- and 2-grams,
the most frequent terms (ties by term), ``idf = ln((1+n)/(1+df)) + 1`` and unit
L2 length per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Imputer,
    NGram,
    Normalizer,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import claims
from claimflow.operators.ordering import number_rows, seeded_hash
from claimflow.plans.features import (
    features_batch,
    lookup_missing,
    response_batch,
    scoring_request,
    training_set_all_labels_batch,
    training_set_batch,
)
from claimflow.plans.forest import fit_forest_model
from claimflow.plans.metrics import classification_metrics
from claimflow.sources.tables import materialize

SEED = 46140523

# Text tokens: runs of two or more word characters (Unicode-aware), lower-cased.
TOKEN_PATTERN = r"(?U)\w{2,}"
VOCAB_SIZE = 1024

ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings; defaults are the production model's."""

    num_trees: int = 614
    max_depth: int = 4
    impurity: str = "entropy"
    feature_fraction: float = 0.894844400375182
    min_leaf_fraction: float = 0.008715997494082809
    seed: int = SEED


def _num(c: str) -> str:
    return f"num__{c}"


def _cat(c: str) -> str:
    return f"cat__{c}"


def prepare_stage(numeric: Sequence[str], categorical: Sequence[str], text: str) -> SQLTransformer:
    """Read numeric inputs as DOUBLE (junk and NaN become NULL), categories as text, NULL text as ''."""
    parts = ["*"]
    for c in numeric:
        parts.append(f"CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END AS {_num(c)}")
    for c in categorical:
        parts.append(f"CAST({c} AS STRING) AS {_cat(c)}")
    parts.append(f"coalesce(CAST({text} AS STRING), '') AS text__doc")
    return SQLTransformer(statement=f"SELECT {', '.join(parts)} FROM __THIS__")


def text_terms_stages() -> list:
    """Tokenize, build 2-grams and join them into one term list ``text__terms``."""
    return [
        RegexTokenizer(inputCol="text__doc", outputCol="text__tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True, minTokenLength=1),
        NGram(n=2, inputCol="text__tokens", outputCol="text__bigrams"),
        SQLTransformer(statement="SELECT *, concat(text__tokens, text__bigrams) AS text__terms FROM __THIS__"),
    ]


def text_tokens(text: Column) -> Column:
    """Lower-cased tokens of a text; NULL is empty text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def text_terms(tokens: Column) -> Column:
    """The same terms as a column expression: ``tokens``, then adjacent pairs of them.

    Give a column that holds the tokens: as an expression they would be found again for each use.
    """
    pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.concat(tokens, F.zip_with(F.slice(tokens, 1, pairs), F.slice(tokens, 2, pairs), lambda a, b: F.concat_ws(" ", a, b)))


def term_counts(rows: DataFrame, text: str) -> DataFrame:
    """A row for each term of each row, with ``tf``, how often that row has it."""
    tokens = rows.withColumn("_tokens", text_tokens(F.col(text)))
    terms = tokens.withColumn("_terms", text_terms(F.col("_tokens"))).drop("_tokens")
    each = terms.withColumn("term", F.explode(F.array_distinct("_terms")))
    return each.withColumn("tf", F.size("_terms") - F.size(F.array_remove("_terms", F.col("term")))).drop("_terms")


def fit_vocabulary(rows: DataFrame, text: str = claims.MODEL_TEXT, size: int = VOCAB_SIZE) -> tuple[list[str], list[float], int]:
    """Top terms by total count (ties by term) with their IDF weights, fitted on ``rows``.

    Two grouped aggregations over exploded terms; only the vocabulary (at most
    ``size`` rows) reaches the driver.
    """
    stats = term_counts(rows.select(text), text).groupBy("term").agg(F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("df"))
    top = stats.orderBy(F.desc("tf"), F.asc("term")).limit(size).collect()
    n = rows.count()
    vocab = [r["term"] for r in top]
    idf = [math.log((1.0 + n) / (1.0 + r["df"])) + 1.0 for r in top]
    return vocab, idf, n


def tfidf_stages(vocab: list[str], idf: list[float]) -> list:
    return text_terms_stages() + [
        CountVectorizerModel.from_vocabulary(vocab, inputCol="text__terms", outputCol="text__tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="text__tf", outputCol="text__tfidf_raw"),
        Normalizer(p=2.0, inputCol="text__tfidf_raw", outputCol="text__tfidf"),
    ]


def encoder_pipeline(numeric: Sequence[str] = claims.MODEL_NUMERIC, categorical: Sequence[str] = claims.MODEL_CATEGORICAL) -> Pipeline:
    """Imputation and one-hot encoding of prepared rows: unseen or NULL categories give all zeros."""
    return Pipeline(
        stages=[
            Imputer(strategy="mean", inputCols=[_num(c) for c in numeric], outputCols=[f"imp__{c}" for c in numeric]),
            StringIndexer(
                inputCols=[_cat(c) for c in categorical],
                outputCols=[f"idx__{c}" for c in categorical],
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(
                inputCols=[f"idx__{c}" for c in categorical], outputCols=[f"ohe__{c}" for c in categorical], dropLast=True, handleInvalid="keep"
            ),
        ]
    )


def assembler(numeric: Sequence[str] = claims.MODEL_NUMERIC, categorical: Sequence[str] = claims.MODEL_CATEGORICAL) -> VectorAssembler:
    cols = [f"imp__{c}" for c in numeric] + [f"ohe__{c}" for c in categorical] + ["text__tfidf"]
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")


def fit_encoders(train: DataFrame) -> PipelineModel:
    """Fit imputer, category indexes and vocabulary on ``train``; returns the feature pipeline.

    The prepared columns are stored before fitting: fitting filters NULLs over all
    of them, and over renamed columns the optimizer would derive that condition
    again for every combination of old and new names.
    """
    prepare = prepare_stage(claims.MODEL_NUMERIC, claims.MODEL_CATEGORICAL, claims.MODEL_TEXT)
    inputs = [_num(c) for c in claims.MODEL_NUMERIC] + [_cat(c) for c in claims.MODEL_CATEGORICAL]
    base = encoder_pipeline().fit(materialize(prepare.transform(train).select(*inputs)))
    vocab, idf, _ = fit_vocabulary(train)
    return PipelineModel(stages=[prepare, *base.stages, *tfidf_stages(vocab, idf), assembler()])


def encode_rows(encoders: PipelineModel, train: DataFrame, label: str = claims.LABEL) -> DataFrame:
    """The stored ``features`` and ``label`` of the training rows, in an order that follows from the rows alone.

    A forest draws its samples by partition and position, so the same rows always train the same forest.
    """
    encoded = encoders.transform(train).select("features", F.col(label).cast("double").alias("label"), F.xxhash64(*train.columns).alias("_key"))
    tasks = max(8, math.ceil(train.count() / ROWS_PER_TASK))
    return materialize(encoded.repartition(tasks, "_key").sortWithinPartitions("_key").select("features", "label"))


def splittable_slots(encoded: DataFrame, min_leaf: int) -> list[int]:
    """Slots whose nonzero values can fill a leaf, so that a tree can split on them.

    A split on a sparse slot puts nonzero rows alone on one side. Half a leaf is
    asked for, as a bootstrap sample may hold rows more than once; numeric slots
    are filled in nearly all rows. Rare categories and terms go.
    """
    filled = encoded.select(Summarizer.numNonZeros(F.col("features"))).first()[0]
    slots = [i for i, n in enumerate(filled) if 2 * n >= min_leaf]
    return slots or list(range(len(filled)))


def fit_forest(encoders: PipelineModel, encoded: DataFrame, params: ForestParams) -> PipelineModel:
    """Fit the random forest on encoded rows; the model takes raw inputs and its prediction is an INT column."""
    min_leaf = max(1, math.ceil(params.min_leaf_fraction * encoded.count()))
    slicer = VectorSlicer(inputCol="features", outputCol="splittable", indices=splittable_slots(encoded, min_leaf))
    described = RandomForestClassifier(
        featuresCol="splittable",
        labelCol="label",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        impurity=params.impurity,
        featureSubsetStrategy=repr(params.feature_fraction),
        minInstancesPerNode=min_leaf,
        bootstrap=True,
        subsamplingRate=1.0,
        seed=params.seed,
        predictionCol="raw_prediction",
    )
    forest = fit_forest_model(slicer.transform(encoded), described, params.feature_fraction)
    to_int = SQLTransformer(statement="SELECT *, CAST(raw_prediction AS INT) AS prediction FROM __THIS__")
    return PipelineModel(stages=[*encoders.stages, slicer, forest, to_int])


def fit_model(train: DataFrame, params: ForestParams = ForestParams(), label: str = claims.LABEL) -> PipelineModel:
    """Fit encoders and the random forest on ``train``."""
    encoders = fit_encoders(train)
    return fit_forest(encoders, encode_rows(encoders, train, label), params)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` unchanged plus ``prediction`` (0 or 1)."""
    return model.transform(rows).select(*rows.columns, "prediction")


def probability_of_fraud(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``score``, the model's probability of class 1."""
    out = model.transform(rows)
    return out.select(*rows.columns, vector_to_array("probability").getItem(1).alias("score"))


# Split -----------------------------------------------------------------------------------------


def stratified_split(df: DataFrame, label: str = claims.LABEL, seed: int = SEED, fractions: tuple[float, float] = (0.6, 0.8)) -> DataFrame:
    """60/20/20 within each label class in a seeded order: the first floor(0.6 n) rows of a
    class are 'train', up to floor(0.8 n) 'validation', the rest 'test'.

    Rows are numbered once globally by (label, seeded hash); a class's offset
    comes from the per-class counts, so no class ever sits in one task.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    keyed = df.withColumn("_key", seeded_hash(seed, *cols)).withColumn("_tie", F.monotonically_increasing_id())
    numbered = number_rows(keyed, "_pos", order=[label, "_key", "_tie"])
    counts = numbered.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    ranked = numbered.join(F.broadcast(counts), on=label, how="inner").withColumn("_rank", F.col("_pos") - F.col("_first"))
    a, b = fractions
    split = (
        F.when(F.col("_rank") < F.floor(F.col("_n") * a), "train")
        .when(F.col("_rank") < F.floor(F.col("_n") * b), "validation")
        .otherwise("test")
    )
    return ranked.withColumn("split", split).select(*df.columns, "split")


# Queries over a data folder --------------------------------------------------------------------


def split_training_set(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_split(training_set_batch(spark, folder))


def fitted_on_training_set(spark: SparkSession, folder: str) -> tuple[DataFrame, PipelineModel]:
    rows = training_set_batch(spark, folder)
    return rows, fit_encoders(rows)


def imputed_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """All label rows (NULL features where the claim has none) with the 13 numeric inputs
    mean-imputed over those same rows."""
    rows = training_set_all_labels_batch(spark, folder)
    prepared = prepare_stage(claims.MODEL_NUMERIC, [], claims.MODEL_TEXT).transform(rows)
    means = prepared.agg(*[F.avg(_num(c)).alias(c) for c in claims.MODEL_NUMERIC]).first()
    filled = [F.coalesce(F.col(_num(c)), F.lit(means[c]).cast("double")).alias(c) for c in claims.MODEL_NUMERIC]
    return prepared.select(claims.LABEL, *filled)


def one_hot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(key, column_name, category, 1.0) for every row and categorical input seen in fitting."""
    rows, model = fitted_on_training_set(spark, folder)
    indexer = next(s for s in model.stages if type(s).__name__ == "StringIndexerModel")
    labels = indexer.labelsArray
    encoded = model.transform(rows)
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.element_at(F.array(*[F.lit(v) for v in labels[i]]), F.col(f"idx__{c}").cast("int") + 1).alias("category"),
            (F.col(f"idx__{c}") < len(labels[i])).alias("_seen"),
        )
        for i, c in enumerate(claims.MODEL_CATEGORICAL)
    ]
    out = encoded.select(*claims.KEY, F.explode(F.array(*cells)).alias("_c")).where("_c._seen")
    return out.select(*claims.KEY, "_c.column_name", "_c.category", F.lit(1.0).alias("value"))


def tfidf_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(key, term, weight) for every training row and vocabulary term with a nonzero weight."""
    rows = training_set_batch(spark, folder)
    vocab, idf, _ = fit_vocabulary(rows)
    weights = spark.createDataFrame(list(zip(vocab, idf)), "term string, idf double")
    counts = term_counts(rows.select(*claims.KEY, claims.MODEL_TEXT).withColumn("_doc", F.monotonically_increasing_id()), claims.MODEL_TEXT)
    raw = counts.join(F.broadcast(weights), on="term", how="inner").withColumn("_w", F.col("tf") * F.col("idf"))
    norm = Window.partitionBy("_doc")
    return raw.select(*claims.KEY, "term", (F.col("_w") / F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(norm))).alias("weight"))


def assembled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(key, slot, value) for every nonzero slot of each row's assembled input vector."""
    rows, model = fitted_on_training_set(spark, folder)
    vec = model.transform(rows).select(*claims.KEY, vector_to_array("features").alias("_v"))
    out = vec.select(*claims.KEY, F.posexplode("_v").alias("_i", "value")).where(F.col("value") != 0)
    return out.select(*claims.KEY, (F.col("_i") + 1).cast("int").alias("slot"), "value")


def standardized_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(key, slot, value) of the assembled vectors scaled to zero mean and unit population variance."""
    rows, model = fitted_on_training_set(spark, folder)
    vec = materialize(model.transform(rows).select(*claims.KEY, "features"))
    n = vec.count()
    scaled = StandardScaler(withMean=True, withStd=True, inputCol="features", outputCol="_z").fit(vec).transform(vec)
    factor = math.sqrt(n / (n - 1)) if n > 1 else 0.0
    out = scaled.select(*claims.KEY, F.posexplode(vector_to_array("_z")).alias("_i", "_z"))
    out = out.select(*claims.KEY, (F.col("_i") + 1).cast("int").alias("slot"), (F.col("_z") * factor).alias("value"))
    return out.where(F.col("value") != 0)


def split_metrics(model: PipelineModel, split_rows: DataFrame) -> DataFrame:
    scored = score(model, split_rows)
    return classification_metrics(scored, claims.LABEL, "prediction", "split")


def train_and_evaluate(spark: SparkSession, folder: str, params: ForestParams = ForestParams()) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Training set, stratified split, fit on train, metrics per split. Returns (model, split rows, metrics)."""
    rows = materialize(stratified_split(training_set_batch(spark, folder)))
    model = fit_model(rows.where(F.col("split") == "train"), params)
    metrics = split_metrics(model, rows)
    return model, rows, metrics


def score_request_batch(spark: SparkSession, folder: str, model: PipelineModel) -> DataFrame:
    """Silver claims as a scoring request, completed from the feature table, then scored."""
    from claimflow.plans.silver import silver_batch
    from claimflow.plans.features import claim_features

    silver = silver_batch(spark, folder)
    request = lookup_missing(scoring_request(silver), claim_features(silver))
    return score(model, request)


# Saved models ---------------------------------------------------------------------------------

MODEL_NAME = "claims_fraud_forest"


def save_model(spark: SparkSession, model: PipelineModel, folder: str, metrics: DataFrame | None = None) -> str:
    """Save the model with a description of the feature lookups it needs (and its metrics)."""
    model.write().overwrite().save(f"{folder}/model")
    lookups = spark.createDataFrame(
        [("features", list(claims.KEY), list(claims.LOOKUP_FEATURES))], "table string, keys array<string>, lookups array<string>"
    )
    lookups.coalesce(1).write.mode("overwrite").json(f"{folder}/feature_lookups")
    if metrics is not None:
        metrics.write.mode("overwrite").parquet(f"{folder}/metrics")
    return f"{folder}/model"


def load_model(artifact_path: str) -> PipelineModel:
    return PipelineModel.load(artifact_path)


def train_register(
    spark: SparkSession, folder: str, params: ForestParams = ForestParams(), aliases: Sequence[str] = ("champion",), registry: str | None = None
):
    """Training flow: labels and features, split, fit, evaluate, save and register a new version.

    ``registry`` is a folder that outlives the run, so that versions count on and an alias
    moves from one training to the next; by default the run gets one of its own.
    Returns (model, split rows, metrics, version, artifact path, registry).
    """
    from claimflow.sources.registry import register_version
    from claimflow.sources.workspace import new_run_folder

    model, rows, metrics = train_and_evaluate(spark, folder, params)
    metrics = materialize(metrics)
    run = new_run_folder(spark, "training")
    artifact = save_model(spark, model, f"{run}/models/{MODEL_NAME}", metrics)
    registry = registry or f"{run}/registry"
    version = register_version(spark, registry, MODEL_NAME, artifact, list(aliases))
    return model, rows, metrics, version, artifact, registry


def registered_model(spark: SparkSession, registry: str, alias: str | None = "champion") -> PipelineModel:
    """The fraud model that holds ``alias``, or else the newest, as it was saved."""
    from claimflow.sources.registry import read_registry, resolve_one

    return load_model(resolve_one(read_registry(spark, registry), MODEL_NAME, alias)[1])


def train_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    _, _, metrics, _, _, _ = train_register(spark, folder)
    return metrics


TRIAL_DEPTHS = (2, 4, 8)


def tune_fraud_model(spark: SparkSession, folder: str, depths: Sequence[int] = TRIAL_DEPTHS) -> DataFrame:
    """One trial per tree depth, judged by validation F1; the winner is saved and registered.

    Ties go to the smaller depth. Only the winner is measured on the test split.
    Every trial's depth and metrics are stored beside the registry.
    """
    from claimflow.sources.registry import register_version
    from claimflow.sources.workspace import new_run_folder

    rows = materialize(stratified_split(training_set_batch(spark, folder)))
    train = rows.where(F.col("split") == "train")
    encoders = fit_encoders(train)
    encoded = encode_rows(encoders, train)
    models = {depth: fit_forest(encoders, encoded, ForestParams(max_depth=depth)) for depth in sorted(depths)}
    measures = ["rows", "positives", "tp", "fp", "tn", "fn", "f1"]
    empty = dict.fromkeys(measures[:-1], 0) | {"f1": None}

    def measured(depth: int, split: str) -> dict:
        found = split_metrics(models[depth], rows.where(F.col("split") == split)).select(*measures).first()
        return found.asDict() if found else empty

    trials = {depth: measured(depth, "validation") for depth in models}
    best = max(trials, key=lambda d: (-1.0 if trials[d]["f1"] is None else trials[d]["f1"], -d))
    test_f1 = measured(best, "test")["f1"]
    table = [(d, *[m[c] for c in measures], d == best, test_f1 if d == best else None) for d, m in trials.items()]
    counts = ", ".join(f"{c} bigint" for c in measures[:-1])
    out = spark.createDataFrame(table, f"max_depth int, {counts}, f1 double, chosen boolean, test_f1 double")

    run = new_run_folder(spark, "tuning")
    out.coalesce(1).write.parquet(f"{run}/trials")
    artifact = save_model(spark, models[best], f"{run}/models/{MODEL_NAME}", out)
    register_version(spark, f"{run}/registry", MODEL_NAME, artifact, ["champion"])
    return out


def score_claims_batch(spark: SparkSession, folder: str) -> DataFrame:
    model, _, _ = train_and_evaluate(spark, folder)
    return score_request_batch(spark, folder, model)


def score_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score with the version resolved from the registry after a save and reload."""
    *_, registry = train_register(spark, folder)
    return score_request_batch(spark, folder, registered_model(spark, registry))


def explained_rows(spark: SparkSession, folder: str, params: ForestParams = ForestParams(), rows: int = 10, background: int = 100):
    """Train, then draw the seeded validation rows to explain and the seeded training background."""
    from claimflow.operators.ordering import sample_rows

    model, split_rows, _ = train_and_evaluate(spark, folder, params)
    val = sample_rows(split_rows.where(F.col("split") == "validation").drop("split"), rows, SEED)
    val = number_rows(val, "_n").withColumn("row_index", (F.col("_n") - 1).cast("int")).drop("_n")
    bg = sample_rows(split_rows.where(F.col("split") == "train").drop("split"), background, SEED)
    return model, val, bg


def shapley_query(spark: SparkSession, folder: str) -> DataFrame:
    """Why the model calls ten validation claims fraud or not, input by input."""
    from claimflow.plans.explain import shapley_values

    model, val, bg = explained_rows(spark, folder)
    return shapley_values(model, val, bg, claims.MODEL_INPUTS, seed=SEED)


def importance_query(spark: SparkSession, folder: str) -> DataFrame:
    """The model's inputs, ranked by how much they moved the ten explained predictions."""
    from claimflow.plans.explain import feature_importance

    return feature_importance(materialize(shapley_query(spark, folder)))
