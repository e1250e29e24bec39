"""Purchase-propensity model: input matrix, seeded split, boosted trees, scoring.

Training uses Spark ML's ``GBTClassifier`` in a ``Pipeline``.  Missing values
are handled in the pipeline, not rejected: each nullable numeric feature is
filled with a sentinel and paired with a missing flag, and the text category
is indexed with an explicit "missing" level.  Early stopping keeps the round
with the lowest validation log loss, stopping 10 rounds after it: the per-round
validation losses come from ``evaluateEachIteration`` on the validation rows,
and the kept model is the fitted one without its later trees.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUMERIC_FEATURES = ["lifetime_purchase_count", "avg_order_value_90d", "days_since_last_purchase",
                    "session_duration_seconds", "distinct_products_viewed_count", "add_to_cart_count",
                    "device_type_mobile", "device_type_desktop"]
TEXT_FEATURE = "preferred_product_category"
LABEL = "target"
MISSING = -1.0
MISSING_CATEGORY = "__missing__"
DEFAULT_VERSION = "v0.0.0"
#: Rows for each task in training, if there are cores for it.
TASK_ROWS = 50_000


def model_input_matrix(df: DataFrame, label: str = LABEL, id_col: str = "example_id") -> DataFrame:
    """``id, features (array<double> in fixed order, nulls kept), category, label``."""
    features = F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])
    return df.select(id_col, features.alias("features"), F.col(TEXT_FEATURE), F.col(label).cast("int").alias("label"))


def split_flag(key: Column, fraction: float = 0.2, seed: int = 42) -> Column:
    """True for validation rows: a seeded md5 bucket of the key, independent of order and partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 1_000_000
    return bucket < int(round(fraction * 1_000_000))


def prepare(df: DataFrame) -> DataFrame:
    """Model-ready columns: sentinel-filled numerics, missing flags and a non-null category."""
    cols = {}
    for c in NUMERIC_FEATURES:
        cols[f"{c}__v"] = F.coalesce(F.col(c).cast("double"), F.lit(MISSING))
        cols[f"{c}__missing"] = F.col(c).isNull().cast("double")
    cols[f"{TEXT_FEATURE}__v"] = F.coalesce(F.col(TEXT_FEATURE), F.lit(MISSING_CATEGORY))
    return df.withColumns(cols)


def _numeric_inputs() -> list[str]:
    return [f"{c}__v" for c in NUMERIC_FEATURES] + [f"{c}__missing" for c in NUMERIC_FEATURES]


def varying_inputs(rows: DataFrame) -> list[str]:
    """Numeric inputs with more than one value in ``rows``.  No tree can split on the others, but each costs time for every row and level."""
    names = _numeric_inputs()
    ends = rows.agg(*[F.min(c) for c in names], *[F.max(c) for c in names]).first()
    return [c for c, low, high in zip(names, ends, ends[len(names):]) if low != high]


@dataclass
class TrainingResult:
    model: PipelineModel
    trees: int
    curve: list[float]
    version: str


#: What a saved model depends on besides its rows; change it with the code that trains.
RECIPE = f"{NUMERIC_FEATURES}|{TEXT_FEATURE}|depth 4|patience 10|3"


def _pipeline(trees: int, learning_rate: float, seed: int, max_depth: int, categories: int, inputs: list[str] | None = None) -> Pipeline:
    indexer = StringIndexer(inputCol=f"{TEXT_FEATURE}__v", outputCol=f"{TEXT_FEATURE}__idx",
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=[*(_numeric_inputs() if inputs is None else inputs), f"{TEXT_FEATURE}__idx"], outputCol="features_vec")
    gbt = GBTClassifier(featuresCol="features_vec", labelCol="label", maxIter=trees, stepSize=learning_rate,
                        maxDepth=max_depth, seed=seed, maxBins=max(64, categories + 2), subsamplingRate=1.0,
                        featureSubsetStrategy="all", checkpointInterval=10)
    return Pipeline(stages=[indexer, assembler, gbt])


def training_frame(df: DataFrame, label: str = LABEL) -> DataFrame:
    return prepare(df).withColumn("label", F.col(label).cast("double"))


def round_curve(model: PipelineModel, validation: DataFrame) -> list[float]:
    """Validation binary log loss after each boosting round (natural log, standard form).

    Spark reports its logistic loss as ``2 log(1 + exp(-2 y F))``, twice the
    usual binary log loss, so the values are halved.
    """
    gbt = model.stages[-1]
    prepared = PipelineModel(stages=model.stages[:-1]).transform(validation)
    return [v / 2.0 for v in gbt.evaluateEachIteration(prepared)]


def first_rounds(model: PipelineModel, trees: int) -> PipelineModel:
    """``model`` with the first ``trees`` trees of its ensemble only, as boosting for so many rounds leaves it."""
    gbt = model.stages[-1]
    jvm = SparkSession.getActiveSession()._jvm
    ml = jvm.org.apache.spark.ml
    kept = JavaWrapper._new_java_array(list(gbt._java_obj.trees())[:trees], ml.regression.DecisionTreeRegressionModel)
    weights = JavaWrapper._new_java_array(gbt.treeWeights[:trees], jvm.double)
    cut = GBTClassificationModel(ml.classification.GBTClassificationModel(gbt.uid, kept, weights, gbt.numFeatures, gbt.numClasses))
    return PipelineModel(stages=[*model.stages[:-1], gbt._copyValues(cut)])


def best_round(curve: list[float], patience: int = 10) -> tuple[int, int]:
    """(kept round, last round fitted): the earliest minimum, stopping ``patience`` rounds after it."""
    kept, last, _ = early_stop(curve, patience)
    return kept, last


def early_stop(curve: list[float], patience: int = 10) -> tuple[int, int, bool]:
    """(kept round, last round, whether the stopping rule fired within ``curve``)."""
    best, best_loss = 1, math.inf
    for i, loss in enumerate(curve, start=1):
        if loss < best_loss:
            best, best_loss = i, loss
        elif i - best >= patience:
            return best, i, True
    return best, len(curve), False


def train(df: DataFrame, is_validation: Column, max_trees: int = 250, learning_rate: float = 0.05,
          seed: int = 42, max_depth: int = 4, patience: int = 10, label: str = LABEL,
          version: str | None = None, first_stage: int | None = None) -> tuple[TrainingResult, DataFrame, DataFrame]:
    """Fit with early stopping; returns the result and the (train, validation) frames used.

    Rounds are fitted in growing stages (``first_stage``, three times as many, ... up to
    ``max_trees``) until the stopping rule fires.  Every stage starts anew, which pays
    for small tables (from 32 rounds on): they stop early.  Large tables overfit late, so by default all
    their rounds are fitted at once.  The kept model is the last fit, cut to the best number of trees.
    """
    data = training_frame(df, label).withColumn("_is_validation", is_validation)
    # A table may come in few files, and every tree goes through all rows.
    tasks = min(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_ROWS)
    if tasks > 1:
        data = data.repartition(tasks)
    train_rows = data.filter(~F.col("_is_validation")).persist()
    valid_rows = data.filter(F.col("_is_validation")).persist()
    # The trees need a bin for every category, and one for unseen ones.
    categories = train_rows.select(f"{TEXT_FEATURE}__v").distinct().count()
    inputs = varying_inputs(train_rows)
    stage = min(first_stage or (max_trees if tasks > 1 else 32), max_trees)
    while True:
        fit = _pipeline(stage, learning_rate, seed, max_depth, categories, inputs).fit(train_rows)
        curve = round_curve(fit, valid_rows)
        kept, last, stopped = early_stop(curve, patience)
        if stopped or stage == max_trees:
            break
        # Each stage starts anew, so few long ones cost less than many short ones.
        stage = min(max(3 * stage, kept + patience), max_trees)
    model = fit if kept == stage else first_rounds(fit, kept)
    return (TrainingResult(model, kept, curve[:last], version or DEFAULT_VERSION), train_rows, valid_rows)


def propensity(model: PipelineModel, df: DataFrame, out: str = "propensity") -> DataFrame:
    """Add the class-1 probability as ``out``; inputs may hold nulls."""
    scored = model.transform(prepare(df))
    keep = df.columns + [out]
    return scored.withColumn(out, vector_to_array("probability")[1]).select(*keep)


def save(result: TrainingResult, path: str, metrics: dict) -> None:
    """Save the fitted pipeline with its feature list, version and metrics under a new ``path``."""
    spark = SparkSession.getActiveSession()
    result.model.write().save(f"{path}/pipeline")
    info = {"version": result.version, "features": NUMERIC_FEATURES + [TEXT_FEATURE], "trees": result.trees,
            "curve": result.curve, **metrics}
    spark.createDataFrame([(json.dumps(info),)], "info string").write.mode("errorifexists").json(f"{path}/info")


def load(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/pipeline")
    info = json.loads(spark.read.json(f"{path}/info").first()["info"])
    return model, info
