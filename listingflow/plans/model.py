"""Price model: learn listing prices from attributes, category, region and currency.

A Spark ML pipeline (index and one-hot encode the categorical columns,
assemble with the cleaned numeric attributes, gradient-boosted trees on the
log of the amount).  Training and scoring are distributed like any other
job; records with a readable non-zero price train the model, records without
one get a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow import constants as K
from listingflow.operators import clean as C
from listingflow.operators.sizing import spread
from listingflow.plans.common import Tables
from listingflow.sources.workspace import ensure_checkpoint_dir

CATEGORICAL = ["cat_name", "currency", "reg", "duration"]
NUMERIC = [*K.AREA_ATTRIBUTES, *K.COUNT_ATTRIBUTES, *K.TERNARY_ATTRIBUTES, *K.UTILITY_ATTRIBUTES,
           "ceiling_height", "has_height", *[n for n, _ in K.FLAG_TEXT]]


def features(raw: DataFrame) -> DataFrame:
    """One row per raw record: item_id, the model columns, and ``amount`` (null when unknown)."""
    gated = C.with_raw_values(C.with_gate(raw))
    amount, duration, ok = C.price_columns(F.coalesce(F.col("rental"), F.lit(False)))
    typed, a_ok = C.typed_attributes(staged=True)
    out = gated.select(
        "item_id", "cat_name", "currency", F.col("reg_id").cast("string").alias("reg"),
        F.coalesce(duration, F.lit("none")).alias("duration"),
        F.when(ok & (amount > 0), amount).alias("amount"), *typed,
    )
    # Unreadable values (null) count as absent, like missing attributes.
    return out.withColumn("has_height", F.col("ceiling_height").isNotNull().cast("int")).fillna(
        0, subset=[c for c in NUMERIC if c != "has_height"]
    )


def pipeline(seed: int = 7) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features",
                          handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=5, seed=seed)
    return Pipeline(stages=[*idx, enc, vec, gbt])


def train(rows: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit on rows with a known amount; the label is log(1 + amount).

    Indexing and training read these rows many times, so they are cleaned once and
    checkpointed, which keeps their order and partitions: the trees depend on both.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    labelled = rows.filter(F.col("amount").isNotNull()).select(*CATEGORICAL, *NUMERIC, F.log1p("amount").alias("label"))
    return pipeline(seed).fit(labelled.checkpoint())


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_price`` (back on the amount scale, rounded)."""
    return model.transform(rows).withColumn("predicted_price", F.round(F.expm1("prediction")).cast("long"))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted prices for records without a readable price: item_id, cat_name, reg, currency, predicted_price."""
    rows = features(spread(Tables(spark, data_dir).raw_items))
    model = train(rows)
    unknown = rows.filter(F.col("amount").isNull())
    return predict(model, unknown).select(
        "item_id", "cat_name", F.col("reg").cast("int").alias("reg_id"), "currency", "predicted_price"
    )
