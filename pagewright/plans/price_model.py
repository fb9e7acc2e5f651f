"""Asking price per square metre: learned from priced offers, estimated for unpriced ones.

Training rows are the current stored versions (latest upload time per link
group, ties kept) with a price above 0 and a surface above 0; the target is
price / surface. Features are the categorical overview attributes and the
location (one-hot encoded, unseen values kept in their own bucket) and the
numeric attributes (missing values imputed by the median, with a missing
flag). The model is a regularised linear regression, trained by Spark ML
across the cluster on every training row.

Estimates are made for current stored versions and staged rows whose price
is 0 ("ask for price") or missing. Without a surface only the price per square metre is estimated.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.functions.text import link_key
from pagewright.operators.history import latest_offer_version
from pagewright.plans.offer_ingest import materialise
from pagewright.workspace import run_dir

CATEGORICAL = ["district", "borough", "market", "building_type", "building_material", "heating", "windows",
               "finishing_state", "ownership"]
NUMERIC = ["surface", "num_rooms", "year_built", "floor_num", "num_building_floors", "rent"]
TARGET = "price_per_m2"


def _features(df: DataFrame) -> DataFrame:
    # Missing and empty values form one category; ML attribute names cannot be empty.
    cols = [F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("(none)")).alias(c) for c in CATEGORICAL]
    nums = [F.col(c).cast("double").alias(c) for c in NUMERIC]
    flags = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC]
    return df.select("*", *[c.alias(f"_cat_{n}") for c, n in zip(cols, CATEGORICAL)],
                     *[c.alias(f"_num_{n}") for c, n in zip(nums, NUMERIC)], *flags)


def training_rows(history: DataFrame) -> DataFrame:
    """Current priced versions with their price per square metre.

    They are written and read back, since training reads them a dozen times and finding the
    current versions sends one row per link to every executor.
    """
    latest = latest_offer_version(history)
    rows = latest.where((F.col("price") > 0) & (F.col("surface") > 0)).withColumn(
        TARGET, (F.col("price") / F.col("surface")).cast("double")
    )
    spark = history.sparkSession
    return materialise(spark, rows, f"{run_dir(spark, 'offer_price_model')}/training")


def build_pipeline(reg_param: float = 0.1) -> Pipeline:
    indexers = [StringIndexer(inputCol=f"_cat_{c}", outputCol=f"_idx_{c}", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"_idx_{c}" for c in CATEGORICAL], outputCols=[f"_oh_{c}" for c in CATEGORICAL],
                            handleInvalid="keep")
    imputer = Imputer(inputCols=[f"_num_{c}" for c in NUMERIC], outputCols=[f"_imp_{c}" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"_oh_{c}" for c in CATEGORICAL] + [f"_imp_{c}" for c in NUMERIC] + [f"{c}_missing" for c in NUMERIC],
        outputCol="features",
    )
    regression = LinearRegression(featuresCol="features", labelCol=TARGET, predictionCol="predicted_price_per_m2",
                                  regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, regression])


def fit(history: DataFrame, reg_param: float = 0.1) -> PipelineModel:
    return build_pipeline(reg_param).fit(_features(training_rows(history)))


def unpriced_offers(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Current stored versions and staged rows with price 0 or missing, whether or not their surface is known."""
    stored = latest_offer_version(history).withColumn("source", F.lit("history")).withColumn(
        "batch_id", F.lit(None).cast("bigint")
    )
    staged = batches.withColumn("source", F.lit("batch")).withColumn("id", F.lit(None).cast("bigint"))
    both = stored.unionByName(staged)
    return both.where(F.coalesce(F.col("price"), F.lit(0)) == 0)


def estimate(model: PipelineModel, offers: DataFrame) -> DataFrame:
    scored = model.transform(_features(offers))
    return scored.select(
        "source", "id", "batch_id", "link", "district", "surface",
        F.col("predicted_price_per_m2").alias("price_per_m2"),
        (F.col("predicted_price_per_m2") * F.col("surface")).alias("estimated_price"),
    )


def offer_price_model(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Estimated price per square metre and price of every unpriced current or staged offer."""
    return estimate(fit(history), unpriced_offers(history, batches))


def held_out_errors(history: DataFrame, test_share: int = 20) -> DataFrame:
    """Mean absolute error on held-out link groups, of the model and of the training mean.

    Link groups are split by a hash of the link key, so all versions of one
    offer fall on the same side; ``test_share`` percent are held out.
    """
    rows = training_rows(history).withColumn("_bucket", F.pmod(F.xxhash64(link_key(F.col("link"))), F.lit(100)))
    train = rows.where(F.col("_bucket") >= test_share)
    test = rows.where(F.col("_bucket") < test_share)
    model = build_pipeline().fit(_features(train))
    baseline = train.agg(F.avg(TARGET)).collect()[0][0]
    scored = model.transform(_features(test))
    return scored.agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.col("predicted_price_per_m2") - F.col(TARGET))).alias("model_mae"),
        F.avg(F.abs(F.lit(baseline) - F.col(TARGET))).alias("mean_mae"),
    )
