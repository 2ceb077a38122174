"""Propensity models on Spark ML: will a delivered offer be completed, will a customer buy.

Both models are logistic regressions trained with Spark ML's distributed optimiser on a
feature pipeline of one-hot categories and standardised numbers. Missing numbers are
filled with the training mean (one aggregate) and flagged by an indicator feature, and a
missing category is a category of its own, so every row scores.

Rows are split into training and held-out sets by a hash of the (customer, offer) pair
or the customer, not by ``randomSplit``: the split is the same on every recomputation,
which a lost executor can trigger, and every row of a pair lands on one side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_PERCENT = 20
SEED = 42


def holdout_flag(*keys: str, percent: int = HOLDOUT_PERCENT, seed: int = SEED) -> Column:
    """True for about ``percent``% of key values, chosen by hash."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(100)) < percent


def _fill_numbers(df: DataFrame, train: DataFrame, numbers: Sequence[str]) -> DataFrame:
    means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in numbers])
    filled = df.crossJoin(F.broadcast(means.select(*[F.col(c).alias(f"_mean_{c}") for c in numbers])))
    for c in numbers:
        filled = filled.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            c, F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{c}"), F.lit(0.0))
        )
    return filled.drop(*[f"_mean_{c}" for c in numbers])


def _pipeline(categories: Sequence[str], numbers: Sequence[str], label: str) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categories
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categories],
        outputCols=[f"{c}_vec" for c in categories],
        handleInvalid="keep",
    )
    numeric = VectorAssembler(
        inputCols=[*numbers, *[f"{c}_missing" for c in numbers]], outputCol="numeric_raw"
    )
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True)
    features = VectorAssembler(
        inputCols=[*[f"{c}_vec" for c in categories], "numeric"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, numeric, scaler, features, lr])


def _fit_and_score(
    rows: DataFrame, categories: Sequence[str], numbers: Sequence[str], label: str
) -> tuple[PipelineModel, DataFrame]:
    train = rows.where(~F.col("is_holdout"))
    filled = _fill_numbers(rows, train, numbers)
    model = _pipeline(categories, numbers, label).fit(filled.where(~F.col("is_holdout")))
    scored = model.transform(filled).withColumn(
        "score", vector_to_array(F.col("probability"))[1]
    )
    return model, scored


def completion_training_rows(journey: DataFrame, offers: DataFrame) -> DataFrame:
    """Journey rows with the offer's terms and the label, and a held-out flag per pair."""
    terms = offers.select("offer_id", "difficulty", "reward", "duration")
    return journey.join(terms, "offer_id", "left").select(
        "customer_id",
        "offer_id",
        F.coalesce("offer_type", F.lit("unknown")).alias("offer_type"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
        "age",
        "income",
        "difficulty",
        "reward",
        "duration",
        *[F.col(c).cast("double").alias(c) for c in ("channel_email", "channel_mobile", "channel_web", "channel_social")],
        F.col("was_completed").cast("double").alias("label"),
        holdout_flag("customer_id", "offer_id").alias("is_holdout"),
    )


COMPLETION_NUMBERS = (
    "age",
    "income",
    "difficulty",
    "reward",
    "duration",
    "channel_email",
    "channel_mobile",
    "channel_web",
    "channel_social",
)


def completion_propensity(journey: DataFrame, offers: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, offer_id) of the journey with a score in [0, 1].

    Features: offer type, gender, age, income, the offer's difficulty, reward, duration
    and channel flags; never the outcome flags. Trained on the pairs outside the held-out
    fifth; every pair is scored.
    """
    rows = completion_training_rows(journey, offers)
    _, scored = _fit_and_score(rows, ("offer_type", "gender"), COMPLETION_NUMBERS, "label")
    return scored.groupBy("customer_id", "offer_id").agg(F.max("score").alias("score"))


def completion_model_quality(journey: DataFrame, offers: DataFrame) -> DataFrame:
    """Held-out quality: AUC of the model, AUC of the per-offer-type completion fraction
    of the training rows, and mean score against the completion fraction."""
    rows = completion_training_rows(journey, offers)
    _, scored = _fit_and_score(rows, ("offer_type", "gender"), COMPLETION_NUMBERS, "label")
    held = scored.where(F.col("is_holdout"))
    baseline = (
        rows.where(~F.col("is_holdout"))
        .groupBy("offer_type")
        .agg(F.avg("label").alias("type_rate"))
    )
    with_base = held.join(baseline, "offer_type", "left").withColumn(
        "type_rate", F.coalesce("type_rate", F.lit(0.0))
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    model_auc = evaluator.setRawPredictionCol("score").evaluate(with_base)
    base_auc = evaluator.setRawPredictionCol("type_rate").evaluate(with_base)
    stats = held.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("completion_fraction"),
    )
    return stats.select(
        F.lit(model_auc).alias("model_auc"), F.lit(base_auc).alias("baseline_auc"), "*"
    )


TRANSACTION_NUMBERS = ("age", "income", "tenure_days", "offers_received", "offers_viewed")


def transaction_training_rows(customers: DataFrame, deliveries: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per clean customer: demographics, offer exposure counts, label = bought anything."""
    exposure = deliveries.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("offers_received"),
        F.count_if(F.col("was_viewed")).alias("offers_viewed"),
    )
    buyers = (
        purchases.where(F.col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("customer_id", F.lit(1.0).alias("label"))
    )
    return (
        customers.join(exposure, "customer_id", "left")
        .join(buyers, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("gender", F.lit("unknown")).alias("gender"),
            "age",
            "income",
            "tenure_days",
            F.coalesce("offers_received", F.lit(0)).alias("offers_received"),
            F.coalesce("offers_viewed", F.lit(0)).alias("offers_viewed"),
            F.coalesce("label", F.lit(0.0)).alias("label"),
            holdout_flag("customer_id").alias("is_holdout"),
        )
    )


def transaction_conversion(customers: DataFrame, deliveries: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per clean customer: the chance of buying, whether they did, and the held-out flag.

    Low scores among customers who have not bought mark the re-engagement audience least
    likely to convert unaided.
    """
    rows = transaction_training_rows(customers, deliveries, purchases)
    _, scored = _fit_and_score(rows, ("gender",), TRANSACTION_NUMBERS, "label")
    return scored.select(
        "customer_id",
        "score",
        (F.col("label") > 0).alias("transacted"),
        "is_holdout",
    )


def transaction_model_quality(customers: DataFrame, deliveries: DataFrame, purchases: DataFrame) -> DataFrame:
    """Held-out quality of the transaction model: AUC (0.5 is chance) and mean score against
    the fraction that bought."""
    rows = transaction_training_rows(customers, deliveries, purchases)
    _, scored = _fit_and_score(rows, ("gender",), TRANSACTION_NUMBERS, "label")
    held = scored.where(F.col("is_holdout"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC").evaluate(held)
    return held.agg(
        F.lit(auc).alias("model_auc"),
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("bought_fraction"),
    )
