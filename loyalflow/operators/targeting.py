"""Choosing for every customer the catalogue offer they are most likely to complete.

One logistic regression over past deliveries learns a level for each offer, the effect of its
terms, and how each offer type appeals by age, income, tenure and gender. Its inputs are plain
column expressions of a customer and an offer. The whole catalogue is therefore scored in one
pass over the customers, without pairing them with offers in rows and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loyalflow.operators.models import holdout_flag

#: Every n-th customer id is never learned from, so that targeting can be judged on it.
TEST_EVERY = 5
#: Percentage of the other customers on whom chances are calibrated.
CALIBRATION_PERCENT = 25
#: Deliveries that the calibration counts as having gone as predicted.
PRIOR = 20
NUMBERS = ("age", "income", "tenure_days")
GENDERS = ("F", "M", "O")
TERMS = ("difficulty", "reward", "duration")
CHANNELS = ("channel_email", "channel_mobile", "channel_web", "channel_social")


@dataclass(frozen=True)
class Scale:
    """Mean and standard deviation of each number, over what the model learns from."""

    of: dict[str, tuple[float, float]]

    @classmethod
    def measured(cls, rows: DataFrame, names: tuple[str, ...]) -> "Scale":
        row = rows.agg(*(f(F.col(name).cast("double")).alias(f"{name}_{k}") for name in names for k, f in enumerate((F.avg, F.stddev_pop)))).first()
        return cls({name: (row[f"{name}_0"] or 0.0, row[f"{name}_1"] or 1.0) for name in names})

    def __call__(self, name: str, value: Column) -> Column:
        """Standard units; unknown counts as average."""
        mean, deviation = self.of[name]
        return F.coalesce((value.cast("double") - mean) / deviation, F.lit(0.0))


def _inputs(catalogue: list[Row], offer: dict[str, Column], scale: Scale) -> list[Column]:
    """The model's inputs for the row's customer and an offer given by its columns."""
    flag = lambda test: F.coalesce(test, F.lit(False)).cast("double")
    person = [scale(name, F.col(name)) for name in NUMBERS]
    person += [flag(F.col("gender") == gender) for gender in GENDERS] + [flag(F.col("age").isNull())]
    levels = [flag(offer["offer_id"] == row["offer_id"]) for row in catalogue]
    terms = [scale(name, offer[name]) for name in TERMS] + [flag(offer[name]) for name in CHANNELS]
    types = [flag(offer["offer_type"] == name) for name in sorted({row["offer_type"] for row in catalogue})]
    return levels + terms + types + [kind * trait for kind in types for trait in person]


def _best(customers: DataFrame, catalogue: list[Row], scale: Scale, weights: list[float], intercept: float) -> DataFrame:
    """``customers`` with the offer of the highest chance (equal ones: the smallest id)."""

    def chance(row: Row) -> Column:
        offer = {name: F.lit(row[name]) for name in row.asDict()}
        total = F.lit(intercept)
        for weight, value in zip(weights, _inputs(catalogue, offer, scale)):
            total = total + F.lit(weight) * value
        return 1 / (1 + F.exp(-total))

    choices = [
        F.struct(chance(row).alias("score"), F.lit(-row["offer_id"]).cast("long").alias("order"), F.lit(row["offer_type"]).alias("offer_type"))
        for row in catalogue
    ]
    return customers.withColumn("best", F.array_max(F.array(*choices)))


def next_best_offer(customers: DataFrame, offers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per clean customer: offer_id, offer_type and the chance that they complete it.

    All offers of the catalogue are weighed, also those a customer was never sent. Customers
    whose id is divisible by ``TEST_EVERY`` are scored but never learned from. The best of
    several estimates tends to be too high, so chances are scaled to what customers outside the
    fit did with the offers that would have been chosen for them. The catalogue has to be small
    enough to list; without one there is no result. Without deliveries all chances are 0.5.
    """
    catalogue = offers.select("offer_id", "offer_type", *TERMS, *CHANNELS).orderBy("offer_id").collect()
    people = customers.select("customer_id", "gender", *NUMBERS)
    if not catalogue:
        return people.select("customer_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (("offer_id", "long"), ("offer_type", "string"), ("score", "double")))).where(F.lit(False))
    learned = people.where(F.col("customer_id") % TEST_EVERY != 0).withColumn("calibrates", holdout_flag("customer_id", percent=CALIBRATION_PERCENT))
    sent = deliveries.select("customer_id", "offer_id", F.col("was_completed").cast("double").alias("label"))
    terms = offers.select("offer_id", "offer_type", *TERMS, *CHANNELS)
    rows = sent.join(learned.where(~F.col("calibrates")), "customer_id").join(terms, "offer_id")
    scale = Scale.measured(rows, (*NUMBERS, *TERMS))
    offer = {name: F.col(name) for name in terms.columns}
    inputs = rows.select(array_to_vector(F.array(*_inputs(catalogue, offer, scale))).alias("features"), "label")
    n, completed = inputs.agg(F.count(F.lit(1)), F.sum("label")).first()
    if n and 0 < completed < n:
        model = LogisticRegression(maxIter=60, regParam=0.5 / n**0.5).fit(inputs)
        weights, intercept = [float(x) for x in model.coefficients], float(model.intercept)
    else:
        weights, intercept = [], 0.0

    chosen = _best(learned.where("calibrates"), catalogue, scale, weights, intercept)
    followed = chosen.join(sent, "customer_id").where(F.col("offer_id") == -F.col("best.order"))
    did, expected = followed.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.coalesce(F.sum("best.score"), F.lit(0.0))).first()
    factor = (did + PRIOR) / (expected + PRIOR)
    return _best(people, catalogue, scale, weights, intercept).select(
        "customer_id",
        (-F.col("best.order")).alias("offer_id"),
        F.col("best.offer_type").alias("offer_type"),
        F.least(F.col("best.score") * factor, F.lit(1.0)).alias("score"),
    )
