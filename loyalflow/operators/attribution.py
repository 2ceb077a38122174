"""Offer journeys in time order, and the revenue that each offer earned.

Every view and completion answers one receipt: the latest one of the same card and offer at or
before it. A transaction is credited to the latest offer that was open when the customer paid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalflow.functions.quantiles import exact_quantiles_by
from loyalflow.functions.timeline import carry_forward, next_value
from loyalflow.operators.events import PARSED_EVENTS_CTE, events_of_kind

JOURNEY_COLUMNS = (
    "event_id",
    "customer_id",
    "offer_id",
    "offer_type",
    "received_at",
    "expires_at",
    "first_viewed_at",
    "first_completed_at",
    "completed_in_time",
    "completed_after_view",
)


def ordered_offer_journey(events: DataFrame, promotions: DataFrame) -> DataFrame:
    """One row per receipt with the first view and completion that answer it.

    Receipts, views and completions of a card and offer are put in one order by time, and each
    event takes the last receipt so far. At equal times receipts come first, by event id.
    """
    offer_events = events.where(F.col("event").isin("offer received", "offer viewed", "offer completed"))
    received = F.col("event") == "offer received"
    timed = offer_events.where(received | (F.col("ts").isNotNull() & F.col("offer_id").isNotNull()))
    latest = {"latest": F.when(received & F.col("ts").isNotNull(), F.col("event_id"))}
    answered = carry_forward(timed, ["customer_id", "offer_id"], "ts", [~received, F.col("event_id")], latest).withColumn(
        "receipt", F.when(received, F.col("event_id")).otherwise(F.col("latest"))
    )

    def first(event: str) -> Column:
        return F.min(F.when(F.col("event") == event, F.col("ts")))

    journeys = answered.where(F.col("receipt").isNotNull()).groupBy(F.col("receipt").alias("event_id"), "customer_id", "offer_id").agg(
        first("offer received").alias("received_at"),
        first("offer viewed").alias("first_viewed_at"),
        first("offer completed").alias("first_completed_at"),
    )
    out = journeys.join(promotions.select("offer_id", "offer_type", "duration"), "offer_id", "left").withColumn(
        "expires_at", F.col("received_at") + F.make_dt_interval(days=F.col("duration"))
    )
    return out.withColumns(
        {
            "completed_in_time": F.coalesce(F.col("first_completed_at") <= F.col("expires_at"), F.lit(False)),
            "completed_after_view": F.coalesce(F.col("first_viewed_at") <= F.col("first_completed_at"), F.lit(False)),
        }
    ).select(*JOURNEY_COLUMNS)


def hours_between(since: str, until: str) -> Column:
    """Elapsed hours between two times, whatever the session's time zone."""
    return F.expr(f"cast(cast({until} - {since} as interval second) as decimal(18, 6))").cast("double") / 3600


def offer_response_time(journeys: DataFrame) -> DataFrame:
    """Per offer type: how many receipts were answered, and how many hours that took."""
    known = journeys.where(F.col("offer_type").isNotNull() & F.col("received_at").isNotNull())
    counts = known.groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("received"),
        F.count("first_viewed_at").alias("viewed"),
        F.count("first_completed_at").alias("completed"),
        F.count_if("completed_in_time").alias("completed_in_time"),
    )
    hours = known.select("offer_type", hours_between("received_at", "first_viewed_at").alias("view"), hours_between("received_at", "first_completed_at").alias("completion"))
    views = exact_quantiles_by(hours, "offer_type", "view", [0.5], ["median_hours_to_view"])
    completions = exact_quantiles_by(hours, "offer_type", "completion", [0.5, 0.9], ["median_hours_to_completion", "p90_hours_to_completion"])
    return counts.join(views, "offer_type", "left").join(completions, "offer_type", "left")


def completion_time_curve(journeys: DataFrame, events: DataFrame) -> DataFrame:
    """Share of receipts completed within so many days, by offer type and day.

    Receipts that aren't completed count as open until the next receipt of the same card and
    offer, or the end of the log. Each day's completions are weighed against the receipts still
    followed on that day (the product-limit estimate), so open receipts bias nothing.
    """
    known = journeys.where(F.col("offer_type").isNotNull() & F.col("received_at").isNotNull())
    following = next_value(known, ["customer_id", "offer_id"], "received_at", [F.col("event_id")], {"next_at": F.col("received_at")})
    end = events.agg(F.max("ts").alias("end"))
    followed = following.crossJoin(F.broadcast(end)).withColumn("until", F.coalesce("first_completed_at", "next_at", "end"))
    day = F.floor(hours_between("received_at", "until") / 24).cast("int")
    days = followed.groupBy("offer_type", day.alias("day")).agg(F.count(F.lit(1)).alias("n"), F.count("first_completed_at").alias("completed"))
    later = Window.partitionBy("offer_type").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy("offer_type").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.withColumn("at_risk", F.sum("n").over(later))
    open_share = F.product(1 - F.col("completed") / F.col("at_risk")).over(so_far)
    return at_risk.withColumn("completed_pct", 100 * (1 - open_share)).where("completed > 0").select("offer_type", "day", "at_risk", "completed", "completed_pct")


def revenue_attribution(events: DataFrame, journeys: DataFrame) -> DataFrame:
    """Every transaction with the receipt it is credited to, if an offer was open.

    Of receipts that stay open equally long, only the latest can be open when an earlier one is.
    Each card therefore carries one receipt per length forward in time, and a transaction takes
    the latest of those still open. No transaction meets all receipts of its card.
    """
    sales = events_of_kind(events, "transaction").select("event_id", "customer_id", "ts", "amount", F.lit(True).alias("is_sale"))
    length = F.col("expires_at") - F.col("received_at")
    receipts = journeys.where(F.col("received_at") < F.col("expires_at")).withColumn("length", length)
    # As many as the catalogue has different durations.
    lengths = [row["length"] for row in receipts.select("length").distinct().orderBy("length").collect()]
    receipt = F.struct("received_at", F.col("event_id").alias("receipt_id"), "offer_id", "expires_at", "first_viewed_at")
    sent = receipts.select("event_id", "customer_id", F.col("received_at").alias("ts"), F.lit(False).alias("is_sale"), "length", receipt.alias("receipt"))
    both = sales.unionByName(sent, allowMissingColumns=True)
    values = {f"latest_{k}": F.when(F.col("length") == F.lit(value), F.col("receipt")) for k, value in enumerate(lengths)}
    carried = carry_forward(both, ["customer_id"], "ts", [F.col("is_sale"), F.col("event_id")], values) if lengths else both
    known = F.array(*values) if values else F.array(F.lit(None).cast(sent.schema["receipt"].dataType))
    by = F.array_max(F.filter(known, lambda x: x["expires_at"] > F.col("ts")))
    return carried.where("is_sale").withColumn("by", by).select(
        "event_id",
        "customer_id",
        "ts",
        "amount",
        F.col("by.receipt_id").alias("receipt_id"),
        F.col("by.offer_id").alias("offer_id"),
        F.when(F.col("by").isNotNull(), F.coalesce(F.col("by.first_viewed_at") <= F.col("ts"), F.lit(False))).alias("viewed_before"),
    )


def campaign_roi(promotions: DataFrame, events: DataFrame, attribution: DataFrame) -> DataFrame:
    """Per catalogue offer: revenue credited to it against the rewards it paid out.

    Only revenue of customers who had seen the offer counts towards its net revenue.
    """
    paid = events.where(F.col("event").isin("offer received", "offer completed")).groupBy("offer_id").agg(
        F.count_if(F.col("event") == "offer received").alias("received"),
        F.sum(F.when(F.col("event") == "offer completed", F.col("reward"))).alias("reward_cost"),
    )
    earned = attribution.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("revenue"),
        F.sum(F.when(F.col("viewed_before"), F.col("amount"))).alias("viewed_revenue"),
    )
    out = promotions.select("offer_id", "offer_type").join(paid, "offer_id", "left").join(earned, "offer_id", "left")
    zero = {"received": 0, "transactions": 0, "revenue": 0.0, "viewed_revenue": 0.0, "reward_cost": 0}
    return out.fillna(zero).select("offer_id", "offer_type", *zero, (F.col("viewed_revenue") - F.col("reward_cost")).alias("net_revenue"))


# Reference SQL (DuckDB), with a search over all receipts for every event.

ORDERED_CTE = PARSED_EVENTS_CTE + """,
    sent AS (
        SELECT e.event_id, e.customer_id, e.offer_id, p.offer_type, e.ts AS received_at, e.ts + p.duration * INTERVAL 24 HOUR AS expires_at
        FROM events e LEFT JOIN promotions p ON p.offer_id = e.offer_id WHERE e.kind = 'received'
    ),
    answers AS (
        SELECT e.event_id, e.kind, e.ts, arg_max(s.event_id, (s.received_at, s.event_id)) AS receipt
        FROM events e JOIN sent s ON s.customer_id = e.customer_id AND s.offer_id = e.offer_id AND s.received_at <= e.ts
        WHERE e.kind IN ('viewed', 'completed') GROUP BY e.event_id, e.kind, e.ts
    ),
    firsts AS (
        SELECT receipt, min(ts) FILTER (WHERE kind = 'viewed') AS first_viewed_at, min(ts) FILTER (WHERE kind = 'completed') AS first_completed_at
        FROM answers GROUP BY receipt
    ),
    ordered AS (
        SELECT s.*, f.first_viewed_at, f.first_completed_at,
               coalesce(f.first_completed_at <= s.expires_at, FALSE) AS completed_in_time,
               coalesce(f.first_viewed_at <= f.first_completed_at, FALSE) AS completed_after_view
        FROM sent s LEFT JOIN firsts f ON f.receipt = s.event_id
    )"""
ORDERED_OFFER_JOURNEY_SQL = f"WITH {ORDERED_CTE} SELECT * FROM ordered"
OFFER_RESPONSE_TIME_SQL = f"WITH {ORDERED_CTE}" + """,
    hours AS (
        SELECT *, epoch_us(first_viewed_at) / 3.6e9 - epoch_us(received_at) / 3.6e9 AS view_hours,
               epoch_us(first_completed_at) / 3.6e9 - epoch_us(received_at) / 3.6e9 AS completion_hours
        FROM ordered WHERE offer_type IS NOT NULL AND received_at IS NOT NULL
    )
    SELECT offer_type, count(*) AS received, count(first_viewed_at) AS viewed, count(first_completed_at) AS completed,
           count(*) FILTER (WHERE completed_in_time) AS completed_in_time, quantile_cont(view_hours, 0.5) AS median_hours_to_view,
           quantile_cont(completion_hours, 0.5) AS median_hours_to_completion, quantile_cont(completion_hours, 0.9) AS p90_hours_to_completion
    FROM hours GROUP BY offer_type"""
COMPLETION_TIME_CURVE_SQL = f"WITH {ORDERED_CTE}" + """,
    followed AS (
        SELECT offer_type, first_completed_at IS NOT NULL AS done,
               coalesce(first_completed_at, lead(received_at) OVER (PARTITION BY customer_id, offer_id ORDER BY received_at, event_id),
                        (SELECT max(ts) FROM events)) - received_at AS stretch
        FROM ordered WHERE offer_type IS NOT NULL AND received_at IS NOT NULL
    ),
    days AS (SELECT offer_type, CAST(floor(epoch(stretch) / 86400) AS INTEGER) AS day, done FROM followed),
    counts AS (
        SELECT offer_type, day, count(*) FILTER (WHERE done) AS completed,
               CAST(sum(count(*)) OVER (PARTITION BY offer_type ORDER BY day DESC) AS BIGINT) AS at_risk
        FROM days GROUP BY offer_type, day
    )
    SELECT a.offer_type, a.day, a.at_risk, a.completed, 100 * (1 - product(1 - b.completed / b.at_risk)) AS completed_pct
    FROM counts a JOIN counts b ON b.offer_type = a.offer_type AND b.day <= a.day
    WHERE a.completed > 0 GROUP BY ALL"""
ATTRIBUTION_CTE = ORDERED_CTE + """,
    credits AS (
        SELECT e.event_id, arg_max(o.event_id, (o.received_at, o.event_id)) AS receipt_id
        FROM events e JOIN ordered o ON o.customer_id = e.customer_id AND o.received_at <= e.ts AND e.ts < o.expires_at
        WHERE e.kind = 'transaction' GROUP BY e.event_id
    ),
    attribution AS (
        SELECT e.event_id, e.customer_id, e.ts, e.amount, c.receipt_id, o.offer_id,
               CASE WHEN c.receipt_id IS NOT NULL THEN coalesce(o.first_viewed_at <= e.ts, FALSE) END AS viewed_before
        FROM events e LEFT JOIN credits c ON c.event_id = e.event_id LEFT JOIN ordered o ON o.event_id = c.receipt_id
        WHERE e.kind = 'transaction'
    )"""
REVENUE_ATTRIBUTION_SQL = f"WITH {ATTRIBUTION_CTE} SELECT * FROM attribution"
CAMPAIGN_ROI_SQL = f"WITH {ATTRIBUTION_CTE}" + """,
    paid AS (
        SELECT offer_id, count(*) FILTER (WHERE kind = 'received') AS received, sum(reward) FILTER (WHERE kind = 'completed') AS reward_cost
        FROM events GROUP BY offer_id
    ),
    earned AS (
        SELECT offer_id, count(*) AS transactions, sum(amount) AS revenue, sum(amount) FILTER (WHERE viewed_before) AS viewed_revenue
        FROM attribution GROUP BY offer_id
    )
    SELECT p.offer_id, p.offer_type, coalesce(received, 0) AS received, coalesce(transactions, 0) AS transactions,
           coalesce(revenue, 0) AS revenue, coalesce(viewed_revenue, 0) AS viewed_revenue, CAST(coalesce(reward_cost, 0) AS BIGINT) AS reward_cost,
           coalesce(viewed_revenue, 0) - coalesce(reward_cost, 0) AS net_revenue
    FROM promotions p LEFT JOIN paid ON paid.offer_id = p.offer_id LEFT JOIN earned ON earned.offer_id = p.offer_id"""
