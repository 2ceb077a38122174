"""Cleaning raw member profiles and the raw offer catalog into dimension tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow import vocab
from loyalflow.functions.bands import band
from loyalflow.functions.channels import channel_items, has_channel
from loyalflow.functions.dates import as_date_literal, parse_yyyymmdd
from loyalflow.functions.quantiles import exact_quantiles

CUSTOMER_COLUMNS = (
    "customer_id",
    "age",
    "income",
    "gender",
    "joined_on",
    "member_since",
    "tenure_days",
    "age_group",
    "income_group",
)

OFFER_COLUMNS = (
    "offer_id",
    "offer_type",
    "difficulty",
    "reward",
    "duration",
    "channel_email",
    "channel_mobile",
    "channel_web",
    "channel_social",
)


def drop_repeated_profiles(members: DataFrame) -> DataFrame:
    """One row per customer_id. Rows sharing a customer_id are exact copies, so comparing
    whole rows gives the same result and lets Spark aggregate by hashing."""
    return members.distinct()


def drop_placeholder_ages(members: DataFrame, placeholder: int = vocab.PLACEHOLDER_AGE) -> DataFrame:
    """Remove profiles whose age is the "unknown" placeholder; NULL ages stay."""
    return members.where(~F.col("age").eqNullSafe(F.lit(placeholder)))


def impute_income(members: DataFrame) -> DataFrame:
    """Fill NULL income with the exact median of the non-NULL incomes.

    The median is a scalar subquery, so a report that doesn't use income never computes it.
    """
    median = exact_quantiles(members, "income", [0.5], ["median_income"])
    return members.withColumn("income", F.coalesce(F.col("income"), median.scalar()))


def age_bands(df: DataFrame, edges=vocab.AGE_EDGES, labels=vocab.AGE_LABELS) -> DataFrame:
    return df.withColumn("age_group", band(F.col("age"), edges, labels))


def income_bands(df: DataFrame, edges=vocab.INCOME_EDGES, labels=vocab.INCOME_LABELS) -> DataFrame:
    return df.withColumn("income_group", band(F.col("income"), edges, labels))


def parse_join_dates(df: DataFrame) -> DataFrame:
    """Add ``joined_on`` (NULL unless a real calendar date) and ``member_since`` (its year)."""
    joined_on = parse_yyyymmdd(F.col("joined_yyyymmdd"))
    return df.withColumn("joined_on", joined_on).withColumn(
        "member_since", F.year("joined_on").cast("int")
    )


def membership_tenure(df: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Add ``tenure_days``: days from ``joined_on`` to ``as_of`` (a required date)."""
    return df.withColumn(
        "tenure_days", F.datediff(as_date_literal(as_of), F.col("joined_on")).cast("int")
    )


def clean_customers(members: DataFrame, as_of: str | dt.date = "2025-09-21") -> DataFrame:
    """The clean customer table, one row per kept customer_id.

    Repeated profiles count once; placeholder ages (118) are dropped before the income
    median is taken, so the median describes the customers that stay.
    """
    kept = drop_placeholder_ages(drop_repeated_profiles(members))
    out = impute_income(kept)
    out = parse_join_dates(out)
    out = membership_tenure(out, as_of)
    out = income_bands(age_bands(out))
    return out.select(*CUSTOMER_COLUMNS)


def clean_offers(promotions: DataFrame) -> DataFrame:
    """The clean offer table with one boolean flag per delivery channel.

    A NULL, empty or cut-off channel list gives four false flags; unknown names are ignored.
    """
    items = channel_items(F.col("channels"))
    flags = [
        has_channel(F.col("_items"), name).alias(flag) for name, flag in vocab.CHANNEL_FLAG.items()
    ]
    return promotions.withColumn("_items", items).select(
        "offer_id", "offer_type", "difficulty", "reward", "duration", *flags
    )


# Reference SQL (DuckDB) over the raw tables registered as views under their names. The
# fragments are common table expressions that later reference queries build on.

CLEAN_CUSTOMERS_CTE = """
kept_profiles AS (
    SELECT * FROM (SELECT DISTINCT * FROM members) WHERE age IS DISTINCT FROM 118
),
income_median AS (
    SELECT quantile_cont(income, 0.5) AS median_income FROM kept_profiles
),
customers_dated AS (
    SELECT customer_id, age, coalesce(income, median_income) AS income, gender,
           CASE WHEN joined_yyyymmdd BETWEEN 10000101 AND 99991231
                THEN CAST(try_strptime(CAST(joined_yyyymmdd AS VARCHAR), '%Y%m%d') AS DATE)
           END AS joined_on
    FROM kept_profiles, income_median
),
customers AS (
    SELECT customer_id, age, income, gender, joined_on,
           CAST(year(joined_on) AS INTEGER) AS member_since,
           CAST(date_diff('day', joined_on, DATE '2025-09-21') AS INTEGER) AS tenure_days,
           CASE WHEN age >= 18 AND age < 25 THEN '18-24' WHEN age >= 25 AND age < 35 THEN '25-34'
                WHEN age >= 35 AND age < 45 THEN '35-44' WHEN age >= 45 AND age < 55 THEN '45-54'
                WHEN age >= 55 AND age < 65 THEN '55-64' WHEN age >= 65 AND age < 75 THEN '65-74'
                WHEN age >= 75 AND age < 100 THEN '75+' END AS age_group,
           CASE WHEN income >= 0 AND income < 40000 THEN '<40K'
                WHEN income >= 40000 AND income < 60000 THEN '40-60K'
                WHEN income >= 60000 AND income < 80000 THEN '60-80K'
                WHEN income >= 80000 AND income < 100000 THEN '80-100K'
                WHEN income >= 100000 AND income < 120000 THEN '100-120K'
                WHEN income >= 120000 AND income < 200000 THEN '120K+' END AS income_group
    FROM customers_dated
)"""

CLEAN_OFFERS_CTE = """
offer_lists AS (
    SELECT *, regexp_replace(channels, '^\\s+|\\s+$', '', 'g') AS s FROM promotions
),
offer_items AS (
    SELECT *,
           CASE WHEN starts_with(s, '[') AND ends_with(s, ']') AND length(s) >= 2
                THEN list_transform(
                    string_split(s[2:length(s) - 1], ','),
                    lambda x: CASE
                        WHEN length(regexp_replace(x, '^\\s+|\\s+$', '', 'g')) >= 2
                         AND ((starts_with(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '''')
                               AND ends_with(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), ''''))
                           OR (starts_with(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '"')
                               AND ends_with(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '"')))
                        THEN regexp_replace(x, '^\\s+|\\s+$', '', 'g')[2:length(regexp_replace(x, '^\\s+|\\s+$', '', 'g')) - 1]
                        ELSE regexp_replace(x, '^\\s+|\\s+$', '', 'g') END)
           END AS items
    FROM offer_lists
),
offers AS (
    SELECT offer_id, offer_type, difficulty, reward, duration,
           coalesce(list_contains(items, 'email'), false) AS channel_email,
           coalesce(list_contains(items, 'mobile'), false) AS channel_mobile,
           coalesce(list_contains(items, 'web'), false) AS channel_web,
           coalesce(list_contains(items, 'social'), false) AS channel_social
    FROM offer_items
)"""

CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE} SELECT * FROM customers"
CLEAN_OFFERS_SQL = f"WITH {CLEAN_OFFERS_CTE} SELECT * FROM offers"
