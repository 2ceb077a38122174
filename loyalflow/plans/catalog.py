"""The derived tables every report builds on, as lazy DataFrames computed at most once.

A ``Catalog`` wraps the five base tables and exposes the clean dimensions, the journeys,
the spend summary and the parsed event log as cached properties: each is a plan built
once and shared, so a report that reads the journey twice holds one plan for it and
Spark's exchange reuse runs the shared shuffle once per query.

With ``materialize=True`` the spend summary and the per-buyer RFM measures are checkpointed
when first used: each is read several times, by the plan of its cut points and by the report.
Checkpoints lie in the session's shared folder, so a lost executor rereads them, and Spark
deletes them once nothing refers to them (``spark.cleaner.referenceTracking.cleanCheckpoints``).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loyalflow.operators import cleaning, events, journey, rfm, spend
from loyalflow.session import ensure_checkpoint_dir
from loyalflow.sources.tables import BaseTables, load_tables

AS_OF = "2025-09-21"
ORIGIN = "2025-03-03"


class Catalog:
    def __init__(
        self,
        tables: BaseTables,
        as_of: str | dt.date = AS_OF,
        origin: str | dt.date = ORIGIN,
        materialize: bool = True,
    ) -> None:
        self.tables = tables
        self.as_of = as_of
        self.origin = origin
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        """Run the plan of ``df`` once, if derived tables are to be materialized."""
        if not self.materialize:
            return df
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint()

    @classmethod
    def load(cls, spark: SparkSession, path: str, **kwargs) -> "Catalog":
        return cls(load_tables(spark, path), **kwargs)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.tables.members, self.as_of)

    @cached_property
    def stored_customers(self) -> DataFrame:
        """The clean customers computed once, for jobs that go over them many times."""
        return self._keep(self.customers)

    @cached_property
    def offers(self) -> DataFrame:
        return cleaning.clean_offers(self.tables.promotions)

    @cached_property
    def journey(self) -> DataFrame:
        return journey.build_journey(self.tables.deliveries, self.customers, self.offers)

    @cached_property
    def offer_journey(self) -> DataFrame:
        """Deliveries with offer attributes only (no customer lookup)."""
        return journey.offer_journey(self.tables.deliveries, self.offers)

    @cached_property
    def offer_journey_from_events(self) -> DataFrame:
        """Receipts from the event log with offer attributes only (no customer lookup)."""
        return journey.offer_journey(journey.exposures_from_events(self.events), self.offers)

    @cached_property
    def spend(self) -> DataFrame:
        """Clean customers with total spend and purchase count, without segments (no
        quantile plan), for reports that only test spend against zero."""
        return spend.customer_spend(self.customers, self.tables.purchases)

    @cached_property
    def summary(self) -> DataFrame:
        return self._keep(spend.customer_spend_summary(self.customers, self.tables.purchases))

    @cached_property
    def events(self) -> DataFrame:
        return events.split_event_log(self.tables.activity)

    @cached_property
    def event_transactions(self) -> DataFrame:
        return events.events_of_kind(self.events, "transaction")

    @cached_property
    def event_weeks(self) -> DataFrame:
        return events.campaign_weeks(self.event_transactions, self.origin)

    @cached_property
    def journey_from_events(self) -> DataFrame:
        return journey.build_journey_from_events(self.events, self.customers, self.offers)

    @cached_property
    def rfm_measures(self) -> DataFrame:
        return self._keep(rfm.rfm_measures(self.customers, self.event_transactions, self.as_of))
