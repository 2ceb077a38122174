"""loyalflow: loyalty-programme and offer-campaign analytics on Spark DataFrames.

The library cleans raw member profiles, an offer catalog, an offer-delivery feed, a
point-of-sale purchase feed and a raw event log, assembles them into offer journeys and
computes funnels, offer and channel performance, cohort KPIs, demographic breakdowns, spend
and RFM segments, revenue trends and ranked findings.

Every operator is a function from DataFrames to a lazy DataFrame built from Spark's own
expressions, so Catalyst plans the whole job and the same code runs on a laptop or a cluster.

Layout:

* ``loyalflow.sources``   reading and writing tables (declared schemas, CSV exports, marts)
* ``loyalflow.functions`` column expressions (bands, rates, rounding, payloads, dates, quantiles)
* ``loyalflow.operators`` the analytic operators, grouped by topic
* ``loyalflow.plans``     jobs that read stored tables and compose operators, one per report
* ``loyalflow.streaming`` Structured Streaming jobs over the event log and the purchase feed
"""

from loyalflow.operators.cohort import Cohort

__all__ = ["Cohort"]
