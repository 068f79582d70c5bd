"""payscope: customer analytics on payment histories, written as Spark DataFrame jobs.

The package scores customers by recency, frequency and monetary value (RFM),
assigns behavioural segments, and reports on any segment: cohort retention,
purchase timing, first and last purchases, product, channel and payment-method
mix, promotion use, payment failures and revenue.

Layout:

* ``sources``   - declared schemas and readers for the payment tables and lookups.
* ``functions`` - column expressions shared by the reports (percent text, month
  arithmetic, weekday names, rounding).
* ``operators`` - DataFrame -> DataFrame building blocks (stacking, enrichment,
  segment membership, exact distributed ranks, RFM scoring, shares, cohorts,
  per-customer behaviour).
* ``plans``     - the reports and jobs, each as a DataFrame function plus a
  ``*_job(spark, data_dir)`` entry that reads the tables and runs it.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

AS_OF = "2018-12-31"
"""Analysis date used by the standard reports."""

__all__ = ["AS_OF"]
