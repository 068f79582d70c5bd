"""How likely customers are to buy again, learned from how earlier customers went on.

A forecast for a date learns from what could be known on that date: customers as
they stood one horizon earlier, and whether they bought within the horizon. So a
past date's forecast can be held against what came after it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope import AS_OF
from payscope.operators.sessions import PARTS_PER_INPUT_PART
from payscope.operators.sizing import materialize
from payscope.plans.segment_slices import all_customer_rows

HORIZON = 90
"""Days ahead that a forecast covers."""

BACKTEST = "2018-10-02"
"""A date one horizon before the analysis date, whose outcome is known."""


def purchase_days(rows: DataFrame) -> DataFrame:
    """``customer_id`` and ``day``, once for every day on which a known customer bought.

    The number of partitions follows the input's, so that a task needs no more memory when there are more payments.
    """
    days = rows.where(F.col("customer_id").isNotNull()).select("customer_id", F.col("transaction_date").cast("date").alias("day"))
    return days.repartition(PARTS_PER_INPUT_PART * max(rows.rdd.getNumPartitions(), 1), "customer_id", "day").distinct()


def standing(days: DataFrame, dates: list[date], horizon: int = HORIZON) -> DataFrame:
    """Each customer as of each date: last and first purchase, purchase days, and ``bought`` within the horizon after it.

    Customers count from their first purchase on. All dates are worked out in one
    row per customer, in the task that has all of the customer's days, so that a
    task holds its own customers only.
    """
    def seen_from(as_of: date) -> Column:
        ahead = F.datediff("day", F.lit(as_of))
        known = ahead <= 0
        return F.struct(
            F.lit(as_of).alias("as_of"),
            (-F.max(F.when(known, ahead))).alias("since_last"), (-F.min(F.when(known, ahead))).alias("since_first"),
            F.count_if(known).alias("days"), F.count_if(known & (ahead > -horizon)).alias("recent_days"),
            F.max(F.when(ahead <= horizon, ahead > 0)).alias("bought"),
        )

    by_customer = days.repartition("customer_id").groupBy("customer_id").agg(F.array(*[seen_from(d) for d in dates]).alias("seen"))
    return by_customer.select("customer_id", F.inline("seen")).where(F.col("days") > 0)


def features() -> dict[str, Column]:
    """What a customer's chance is worked out from; each is finite for every customer."""
    since, days = F.col("since_last"), F.col("days")
    usual_gap = (F.col("since_first") - since) / F.greatest(days - 1, F.lit(1))
    return {
        "silence": F.log1p(since), "long_silence": since / HORIZON, "habit": F.log(days), "lately": F.log1p("recent_days"),
        "age": F.log1p("since_first"), "overdue": F.log((since + 1) / (usual_gap + 1)), "silence_of_regulars": F.log1p(since) * F.log(days),
    }


def fitted_chance(known: DataFrame) -> Column:
    """The chance to buy as a column, by logistic regression on customers whose ``bought`` is known.

    Spark fits it over all of them; only the weights come back. Where all or none
    bought, everyone gets the overall share, drawn a little to the middle.
    """
    buyers, others = known.agg(F.count_if("bought"), F.count_if(~F.col("bought"))).first()
    if not buyers or not others:
        return F.lit((buyers + 1) / (buyers + others + 2))
    columns = features()
    rows = known.select(F.col("bought").cast("double").alias("label"), *[c.alias(n) for n, c in columns.items()])
    assembled = VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows).select("label", "features")
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(assembled)
    score = sum((float(w) * c for w, c in zip(model.coefficients, columns.values())), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-score))


def repurchase_forecast(rows: DataFrame, dates: list[str], last_known: str, horizon: int = HORIZON) -> DataFrame:
    """Each customer's ``probability`` to buy within ``horizon`` days after each of ``dates``, and whether they did.

    ``bought`` is NULL where the horizon ends after ``last_known``. ``rows`` are
    successful payments; several on a day count as one purchase.
    """
    asked = [date.fromisoformat(d) for d in dates]
    earlier = {d: d - timedelta(days=horizon) for d in asked}
    customers = materialize(standing(purchase_days(rows), sorted({*asked, *earlier.values()}), horizon), "customer-standing")
    chance = F.coalesce(*[
        F.when(F.col("as_of") == F.lit(d), fitted_chance(customers.where(F.col("as_of") == F.lit(earlier[d])))) for d in asked
    ])
    over = F.date_add("as_of", horizon) <= F.lit(last_known).cast("date")
    return customers.where(F.col("as_of").isin(asked)).select(
        "as_of", "customer_id", F.when(over, F.col("bought")).alias("bought"), chance.alias("probability")
    )


def repurchase_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of every customer to buy again within 90 days of the analysis date, and the same a horizon earlier to check it."""
    return repurchase_forecast(all_customer_rows(spark, data_dir), [BACKTEST, AS_OF], last_known=AS_OF)
