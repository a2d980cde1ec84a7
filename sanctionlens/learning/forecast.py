"""Forecasts of how many sanction events a country will face in the coming month."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanctionlens.operators.prepare import parse_event_date, sanctions_by_code
from sanctionlens.workspace import checkpointed

FORECAST_MONTHS = ("2024-06-01", "2024-07-01", "2024-08-01")
# Months that a forecast looks back on, and months it learns from.
MONTHS_BACK = 6
MONTHS_LEARNED = 3

_INPUTS = ["previous", "recent", "usual"]


def _code(month: Column) -> Column:
    """A month as yyyyMM, which DATEADDED values can be compared with."""
    return (F.year(month) * 100 + F.month(month)).cast("long")


def _known_counts(events: DataFrame, forecast_months: list[dt.date]) -> DataFrame:
    """Per country and month: the events of the month, and what was known of the months before it began.

    ``actual`` counts the month's events whenever they were added and ``seen_<i>`` those that
    were known when forecast month ``i`` began; the inputs hold only what was known
    when the month itself began.
    """
    dated = sanctions_by_code(events).transform(parse_event_date).where("Actor2CountryCode IS NOT NULL AND Date IS NOT NULL")
    # A row is known to every month whose first day is later than DATEADDED.
    added = F.floor((F.col("DATEADDED") - 1) / 100).alias("added")
    counts = checkpointed(
        dated.groupBy("Actor2CountryCode", F.trunc("Date", "month").alias("of"), added).agg(F.count(F.lit(1)).alias("n"))
    )
    first = F.add_months(F.lit(min(forecast_months)), -MONTHS_LEARNED)
    months = F.explode(F.sequence(first, F.lit(max(forecast_months)), F.expr("INTERVAL 1 MONTH"))).alias("month")
    known_since = counts.groupBy("Actor2CountryCode").agg(F.min("added").alias("since"))
    grid = known_since.select("Actor2CountryCode", "since", months).where(F.col("since") < _code(F.col("month"))).drop("since")

    later = F.explode(F.sequence("of", F.add_months("of", MONTHS_BACK), F.expr("INTERVAL 1 MONTH"))).alias("month")
    back = F.months_between("month", "of").cast("int")
    known = F.col("added") < _code(F.col("month"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    sums = counts.select("*", later).groupBy("Actor2CountryCode", "month").agg(
        total(back == 0).alias("actual"),
        *[
            total((back == 0) & (F.col("added") < month.year * 100 + month.month)).alias(f"seen_{i}")
            for i, month in enumerate(forecast_months)
        ],
        total(known & (back == 1)).alias("previous"),
        (total(known & back.between(1, 3)) / 3).alias("recent"),
        (total(known & (back >= 1)) / MONTHS_BACK).alias("usual"),
    )
    return grid.join(sums, ["Actor2CountryCode", "month"], "left").na.fill(0)


def forecast_monthly_sanctions(events: DataFrame, months: tuple[str, ...] = FORECAST_MONTHS) -> DataFrame:
    """Forecast each country's sanction events of some months, and compare with what came.

    For each month a least-squares model learns from the months before it how counts
    follow from earlier ones.  It sees only rows added before the month began, in its
    inputs and in the counts it learns from.  Rows are counted by country, month and month
    of delivery first, so the models work on a small table, whatever the number of events.
    """
    firsts = [dt.date.fromisoformat(month) for month in months]
    counts = checkpointed(_known_counts(events, firsts))
    packed = VectorAssembler(inputCols=_INPUTS, outputCol="inputs").transform(counts)
    forecasts = []
    for i, first in enumerate(firsts):
        coming = packed.where(F.col("month") == F.lit(first))
        learned = packed.where(
            (F.col("month") < F.lit(first)) & (F.col("month") >= F.add_months(F.lit(first), -MONTHS_LEARNED))
        ).withColumn("label", F.col(f"seen_{i}").cast("double"))
        if learned.isEmpty():
            predicted = coming.withColumn("prediction", F.col("usual"))
        else:
            model = LinearRegression(featuresCol="inputs", labelCol="label", regParam=0.1).fit(learned)
            predicted = model.transform(coming)
        forecasts.append(
            predicted.select(
                "month", "Actor2CountryCode", "actual", "previous", F.greatest("prediction", F.lit(0.0)).alias("forecast")
            )
        )
    return reduce(DataFrame.unionByName, forecasts)
