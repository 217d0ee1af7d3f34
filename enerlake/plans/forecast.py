"""Monthly forecasts of residential energy per contract for all municipalities at once.

A municipality's forecast is the mean of two estimates: its own average of the
same calendar month, and its overall level times the season, the calendar
month's energy relative to the level over all municipalities. The second one
carries municipalities with little history. Everything comes from grouped
sums, so no municipality is fitted on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.functions.time import month_index
from enerlake.plans.tariff import RESIDENTIAL

NAME = ["community", "municipality"]


def forecast_municipality_energy(municipal: DataFrame, first_month: str = "2024-01") -> DataFrame:
    """Twelve months from ``first_month`` on for each municipality with earlier data.

    ``forecast`` uses months before ``first_month`` only. ``last_year`` and
    ``actual`` are the values of the month a year earlier and of the month
    itself, null where there are none.
    """
    value = F.col("energy_per_contract")
    start = month_index(F.lit(f"{first_month}-01").cast("date"))
    rows = (municipal.where((F.col("sector") == RESIDENTIAL) & value.isNotNull())
            .select(*NAME, month_index(F.to_date("month", "yyyy-MM")).alias("at"), value.alias("value"))
            .withColumn("season", F.col("at") % 12))
    history = rows.where(F.col("at") < start)
    levels = history.groupBy(*NAME).agg(F.avg("value").alias("level"))
    seasons = (history.join(levels, NAME).groupBy("season")
               .agg(F.when(F.sum("level") != 0, F.sum("value") / F.sum("level")).alias("factor")))  # twelve rows
    target = start + F.pmod(F.col("season") - start, F.lit(12))
    own = rows.groupBy(*NAME, "season").agg(
        F.avg(F.when(F.col("at") < start, F.col("value"))).alias("usual"),
        F.max(F.when(F.col("at") == target - 12, F.col("value"))).alias("last_year"),
        F.max(F.when(F.col("at") == target, F.col("value"))).alias("actual"))
    wanted = levels.select(*NAME, "level", F.explode(F.sequence(start, start + 11)).alias("at")).withColumn("season", F.col("at") % 12)
    pooled = F.col("level") * F.coalesce("factor", F.lit(1.0))
    month = F.date_format(F.add_months(F.lit(f"{first_month}-01").cast("date"), (F.col("at") - start).cast("int")), "yyyy-MM")
    return (wanted.join(F.broadcast(seasons), "season", "left").join(own, [*NAME, "season"], "left")
            .select(*NAME, month.alias("month"), F.coalesce((F.col("usual") + pooled) / 2, pooled).alias("forecast"), "last_year", "actual"))
