"""Reports as they stood at earlier times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.relational import quality_filter, usable_readings


def _month_number(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time) - 1


def monthly_average_as_known(readings: DataFrame, min_quality: float = 0.25) -> DataFrame:
    """``(as_of, year, month, avg_value, readings)``: the monthly means at the end of each month with deliveries.

    A delivered row counts from the month it arrived in until the month in which
    its reading is delivered again.  Rows of a month with the same two ends are
    added up first; then each report month in which anything changed adds up the
    sums that hold in it.  Nothing is ever subtracted, so a corrected value leaves
    no trace, and the work after the first sums doesn't grow with the rows.
    """
    deliveries = Window.partitionBy("reading_id").orderBy("loaded_at")
    until = _month_number(F.lead("loaded_at").over(deliveries))
    held = readings.withColumns({"_from": _month_number(F.col("loaded_at")), "_until": until}).where("_until is null or _until > _from")
    cell = ["year", "month"]
    sums = quality_filter(usable_readings(held), min_quality).groupBy(*cell, "_from", "_until").agg(
        F.sum("temperature").alias("_sum"), F.count("*").alias("_n")
    ).checkpoint()
    changes = sums.select(*cell, F.explode(F.array_compact(F.array("_from", "_until"))).alias("_start")).distinct()
    changes = changes.withColumn("_end", F.lead("_start").over(Window.partitionBy(*cell).orderBy("_start")))
    figures = changes.join(sums, cell).where("_from <= _start and (_until is null or _until > _start)").groupBy(*cell, "_start", "_end").agg(
        (F.sum("_sum") / F.sum("_n")).alias("avg_value"), F.sum("_n").alias("readings")
    )
    reports = readings.select(_month_number(F.col("loaded_at")).alias("_report")).distinct()
    listed = figures.join(F.broadcast(reports), F.expr("_report >= _start and (_end is null or _report < _end)"))
    first_day = F.make_date(F.floor(F.col("_report") / 12).cast("int"), (F.col("_report") % 12 + 1).cast("int"), F.lit(1))
    return listed.select(F.last_day(first_day).alias("as_of"), *cell, "avg_value", "readings")
