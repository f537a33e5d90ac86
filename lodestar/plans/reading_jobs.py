"""Temperature-reading jobs over the ``readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.operators import history
from lodestar.operators import levels
from lodestar.operators import relational as ops
from lodestar.sources.storage import fresh_folder
from lodestar.sources.tables import read_table
from lodestar.sources.tsv import read_tsv, write_tsv

MEASUREMENT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("quality", T.DoubleType()),
])

MONTHLY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("avg_value", T.DoubleType()),
])


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def monthly_average_temperature(spark: SparkSession, tables_dir: str, min_quality: float = 0.25,
                                out_dir: str | None = None) -> DataFrame:
    """Mean temperature per (year, month) over delivered rows with
    quality >= min_quality, written as ``year<TAB>month<TAB>avg_value`` lines.

    Rows with a missing field are set aside in ``<out>/set_aside``.
    """
    out = out_dir or fresh_folder(spark, "monthly-average")
    rows = _readings(spark, tables_dir).select(
        *[F.col(f.name).cast(f.dataType) for f in MEASUREMENT_SCHEMA.fields]
    )
    ops.incomplete_readings(rows).write.mode("overwrite").parquet(f"{out}/set_aside")
    write_tsv(ops.monthly_average(rows, min_quality), f"{out}/averages")
    return read_tsv(spark, f"{out}/averages", MONTHLY_SCHEMA)


def quarantine_unusable_readings(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """``(reading_id, loaded_at, reason)`` per unusable delivered row, written
    to its own table and read back."""
    out = out_dir or fresh_folder(spark, "unusable-readings")
    ops.quarantine_unusable_readings(_readings(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def current_readings(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert every delivered reading into a current-readings table keyed by
    reading_id (latest arrival wins) and return the table."""
    from lodestar.streaming.upsert import LatestTable

    table = LatestTable(spark, table_dir or fresh_folder(spark, "current-readings"),
                        key="reading_id", order="loaded_at")
    table.merge(_readings(spark, tables_dir).select(*ops.READING_COLUMNS))
    return table.current()


def monthly_average_current_readings(spark: SparkSession, tables_dir: str,
                                     min_quality: float = 0.25) -> DataFrame:
    """``(year, month, avg_value, readings)`` over current, usable readings."""
    return ops.current_monthly_average(_readings(spark, tables_dir), min_quality)


def monthly_average_per_station(spark: SparkSession, tables_dir: str,
                                min_quality: float = 0.25) -> DataFrame:
    """``(station_id, year, month, avg_value, readings)`` over current, usable readings."""
    return ops.current_monthly_average(
        _readings(spark, tables_dir), min_quality, keys=("station_id", "year", "month")
    ).select("station_id", "year", "month", "avg_value", "readings")


def station_delivery_profile(spark: SparkSession, tables_dir: str, grace_days: int = 10) -> DataFrame:
    """Per station: rows, readings, redelivered_rows, corrected_readings and
    late_rows, a data-quality report of how readings are delivered."""
    return ops.delivery_profile(_readings(spark, tables_dir), grace_days)


def correction_impact(spark: SparkSession, tables_dir: str, min_quality: float = 0.25) -> DataFrame:
    """How far corrections move the monthly means: first deliveries against current readings."""
    return ops.correction_impact(_readings(spark, tables_dir), min_quality)


def station_temperature_anomalies(spark: SparkSession, tables_dir: str, min_quality: float = 0.25) -> DataFrame:
    """Every station's monthly mean against its normal for that calendar month."""
    months = monthly_average_per_station(spark, tables_dir, min_quality)
    return ops.temperature_anomalies(months)


def station_level_shifts(spark: SparkSession, tables_dir: str, min_quality: float = 0.25) -> DataFrame:
    """The months in which a station's temperatures jump to a new lasting level, as after a move."""
    return levels.level_shifts(station_temperature_anomalies(spark, tables_dir, min_quality))


def monthly_average_as_known(spark: SparkSession, tables_dir: str, min_quality: float = 0.25) -> DataFrame:
    """Monthly means as they stood at the end of every month, so that past reports can be reproduced."""
    return history.monthly_average_as_known(_readings(spark, tables_dir), min_quality)


# --- reference SQL (DuckDB dialect, over a view ``readings``) -------------------------------

MONTHLY_AVERAGE_SQL = """
SELECT year, month, avg(temperature) AS avg_value
FROM readings
WHERE temperature IS NOT NULL AND quality IS NOT NULL AND quality >= 0.25
GROUP BY year, month
"""

UNUSABLE_READINGS_SQL = """
SELECT reading_id, loaded_at,
       CASE WHEN temperature IS NULL OR quality IS NULL THEN 'missing_value'
            WHEN month < 1 OR month > 12 THEN 'bad_month'
            ELSE 'sensor_failure' END AS reason
FROM readings
WHERE temperature IS NULL OR quality IS NULL OR month < 1 OR month > 12 OR temperature = -9999.0
"""

LATEST_READINGS_SQL = """
SELECT reading_id, station_id, year, month, temperature, quality, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at DESC) AS rn FROM readings)
WHERE rn = 1
"""

_USABLE_CURRENT_SQL = f"""
usable AS (
  SELECT * FROM ({LATEST_READINGS_SQL})
  WHERE temperature IS NOT NULL AND quality IS NOT NULL AND month BETWEEN 1 AND 12
    AND temperature <> -9999.0 AND quality >= 0.25
)"""

CURRENT_MONTHLY_AVERAGE_SQL = f"""
WITH {_USABLE_CURRENT_SQL}
SELECT year, month, avg(temperature) AS avg_value, count(*)::BIGINT AS readings
FROM usable GROUP BY year, month
"""

CURRENT_STATION_MONTHLY_AVERAGE_SQL = f"""
WITH {_USABLE_CURRENT_SQL}
SELECT station_id, year, month, avg(temperature) AS avg_value, count(*)::BIGINT AS readings
FROM usable GROUP BY station_id, year, month
"""

STATION_DELIVERY_PROFILE_SQL = """
WITH deliveries AS (
  SELECT station_id, reading_id, loaded_at, count(*) AS copies,
         max(CASE WHEN month BETWEEN 1 AND 12
                  AND loaded_at > (make_date(year, month, 1) + INTERVAL 1 MONTH + INTERVAL 10 DAY)
                  THEN 1 ELSE 0 END) AS late
  FROM readings GROUP BY station_id, reading_id, loaded_at
),
per_reading AS (
  SELECT station_id, reading_id, sum(copies) AS rows, count(*) AS deliveries, sum(copies * late) AS late_rows
  FROM deliveries GROUP BY station_id, reading_id
)
SELECT station_id, sum(rows)::BIGINT AS rows, count(*)::BIGINT AS readings,
       sum(rows - deliveries)::BIGINT AS redelivered_rows,
       (count(*) FILTER (WHERE deliveries > 1))::BIGINT AS corrected_readings,
       sum(late_rows)::BIGINT AS late_rows
FROM per_reading GROUP BY station_id
"""

MONTHLY_AVERAGE_AS_KNOWN_SQL = """
WITH reports AS (SELECT DISTINCT date_trunc('month', loaded_at) + INTERVAL 1 MONTH AS next_month FROM readings),
versions AS (SELECT DISTINCT *, min(loaded_at) OVER (PARTITION BY reading_id ORDER BY loaded_at
                    RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS replaced_at
             FROM readings)
SELECT (next_month - INTERVAL 1 DAY)::DATE AS as_of, year, month, avg(temperature) AS avg_value, count(*)::BIGINT AS readings
FROM reports JOIN versions ON loaded_at < next_month AND (replaced_at IS NULL OR replaced_at >= next_month)
WHERE temperature IS NOT NULL AND month BETWEEN 1 AND 12 AND temperature <> -9999.0 AND quality >= 0.25
GROUP BY ALL
"""
