"""Filtered averages and joins.

Aggregations here are plain ``groupBy``s: Spark plans them as partial
(map-side) plus final aggregates, so a hot key such as one station supplying a
tenth of all rows is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Temperature value that marks a failed sensor.
SENSOR_FAILURE = -9999.0

READING_COLUMNS = ("reading_id", "station_id", "year", "month", "temperature", "quality", "loaded_at")

# Authors are shipped whole to every task only up to this many bytes of ids and names.
DEFAULT_BROADCAST_BYTES = 512 * 1024**2


# --- temperature readings -------------------------------------------------------------------

def incomplete_readings(readings: DataFrame) -> DataFrame:
    """Rows with a null temperature or quality, which cannot be averaged."""
    return readings.where(F.col("temperature").isNull() | F.col("quality").isNull())


def quality_filter(readings: DataFrame, min_quality: float) -> DataFrame:
    """Rows whose quality reaches ``min_quality`` (the threshold itself counts);
    rows with a null temperature or quality are left out."""
    return readings.where(
        F.col("temperature").isNotNull() & F.col("quality").isNotNull()
        & (F.col("quality") >= F.lit(float(min_quality)))
    )


def monthly_average(readings: DataFrame, min_quality: float = 0.25,
                    keys: Sequence[str] = ("year", "month"), with_count: bool = False) -> DataFrame:
    """``(*keys, avg_value[, readings])``: mean temperature per group over the
    rows that pass :func:`quality_filter`.  A group whose rows all fail has no
    row."""
    aggs = [F.avg("temperature").alias("avg_value")]
    if with_count:
        aggs.append(F.count("*").alias("readings"))
    return quality_filter(readings, min_quality).groupBy(*keys).agg(*aggs)


def unusable_reason():
    """Why a reading cannot be averaged, or null when it can."""
    t, q, m = F.col("temperature"), F.col("quality"), F.col("month")
    return (
        F.when(t.isNull() | q.isNull(), F.lit("missing_value"))
        .when((m < 1) | (m > 12), F.lit("bad_month"))
        .when(t == F.lit(SENSOR_FAILURE), F.lit("sensor_failure"))
    )


def quarantine_unusable_readings(readings: DataFrame) -> DataFrame:
    """``(reading_id, loaded_at, reason)`` for every unusable delivered row."""
    return (
        readings.withColumn("reason", unusable_reason())
        .where(F.col("reason").isNotNull())
        .select("reading_id", "loaded_at", "reason")
    )


def usable_readings(readings: DataFrame) -> DataFrame:
    return readings.where(unusable_reason().isNull())


def latest_by_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value, all
    columns as stored.  Rows that tie on (key, order) are usually identical, as
    exact re-deliveries are; else the greatest by its columns stays."""
    others = [c for c in rows.columns if c != key]
    picked = rows.groupBy(key).agg(
        F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in others])).alias("_r")
    )
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*rows.columns)


def current_readings(readings: DataFrame) -> DataFrame:
    """One current row per reading_id: the latest arrival wins and exact
    re-deliveries collapse.  Merging the same rows again changes nothing."""
    return latest_by_key(readings.select(*READING_COLUMNS), "reading_id", "loaded_at")


def current_monthly_average(readings: DataFrame, min_quality: float = 0.25,
                            keys: Sequence[str] = ("year", "month")) -> DataFrame:
    """Monthly mean and count over current, usable readings of enough quality."""
    current = usable_readings(current_readings(readings))
    return monthly_average(current, min_quality, keys, with_count=True)


def correction_impact(readings: DataFrame, min_quality: float = 0.25) -> DataFrame:
    """Per (year, month): means over first deliveries and over current readings.

    Columns: year, month, first_avg, first_readings, current_avg,
    current_readings and shift (current_avg - first_avg).  First and current rows
    of every reading come from one aggregation; each is then filtered by itself.
    """
    fields = F.struct("loaded_at", "year", "month", "temperature", "quality")
    ends = readings.groupBy("reading_id").agg(F.min(fields).alias("first"), F.max(fields).alias("last"))
    sides = ends.select(
        F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("first").alias("r")), F.struct(F.lit(1).alias("side"), F.col("last").alias("r")))).alias("x")
    ).select("x.side", "x.r.*")
    kept = quality_filter(usable_readings(sides), min_quality)
    value = lambda side: F.when(F.col("side") == side, F.col("temperature"))
    means = kept.groupBy("year", "month").agg(
        F.avg(value(0)).alias("first_avg"), F.count(value(0)).alias("first_readings"),
        F.avg(value(1)).alias("current_avg"), F.count(value(1)).alias("current_readings"),
    )
    return means.withColumn("shift", F.col("current_avg") - F.col("first_avg"))


def temperature_anomalies(station_months: DataFrame) -> DataFrame:
    """Monthly means against the station's normal for that calendar month.

    ``station_months`` has one row per (station_id, year, month) with avg_value;
    the normal is their plain mean over the years.  Adds normal_value, years and anomaly.
    """
    normal = station_months.groupBy("station_id", "month").agg(
        F.avg("avg_value").alias("normal_value"), F.count("*").alias("years")
    )
    return station_months.join(normal, ["station_id", "month"]).select(
        "station_id", "year", "month", "avg_value", "normal_value", "years",
        (F.col("avg_value") - F.col("normal_value")).alias("anomaly"),
    )


# --- books and authors ----------------------------------------------------------------------

def _check_small(df: DataFrame, max_bytes: int, what: str) -> None:
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns]
    size = df.agg(F.sum(sum(sizes, F.lit(0)))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"{what} has {size} bytes, more than {max_bytes}; use the shuffle join instead")


def broadcast_join(books: DataFrame, authors: DataFrame, on: str = "author_id",
                   max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``(name, title, year)`` for every pair of a book and its author.

    The author table is checked to be small, then shipped whole to every task
    (broadcast hash join), so book rows are never redistributed.  Bag
    semantics; null keys never match.
    """
    _check_small(authors.select(on, "name"), max_broadcast_bytes, "the author table")
    joined = books.join(F.broadcast(authors.select(on, "name")), on, "inner")
    return joined.select("name", "title", "year")


def shuffle_join(books: DataFrame, authors: DataFrame, on: str = "author_id",
                 salt_buckets: int = 16) -> DataFrame:
    """Same rows as :func:`broadcast_join`, as a reduce-side (sort-merge) join.

    Both sides are hash-partitioned on (author id, salt).  A book's salt is a
    hash of its own fields, and every author row is repeated once per salt
    value, so one prolific author's books spread over ``salt_buckets`` tasks
    instead of one.  Identical book rows share a salt and stay whole.
    """
    salt = F.pmod(F.xxhash64(F.col("title"), F.col("year")), F.lit(salt_buckets)).cast("int")
    b = books.select(on, "title", "year").withColumn("_salt", salt)
    a = authors.select(on, "name").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    )
    joined = b.join(a.hint("merge"), [on, "_salt"], "inner")
    return joined.select("name", "title", "year")


def books_per_author(books: DataFrame, authors: DataFrame, on: str = "author_id") -> DataFrame:
    """``(author_id, name, books, first_year, last_year)`` per author with books.

    Books are aggregated per author id first (partial aggregation, one row
    per author afterwards), so the join only sees one row per author.
    """
    per_author = books.where(F.col(on).isNotNull()).groupBy(on).agg(
        F.count("*").alias("books"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    return authors.select(on, "name").join(per_author, on, "inner").select(
        on, "name", "books", "first_year", "last_year"
    )


def orphan_books(books: DataFrame, authors: DataFrame, on: str = "author_id") -> DataFrame:
    """Book rows joining no author, with reason 'no_author_id' (null id) or
    'unknown_author'.  Only the distinct author ids take part; the optimizer
    broadcasts them when their measured size is below its threshold."""
    ids = authors.select(on).where(F.col(on).isNotNull()).distinct()
    orphans = books.join(ids, on, "left_anti")
    reason = F.when(F.col(on).isNull(), F.lit("no_author_id")).otherwise(F.lit("unknown_author"))
    return orphans.select(on, "year", "title", reason.alias("reason"))


def authors_without_books(authors: DataFrame, books: DataFrame, on: str = "author_id") -> DataFrame:
    """Authors no book row refers to.  Book author ids are deduplicated
    (partially, per task) before they are shuffled."""
    referenced = books.select(on).where(F.col(on).isNotNull()).distinct()
    return authors.join(referenced, on, "left_anti").select(on, "name")


def count_copies(rows: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with its number of copies."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(name))


def delivery_profile(readings: DataFrame, grace_days: int = 10) -> DataFrame:
    """Per station: rows, readings (distinct ids), redelivered_rows (exact
    copies beyond the first), corrected_readings (ids delivered at more than
    one time) and late_rows (rows that arrived more than ``grace_days`` days
    after their month ended; rows with an impossible month are never late).

    Three aggregation levels - delivery, reading, station - each partial on
    the map side, so a station supplying a large share of rows is pre-counted
    in every task.
    """
    valid_month = F.col("month").between(1, 12)
    deadline = F.date_add(F.add_months(F.make_date(F.col("year"), F.col("month"), F.lit(1)), 1), grace_days)
    late = F.when(valid_month, F.col("loaded_at") > deadline.cast("timestamp_ntz")).otherwise(F.lit(False))
    deliveries = readings.groupBy("station_id", "reading_id", "loaded_at").agg(
        F.count("*").alias("copies"), F.max(late.cast("int")).alias("late")
    )
    per_reading = deliveries.groupBy("station_id", "reading_id").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("deliveries"),
        F.sum(F.col("copies") * F.col("late")).alias("late_rows"),
    )
    return per_reading.groupBy("station_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("*").alias("readings"),
        F.sum(F.col("rows") - F.col("deliveries")).cast("bigint").alias("redelivered_rows"),
        F.count_if(F.col("deliveries") > 1).cast("bigint").alias("corrected_readings"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )
