"""Groups of vertices that can all reach each other along links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.graph import vertex_table
from lodestar.operators.reach import expand_frontier
from lodestar.sources.tables import KeyedTable


def strong_components(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """``(id, component)`` for every vertex: the smallest id among those it reaches and is reached by, itself included.

    Vertices that no link enters or none leaves are in no circle, so they are left
    out until none is left of this kind.  Then every vertex takes the smallest id
    from which it can be reached.  A vertex that keeps its own id closes a circle with
    all vertices of that id that lead back to it.  Links of finished circles and links
    between different ids go, and the rest is handled in the same way.

    The links stay in place, kept by vertex in both directions.  Only vertices that
    change tell their neighbours, so a step shuffles and writes vertices, not links.
    Every step is written under ``work_dir``, which cuts the lineage.  Dense networks
    need few steps; a long chain or circle needs as many as it has links.
    """
    written = iter(range(10**9))

    def stored(df: DataFrame) -> DataFrame:
        path = f"{work_dir.rstrip('/')}/step_{next(written):05d}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    def told(vertices: DataFrame) -> DataFrame:
        """The neighbours of some vertices as ``id``, what the vertices say, and whether the link leaves them (``out``)."""
        return kept[-1].rows().join(vertices.hint("shuffle_hash"), "id").drop("id").withColumnRenamed("other", "id")

    ends = [F.struct(F.col(a).alias("id"), F.col(b).alias("other"), F.lit(a == "src").alias("out")) for a, b in (("src", "dst"), ("dst", "src"))]
    links = edges.where("src <> dst").select("src", "dst").distinct().select(F.inline(F.array(*ends)))
    kept, found = [], []
    try:
        while True:
            table = KeyedTable(spark, f"{work_dir.rstrip('/')}/links_{len(kept):05d}", "id")
            table.add(table.dealt(links), 0)
            kept.append(table)
            standing = stored(table.rows().groupBy("id").agg(F.count_if("out").alias("leaving"), F.count_if(~F.col("out")).alias("entering")))
            passed = (F.col("leaving") > 0) & (F.col("entering") > 0)
            while not (ended := standing.where(~passed)).isEmpty():
                lost = told(ended.select("id")).groupBy("id").agg(F.count_if(~F.col("out")).alias("left"), F.count_if("out").alias("entered"))
                less = [(F.col(a) - F.coalesce(b, F.lit(0))).alias(a) for a, b in (("leaving", "left"), ("entering", "entered"))]
                standing = stored(standing.where(passed).join(lost, "id", "left").select("id", *less))
            if standing.isEmpty():
                break
            origins = stored(standing.select("id", F.col("id").alias("origin"), F.lit(True).alias("moved")))
            while not (moved := origins.where("moved")).isEmpty():
                offers = told(moved.select("id", "origin")).where("out").groupBy("id").agg(F.min("origin").alias("offer"))
                smaller = F.coalesce(F.col("offer") < F.col("origin"), F.lit(False))
                origins = stored(origins.join(offers, "id", "left").select("id", F.least("origin", "offer").alias("origin"), smaller.alias("moved")))
            same = origins.select("id", "origin")

            def back(frontier: DataFrame, same: DataFrame = same) -> DataFrame:
                return told(frontier).where("not out").select("id", "origin").distinct().join(same, ["id", "origin"], "left_semi")

            closed = expand_frontier(spark, same.where("id = origin"), back, f"{work_dir.rstrip('/')}/back_{len(found):05d}", ["id", "origin"])
            found.append(stored(closed.select("id", F.col("origin").alias("component"))))
            rest = stored(same.join(found[-1], "id", "left_anti"))
            # Seen from its other end, a link that leaves a vertex enters one.
            links = kept[-1].rows().join(rest.hint("shuffle_hash"), "id").select(F.col("other").alias("id"), F.col("id").alias("other"), (~F.col("out")).alias("out"), "origin")
            links = links.join(rest, ["id", "origin"], "left_semi").select("id", "other", "out")
    finally:
        for table in kept:
            table.forget()
    vertices = vertex_table(edges).select("id")
    if not found:
        return vertices.select("id", F.col("id").alias("component"))
    members = spark.read.parquet(*[path for part in found for path in part.inputFiles()])
    return vertices.join(members, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
