"""Making the package importable inside Python workers.

Operators that run Python on the executors (``mapInPandas``,
``applyInPandas``) pickle functions defined in this package, so the workers
must be able to import it.  On a cluster the usual way is
``spark-submit --py-files lodestar.zip``; :func:`ship_to_executors` does the
same from a running session: it zips the package's sources into the shared
checkpoint folder once per session and registers the archive with
``SparkContext.addPyFile``.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

from lodestar.sources.storage import fresh_folder, path_exists

_FLAG = "spark.lodestar.shippedArchive"


def _package_zip() -> bytes:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    return buf.getvalue()


def ship_to_executors(spark: SparkSession) -> None:
    """Register a zip of this package with the session's Python workers (once)."""
    shipped = spark.conf.get(_FLAG, None)
    if shipped and path_exists(spark, shipped):
        return
    path = f"{fresh_folder(spark, 'pyfiles')}/lodestar.zip"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(_package_zip()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(path)
    spark.conf.set(_FLAG, path)
