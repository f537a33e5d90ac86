"""Shared-folder helpers.

Jobs that write intermediate or output folders put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never on a machine-local
temporary path, so that a lost executor or a restarted driver still finds them.
File-system calls go through Hadoop's FileSystem API, so any URI scheme the
cluster supports (hdfs://, s3a://, file:) works.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the SparkContext, or from the ``spark.checkpoint.dir`` setting,
    which is then also installed as the context's checkpoint folder.  Only a
    session whose tasks all run in this machine's one process may leave it unset:
    it gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        configured = tempfile.mkdtemp(prefix="lodestar-")
    if not configured:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder (not created yet)."""
    return f"{shared_folder(spark).rstrip('/')}/lodestar/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder a Spark write finished (has _SUCCESS)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it (used for run metadata)."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
