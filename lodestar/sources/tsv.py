"""Headerless, unquoted tab-separated text.

Writing: one line per row, fields joined by tabs, no header, no quoting, no
escaping and no trimming; a null is an empty field.  A value holding a tab or
line break cannot be written unambiguously, so the writer fails on one; use
:func:`tsv_writable` to split such rows off first.

Reading: each line is split at every tab and must have exactly as many fields
as the schema.  An empty field is null, except for string columns listed in
``empty_strings`` which read back as ''.  A field that does not parse as its
column type makes the line malformed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BREAKS = "[\t\n\r]"
# Lines end at \n alone when read back, so machine-read files may hold a \r.
_SEPARATORS = "[\t\n]"


def _as_text(col: Column, dtype: T.DataType) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def tsv_writable(df: DataFrame, keep_returns: bool = False) -> Column:
    """True for rows none of whose string fields holds a tab or line break.
    ``keep_returns`` lets a carriage return pass."""
    checks = [
        ~F.coalesce(F.col(f.name).rlike(_SEPARATORS if keep_returns else _BREAKS), F.lit(False))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    ]
    cond = F.lit(True)
    for c in checks:
        cond = cond & c
    return cond


def to_tsv_lines(df: DataFrame, keep_returns: bool = False) -> DataFrame:
    """The rows of ``df`` rendered as TSV lines in column ``value``.

    Fails the job on a value holding a tab or line break.
    """
    fields = [_as_text(F.col(f.name), f.dataType) for f in df.schema.fields]
    line = F.concat_ws("\t", *fields)
    guarded = F.when(
        ~tsv_writable(df, keep_returns),
        F.raise_error(F.lit("value holds a tab or line break and cannot be written as TSV")),
    ).otherwise(line)
    return df.select(guarded.alias("value"))


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite", keep_returns: bool = False) -> None:
    """Write ``df`` as TSV part files under ``path``.

    ``mode`` is a Spark save mode: 'overwrite' replaces the folder and
    'errorifexists' refuses to write into an existing one.
    """
    to_tsv_lines(df, keep_returns).write.mode(mode).option("lineSep", "\n").text(path)


def write_tuples(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each row as one ``(a,b,...)`` text line."""
    fields = [_as_text(F.col(f.name), f.dataType) for f in df.schema.fields]
    line = F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def _parse_field(raw: Column, field: T.StructField, empty_string: bool) -> tuple[Column, Column]:
    """(value, ok) for one raw text field."""
    if isinstance(field.dataType, T.StringType):
        if empty_string:
            return raw, F.lit(True)
        return F.when(raw != "", raw), F.lit(True)
    parsed = raw.try_cast(field.dataType)
    ok = (raw == "") | parsed.isNotNull()
    return F.when(raw != "", parsed), ok


def parse_tsv_lines(lines: DataFrame, schema: T.StructType, empty_strings: Iterable[str] = (),
                    strict: bool = True, value_col: str = "value") -> DataFrame:
    """Parse TSV lines held in ``value_col`` into ``schema``.

    Strict mode fails on a malformed line; lenient mode drops it.
    """
    empty = set(empty_strings)
    n = len(schema.fields)
    parts = F.split(F.col(value_col), "\t", -1)
    df = lines.select(parts.alias("_f"))
    values, oks = [], [F.size("_f") == n]
    for i, field in enumerate(schema.fields):
        raw = F.try_element_at(F.col("_f"), F.lit(i + 1))
        value, ok = _parse_field(raw, field, field.name in empty)
        values.append(value.cast(field.dataType).alias(field.name))
        oks.append(ok)
    good = oks[0]
    for ok in oks[1:]:
        good = good & ok
    good = F.coalesce(good, F.lit(False))
    if strict:
        df = df.where(
            F.when(good, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed TSV line: "), F.concat_ws("\t", "_f")))
            )
        )
    else:
        df = df.where(good)
    return df.select(*values)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType,
             empty_strings: Iterable[str] = (), strict: bool = True) -> DataFrame:
    """Read TSV part files written by :func:`write_tsv` with a fixed schema."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_tsv_lines(lines, schema, empty_strings, strict)
