"""Edge-list readers for link files.

A link line is ``src SEP dst [SEP sign [SEP extra...]]`` where SEP is one space,
tab or comma.  Lines whose first character is '%' are comments.  A line is
split at every single separator; empty pieces at the end are dropped and two
separators in a row leave an empty piece.  Source and target must be signed
decimal integers that fit in 64 bits; the signed reader also needs a third
piece and calls the edge friendly only for the exact token '+1'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.parsing import is_decimal_long, split_keep_inner, with_computed

_SEPARATORS = "\t ,"
BAD_ID = "bad_id"
NO_SIGN = "no_sign"


def drop_comments(lines: DataFrame, prefix: str = "%", value_col: str = "value") -> DataFrame:
    """Lines whose first character is not ``prefix``; ' %' is not a comment."""
    return lines.where(~F.col(value_col).startswith(prefix))


def _pieces(value: Column) -> Column:
    return split_keep_inner(value, _SEPARATORS)


def _classified(lines: DataFrame, signed: bool, value_col: str) -> DataFrame:
    """Non-comment lines with their pieces and a malformation reason (or null)."""
    value = F.col(value_col)
    body = with_computed(drop_comments(lines, "%", value_col), _p=_pieces(value))
    p1 = F.try_element_at(F.col("_p"), F.lit(1))
    p2 = F.try_element_at(F.col("_p"), F.lit(2))
    reason = F.when(~(is_decimal_long(p1) & is_decimal_long(p2)), F.lit(BAD_ID))
    if signed:
        reason = reason.when(F.size("_p") < 3, F.lit(NO_SIGN))
    return body.withColumn("_reason", reason)


def _enforce(df: DataFrame, strict: bool, line_col: str) -> DataFrame:
    if strict:
        failure = F.raise_error(
            F.concat(F.lit("malformed link line "), F.col(line_col).cast("string"),
                     F.lit(": "), F.col("_reason"))
        )
        return df.where(F.when(F.col("_reason").isNotNull(), failure).otherwise(F.lit(True)))
    return df.where(F.col("_reason").isNull())


def parse_edges(lines: DataFrame, strict: bool = False, value_col: str = "value",
                line_col: str = "line_no") -> DataFrame:
    """Directed edges ``(line_no, src, dst)``, one row per well-formed line.

    Parallel edges, self-loops and repeated lines keep their own rows.  In strict
    mode the job fails on a malformed line; otherwise the line is left out (see
    :func:`quarantine_link_lines` for the rejects).
    """
    df = _enforce(_classified(lines, False, value_col), strict, line_col)
    return df.select(
        F.col(line_col),
        F.element_at("_p", 1).cast("bigint").alias("src"),
        F.element_at("_p", 2).cast("bigint").alias("dst"),
    )


def parse_signed_edges(lines: DataFrame, strict: bool = False, value_col: str = "value",
                       line_col: str = "line_no") -> DataFrame:
    """Signed edges ``(line_no, src, dst, is_friend)``.

    ``is_friend`` is true exactly when the third piece is the string '+1';
    '1', '-1' and '+1\\r' are not friendly.  Lines without a third piece are
    malformed here.
    """
    df = _enforce(_classified(lines, True, value_col), strict, line_col)
    return df.select(
        F.col(line_col),
        F.element_at("_p", 1).cast("bigint").alias("src"),
        F.element_at("_p", 2).cast("bigint").alias("dst"),
        (F.element_at("_p", 3) == F.lit("+1")).alias("is_friend"),
    )


def quarantine_link_lines(lines: DataFrame, value_col: str = "value",
                          line_col: str = "line_no") -> DataFrame:
    """Non-comment lines the signed reader rejects: ``(line_no, value, reason)``.

    reason is 'bad_id' when source or target is missing or not a 64-bit decimal
    integer, else 'no_sign' when there is no third piece.  Together with
    :func:`parse_signed_edges` this covers every non-comment line exactly once.
    """
    df = _classified(lines, True, value_col)
    return df.where(F.col("_reason").isNotNull()).select(
        F.col(line_col), F.col(value_col), F.col("_reason").alias("reason")
    )
