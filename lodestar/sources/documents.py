"""Reader for labelled bag-of-words lines: ``label<TAB>term,term,...``.

The line is split at every tab with empty pieces at the end dropped; it is
well formed when at least two pieces remain.  The label is piece 1 exactly as
written.  The terms are piece 2 split at every comma, empty pieces at the end
dropped: a trailing comma adds nothing, an interior or leading empty piece is
the term '', and a list of commas only is empty.  Later pieces are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.parsing import split_keep_inner, with_computed


def _with_pieces(lines: DataFrame, value_col: str) -> DataFrame:
    return with_computed(lines, _p=split_keep_inner(F.col(value_col), "\t"))


def parse_labelled_documents(lines: DataFrame, strict: bool = False, value_col: str = "value",
                             line_col: str = "line_no") -> DataFrame:
    """Documents: every input column except ``value``, then ``label`` and ``terms``.

    Identical lines stay separate rows; keep a unique line id (``line_no``) to
    tell them apart.  Strict mode fails on a malformed line, lenient mode leaves
    it out (see :func:`quarantine_labelled_lines`).
    """
    df = _with_pieces(lines, value_col)
    malformed = F.coalesce(F.size("_p") < 2, F.lit(True))
    if strict:
        failure = F.raise_error(
            F.concat(F.lit("malformed document line "), F.col(line_col).cast("string"))
        )
        df = df.where(F.when(malformed, failure).otherwise(F.lit(True)))
    else:
        df = df.where(~malformed)
    keep = [c for c in lines.columns if c != value_col]
    return df.select(
        *keep,
        F.element_at("_p", 1).alias("label"),
        split_keep_inner(F.element_at("_p", 2), ",").alias("terms"),
    )


def quarantine_labelled_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The input rows the document reader rejects, columns unchanged."""
    df = _with_pieces(lines, value_col)
    return df.where(F.coalesce(F.size("_p") < 2, F.lit(True))).select(*lines.columns)
