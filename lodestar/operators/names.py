"""Finding people whose names are written differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.runtime import ship_to_executors

_PART = regex.compile(r"[\p{L}\p{N}]+")
_MARKS = regex.compile(r"\p{M}+")
#: Shorter parts of a name must be equal.
LEAST_LENGTH = 4


def name_parts(name: str | None) -> list[str]:
    """Runs of letters and digits in order, in upper case and without accents."""
    return sorted(_PART.findall(_MARKS.sub("", unicodedata.normalize("NFD", name or "")).upper()))


def _name_parts(names: pd.Series) -> pd.Series:
    return names.map(name_parts)


def matching_names(people: DataFrame, key: str = "author_id", name: str = "name") -> DataFrame:
    """``(key, other_id, edits)``: pairs of people whose names have the same parts, in any order.

    At most one part may differ, by one character added, removed or replaced,
    where both forms have ``LEAST_LENGTH`` characters; edits is then 1, else 0.
    Names without parts match nothing.

    Only different names are compared, and of those only names that agree on all
    parts but one and on that one after leaving out at most a character.  People
    are joined to the matching names at the end.
    """
    spark = people.sparkSession
    ship_to_executors(spark)
    parts = F.pandas_udf(_name_parts, "array<string>")
    named = people.select(F.col(key).alias("id"), parts(F.col(name)).alias("parts")).where(F.size("parts") > 0).checkpoint()
    differing = named.select("parts").distinct().select("parts", F.posexplode("parts").alias("at", "part")).where(F.length("part") >= LEAST_LENGTH)
    shortened = F.transform(F.sequence(F.lit(1), F.length("part")), lambda i: F.concat(F.substring("part", F.lit(1), i - 1), F.substring("part", i + 1, F.length("part"))))
    rest = F.concat(F.slice("parts", F.lit(1), F.col("at")), F.slice("parts", F.col("at") + 2, F.size("parts")))
    forms = differing.select("parts", "part", rest.alias("rest"), F.explode(F.array_distinct(F.concat(F.array("part"), shortened))).alias("form")).distinct()
    others = forms.select(F.col("parts").alias("other"), F.col("part").alias("other_part"), "rest", "form")
    close = forms.join(others, ["rest", "form"]).where((F.col("part") < F.col("other_part")) & (F.levenshtein("part", "other_part") == 1))
    pairs = close.select("parts", "other").distinct()
    theirs = named.select(F.col("id").alias("other_id"), F.col("parts").alias("other"))
    one_edit = named.join(pairs, "parts").join(theirs, "other").select(
        F.least("id", "other_id").alias(key), F.greatest("id", "other_id").alias("other_id"), F.lit(1).alias("edits")
    )
    same = named.join(theirs.withColumnRenamed("other", "parts"), "parts").where("id < other_id")
    return same.select(F.col("id").alias(key), "other_id", F.lit(0).alias("edits")).unionByName(one_edit)
