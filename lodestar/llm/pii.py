"""Format-preserving pseudonyms for personal data, in column expressions only.

Payment cards, IBANs, phone numbers, social security numbers, IPv4 and e-mail
addresses and dates are looked up in the text, validated, and replaced by a
keyed permutation of their own format.  The permutation is a Feistel network:
one half of the value is shifted by a keyed hash of the other half, in turns.
So the same value always gets the same pseudonym, in every document, different
values get different ones, and whoever holds the key can undo it.

Numbers that fail their check (Luhn, mod 97, octets, calendar) stay as they are, and so
do dates in the first hundred and the last hundred and twenty years of the calendar, such as 9999-12-31.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.rows import read_whole

ROUNDS = 8
#: Dates are permuted within spans of 270 * 270 days, one of which starts on this day.
FIRST_DAY, DATE_SIDE = "1900-01-01", 270
#: The spans that lie between the years 1 and 9999, counted from that one.
SPANS = (-9, 39)
#: A month-first date is moved on until it can't be read day first; each move does that with a chance of 0.6.
MOST_MOVES = 64

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-])"
CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
SSN = r"\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)"
#: Countries by the length of their IBANs, so that a match doesn't run on into the next word.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_OF_COUNTRY = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    for n, countries in IBAN_LENGTHS.items()
)
_OF_ANY_LENGTH = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
IBAN = rf"(?=[A-Z]{{2}}\d{{2}})(?:{_OF_COUNTRY}|{_OF_ANY_LENGTH})(?![A-Za-z0-9])"
#: Looked for from left to right; the first kind that fits at a place is tried there.
ANY = rf"(?<![A-Za-z0-9._%+-])(?:{EMAIL})|(?<![\w.+-])(?:{IPV4}|{DATE}|{SSN}|{PHONE}|{CARD}|{IBAN})"
_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _keyed(key: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half), 256)


def _shifted(half: Column, digest: Column) -> Column:
    """Every letter and digit of ``half`` moved within its own kind by a byte of ``digest``."""

    def move(char: Column, at: Column) -> Column:
        by = F.conv(F.substr(digest, at % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        moved = char
        for kind in (_LOWER, _UPPER, _DIGITS):
            place = F.instr(F.lit(kind), char)
            moved = F.when(place > 0, F.substr(F.lit(kind), (place - 1 + by) % len(kind) + 1, F.lit(1))).otherwise(moved)
        return moved

    return F.array_join(F.transform(F.split(half, ""), move), "")


def permuted_text(value: Column, key: str) -> Column:
    """Permute the letters and digits of a string; all other characters stay in place."""

    def turn(state: Column, n: Column) -> Column:
        moved = _shifted(state["a"], _keyed(key, n, state["b"]))
        return F.struct(state["b"].alias("a"), moved.alias("b"))

    middle = (F.length(value) / 2).cast("int")
    halves = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda s: F.concat(s["a"], s["b"]))


def permuted_number(value: Column, side: int, key: str) -> Column:
    """Permute the numbers from 0 to ``side * side - 1``."""

    def turn(state: Column, n: Column) -> Column:
        digest = F.conv(F.substr(_keyed(key, n, state["b"].cast("string")), F.lit(1), F.lit(12)), 16, 10).cast("bigint")
        return F.struct(state["b"].alias("a"), ((state["a"] + digest) % side).alias("b"))

    value = value.cast("bigint")
    halves = F.struct(F.floor(value / side).alias("a"), (value % side).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda s: s["a"] * side + s["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def luhn_sum(digits: Column) -> Column:
    """Luhn checksum of a string of digits; 0 for a valid number."""

    def weigh(char: Column, at: Column) -> Column:
        doubled = char.cast("int") * (1 + at % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    weighed = F.transform(F.split(F.reverse(digits), ""), weigh)
    return F.aggregate(weighed, F.lit(0), lambda total, n: total + n) % 10


def _mod97(iban: Column) -> Column:
    """Remainder of an IBAN's number by 97; 1 for a valid one."""
    compact = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(compact, F.lit(5), F.length(compact)), F.substr(compact, F.lit(1), F.lit(4))), "")

    def add(rest: Column, char: Column) -> Column:
        letter = F.instr(F.lit(_UPPER), char)
        return F.when(letter > 0, rest * 100 + letter + 9).otherwise(rest * 10 + char.cast("int")) % 97

    return F.aggregate(turned, F.lit(0), add)


def _last_digit_set(value: Column, digit: Column) -> Column:
    return F.concat(F.substr(value, F.lit(1), F.length(value) - 1), digit.cast("string"))


def _card(value: Column, key: str) -> Column:
    moved = F.concat(permuted_text(F.substr(value, F.lit(1), F.length(value) - 1), key), F.lit("0"))
    return _let(moved, lambda m: _last_digit_set(m, (10 - luhn_sum(_digits(m))) % 10))


def _iban(value: Column, key: str) -> Column:
    account = permuted_text(F.substr(value, F.lit(5), F.length(value)), key)
    blank = F.concat(F.substr(value, F.lit(1), F.lit(2)), F.lit("00"), account)
    check = _let(blank, lambda b: F.lpad((98 - _mod97(b)).cast("string"), 2, "0"))
    return F.concat(F.substr(value, F.lit(1), F.lit(2)), check, account)


def _ipv4(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: total * 256 + part.cast("bigint"))
    octet = lambda n, by: (F.floor(n / by) % 256).cast("string")
    return _let(permuted_number(number, 65536, key), lambda n: F.concat_ws(".", *(octet(n, 256**p) for p in (3, 2, 1, 0))))


def _date(value: Column, form: str, key: str) -> Column:
    """The pseudonym of a date written as ``form``; null if it is none.

    Month-first dates are permuted among those that can't be read day first, so that
    no two different dates share a pseudonym.
    """
    first = F.to_date(F.lit(FIRST_DAY))
    size = DATE_SIDE**2
    on = lambda day: F.date_add(first, day.cast("int"))

    def moved(day: Column) -> Column:
        return _let(F.pmod(day, F.lit(size)), lambda place: day - place + permuted_number(place, DATE_SIDE, key))

    def settled(day: Column) -> Column:
        if not form.startswith("MM"):
            return moved(day)
        move_on = lambda d, _: F.when(F.dayofmonth(on(d)) <= 12, moved(d)).otherwise(d)
        return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_MOVES)), moved(day), move_on)

    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first).cast("bigint")
    inside = lambda d: d.between(SPANS[0] * size, (SPANS[1] + 1) * size - 1)
    return _let(day, lambda d: F.when(inside(d), F.date_format(on(settled(d)), form)).when(d.isNotNull(), value))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found string; null or the string itself when it isn't valid."""
    octets = F.forall(F.split(value, r"\."), lambda part: part.cast("int") <= 255)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    top = F.length(F.substring_index(value, ".", -1)) + 1
    return (
        F.when(
            F.contains(value, F.lit("@")),
            F.concat(permuted_text(F.substr(value, F.lit(1), F.length(value) - top), key), F.substr(value, F.length(value) - top + 1, top)),
        )
        .when(whole(IPV4), F.when(octets, _ipv4(value, key)).otherwise(value))
        .when(whole(r"\d{4}-\d{2}-\d{2}"), _date(value, "yyyy-MM-dd", key))
        .when(whole(r"\d{2}/\d{2}/\d{4}"), F.coalesce(_date(value, "dd/MM/yyyy", key), _date(value, "MM/dd/yyyy", key)))
        .when(whole(r"\d{2}\.\d{2}\.\d{4}"), _date(value, "dd.MM.yyyy", key))
        .when(whole(CARD), F.when(luhn_sum(_digits(value)) == 0, _card(value, key)).otherwise(value))
        .when(whole(IBAN), F.when(_mod97(value) == 1, _iban(value, key)).otherwise(value))
        .when(whole(SSN), permuted_text(value, key))
        .otherwise(
            # a phone number keeps its country code
            _let(
                F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-])|\+)?", 0),
                lambda code: F.concat(code, permuted_text(F.substr(value, F.length(code) + 1, F.length(value)), key)),
            )
        )
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text", changed: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by pseudonyms under ``key``.

    ``changed`` names a column for the number of replaced values.  Null texts
    stay null with a count of 0; every other column is passed on.
    """
    value = F.col(text)
    found = F.when(value.rlike("[0-9@]"), F.regexp_extract_all(value, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    swaps = F.transform(found, lambda v: F.struct(v.alias("old"), F.coalesce(pseudonym(v, key), v).alias("new")))
    columns = docs.columns
    marked = docs.withColumn("__swaps", swaps)
    joined = F.zip_with(F.split(value, ANY, -1), F.col("__swaps"), lambda gap, s: F.concat(gap, F.coalesce(s["new"], F.lit(""))))
    done = marked.withColumn(text, F.when(F.size("__swaps") > 0, F.array_join(joined, "")).otherwise(value))
    count = F.coalesce(F.size(F.filter("__swaps", lambda s: s["old"] != s["new"])), F.lit(0)).cast("bigint")
    return done.select(*columns, *([count.alias(changed)] if changed else []))


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str = "example key; pass your own") -> DataFrame:
    """Every document of ``documents`` with pseudonyms for its personal data.

    Returns doc_id, text and n_replaced.
    """
    docs = read_whole(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, key, changed="n_replaced")
