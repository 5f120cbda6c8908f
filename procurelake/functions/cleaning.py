"""Column expressions that clean the extract's dirty text.

Every function maps Columns to a Column built from Spark's native expressions, so the work stays
inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.schemas import MONEY

# English month names, January to December; three-letter abbreviations are their first letters.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Readings tried for separated dates, in order: field order and year width. Punctuation is
# interchangeable in the source's masks, so the four-digit masks collapse to three field orders and
# the two-digit ones to two.
SEPARATED_READINGS = ("ymd", "mdy", "dmy", "mdy2", "dmy2")
# Readings tried for dates written without separators, in order.
COMPACT_READINGS = ("yyyymmdd", "mmddyyyy", "ddmonyyyy", "ddmmyyyy")


def empty_to_null(c: Column) -> Column:
    """Empty text becomes NULL, as the source database stores it; everything else is kept."""
    return F.nullif(c, F.lit(""))


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing space characters (U+0020) only; spaces-only text becomes NULL."""
    return empty_to_null(F.btrim(c, F.lit(" ")))


def clean_amount(c: Column) -> Column:
    """Delete every non-digit and read the rest as a whole amount; no digits gives 0.

    Signs, decimal points and look-alike letters are deleted, not interpreted ('12.50' is 1250,
    '25oo' is 25). A value too large for decimal(18,2) is NULL.
    """
    digits = F.coalesce(F.nullif(F.regexp_replace(c, r"[^0-9]", ""), F.lit("")), F.lit("0"))
    return digits.try_cast(MONEY)


def repair_amount_digits(c: Column) -> Column:
    """Repair the look-alike letters o, I and S to 0, 1 and 5 before cleaning (case-sensitive)."""
    return F.translate(c, "oIS", "015")


_NAMES = {name[:length]: month for length in (3, 9) for month, name in enumerate(MONTH_NAMES, start=1)}
_MONTHS_SQL = f"map({', '.join(f"'{name}', '{month}'" for name, month in _NAMES.items())})"
_YEAR, _SHORT_YEAR = "((?!0000)[0-9]{4})", "([0-9]{2})"
_MONTH, _DAY = "(0?[1-9]|1[0-2]|[A-Za-z]{3,9})", "(0?[1-9]|[12][0-9]|3[01])"
_MM, _DD = "(0[1-9]|1[0-2])", "(0[1-9]|[12][0-9]|3[01])"
# Each reading's pattern, and which of its groups are year, month and day.
_SHAPES = {
    "ymd": (f"^{_YEAR}-{_MONTH}-{_DAY}$", 1, 2, 3),
    "mdy": (f"^{_MONTH}-{_DAY}-{_YEAR}$", 3, 1, 2),
    "dmy": (f"^{_DAY}-{_MONTH}-{_YEAR}$", 3, 2, 1),
    "mdy2": (f"^{_MONTH}-{_DAY}-{_SHORT_YEAR}$", 3, 1, 2),
    "dmy2": (f"^{_DAY}-{_MONTH}-{_SHORT_YEAR}$", 3, 2, 1),
    "yyyymmdd": (f"^{_YEAR}{_MM}{_DD}$", 1, 2, 3),
    "mmddyyyy": (f"^{_MM}{_DD}{_YEAR}$", 3, 1, 2),
    "ddmmyyyy": (f"^{_DD}{_MM}{_YEAR}$", 3, 2, 1),
    "ddmonyyyy": (f"^{_DAY}([A-Za-z]{{3,9}}){_YEAR}$", 3, 2, 1),
}


def _reading_sql(kind: str) -> str:
    """The date that one reading gives for the normalized text ``t``, or NULL."""
    shape, *groups = _SHAPES[kind]
    year, month, day = (f"regexp_extract(t, '{shape}', {group})" for group in groups)
    century = "20" if kind.endswith("2") else ""
    number = f"coalesce(try_element_at({_MONTHS_SQL}, lower({month})), {month})"
    return f"CASE WHEN t RLIKE '{shape}' THEN try_cast(concat('{century}', {year}, '-', {number}, '-', {day}) AS DATE) END"


def _from_date_text(source: str, result: str) -> Column:
    """``result``, SQL over the normalized text ``t`` of the column ``source``.

    The text is the argument of a function, so a row computes it once. As a column of its own it would be copied
    into each of its many uses whenever a filter on the dates is moved below them.
    """
    text = rf"regexp_replace(btrim(`{source}`, ' '), r'[^\p{{L}}\p{{N}}]+', '-')"
    return F.expr(f"transform(array({text}), t -> {result})[0]")


def with_normalized_dates(
    df: DataFrame,
    columns: dict[str, str],
    separated: tuple[str, ...] = SEPARATED_READINGS,
    compact: tuple[str, ...] = COMPACT_READINGS,
) -> DataFrame:
    """Type mixed-format date texts: ``columns`` maps each output column to its input text column.

    The text is trimmed and each run of characters other than letters and digits becomes '-'.
    Three parts are tried as year-month-day, month-day-year and day-month-year with four-digit
    years, then month-day-yy and day-month-yy (2000 + yy); a single part as yyyyMMdd, MMddyyyy,
    ddMONyyyy and ddMMyyyy; the first reading that forms a valid calendar date wins, else NULL.
    Ambiguous numerals therefore read month first. ``separated`` and ``compact`` reorder or
    restrict the readings. Every reading is guarded by a shape test, so a text is only parsed by
    readings it could match.

    An output column named like an existing column replaces it in place.
    """
    first = f"coalesce({', '.join(map(_reading_sql, (*separated, *compact)))})"
    return df.withColumns({out: _from_date_text(source, first) for out, source in columns.items()})


def with_possible_dates(df: DataFrame, source: str, to_col: str) -> DataFrame:
    """Add an array of the dates that any reading gives for the text in ``source``, in reading order."""
    readings = ", ".join(map(_reading_sql, (*SEPARATED_READINGS, *COMPACT_READINGS)))
    return df.withColumn(to_col, _from_date_text(source, f"array_compact(array({readings}))"))


def phone_piece(c: Column, index: int) -> Column:
    """The index-th non-empty piece of a phone text cut at ',' and '.', spaces removed first."""
    pieces = F.regexp_extract_all(F.regexp_replace(c, " ", ""), F.lit(r"[^,.]+"), 0)
    return F.get(pieces, index)


def clean_address(c: Column) -> Column:
    """Remove every occurrence of the exact placeholder ' -,', left to right."""
    return F.replace(c, F.lit(" -,"), F.lit(""))


def parent_ref(order_ref: Column) -> Column:
    """First maximal run of characters other than '-' in a line reference."""
    return F.get(F.regexp_extract_all(order_ref, F.lit(r"[^-]+"), 0), 0)


def line_number(order_ref: Column) -> Column:
    """Last '-'-free run of a line reference read as a bigint; NULL unless it is all digits."""
    runs = F.regexp_extract_all(order_ref, F.lit(r"[^-]+"), 0)
    last = F.btrim(F.get(runs, F.size(runs) - 1), F.lit(" "))
    return F.when(
        ~order_ref.endswith("-") & last.rlike(r"^[0-9]+\z"), last.try_cast("bigint")
    )


def is_header(order_ref: Column) -> Column:
    """A header reference is present and has no hyphen."""
    return order_ref.isNotNull() & ~order_ref.contains("-")


def is_line(order_ref: Column) -> Column:
    """A line reference contains a hyphen."""
    return order_ref.contains("-")
