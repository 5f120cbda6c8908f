"""Column expressions that print warehouse values the way the reports show them.

All of them are native Spark expressions and independent of the session locale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from procurelake.functions.cleaning import MONTH_NAMES

AMOUNT_WIDTH = 14  # width of the source's money mask 99,999,990.00
AMOUNT_LIMIT = 100_000_000  # amounts at or above this, in absolute value, overflow the mask
PHONE_WIDTH = 10  # width of a printed phone number
PHONE_MAX_DIGITS = 8  # longest number the phone mask can hold
LONG_MONTH_WIDTH = 9  # month names are padded to the length of 'September'


def order_number(order_ref: Column) -> Column:
    """The reference without its two-letter prefix read as a bigint; NULL unless all digits."""
    rest = F.substring(order_ref, 3, 1 << 30)
    return F.when(rest.rlike(r"^[0-9]+\z"), rest.try_cast("bigint"))


def _month_name(d: Column) -> Column:
    return F.get(F.array(*[F.lit(m.capitalize()) for m in MONTH_NAMES]), F.month(d) - 1)


def _year4(d: Column) -> Column:
    return F.lpad(F.year(d).cast("string"), 4, "0")


def order_period(d: Column) -> Column:
    """Upper-case month abbreviation, '-', four-digit year: 'JAN-2022'."""
    return F.concat(F.upper(F.substring(_month_name(d), 1, 3)), F.lit("-"), _year4(d))


def long_date(d: Column) -> Column:
    """Month name padded to 9, a space, two-digit day, ', ', year: 'January   10, 2022'."""
    return F.concat(
        F.rpad(_month_name(d), LONG_MONTH_WIDTH, " "),
        F.lit(" "),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        F.lit(", "),
        _year4(d),
    )


def format_amount(c: Column) -> Column:
    """Mask 99,999,990.00: rounded half away from zero, grouped, right-aligned in 14.

    An amount of 100,000,000 or more in absolute value prints as 14 '#'; NULL stays NULL.
    """
    rounded = F.round(c, 2)
    text = F.lpad(F.format_number(rounded, 2), AMOUNT_WIDTH, " ")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        F.abs(rounded) >= AMOUNT_LIMIT, F.lit("#" * AMOUNT_WIDTH)
    ).otherwise(text)


def format_phone(c: Column) -> Column:
    """Right-align a digits-only phone in 10 with '-' before the last four digits.

    Leading zeros are dropped; nine or more digits print as 10 '#'; any other text passes
    through unchanged.
    """
    digits = c.rlike(r"^[0-9]+\z")
    n = F.regexp_replace(c, r"^0+(?=[0-9])", "")
    size = F.length(n)
    grouped = F.when(
        size > 4, F.concat(F.substring(n, 1, size - 4), F.lit("-"), F.substring(n, -4, 4))
    ).otherwise(n)
    return (
        F.when(~digits | c.isNull(), c)
        .when(size > PHONE_MAX_DIGITS, F.lit("#" * PHONE_WIDTH))
        .otherwise(F.lpad(grouped, PHONE_WIDTH, " "))
    )


def _simple_case(c: Column, fold: Callable[[Column], Column]) -> Column:
    """Map letters one by one; a letter whose mapping is longer than one character, as 'ß', is kept."""
    one = lambda letter: F.when(F.length(fold(letter)) == 1, fold(letter)).otherwise(letter)
    return F.when(c.rlike(r"[^\x00-\x7F]"), F.array_join(F.transform(F.split(c, ""), one), "")).otherwise(fold(c))


# Greek letters with an iota below: their full upper case is two letters, their simple one a single letter.
IOTA_BELOW = {chr(row + n): chr(row + 8 + n) for row in (0x1F80, 0x1F90, 0x1FA0) for n in range(8)} | {
    "ᾳ": "ᾼ", "ῃ": "ῌ", "ῳ": "ῼ",
}


def upper_case(c: Column) -> Column:
    """Upper case by Unicode's simple mapping: 'Straße' gives 'STRAßE'."""
    plain = _simple_case(c, F.upper)
    return F.translate(plain, "".join(IOTA_BELOW), "".join(IOTA_BELOW.values()))


def lower_case(c: Column) -> Column:
    """Lower case by Unicode's simple mapping, which turns 'İ' into a plain 'i'."""
    return _simple_case(F.translate(c, "İ", "i"), F.lower)


def title_case(c: Column) -> Column:
    """Capitalize each maximal run of letters and digits and lower-case the rest of the run.

    Every other character is kept and separates words: "KIPO-ZAVU & SONS" gives 'Kipo-Zavu & Sons'.
    """
    tokens = F.split(c, r"(?<=[^\p{L}\p{N}])|(?=[^\p{L}\p{N}])")
    cased = F.transform(
        tokens, lambda t: F.concat(
            upper_case(F.substring(t, 1, 1)), lower_case(F.substring(t, 2, 1 << 30))
        )
    )
    return F.array_join(cased, "")


def invoice_action(status: Column) -> Column:
    """Follow-up action: NULL status 'To verify', exactly 'Pending' 'To follow up', else 'OK'."""
    return (
        F.when(status.isNull(), F.lit("To verify"))
        .when(status == F.lit("Pending"), F.lit("To follow up"))
        .otherwise(F.lit("OK"))
    )


def align_left(c: Column, width: int, missing: str | None = None) -> Column:
    """Pad with spaces on the right to ``width``, cutting longer text; NULL prints as ``missing``."""
    value = F.coalesce(c, F.lit(missing)) if missing is not None else c
    return F.rpad(value, width, " ")


def align_right(c: Column, width: int, missing: str | None = None) -> Column:
    """Pad with spaces on the left to ``width``, keeping the first ``width`` characters."""
    value = F.coalesce(c, F.lit(missing)) if missing is not None else c
    return F.lpad(value, width, " ")


def count_text(c: Column, width: int) -> Column:
    """Digits of a count right-aligned in ``width``, or all '#' when it does not fit.

    One place is kept for the sign, so a width of five holds counts up to 9999.
    """
    text = c.cast("string")
    return F.when(F.length(text) >= width, F.lit("#" * width)).otherwise(F.lpad(text, width, " "))
