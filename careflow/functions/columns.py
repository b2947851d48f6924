"""Column-level cleaning rules for the clinician feeds.

Every function maps a ``Column`` to a ``Column`` built only from Spark's
built-in expressions, so all rules run inside whole-stage codegen and apply
unchanged to batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers that the feeds' original CSV tooling reads as missing.
# Matched exactly: case and surrounding spaces matter, '' included.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL",
    "null", "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# Text that reads as a decimal number once spaces are trimmed.
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Text that reads as an integer value once spaces are trimmed ('12.0' is 12).
INTEGER_PATTERN = r"[+-]?[0-9]+(\.0*)?"
# Identifier text that is a plain integer, optionally written as a float.
CANONICAL_ID_PATTERN = r"[0-9]+(\.0+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def null_tokens_to_null(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the value is exactly one of ``tokens``, else the value.

    For a column name the rule is one SQL expression (a single call into the
    JVM rather than one per token); Catalyst turns the IN list into a hashed
    set lookup either way.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN ({_sql_list(tuple(tokens))}) THEN NULL ELSE {name} END")
    return F.when(~c.isin(list(tokens)), c)


def canonical_id(c: Column | str) -> Column:
    """Canonical form of a numeric identifier written as text.

    Trimmed digits, optionally followed by '.' and zeros, become the digits
    without leading zeros ('042' and '42.0' give '42', '000' gives '0');
    any other text, NULL included, is returned unchanged.
    """
    c = _col(c)
    t = F.trim(c)
    digits = F.regexp_extract(t, r"^([0-9]+)", 1)
    stripped = F.regexp_replace(digits, r"^0+([0-9])", "$1")
    return F.when(t.rlike(f"^{CANONICAL_ID_PATTERN}$"), stripped).otherwise(c)


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; NULL for NULL."""
    return F.trim(_col(c)).rlike(f"^{NUMBER_PATTERN}$")


def parse_decimal(c: Column | str) -> Column:
    """Double value of trimmed number text; NULL when missing or unreadable."""
    t = F.trim(_col(c))
    return F.when(t.rlike(f"^{NUMBER_PATTERN}$"), t.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Integer value of trimmed text such as '12' or '12.0'; NULL otherwise."""
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(f"^{INTEGER_PATTERN}$"), whole.try_cast("bigint"))


def unreadable(raw: Column | str, parsed: Column) -> Column:
    """True when a value is present but its parse failed."""
    return _col(raw).isNotNull() & parsed.isNull()


def years_since(c: Column | str, year: int) -> Column:
    """Years from ``c`` (a year as a number) to the fixed ``year``."""
    return F.lit(float(year)) - _col(c).cast("double")


def clamp_non_negative(c: Column | str) -> Column:
    """Negative values become 0; NULL stays NULL (unlike ``greatest``)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def five_digit_zip(c: Column | str) -> Column:
    """First five characters of a ZIP of length 5, 8 or 9, else 'Unk'.

    The rule sees the text as written: a ZIP that lost its leading zero is
    truncated as it is, and NULL gives 'Unk'.
    """
    c = _col(c)
    return F.when(F.length(c).isin(5, 8, 9), F.substring(c, 1, 5)).otherwise(F.lit("Unk"))


def telehealth_flag(c: Column | str) -> Column:
    """0/1 telehealth flag: NULL is 0, exactly 'Y' is 1, integer text its value.

    Anything else (such as 'N' or 'y') gives NULL, which the cleaning treats
    as unreadable rather than silently recoding it.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(0).cast("bigint"))
        .when(c == "Y", F.lit(1).cast("bigint"))
        .when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))
    )


def is_valid_telehealth(c: Column | str) -> Column:
    """True for NULL, 'Y' or integer text."""
    c = _col(c)
    return c.isNull() | (c == "Y") | c.rlike(r"^[+-]?[0-9]+$")


def null_safe_not_in(c: Column | str, values: Iterable[str]) -> Column:
    """True unless ``c`` equals one of ``values``; a NULL ``c`` is kept."""
    c = _col(c)
    return c.isNull() | ~c.isin(list(values))


def reasons_array(*pairs: tuple[Column, str]) -> Column:
    """Array of the reason names whose condition is true, in order."""
    items = [F.when(cond, F.lit(name)) for cond, name in pairs]
    return F.filter(F.array(*items), lambda x: x.isNotNull())
