"""Column expressions for reading staged text.

All of them are built from Spark built-ins, so they stay inside whole-stage
code generation. Stripping removes the space character U+0020 only: a tab or
a newline is data, not padding.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-value patterns; \A and \z anchor at the very ends (Java's $ would
# also match before a final newline).
DIGITS_PATTERN = r"\A[0-9]+\z"
INT_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces (Spark's trim does exactly that)."""
    return F.trim(col(c))


def clean_text(c: str | Column) -> Column:
    """Stripped text, NULL when nothing is left."""
    s = strip_spaces(c)
    return F.when(s != "", s)


def is_blank(c: str | Column) -> Column:
    """True for NULL or a value made only of spaces; never NULL itself."""
    return col(c).isNull() | (strip_spaces(c) == "")


def is_not_plain_digits(c: str | Column) -> Column:
    """True for a non-NULL value that is not one or more ASCII digits end to end."""
    return col(c).isNotNull() & ~col(c).rlike(DIGITS_PATTERN)


def parse_int(clean: Column) -> Column:
    """Optional minus and ASCII digits within 32 bits, else NULL."""
    return F.when(clean.rlike(INT_PATTERN), clean.try_cast(T.IntegerType()))


def parse_decimal(clean: Column, precision: int, scale: int) -> Column:
    """Digits with an optional fraction, rounded half away from zero to `scale`
    places; NULL when malformed or too wide for decimal(precision, scale)."""
    return F.when(
        clean.rlike(DECIMAL_PATTERN),
        clean.try_cast(T.DecimalType(precision, scale)),
    )


def parse_flag(clean: Column, true_words: list[str], false_words: list[str]) -> Column:
    """Boolean from a cleaned flag: NULL input is false, unknown words are NULL."""
    word = F.lower(clean)
    return (
        F.when(clean.isNull(), F.lit(False))
        .when(word.isin(true_words), F.lit(True))
        .when(word.isin(false_words), F.lit(False))
    )


def _well_formed_number(c: str | Column) -> tuple[Column, Column]:
    s = strip_spaces(c)
    return s, s.rlike(NUMBER_PATTERN)


def number_below_zero(c: str | Column) -> Column:
    """True when the staged text is a well-formed number below zero.

    Decided on the text itself, so it is exact for any number of digits:
    a number is negative when it carries a minus and some non-zero digit.
    Malformed or NULL text gives NULL (unknown).
    """
    s, ok = _well_formed_number(c)
    return F.when(ok, s.startswith("-") & s.rlike("[1-9]"))


def number_at_most_zero(c: str | Column) -> Column:
    """True when the staged text is a well-formed number at or below zero."""
    s, ok = _well_formed_number(c)
    return F.when(ok, s.startswith("-") | ~s.rlike("[1-9]"))


def split_pieces(c: str | Column, separator: str) -> Column:
    """Split a list field, strip each piece and drop empty pieces.

    NULL input gives an empty array, so callers never see NULL lists.
    """
    parts = F.split(F.coalesce(col(c), F.lit("")), re.escape(separator))
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")


# The same conversions as SQL text over a column name, for projections that
# convert many columns at once: one parsed expression list is far cheaper to
# build than thousands of Column objects.

def q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def clean_text_sql(name: str) -> str:
    return f"nullif(trim({q(name)}), '')"


def parse_int_sql(name: str) -> str:
    return f"CASE WHEN {q(name)} RLIKE r'{INT_PATTERN}' THEN try_cast({q(name)} AS INT) END"


def parse_decimal_sql(name: str, precision: int, scale: int) -> str:
    return (f"CASE WHEN {q(name)} RLIKE r'{DECIMAL_PATTERN}' "
            f"THEN try_cast({q(name)} AS DECIMAL({precision},{scale})) END")


def parse_flag_sql(name: str, true_words: list[str], false_words: list[str]) -> str:
    t = ", ".join(f"'{w}'" for w in true_words)
    f = ", ".join(f"'{w}'" for w in false_words)
    c = q(name)
    return (f"CASE WHEN {c} IS NULL THEN false WHEN lower({c}) IN ({t}) THEN true "
            f"WHEN lower({c}) IN ({f}) THEN false END")


def split_pieces_sql(name: str, separator: str) -> str:
    return (f"filter(transform(split(coalesce({q(name)}, ''), r'{re.escape(separator)}'), x -> trim(x)), "
            f"x -> x != '')")
