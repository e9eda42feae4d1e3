"""Read export amount text as numbers, with Python ``float`` semantics.

Clean-up: every ``$``, ``,`` and ``"`` is deleted and surrounding white
space removed; an empty result means 0.  What remains must be a Python float
literal: optional sign, then ``nan``/``inf``/``infinity`` in any case, or a
decimal with optional fraction and exponent, any Unicode decimal digit, and
single underscores between digits.  Commas are deleted, not read, so ``1,5``
is 15.  Anything else (``(12.50)``, ``12d``, ``5%``, ``0x1p3``) is unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import ascii_digits, py_strip

_DIGITS = r"[0-9](?:_?[0-9])*"
NUMBER_PATTERN = (
    r"^[+-]?(?:(?i:nan|inf|infinity)|"
    rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?)$"
)
# 2**63: the first magnitude a 64-bit integer cannot hold.
_LONG_LIMIT = 9.223372036854775807e18


def clean_amount_text(col: Column) -> Column:
    """Delete ``$ , "``, map Unicode digits to ASCII, strip white space."""
    return py_strip(ascii_digits(F.translate(F.coalesce(col, F.lit("")), '$,"', "")))


def amount_from_clean(text: Column) -> Column:
    """Double value of cleaned amount text (see :func:`clean_amount_text`).

    0.0 when empty, null when unreadable.  ``text`` should be a column
    reference: it is used several times.
    """
    low = F.lower(text)
    # Among valid numbers only nan, inf and infinity contain the letter n.
    special = (
        F.when(low.endswith("nan"), F.lit(float("nan")))
        .when(low.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    number = F.when(low.contains("n"), special).otherwise(
        F.translate(text, "_", "").try_cast("double")
    )
    return (
        F.when(text == "", F.lit(0.0))
        .when(text.rlike(NUMBER_PATTERN), number)
        .otherwise(F.lit(None).cast("double"))
    )


def quantity_from_value(value: Column) -> Column:
    """Quantity from an amount value: truncated toward zero; null if NaN,
    infinite, beyond 64 bits or unreadable.  ``value`` should be a column
    reference."""
    fits = (~F.isnan(value)) & (value >= -_LONG_LIMIT) & (value < _LONG_LIMIT)
    return F.when(fits, value.cast("long"))


def profit_margin(profit: Column, sales: Column) -> Column:
    """Profit over sales, or 0.0 when sales is 0; neither rounded nor clamped."""
    return F.when(sales != 0, profit / sales).otherwise(F.lit(0.0))
