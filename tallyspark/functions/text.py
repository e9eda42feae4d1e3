"""Text helpers that match Python's ``str`` semantics inside Spark expressions.

Spark's ``trim`` only removes spaces.  Export text is cleaned the way
Python's ``str.strip()`` cleans it, so the white space set is derived from
``str.isspace`` and applied with a regular expression on the JVM.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _java_escape(ch: str) -> str:
    code = ord(ch)
    return f"\\x{{{code:x}}}"


@lru_cache(maxsize=None)
def whitespace_class() -> str:
    """Regex character class of every character ``str.isspace`` accepts."""
    return "[" + "".join(_java_escape(c) for c in whitespace_chars()) + "]"


@lru_cache(maxsize=None)
def decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit.

    Python's ``float`` reads any of them, so amounts are translated to ASCII
    before they are matched and cast.
    """
    src, dst = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if code >= 0x80 and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


@lru_cache(maxsize=None)
def whitespace_chars() -> tuple[str, ...]:
    return tuple(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def py_strip(col: Column) -> Column:
    """``str.strip()``: remove leading and trailing white space.

    ``btrim`` with the set of Python white space characters removes any of
    them from both ends in one pass over the trimmed characters only.
    """
    return F.btrim(col, F.lit("".join(whitespace_chars())))


def ascii_digits(col: Column) -> Column:
    """Replace every non-ASCII decimal digit with its ASCII digit.

    Text that is pure ASCII (as many bytes as characters) is passed through
    without the character-by-character translation.
    """
    src, dst = decimal_digit_map()
    return F.when(F.octet_length(col) != F.length(col), F.translate(col, src, dst)).otherwise(col)
