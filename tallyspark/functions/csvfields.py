"""Split one CSV line into fields the way Python's default ``csv`` dialect does.

Each export line is one record; a quoted field cannot span lines.  The rules:
commas separate fields; a field that starts with a double quote runs to the
next lone quote, ``""`` inside it stands for one quote, text after the
closing quote joins the field, and an unclosed quote runs to the end of the
line; a quote inside an unquoted field is literal; a trailing carriage
return is not part of the last field.

The split is a single ``regexp_extract_all`` on the JVM.  A comma is put before
the line, so that every field, empty ones included, is what follows a comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and one raw field: a quoted field (with doubled quotes, optional
# closing quote and trailing text) or an unquoted run without commas.
FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,]*+)'
_QUOTED_BODY = r'^"((?:[^"]++|"")*+)'
_AFTER_CLOSE = r'(?s)^"(?:[^"]++|"")*+"(.*)\z'


def strip_line_end(line: Column) -> Column:
    """Drop trailing carriage returns left by CRLF files."""
    return F.rtrim(line, F.lit("\r"))


def unquote(field: Column) -> Column:
    """Turn a raw field into its value: remove quoting, undouble quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    plain = field.endswith('"') & (F.length(field) > 1) & ~inner.contains('"')
    body = F.replace(F.regexp_extract(field, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, _AFTER_CLOSE, 1)
    return F.when(~field.startswith('"'), field).when(plain, inner).otherwise(F.concat(body, tail))


def split_fields(line: Column) -> Column:
    """``array<string>`` of the line's field values; empty fields are ``''``.

    A line without any double quote is split by a plain comma split; only
    lines with quotes take the regular expression and the unquoting.
    ``line`` should be a column reference.
    """
    text = strip_line_end(line)
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1), unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(text, ",", -1))
