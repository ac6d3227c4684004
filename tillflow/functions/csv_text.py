"""CSV line handling as Spark column expressions (JVM side, no Python per row).

A line is split on commas; a field that starts with a double quote runs to its closing quote and
may hold commas, with a doubled quote standing for one quote character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# One field per match once the line is prefixed with a comma: a comma, then a quoted part (doubled
# quotes inside), should there be one, and what follows up to the next comma. The possessive inner run keeps
# Java's matcher from backtracking character by character inside long quoted notes.
FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+")?[^,]*)'


def strip_line_end(text: Column) -> Column:
    """Remove one trailing carriage return (lines of CRLF files keep it)."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def strip_bom(text: Column) -> Column:
    """Remove a leading UTF-8 byte-order mark."""
    return F.regexp_replace(text, "^" + BOM, "")


def unquote(field: Column) -> Column:
    """Turn a quoted field into its value; unquoted fields are returned as they are."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(text: Column) -> Column:
    """array<string> of the line's fields after unquoting, in position order."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def header_names(text: Column) -> Column:
    """Header fields with the BOM and line end removed, trimmed; blank names stay as ''."""
    return F.transform(split_fields(strip_line_end(strip_bom(text))), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))


def has_binary(text: Column) -> Column:
    """True when the text holds a NUL or a Unicode replacement character."""
    return (F.instr(text, "\u0000") > 0) | (F.instr(text, "\ufffd") > 0)
