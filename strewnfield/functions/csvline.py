"""Split one CSV text line into fields, as column expressions.

Commas inside double quotes do not split, wherever in a field the quotes stand.
A field that is quoted as a whole loses its quotes and its doubled quotes become
one; any other field is kept as written. The split stays inside the JVM: one
regular-expression scan per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every field is matched together with the comma before it; a comma is put in
# front of the line so that the first field has one too. Possessive quantifiers
# keep the scan linear, and free of recursion, on very long fields and lines.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"|")*+)'
# A field that is enclosed in quotes as a whole.
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"$'


def split_fields(line: Column) -> Column:
    """Array of the raw field texts of ``line``, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Drop enclosing double quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.rlike(QUOTED_PATTERN)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def empty_to_null(field: Column) -> Column:
    """Absent or empty text becomes NULL."""
    return F.when(field != "", field)


def last_filled_position(fields: Column) -> Column:
    """1-based position of the last non-empty field after unquoting; 0 if none.

    Uses a higher-order function; callers that already hold the first fields
    use it only for lines with more fields than that.
    """
    return F.coalesce(
        F.array_max(F.transform(fields, lambda x, i: F.when(unquote(x) != "", i + 1).otherwise(0))),
        F.lit(0),
    )


def field_at(fields: Column, index: int) -> Column:
    """The unquoted field at 0-based ``index``; NULL when absent or empty."""
    return empty_to_null(unquote(F.get(fields, index)))
