"""JSON text handling as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A whole string, which is kept, or white space between tokens, which goes.
SPACE_OUTSIDE_STRINGS = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\r\n]+'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_type(c: Column | str) -> Column:
    """Type of the JSON text ``c`` as ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``,
    ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN`` or ``VOID`` (JSON null);
    null when the text is not strict JSON."""
    return F.schema_of_variant(F.try_parse_json(_col(c)))


def is_single_json_value(c: Column | str) -> Column:
    """True when ``c`` is exactly one strict JSON value with nothing after it.

    ``try_parse_json`` stops after the first value, so trailing text is caught by counting
    the elements of arrays around the text, once alone and once before another element. Text
    that closes the array itself gives the same count both times.
    """
    col = _col(c)
    alone, followed = F.concat(F.lit("["), col, F.lit("]")), F.concat(F.lit("["), col, F.lit(",0]"))
    return F.coalesce(
        F.try_parse_json(col).isNotNull() & (F.json_array_length(alone) == 1) & (F.json_array_length(followed) == 2),
        F.lit(False),
    )


def is_json_object(c: Column | str) -> Column:
    """True when ``c`` is exactly one strict JSON object."""
    col = _col(c)
    return is_single_json_value(col) & F.coalesce(
        F.schema_of_variant(F.try_parse_json(col)).startswith("OBJECT"), F.lit(False)
    )


def compact_json_object(c: Column | str) -> Column:
    """Rewrite text holding one JSON object compactly; other text passes unchanged.

    Member order, explicit nulls and numbers stay as written, white space outside strings is
    removed and non-ASCII characters are written as themselves. Only text with escaped
    characters is written anew by the parser, which may shorten its numbers. Null stays null.
    """
    col = _col(c)
    tight = F.regexp_replace(col, SPACE_OUTSIDE_STRINGS, "$1")
    compact = F.when(F.contains(col, F.lit("\\u")), F.get_json_object(col, "$")).otherwise(tight)
    return F.when(is_json_object(col), compact).otherwise(col)


def struct_to_json(c: Column | str) -> Column:
    """Compact JSON text of a struct with every member, null members written as null."""
    return F.to_json(_col(c), {"ignoreNullFields": "false"})
