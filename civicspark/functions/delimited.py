"""Strict parsing of delimited text.

Spark's CSV reader silently repairs stray and unclosed quotes. The imports must reject them and distinguish an
empty field (null) from a quoted empty string, so they use these expressions instead. All regex quantifiers are
possessive, which keeps matching linear and avoids stack overflows on long input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract_all

_QUOTED = r'"(?:[^"]++|"")*+"'
_LONE_CR = r"\r(?!\n)"


def is_well_quoted(text: str, separator: str) -> Column:
    """Check that every quote in one or more records opens a field, closes it, or is escaped inside it by doubling."""
    field_pattern = rf'(?:{_QUOTED}|(?:[^"{separator}\r\n]++|{_LONE_CR})*+)'
    return expr(
        rf"""not contains({text}, '"') or {text} rlike r'\A{field_pattern}(?:(?:{separator}|\r?\n){field_pattern})*+\z'"""
    )


def split_records(text: str) -> Column:
    """Split correctly quoted text into non-empty records. Line breaks inside quotes do not end a record."""
    return regexp_extract_all(text, lit(rf'(?:{_QUOTED}|[^"\r\n]++|{_LONE_CR})++'), 0)


def parse_fields(record: str, separator: str) -> Column:
    """Parse the fields of a correctly quoted record. An empty field becomes null and ``""`` an empty string."""
    raw_fields = f"""regexp_extract_all({record} || '{separator}', r'({_QUOTED}|[^"{separator}]*+){separator}', 1)"""
    unquoted = """if(startswith(_f, '"'), replace(substr(_f, 2, length(_f) - 2), '""', '"'), _f)"""
    return expr(
        f"""if(contains({record}, '"'),
               transform({raw_fields}, _f -> if(_f = '', null, {unquoted})),
               transform(split({record}, '{separator}'), _f -> if(_f = '', null, _f)))"""
    )
