"""String cleaning and normalised keys for matching names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    decode,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    substring_index,
    trim,
    when,
)

# ASCII transliterations of German letters.
ASCII_TRANSLITERATIONS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace; ``trim`` alone would leave tabs and line breaks."""
    return btrim(text, lit(" \t\n\v\f\r"))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def decode_latin1(data: Column | str) -> Column:
    """Decode bytes as ISO 8859-1."""
    return decode(data, "ISO-8859-1")


def match_key(name: Column | str) -> Column:
    """Build a match key that ignores case and surrounding spaces."""
    return lower(trim(name))


def _transliterate_to_ascii(text: Column) -> Column:
    for letter, replacement in ASCII_TRANSLITERATIONS.items():
        text = replace(text, lit(letter), lit(replacement))
    return text


def street_key(name: Column | str) -> Column:
    """Normalise a street name so that ``Mühlenstraße``, ``MUEHLENSTRASSE`` and ``Mühlenstr.`` match."""
    return regexp_replace(
        _transliterate_to_ascii(match_key(name)), r"str\.\z", "strasse"
    )


def suffix_key(suffix: Column | str) -> Column:
    """Normalise a house number suffix for matching. Null becomes an empty string."""
    return coalesce(match_key(suffix), lit(""))


def group_key(name: Column | str) -> Column:
    """Build the directory key of a group: ``Bau, Umwelt / Grün`` becomes ``bau_umwelt_gruen``."""
    return regexp_replace(_transliterate_to_ascii(lower(name)), "[ ,/_]+", "_")


def assignee(key: Column | str, context: Column | str) -> Column:
    """Serialise an assignee as ``key;context``, or ``key`` if the context is null. Returns null if the key is null."""
    return when(isnotnull(key), concat_ws(";", key, context))


def assignee_group(serialised_assignee: Column | str) -> Column:
    """Extract the group key from a serialised assignee."""
    return substring_index(serialised_assignee, ";", 1)
