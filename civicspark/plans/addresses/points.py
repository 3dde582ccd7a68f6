"""Typed views of address lines, shared by the other modules."""

from pyspark.sql import DataFrame

from civicspark.functions.addresses import (
    ZONE_PREFIX,
    coordinate,
    parse_house_number,
    in_zone,
)
from civicspark.operators.relational import with_pushdown_barrier

# The extract identifies a street by site, district and street name.
STREET_KEYS = ["site_id", "pot", "stn"]


def with_parsed_numbers(lines: DataFrame) -> DataFrame:
    """Add ``house_number``, the coordinates ``x`` and ``y``, and a ``bad_number`` flag for unparseable non-null values.

    ``x`` and ``y`` are null unless both coordinates can be parsed.
    """
    return (
        with_pushdown_barrier(
            lines, {"_easting": coordinate("eee"), "_northing": coordinate("nnn")}
        )
        .withColumn("house_number", parse_house_number())
        .selectExpr(
            "* except (_easting, _northing)",
            f"if(_northing is null, null, _easting - {ZONE_PREFIX}) as x",
            "if(_easting is null, null, _northing) as y",
            """hnr is not null and house_number is null
               or eee is not null and _easting is null
               or nnn is not null and _northing is null as bad_number""",
        )
    )


def filter_valid_points(lines: DataFrame) -> DataFrame:
    """Parse the numeric fields and return the lines whose coordinates are in the valid range."""
    return with_parsed_numbers(lines).filter(in_zone())


def filter_named_streets(lines: DataFrame) -> DataFrame:
    return lines.filter("pot is not null and stn is not null")


def filter_numbered_points(lines: DataFrame) -> DataFrame:
    """Return the lines that have a street, a house number and valid coordinates."""
    return filter_valid_points(filter_named_streets(lines)).filter(
        "house_number is not null"
    )
