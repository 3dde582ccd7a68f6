"""Parsing and validation of the text fields of an address record."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from civicspark.schemas import ADDRESS_FIELDS

# The address register prefixes the easting with the UTM zone: 33 310002.5 is x = 310002.5 in zone 33.
ZONE_PREFIX = 33_000_000
ZONE_WIDTH_M = 1_000_000
ZONE_HEIGHT_M = 10_000_000


def parse_house_number(field: str = "hnr") -> Column:
    """Parse a house number as a 32-bit integer. Returns null for invalid values such as ``12a`` or ``3.5``."""
    return expr(
        rf"if({field} rlike r'\A *[+-]?[0-9]+ *\z', try_cast({field} as int), null)"
    )


def coordinate(field: str) -> Column:
    """Parse a coordinate with a decimal comma or point as a double. Returns null for invalid values."""
    number_pattern = r"\A *[+-]?[0-9]+(?:[.,][0-9]+)? *\z"
    return expr(
        f"if({field} rlike r'{number_pattern}', double(replace({field}, ',', '.')), null)"
    )


def in_zone() -> Column:
    """Check that ``x``, ``y`` is within the UTM zone bounds. Catches zeros, swapped axes and missing zone prefixes."""
    return expr(f"x > 0 and x < {ZONE_WIDTH_M} and y > 0 and y < {ZONE_HEIGHT_M}")


def exceeds_max_width(*fields: str) -> Column:
    """Check whether any of ``fields`` (default: all) exceeds its maximum width, ignoring trailing spaces."""
    # The cheap byte-length check rules out nearly every value; characters are only counted for the rest.
    checks = (
        f"(octet_length({name}) > {ADDRESS_FIELDS[name]} and length(rtrim({name})) > {ADDRESS_FIELDS[name]})"
        for name in fields or ADDRESS_FIELDS
    )
    return expr(f"({' or '.join(checks)}) is true")
