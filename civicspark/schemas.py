"""Explicit schemas for the inputs and stored tables. Nothing is inferred, so keys like ``0101`` remain strings."""

# All coordinates are metres in ETRS89 / UTM zone 33N.
SRID = 25833

VERTEX_TYPE = "struct<x:double,y:double>"
# A geometry is an array of polygons. Each polygon is an array of rings (the shell, then its holes).
GEOMETRY_TYPE = f"array<array<array<{VERTEX_TYPE}>>>"

# The fields of an address record in file order, with their widths in characters.
ADDRESS_FIELDS = {
    "nba": 1,  # record flag
    "oi": 16,  # object id
    "qua": 1,  # quality
    "lan": 2,  # state
    "rbz": 1,  # region
    "krs": 2,  # county
    "gmd": 3,  # municipality
    "ott": 4,  # district code
    "sss": 5,  # street code
    "hnr": 100,  # house number
    "adz": 100,  # house number suffix
    "eee": 12,  # easting, prefixed with the UTM zone
    "nnn": 12,  # northing
    "stn": 255,  # street name
    "plz": 5,  # postcode
    "onm": 255,  # locality name
    "zon": 255,  # locality name suffix
    "pot": 255,  # district name
    "str": 255,  # remark
    "trail": 1,  # trailing content after the last delimiter
}

# The fields that the address register's change feed can overwrite.
CHANGEABLE_FIELDS = ["hnr", "adz", "eee", "nnn", "stn", "plz", "onm", "pot"]


def _string_columns_ddl(names) -> str:
    return ", ".join(f"{name} string" for name in names)


TABLE_SCHEMAS = {
    "sites": (
        "site_id bigint, site_name string, region_id bigint, name_field string, layer string, "
        "boundary_keys array<string>, parent_keys array<string>, max_features int"
    ),
    "raw_addresses": f"line_id bigint, site_id bigint, {_string_columns_ddl(ADDRESS_FIELDS)}",
    "address_files": "file_path string, site_id bigint, received_at timestamp, file_bytes binary",
    "address_changes": (
        "change_id bigint, site_id bigint, changed_at timestamp, received_at timestamp, "
        f"nba string, oi string, {_string_columns_ddl(CHANGEABLE_FIELDS)}"
    ),
    "shape_files": "file_path string, site_id bigint, file_bytes binary",
    "districts": f"site_id bigint, district_id bigint, district_name string, geom {GEOMETRY_TYPE}",
    "wfs_responses": "response_id bigint, site_id bigint, layer string, fetched_at timestamp, body string",
    "areas": f"site_id bigint, area_id bigint, area_key bigint, area_name string, geom {GEOMETRY_TYPE}",
    "category_sheets": "sheet_id bigint, site_id bigint, uploaded_at timestamp, file_bytes binary",
    "categories": (
        "site_id bigint, category_id bigint, parent_id bigint, typ string, category_name string, "
        "detail string, deleted boolean"
    ),
    "responsibilities": "site_id bigint, category_id bigint, assignee string",
    "directory_responses": (
        "lookup_id bigint, region_id bigint, request_id string, fetched_at timestamp, http_status int, body binary"
    ),
}
