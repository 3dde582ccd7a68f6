"""Reference implementations of the address queries in DuckDB SQL. Tests compare the Spark results against these."""

from civicspark.schemas import ADDRESS_FIELDS, CHANGEABLE_FIELDS


def _parse_coordinate(field: str) -> str:
    is_numeric = f"regexp_full_match({field}, ' *[+-]?[0-9]+([.,][0-9]+)? *')"
    return f"case when {is_numeric} then replace({field}, ',', '.')::double end"


def with_numeric_columns(table: str) -> str:
    """Return a subquery that adds ``house_number``, ``x``, ``y``, ``in_zone`` and ``bad_number`` to ``table``."""
    return f"""(
        select *,
            case when regexp_full_match(hnr, ' *[+-]?[0-9]+ *') then try_cast(hnr as int) end as house_number,
            {_parse_coordinate("eee")} as easting,
            {_parse_coordinate("nnn")} as northing,
            case when northing is not null then easting - 33000000 end as x,
            case when easting is not null then northing end as y,
            coalesce(x > 0 and x < 1e6 and y > 0 and y < 1e7, false) as in_zone,
            (hnr is not null and house_number is null) or (eee is not null and easting is null)
                or (nnn is not null and northing is null) as bad_number
        from {table})"""


def linestring(order_by: str, condition: str = "true") -> str:
    """Return an aggregate expression that builds an EWKT linestring from a group's points in the given order."""
    vertices = f"string_agg(printf('%.3f %.3f', x, y), ',' order by {order_by}) filter (x is not null and {condition})"
    return f"'SRID=25833;LINESTRING(' || {vertices} || ')'"


def _street_key(column: str) -> str:
    normalized = f"lower(trim({column}, ' ')).replace('ä', 'ae').replace('ö', 'oe').replace('ü', 'ue').replace('ß', 'ss')"
    return f"regexp_replace({normalized}, 'str[.]$', 'strasse')"


STREET_SORT_ORDER = "house_number nulls last, adz nulls first, x, y"
COMPLETE_CHANGES = """(
    select distinct * from address_changes
    where oi is not null and changed_at is not null and nba in ('N', 'A', 'L'))"""

_PARSED_LINES = with_numeric_columns("raw_addresses")
_TOO_LONG = " or ".join(
    f"coalesce(length(rtrim({name}, ' ')), 0) > {width}"
    for name, width in ADDRESS_FIELDS.items()
)
_KNOWN_DISTRICT = (
    "exists (from districts d where d.site_id = l.site_id and d.district_name = l.pot)"
)
_ADDRESS_DISTRICT_PAIRS = f"""(
    select l.*, d.district_id
    from {_PARSED_LINES} l join districts d on d.site_id = l.site_id and d.district_name = l.pot
    where not ({_TOO_LONG}) and onm is not null and not bad_number)"""
_VALUE_COLUMNS = ", ".join(CHANGEABLE_FIELDS)

LOCALITIES = f"""
select site_id, onm as locality, row_number() over (partition by site_id order by onm nulls last) as locality_id,
    count(*) as n_lines
from raw_addresses where not ({_TOO_LONG}) group by site_id, onm
"""

ADDRESS_POINTS = f"""
select line_id, p.district_id as own_district_id, s.district_id as street_district_id, site_id, stn as street,
    house_number, adz as suffix, x, y
from {_ADDRESS_DISTRICT_PAIRS} p join (select distinct site_id, stn, district_id from {_ADDRESS_DISTRICT_PAIRS}) s using (site_id, stn)
"""

STREETS_BY_DISTRICT = f"""
with steps as (
    select *, sqrt(pow(x - lag(x, 1, x) over w, 2) + pow(y - lag(y, 1, y) over w, 2)) as step
    from {_ADDRESS_DISTRICT_PAIRS}
    window w as (partition by site_id, district_id, stn, x is null order by {STREET_SORT_ORDER}))
select site_id, district_id, stn as street, count(stn) as n_addresses,
    {linestring(STREET_SORT_ORDER, "stn is not null")} as line_ewkt, sum(step) filter (stn is not null) as length_m
from steps group by site_id, district_id, stn
"""

_FIELD_RULES = [
    *(
        (name, "too_long", f"length(rtrim({name}, ' ')) > {width}")
        for name, width in ADDRESS_FIELDS.items()
    ),
    ("hnr", "not_integer", "kept and hnr is not null and house_number is null"),
    ("eee", "not_number", "kept and eee is not null and easting is null"),
    ("nnn", "not_number", "kept and nnn is not null and northing is null"),
]

_FIELD_VIOLATIONS = "\nunion all\n".join(
    f"select line_id, '{name}' as field_name, '{rule}' as rule, site_id, {name} as field_value"
    f" from checked where {violation_condition}"
    for name, rule, violation_condition in _FIELD_RULES
)

VIOLATIONS = f"""
with checked as (select *, onm is not null and {_KNOWN_DISTRICT} as kept from {_PARSED_LINES} l)
{_FIELD_VIOLATIONS}
"""

IMPORT_LOSSES = f"""
with outcomes as (
    select site_id, case
        when {_TOO_LONG} then 'too_long'
        when onm is null then 'no_locality'
        when not {_KNOWN_DISTRICT} then 'no_district'
        when bad_number then 'bad_number'
        when stn is null then 'no_street'
        when eee is null or nnn is null then 'loaded_without_point'
        else 'loaded' end as outcome
    from {_PARSED_LINES} l)
select site_id, outcome, count(*) as n_lines, count(*) / sum(count(*)) over (partition by site_id) as site_share
from outcomes group by site_id, outcome
"""

NAME_FANOUT = f"""
select *, row_number() over (partition by site_id order by n_imported desc, street) as site_rank
from (
    select site_id, stn as street, count(distinct district_id) as n_districts, count(*) as n_own,
        n_own * n_districts as n_imported
    from {_ADDRESS_DISTRICT_PAIRS} where stn is not null group by site_id, stn having n_districts > 1)
"""

DUPLICATES = f"""
select site_id, pot, {_street_key("stn")} as street_key, house_number, coalesce(lower(trim(adz, ' ')), '') as suffix,
    min(line_id) as first_line_id, count(*) as n_lines, count(distinct oi) as n_objects
from {_PARSED_LINES} where stn is not null and pot is not null and house_number is not null
group by all having n_lines > 1
"""

FREQUENT_NAMES = """
select stn, count(*) as n_lines, count(distinct site_id) as n_sites
from raw_addresses where stn is not null
group by stn having 200 * count(*) >= (select count(stn) from raw_addresses)
"""

DENSITY_GRID = f"""
select cell_m, floor(x / cell_m)::bigint as cell_x, floor(y / cell_m)::bigint as cell_y, count(*) as n_lines,
    count(distinct (x, y)) as n_points, count(distinct site_id) as n_sites
from (select *, unnest([100, 1000, 10000]) as cell_m from {_PARSED_LINES} where in_zone) group by all
"""

SEARCH_ENTRIES = f"""
select site_id, case when pot is null then 'locality' when stn is null then 'district' else 'street' end as kind,
    onm, pot, stn, count(*) as n_lines, min(x) as min_x, min(y) as min_y, max(x) as max_x, max(y) as max_y,
    median(x) as marker_x, median(y) as marker_y
from {_PARSED_LINES} where in_zone and onm is not null and pot is not null and stn is not null
group by site_id, onm, rollup (pot, stn)
"""

GEOCODED_CHANGES = f"""
with candidates as (
    select c.change_id, l.line_id, l.x, l.y, coalesce(l.pot = c.pot, false) as same_district, case
        when l.line_id is null then 4
        when not coalesce(l.house_number = c.house_number, false) then 3
        when coalesce(lower(trim(l.adz, ' ')), '') != coalesce(lower(trim(c.adz, ' ')), '') then 2
        else 1 end as level
    from (select *, {_street_key("stn")} as street from {with_numeric_columns("address_changes")} where stn is not null) c
    left join (select *, {_street_key("stn")} as street from {_PARSED_LINES} where in_zone) l using (site_id, street))
select change_id, ['address', 'number', 'street', 'none'][level] as match_level, line_id, x, y
from candidates qualify row_number() over (partition by change_id order by level, not same_district, line_id) = 1
"""

NEAREST_ADDRESSES = f"""
with positions as (select distinct change_id, x, y from {with_numeric_columns("address_changes")} where in_zone),
nearest as (
    select c.change_id, l.line_id, l.site_id, l.stn, l.hnr, l.adz,
        sqrt(pow(l.x - c.x, 2) + pow(l.y - c.y, 2)) as distance_m
    from positions c join {_PARSED_LINES} l on l.x between c.x - 201 and c.x + 201 and l.y between c.y - 201 and c.y + 201
    where l.in_zone and distance_m <= 200
    qualify row_number() over (partition by c.change_id order by distance_m, l.line_id) = 1)
select change_id, line_id, site_id, stn, hnr, adz, distance_m from positions left join nearest using (change_id)
"""

SIDE_RANGES = f"""
with numbers as (
    from {_PARSED_LINES} where stn is not null and pot is not null and house_number > 0 and in_zone
    qualify row_number() over (partition by site_id, pot, stn, house_number order by line_id) = 1)
select site_id, pot, stn, if(house_number % 2 = 1, 'odd', 'even') as side, min(house_number) as first_number,
    max(house_number) as last_number, count(*) as n_numbers,
    (last_number - first_number) // 2 + 1 - n_numbers as n_missing, {linestring("house_number")} as line_ewkt
from numbers group by site_id, pot, stn, side
"""

INTERPOLATED_POINTS = f"""
with numbered as (
    select *, abs(house_number % 2) as parity
    from {_PARSED_LINES} where stn is not null and pot is not null and house_number is not null),
anchors as (
    select site_id, pot, stn, parity, house_number::bigint as n, avg(x) as x, avg(y) as y
    from numbered where in_zone group by all),
around as (
    select line_id, site_id, house_number as own,
        max({{n: a.n, x: a.x, y: a.y}}) filter (a.n <= house_number) as lo,
        min({{n: a.n, x: a.x, y: a.y}}) filter (a.n > house_number) as hi
    from numbered left join anchors a using (site_id, pot, stn, parity) where not in_zone group by all)
select line_id, site_id,
    case when lo.n = own then 'same_number' when lo.n < hi.n then 'interpolated' else 'none' end as basis,
    if(lo.n = own, lo.x, lo.x + (hi.x - lo.x) * (own - lo.n) / (hi.n - lo.n)) as x,
    if(lo.n = own, lo.y, lo.y + (hi.y - lo.y) * (own - lo.n) / (hi.n - lo.n)) as y
from around
"""

MERGED_ADDRESSES = f"""
with base as (
    from raw_addresses where oi is not null
    qualify row_number() over (partition by site_id, oi order by line_id desc) = 1),
last_change as (
    from {COMPLETE_CHANGES}
    qualify row_number() over (partition by site_id, oi order by changed_at desc, change_id desc) = 1)
select site_id, oi, 'kept' as outcome, {_VALUE_COLUMNS} from base anti join last_change using (site_id, oi)
union all
select site_id, oi, 'updated', {_VALUE_COLUMNS} from last_change semi join base using (site_id, oi) where nba != 'L'
union all
select site_id, oi, 'inserted', {_VALUE_COLUMNS} from last_change anti join base using (site_id, oi) where nba != 'L'
"""

HISTORY = f"""
with kept as (
    from {COMPLETE_CHANGES} qualify change_id = max(change_id) over (partition by site_id, oi, changed_at)),
periods as (
    select *, lead(changed_at) over w as valid_to, lead(nba) over w as ended_by
    from kept window w as (partition by site_id, oi order by changed_at))
select site_id, oi, (row_number() over (partition by site_id, oi order by changed_at))::int as version_no, change_id,
    changed_at as valid_from, valid_to, ended_by, stn, hnr, adz, pot
from periods where nba != 'L'
"""
