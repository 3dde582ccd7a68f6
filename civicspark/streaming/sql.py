"""DuckDB reference queries for the expected final state of the change feed streams, used by the tests."""

from civicspark.plans.addresses.sql import (
    STREET_SORT_ORDER,
    COMPLETE_CHANGES,
    MERGED_ADDRESSES,
    linestring,
    with_numeric_columns,
)

CURRENT_OBJECTS = f"""
select site_id, oi, change_id, changed_at, nba = 'L' as deleted, stn, house_number, adz, pot, x, y
from {with_numeric_columns(COMPLETE_CHANGES)}
qualify row_number() over (partition by site_id, oi order by changed_at desc, change_id desc) = 1
"""

CURRENT_STREET_LINES = f"""
select site_id, pot, stn, count(*) as n_addresses, {linestring(STREET_SORT_ORDER)} as line_ewkt
from {with_numeric_columns(f"({MERGED_ADDRESSES})")}
where pot is not null and stn is not null group by site_id, pot, stn
"""

DAILY_CHANGE_COUNTS = """
select site_id, make_timestamp(epoch_us(changed_at))::date as change_date,
    count(*) filter (nba = 'N') as n_new,
    count(*) filter (nba = 'A') as n_altered,
    count(*) filter (nba = 'L') as n_deleted,
    count(*) filter (nba is null or nba not in ('N', 'A', 'L')) as n_other,
    count(*) filter (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) as n_late
from (select distinct * from address_changes) where changed_at is not null group by all
"""
