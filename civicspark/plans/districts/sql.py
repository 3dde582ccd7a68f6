"""Reference DuckDB SQL for the district queries. The tests compare the Spark results against these."""

_EDGES = """(
    select site_id, district_id, polygon_no, ring_no, ring[1] as origin,
        unnest(ring[:-2]) as a, unnest(ring[2:]) as b
    from (
        select *, unnest(rings) as ring, generate_subscripts(rings, 1) as ring_no
        from (select *, unnest(geom) as rings, generate_subscripts(geom, 1) as polygon_no from districts)))"""
_EDGE_LENGTH = "sqrt(pow(b.x - a.x, 2) + pow(b.y - a.y, 2))"

DISTRICT_METRICS = f"""
with rings as (
    select site_id, district_id, polygon_no, ring_no, sum({_EDGE_LENGTH}) as length,
        abs(sum((a.x - origin.x) * (b.y - origin.y) - (b.x - origin.x) * (a.y - origin.y))) / 2 as area
    from {_EDGES} group by all),
totals as (
    select site_id, district_id, count(*) filter (ring_no > 1) as holes, sum(length) as length,
        sum(if(ring_no = 1, area, -area)) as area
    from rings group by all)
select site_id, district_id, len(geom)::int as n_polygons,
    if(geom is null, null, coalesce(holes, 0))::int as n_holes,
    if(geom is null, null, coalesce(area, 0)) as area_m2,
    if(geom is null, null, coalesce(length, 0)) as perimeter_m,
    (select count(*) from raw_addresses l where l.site_id = d.site_id and l.pot = d.district_name) as n_lines,
    if(area >= 1, (select count(*) from raw_addresses l where l.site_id = d.site_id and l.pot = d.district_name)
        * 1e6 / area, null) as lines_per_km2
from districts d left join totals using (site_id, district_id)
"""

NEIGHBOURS = f"""
with edges as (select distinct site_id, district_id, least(a, b) as a, greatest(a, b) as b from {_EDGES} where a != b)
select e.site_id, e.district_id, o.site_id as other_site_id, o.district_id as other_district_id,
    count(*) as n_edges, sum({_EDGE_LENGTH}) as border_m
from edges e join edges o using (a, b)
where (e.site_id, e.district_id) < (o.site_id, o.district_id)
group by all
"""

EXPORTED_GEOMETRIES = """
select source_table, site_id, object_id, object_name,
    'SRID=25833;MULTIPOLYGON' || if(len(geom) = 0, ' EMPTY', '(((' || array_to_string([
        array_to_string([array_to_string([printf('%.3f %.3f', v.x, v.y) for v in ring], ',') for ring in rings], '),(')
        for rings in geom], ')),((') || ')))') as geom_ewkt
from (
    select 'districts' as source_table, site_id, district_id as object_id, district_name as object_name, geom
    from districts
    union all
    select 'areas', site_id, area_id, area_name, geom from areas)
"""
