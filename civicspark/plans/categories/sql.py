"""Reference DuckDB SQL for the category queries. The tests compare the Spark results against these."""

ROUTING_CATALOGUE = """
select c.site_id, c.category_id, c.parent_id, p.typ, p.category_name as main_name, c.category_name as sub_name,
    c.deleted is not true and p.deleted is not true as is_live, count(r.assignee)::int as n_assignees,
    string_agg(r.assignee, '|' order by r.assignee) as assignees
from categories c
join categories p on p.site_id = c.site_id and p.category_id = c.parent_id
left join (select distinct * from responsibilities) r on r.site_id = c.site_id and r.category_id = c.category_id
group by all
"""

TREE_VIOLATIONS = """
with live as (from categories where deleted is not true)
select site_id, category_id, 'missing_parent' as rule from categories c
where parent_id is not null
    and not exists (from categories p where p.site_id = c.site_id and p.category_id = c.parent_id)
union all
select site_id, category_id, 'deleted_parent' from live c
where exists (from categories p where p.site_id = c.site_id and p.category_id = c.parent_id and p.deleted)
union all
select site_id, category_id, 'no_responsible'
from live anti join (from responsibilities where assignee is not null) using (site_id, category_id)
where parent_id is not null
union all
select site_id, category_id, 'childless_main' from live p
where parent_id is null and not exists (from live c where c.site_id = p.site_id and c.parent_id = p.category_id)
union all
select site_id, category_id, 'duplicate' from live where category_name is not null
qualify category_id > min(category_id) over (
    partition by site_id, parent_id, lower(typ), lower(trim(category_name, ' ')))
union all
select distinct site_id, category_id, 'unknown_category'
from responsibilities anti join categories using (site_id, category_id)
"""
