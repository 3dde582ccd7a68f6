"""Reference implementations of category sheet parsing and the row-by-row category sync."""

import re
from copy import copy
from functools import cache
from types import SimpleNamespace

from tests.models.basics import normalize_name, read_records, transliterate, strip
from tests.models.responses import parse_xml, get_text
from tests.support.data import DataFolder, group_by


@cache
def org_units(data: DataFolder) -> dict[tuple, tuple]:
    units = {}
    for response in sorted(
        data.rows("directory_responses"),
        key=lambda row: (row.fetched_at, row.lookup_id),
    ):
        root = parse_xml((response.body or b"").decode("latin-1"))
        names = (
            [strip(get_text(node)) for node in root.getElementsByTagName("BEZEICHNUNG")]
            if root
            else []
        )
        if response.http_status == 200 and names and names[0]:
            units[response.region_id, response.request_id] = (
                names[0],
                response.lookup_id,
            )
    return units


def _parse_entries(row: SimpleNamespace, lookup_unit_name) -> list[SimpleNamespace]:
    parts = re.split(r"\| ?", row.request_ids or row.responsible or "")
    while parts and not parts[-1]:
        parts.pop()
    entries = []
    for part in parts:
        name_or_id, semicolon, raw_context = part.partition(";")
        context = raw_context.removeprefix(" ") if semicolon else None
        name = (
            lookup_unit_name(strip(name_or_id))
            if row.request_ids
            else strip(name_or_id)
        )
        key = name and re.sub(
            "_+", "_", re.sub("[ ,/]", "_", transliterate(name.lower()))
        )
        assignee = None if key is None else key + semicolon + (context or "")
        entries.append(
            SimpleNamespace(name=name, context=context, key=key, assignee=assignee)
        )
    return entries


def _find_violations(rows: list) -> set[tuple]:
    violations, name_by_key = set(), {}
    for row in rows:
        checks = [("missing_name", row.name is None)]
        if not row.typ:
            checks.append(("no_parent", not row.main))
            checks.append(
                ("missing_responsible", row.responsible is None and not row.request_ids)
            )
        for entry in row.entries:
            checks += [
                (
                    "missing_responsible" if entry.context is None else "empty_key",
                    entry.name == "",
                ),
                ("unresolved_request", entry.name is None),
                ("bad_context", ";" in (entry.context or "")),
                (
                    "key_collision",
                    name_by_key.setdefault(entry.key, entry.name) != entry.name,
                ),
            ]
        violations |= {(row.number, rule) for rule, failed in checks if failed}
    return violations


@cache
def sheets(data: DataFolder) -> list[SimpleNamespace]:
    """Return all sheets in upload order, each with its parsed ``rows``, ``subs`` and ``violations``."""
    region_by_site = {site.site_id: site.region_id for site in data.rows("sites")}
    result = []
    for sheet in sorted(
        data.rows("category_sheets"), key=lambda row: (row.uploaded_at, row.sheet_id)
    ):
        try:
            records = read_records(sheet.file_bytes.decode("utf-8-sig"), ",")
        except UnicodeDecodeError:
            records = None

        def lookup_unit_name(
            request_id: str, region_id=region_by_site.get(sheet.site_id)
        ) -> str | None:
            return org_units(data).get((region_id, request_id), [None])[0]

        rows, parent_row = [], None
        for row_number, record in enumerate((records or [])[1:], 1):
            name, category_type, responsible, request_ids, detail = (
                record + [None] * 5
            )[:5]
            row = SimpleNamespace(
                number=row_number,
                name=strip(name),
                typ=strip(category_type) or None,
                responsible=strip(responsible),
                request_ids=strip(request_ids) or None,
                detail=strip(detail or "keine"),
            )
            row.main, row.entries = (
                (None, [])
                if row.typ
                else (parent_row, _parse_entries(row, lookup_unit_name))
            )
            parent_row = row if row.typ else parent_row
            rows.append(row)
        violations = {(0, "unreadable")} if records is None else _find_violations(rows)
        subcategories = [row for row in rows if not row.typ]
        result.append(
            SimpleNamespace(
                **vars(sheet), rows=rows, subs=subcategories, violations=violations
            )
        )
    return result


def sheet_rows(data: DataFolder) -> list[tuple]:
    return [
        (s.sheet_id, r.number, s.site_id, bool(r.typ), r.main and r.main.number)
        + (r.name, r.typ, r.responsible, r.request_ids, r.detail)
        for s in sheets(data)
        for r in s.rows
    ]


def active_sheets(data: DataFolder) -> list[SimpleNamespace]:
    return [
        sheet
        for sheet in {sheet.site_id: sheet for sheet in sheets(data)}.values()
        if not sheet.violations
    ]


def get_category_path(row: SimpleNamespace) -> tuple:
    return row.main.typ.lower(), row.main.name.lower(), row.name.lower()


def _get_or_create_categories(tree: dict, site_id: int, row: SimpleNamespace) -> int:
    """Get or create the parent and child categories for a subcategory row, and return the child's ID."""
    category_type, parent_name, child_name = get_category_path(row)
    parent_ids = [
        i
        for i, c in tree.items()
        if c.typ
        and (c.typ.lower(), normalize_name(c.category_name))
        == (category_type, parent_name)
    ]
    child_ids = [
        i
        for i, c in tree.items()
        if c.parent_id in parent_ids and normalize_name(c.category_name) == child_name
    ]

    def insert_category(parent_id: int | None, new_type: str | None) -> int:
        new_id = max(tree, default=0) + 1
        tree[new_id] = SimpleNamespace(
            site_id=site_id, category_id=new_id, parent_id=parent_id, typ=new_type
        )
        return new_id

    if child_ids:
        return min(child_ids)
    root_ids = [i for i in parent_ids if tree[i].parent_id is None]
    return insert_category(
        min(root_ids) if root_ids else insert_category(None, category_type), None
    )


@cache
def simulate_sync(data: DataFolder, runs: int = 1) -> tuple[list[tuple], list[tuple]]:
    """Return the category and responsibility rows after running the sync ``runs`` times."""
    categories_by_site = group_by(
        map(copy, data.rows("categories")), lambda category: category.site_id
    )
    existing_responsibilities = group_by(
        data.rows("responsibilities"), lambda row: (row.site_id, row.category_id)
    )
    assignees_by_category = {
        key: [row.assignee for row in rows]
        for key, rows in existing_responsibilities.items()
    }
    for sheet in active_sheets(data) * runs:
        tree = {
            category.category_id: category
            for category in categories_by_site[sheet.site_id]
        }
        for category in tree.values():
            category.deleted = True
        for row in sheet.subs:
            child = tree[_get_or_create_categories(tree, sheet.site_id, row)]
            for category, source in ((tree[child.parent_id], row.main), (child, row)):
                category.category_name, category.detail, category.deleted = (
                    source.name,
                    source.detail,
                    False,
                )
            assignees_by_category[sheet.site_id, child.category_id] = [
                entry.assignee for entry in row.entries
            ]
        categories_by_site[sheet.site_id] = list(tree.values())
    return (
        [
            tuple(vars(category).values())
            for categories in categories_by_site.values()
            for category in categories
        ],
        [
            (*key, assignee)
            for key, assignees in assignees_by_category.items()
            for assignee in assignees
        ],
    )


def catalogue(data: DataFolder) -> list[tuple]:
    """Return the site, path, sheet, detail and assignees of every subcategory in each site's latest valid sheet."""
    latest_by_site = {
        sheet.site_id: sheet for sheet in sheets(data) if not sheet.violations
    }
    return [
        (
            sheet.site_id,
            *path,
            sheet.sheet_id,
            row.detail,
            "|".join(entry.assignee for entry in row.entries),
        )
        for sheet in latest_by_site.values()
        for path, row in {get_category_path(row): row for row in sheet.subs}.items()
    ]
