"""Reference model for table row counts after all imports have run."""

from collections import Counter

from tests.models import addresses, categories, districts, responses
from tests.support.data import DataFolder


def row_counts_after_refresh(data: DataFolder) -> list[tuple]:
    streets = addresses.streets(data, districts.districts_after_import(data))
    site_ids = {
        "districts": [
            district.site_id for district in districts.districts_after_import(data)
        ],
        "localities": [site_id for site_id, _ in addresses.localities(data)],
        "streets": [street[0] for street in streets],
        "addresses": [street[0] for street in streets for _ in range(street[3])],
        "boundary": list(responses.valid_boundaries(data)),
        "areas": [
            area.site_id
            for area in responses.upserted_areas(
                data, responses.get_latest_responses(data).values()
            )
        ],
        "categories": [row[0] for row in categories.simulate_sync(data)[0]],
        "responsibilities": [row[0] for row in categories.simulate_sync(data)[1]],
    }
    return [
        (site_id, table, count)
        for table in site_ids
        for site_id, count in Counter(site_ids[table]).items()
    ]
