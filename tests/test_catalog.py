import json
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import get_file_mtimes, frame, values
from waitlake.operators.lineage import connected_components
from waitlake.plans.refresh import refresh_store_list

EXISTING_STORES = [(1, "a", "north", " x"), (2, "b", "south", None)]


def refresh(lake, regions, stores_by_region, **options):
    """Refresh the store list from mock responses. A region mapped to None simulates a failed request."""

    def make_stores_body(stores):
        records = [
            dict(zip(["id", "name", "region", "address"], store), seats=9)
            for store in stores or []
        ]
        return None if stores is None else json.dumps({"stores": records})

    region_payloads = frame(
        lake.spark,
        "region_payloads",
        [(1, datetime(2024, 3, 1), 200, json.dumps({"regions": regions}))],
    )
    rows = [
        (arrival, 1, region, 200, make_stores_body(stores))
        for arrival, (region, stores) in enumerate(stores_by_region.items())
    ]
    return refresh_store_list(
        lake, region_payloads, frame(lake.spark, "store_payloads", rows), **options
    )


@pytest.mark.parametrize(
    "outcome, regions, answers",
    [
        ("aborted", [], {"north": EXISTING_STORES[:1]}),
        ("no_stores", ["north"], {"north": []}),
        (
            "incomplete",
            ["north", "south"],
            {"north": EXISTING_STORES[:1], "south": None},
        ),
        (
            "unchanged",
            ["north"],
            {"north": [(2, "b", "south", ""), EXISTING_STORES[0]]},
        ),
    ],
)
def test_refresh_guards_prevent_overwrite(spark, lake, outcome, regions, answers):
    lake.stores.replace(frame(spark, "stores", EXISTING_STORES))
    mtimes_before = get_file_mtimes(lake.stores.path)
    assert refresh(lake, regions, answers, allow_partial=False).outcome == outcome
    assert get_file_mtimes(lake.stores.path) == mtimes_before


def test_refresh_reports_failed_region_and_drops_its_stores(spark, lake, caplog):
    lake.stores.replace(frame(spark, "stores", EXISTING_STORES))
    result = refresh(
        lake, ["north", "south"], {"north": EXISTING_STORES[:1], "south": None}
    )
    assert (result.outcome, values(result.failed_regions)) == ("replaced", [("south",)])
    assert values(lake.stores.read()) == EXISTING_STORES[:1]
    assert "south" in caplog.text


def test_every_failed_region_is_recorded(lake):
    failed_regions = [f"region {i:02}" for i in range(25)]
    refresh(lake, ["north", *failed_regions], {"north": EXISTING_STORES})
    assert values(lake.failed_regions.read()) == [
        (region, 1) for region in failed_regions
    ]


@pytest.mark.parametrize("old_file", [None, b'\xff"made-up damage\n\x00,1'])
def test_missing_or_corrupt_store_list_is_replaced(lake, old_file):
    if old_file:
        Path(lake.stores.folder).mkdir(parents=True)
        Path(lake.stores.folder, "part-0.csv").write_bytes(old_file)
    assert refresh(lake, ["north"], {"north": EXISTING_STORES}).outcome == "replaced"
    assert values(lake.stores.read()) == EXISTING_STORES


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(1000), 400)
    chain, star = nodes[:100], nodes[100:]
    edges = [
        (max(edge), min(edge))
        for edge in [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )
    assert (
        values(connected_components(frame(spark, "high BIGINT, low BIGINT", edges)))
        == expected
    )
