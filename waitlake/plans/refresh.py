"""Refresh the store list from landed region and store responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from waitlake.operators import catalog
from waitlake.plans.reports import log
from waitlake.session import materialize
from waitlake.sources.lake import Lake

_MAX_LOGGED_REGIONS = 20


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. The store list is written only when the outcome is ``replaced``.

    ``aborted``     the source returned no regions
    ``no_stores``   the source returned regions but no stores
    ``incomplete``  a region failed and partial lists are not allowed
    ``unchanged``   the snapshot matches the existing list
    ``replaced``    the list was overwritten with the snapshot
    """

    outcome: str
    n_records: int
    failed_regions: DataFrame

    @property
    def succeeded(self) -> bool:
        return self.outcome in ("replaced", "unchanged")


def refresh_store_list(
    lake: Lake,
    region_payloads: DataFrame,
    store_payloads: DataFrame,
    allow_partial: bool = True,
) -> RefreshResult:
    """Overwrite the store list with the latest refresh's snapshot, if it is non-empty and differs from the list.

    With ``allow_partial``, stores in regions whose request failed are dropped from the list. All failed regions are
    written to the lake's ``failed_regions`` table. A missing or unreadable store list counts as different.
    """
    lake.stores.finish_stopped_write()
    regions, stores = catalog.filter_to_latest_refresh(region_payloads, store_payloads)
    snapshot = materialize(
        catalog.as_store_list(catalog.store_records(regions, stores))
    )
    failed_regions = materialize(
        catalog.failed_regions(regions, stores).select(*lake.failed_regions.columns)
    )
    n_records = snapshot.count()
    failed_sample = [
        row.requested_region
        for row in failed_regions.orderBy("requested_region").take(_MAX_LOGGED_REGIONS)
    ]
    if failed_sample:
        lake.failed_regions.write(failed_regions.hint("rebalance"))
        log.warning(
            "Regions failed, such as %s. All are in %s",
            ", ".join(failed_sample),
            lake.failed_regions.path,
        )

    if not n_records:
        outcome = (
            "aborted" if catalog.requested_regions(regions).isEmpty() else "no_stores"
        )
        log.error(
            "The source sent no %s. The store list is kept.",
            "regions" if outcome == "aborted" else "stores",
        )
    elif failed_sample and not allow_partial:
        outcome = "incomplete"
    elif catalog.same_store_list(lake.stores.read_or_empty(), snapshot):
        outcome = "unchanged"
    else:
        lake.stores.replace(snapshot)
        outcome = "replaced"
    log.info("Store list: %s, %d records received", outcome, n_records)
    return RefreshResult(outcome, n_records, failed_regions.select("requested_region"))


def rebuild_store_history(
    lake: Lake, region_payloads: DataFrame, store_payloads: DataFrame
) -> None:
    """Rebuild the store version history table from all refreshes."""
    records = materialize(catalog.store_records(region_payloads, store_payloads))
    lake.store_history.replace(catalog.store_history(records, region_payloads))
