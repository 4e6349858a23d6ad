"""Logging and summary reports for jobs."""

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger("waitlake")


class Report(NamedTuple):
    """A snapshot of a logged summary, unaffected by later writes."""

    frame: DataFrame
    rows: list[dict[str, Any]]


def report(title: str, summary: DataFrame, level: int = logging.INFO) -> Report:
    """Collect a summary to the driver and log it. It should have at most a few rows per calendar day."""
    table = summary.toArrow()
    rows = sorted(table.to_pylist(), key=lambda row: list(map(str, row.values())))
    for row in rows:
        log.log(
            level,
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.items()),
        )
    return Report(summary.sparkSession.createDataFrame(table, summary.schema), rows)
