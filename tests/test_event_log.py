"""Use the Spark event log to verify what a CLI command scans across all of its jobs."""

import json
import os
import subprocess
import sys
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import waitlake
from tests.builders import body, populate_lake, make_response, write_tables


def capture_event_log(command: list[str], log_dir: Path) -> list[dict]:
    """Run a CLI command in a subprocess and return its parsed Spark event log."""
    log_dir.mkdir()
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    conf_args = " ".join(f"--conf {key}={value}" for key, value in spark_conf.items())
    env = os.environ | {
        "PYSPARK_SUBMIT_ARGS": f"--master local[2] {conf_args} pyspark-shell"
    }
    project_root = Path(waitlake.__file__).parent.parent
    subprocess.run(
        [sys.executable, "-m", "waitlake", *command],
        cwd=project_root,
        env=env,
        check=True,
        timeout=600,
    )
    (log_file,) = log_dir.glob("local-*")
    return [json.loads(line) for line in log_file.read_text().splitlines()]


def iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from iter_plan_nodes(child)


def get_scan_metrics(events: list[dict]) -> list[tuple[str, str, int]]:
    """Return the location, read schema and output row count of each file scan."""
    row_counts, scans = Counter(), {}
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd":
            for metric in event["Task Info"]["Accumulables"]:
                if metric["Name"] == "number of output rows":
                    row_counts[metric["ID"]] += int(metric["Update"])
        for node in (
            iter_plan_nodes(event["sparkPlanInfo"]) if "sparkPlanInfo" in event else []
        ):
            if "Location" in node["metadata"]:
                scans |= {
                    metric["accumulatorId"]: node["metadata"]
                    for metric in node["metrics"]
                }
    return [
        (scan["Location"], scan["ReadSchema"], row_counts[acc_id])
        for acc_id, scan in scans.items()
        if acc_id in row_counts
    ]


def test_ingest_fully_scans_affected_partition_once_and_skips_others(lake, tmp_path):
    populate_lake(
        lake,
        rows=[
            (2, day_num, f"10:{minute}", 5)
            for day_num in (1, 2, 3)
            for minute in range(50)
        ],
    )
    data_dir = write_tables(
        tmp_path, payloads=[make_response(1, 1, 2, 2, body(["10:00"], [1]))]
    )
    scans = get_scan_metrics(
        capture_event_log(
            ["ingest", lake.root, f"{data_dir}/payloads.parquet"], tmp_path / "events"
        )
    )

    def count_scanned_rows(path: str, column: str = "") -> int:
        return sum(
            n_rows
            for location, read_schema, n_rows in scans
            if path in location and column in read_schema
        )

    assert count_scanned_rows("daily/obs_date=2024-03-02", "wait_data") == 50
    assert count_scanned_rows("daily/_pending", "wait_data") == 51
    assert (
        count_scanned_rows("obs_date=2024-03-01")
        == count_scanned_rows("obs_date=2024-03-03")
        == 0
    )
    assert count_scanned_rows("payloads.parquet") == 1
