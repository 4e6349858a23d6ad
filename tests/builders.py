"""Builders for small test tables. All stores, addresses and response bodies are synthetic."""

import json
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waitlake.operators.merge import in_stored_order
from waitlake.schemas import INPUT_TABLE_SCHEMAS


def day(number: int) -> date:
    """Convert a day number to a date, where day 1 is 2024-03-01."""
    return date(2024, 3, 1) + timedelta(days=number - 1)


def build_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts (which may omit columns). ``schema`` is an input table name or DDL."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(schema, rows), INPUT_TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name in INPUT_TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def body(times: list, waits: list | None = None, **members) -> str:
    return json.dumps(
        {"times": times} | ({} if waits is None else {"wait_data": waits}) | members
    )


def make_response(
    arrival: int,
    store_id: int,
    start_day: int,
    end_day: int,
    body_text: str | None,
    status: int | None = 200,
) -> dict:
    """Build a row for the ``payloads`` table, or for ``audit_payloads`` when ``start_day == end_day``."""
    return {
        "arrival": arrival,
        "store_id": store_id,
        "chunk_start": day(start_day),
        "chunk_end": day(end_day),
        "obs_date": day(end_day),
        "fetched_at": datetime(2024, 3, 10) + timedelta(minutes=17 * arrival),
        "status": status,
        "body": body_text,
    }


def make_observation_rows(*rows: tuple) -> list[dict]:
    """Build ``observations`` rows in stored order from ``(store, day, time, metrics...)`` tuples."""
    metrics = ["wait_data", "actual_wait_data", "calls_data", "new_tickets_data"]
    return [
        {
            "row_no": 3 * index,
            "store_id": store_id,
            "obs_date": day(number),
            "obs_time": time,
            "store_name": f"old {store_id}",
            "region": "north",
            **dict(zip(metrics, metric_values)),
        }
        for index, (store_id, number, time, *metric_values) in enumerate(rows)
    ]


def populate_lake(lake, store_ids=(1, 2), rows=()) -> None:
    """Seed the lake with stores and, optionally, observation rows."""
    lake.stores.replace(
        frame(
            lake.spark,
            "stores",
            [(store_id, f"new {store_id}", "north", None) for store_id in store_ids],
        )
    )
    if rows:
        lake.daily.write_days(
            frame(lake.spark, "observations", make_observation_rows(*rows))
        )


def read_daily_rows(lake, days=None) -> list[tuple]:
    """Read the daily table as ``(store, day, time, wait)`` tuples, in stored order within each store-day."""
    rows = sorted(
        in_stored_order(lake.daily.read(days)).collect(),
        key=itemgetter("store_id", "obs_date", "seq"),
    )
    return [
        (row.store_id, (row.obs_date - day(0)).days, row.obs_time, row.wait_data)
        for row in rows
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(folder: str) -> dict[str, int]:
    """Map each data file under ``folder`` to its modification time."""
    return {str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def write_corrupt_file(lake, number: int) -> None:
    """Add a deliberately invalid Parquet file with dummy content to a day's partition."""
    folder = Path(lake.daily.folder(day(number)))
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "part-damaged.parquet").write_text("this is not Parquet")


@contextmanager
def setting(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
