"""Column groups and explicit schemas. The library never relies on schema inference."""

# Announced and actual wait times in whole minutes, followed by counts of tickets called and issued.
WAIT_COLUMNS = ["wait_data", "actual_wait_data"]
TICKET_COUNT_COLUMNS = ["calls_data", "new_tickets_data"]
METRICS = WAIT_COLUMNS + TICKET_COUNT_COLUMNS

STORE_DAY_KEY = ["store_id", "obs_date"]
READING_KEY = ["store_id", "obs_date", "obs_time"]
REQUEST_KEY = ["store_id", "chunk_start", "chunk_end"]
STORE_TEXT_COLUMNS = ["store_name", "region", "address"]
STORE_COLUMNS = ["store_id", *STORE_TEXT_COLUMNS]

_READING_SCHEMA = (
    "region STRING, store_id BIGINT, store_name STRING, obs_time STRING, "
    "wait_data BIGINT, actual_wait_data BIGINT, calls_data DOUBLE, new_tickets_data DOUBLE"
)

STORES_SCHEMA = "store_id BIGINT, store_name STRING, region STRING, address STRING"
OPEN_DATES_SCHEMA = "store_id BIGINT, earliest_date DATE"
OBSERVATIONS_SCHEMA = f"row_no BIGINT, obs_date DATE, {_READING_SCHEMA}"
PAYLOADS_SCHEMA = (
    "arrival BIGINT, store_id BIGINT, chunk_start DATE, chunk_end DATE, "
    "fetched_at TIMESTAMP_NTZ, status INT, body STRING"
)
AUDIT_PAYLOADS_SCHEMA = "arrival BIGINT, store_id BIGINT, obs_date DATE, fetched_at TIMESTAMP_NTZ, status INT, body STRING"
REGION_PAYLOADS_SCHEMA = (
    "refresh_id BIGINT, fetched_at TIMESTAMP_NTZ, status INT, body STRING"
)
STORE_PAYLOADS_SCHEMA = "arrival BIGINT, refresh_id BIGINT, requested_region STRING, status INT, body STRING"
LEGACY_FILES_SCHEMA = "file_path STRING, content STRING"
DAY_FILES_SCHEMA = "file_name STRING, modified_at TIMESTAMP_NTZ"
CRAWL_RUNS_SCHEMA = "run_id BIGINT, started_at TIMESTAMP_NTZ, start_date STRING, end_date STRING, chunk_days INT, scan_mode STRING"

INPUT_TABLE_SCHEMAS = {
    "stores": STORES_SCHEMA,
    "open_dates": OPEN_DATES_SCHEMA,
    "observations": OBSERVATIONS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "audit_payloads": AUDIT_PAYLOADS_SCHEMA,
    "region_payloads": REGION_PAYLOADS_SCHEMA,
    "store_payloads": STORE_PAYLOADS_SCHEMA,
    "legacy_files": LEGACY_FILES_SCHEMA,
    "day_files": DAY_FILES_SCHEMA,
    "crawl_runs": CRAWL_RUNS_SCHEMA,
}

DAILY_TABLE_SCHEMA = f"{_READING_SCHEMA}, extra_fields MAP<STRING, STRING>, arrival BIGINT, pos BIGINT, obs_date DATE"
DAILY_COLUMNS = [
    "region",
    "store_id",
    "store_name",
    "obs_time",
    *METRICS,
    "extra_fields",
    "arrival",
    "pos",
    "obs_date",
]

REJECTED_RESPONSES_SCHEMA = f"{PAYLOADS_SCHEMA}, state STRING"
REJECTED_FILES_SCHEMA = f"{LEGACY_FILES_SCHEMA}, state STRING"
FAILED_REGIONS_SCHEMA = "requested_region STRING, refresh_id BIGINT"
REPAIRS_SCHEMA = "store_id BIGINT, obs_date DATE, superseded_arrival BIGINT"
STORE_HISTORY_SCHEMA = (
    "store_id BIGINT, version_no INT, store_name STRING, region STRING, address STRING, "
    "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)
DAY_SKETCHES_SCHEMA = (
    "obs_date DATE, n_rows BIGINT, store_sketch BINARY, key_sketch BINARY"
)
