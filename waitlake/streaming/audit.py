"""Streaming audit that records a verdict for each refetched response as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waitlake.operators.audit import response_verdicts
from waitlake.operators.days import distinct_days
from waitlake.operators.skew import join_lookup
from waitlake.schemas import STORE_DAY_KEY
from waitlake.session import materialize
from waitlake.sources.lake import Lake
from waitlake.streaming.batches import BatchLog, start

_VERDICT_SCHEMA = (
    "arrival BIGINT, store_id BIGINT, obs_date DATE, stored_rows BIGINT, verdict STRING"
)


def get_verdict_log(lake: Lake) -> BatchLog:
    return BatchLog(lake.spark, lake.path("audit_log"), _VERDICT_SCHEMA)


def follow_audits(
    lake: Lake, audit_responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append one verdict per response to the audit log. Each micro-batch reads only the store-days it audits."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = materialize(batch_df.select(*STORE_DAY_KEY).distinct())
        stored_df = join_lookup(
            lake.daily.read(distinct_days(keys_df)), keys_df, STORE_DAY_KEY, "left_semi"
        )
        get_verdict_log(lake).append(response_verdicts(stored_df, batch_df), batch_id)

    return start(lake, "audit", audit_responses, process_batch, every)
