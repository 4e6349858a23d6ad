"""Audit stored rows against the source and repair the store-days that fail."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.functions.columns import or_zero
from waitlake.operators import audit, sampling
from waitlake.operators.coverage import distinct_store_days
from waitlake.operators.days import days_to_df, distinct_days, obs_date_in
from waitlake.plans.reports import log, report
from waitlake.schemas import STORE_DAY_KEY
from waitlake.session import materialize
from waitlake.sources.daily_table import to_table_schema
from waitlake.sources.lake import Lake
from waitlake.sources.tables import no_rows

_SAMPLE_VERDICTS_SCHEMA = (
    "obs_date DATE, store_id BIGINT, store_name STRING, region STRING, stored_rows BIGINT, source_rows BIGINT, "
    "verdict STRING, first_pos INT, first_column STRING, stored_value STRING, source_value STRING"
)
_MIN_ARRIVAL = -(2**63)


@dataclass(frozen=True)
class Audit:
    """Audit verdicts and their summary counts. Skipped days count as neither passed nor failed.

    ``all_clear`` is true only if at least one store-day was tested and none failed.
    """

    verdicts: DataFrame
    n_tested: int
    n_passed: int
    n_failed: int
    all_clear: bool


def _build_audit_result(verdicts: DataFrame) -> Audit:
    verdicts = materialize(verdicts)
    counts = (
        verdicts.filter(F.col("verdict") != "skipped")
        .agg(*audit.verdict_aggregates())
        .first()
    )
    result = Audit(
        verdicts,
        counts.n_tested,
        counts.n_passed,
        counts.n_failed,
        counts.all_clear and counts.n_tested > 0,
    )
    if not result.n_tested:
        log.warning("Audit: nothing was tested")
    elif result.all_clear:
        log.info("Audit: all clear, %d store-days tested and passed", result.n_tested)
    else:
        log.warning(
            "Audit: %d tested, %d passed, %d failed",
            result.n_tested,
            result.n_passed,
            result.n_failed,
        )
    return result


def audit_everything(stored: DataFrame, audit_responses: DataFrame) -> Audit:
    """Audit every stored store-day against the source."""
    return _build_audit_result(
        audit.verdicts(stored, audit.decode_audit_answers(audit_responses, stored))
    )


def audit_sample(
    days: DataFrame,
    read_days: Callable[[set[date]], DataFrame],
    audit_responses: DataFrame,
    n_days: int = 5,
    n_stores: int = 10,
    seed: int = 0,
) -> Audit:
    """Audit a sample of ``n_days`` from ``days``, with ``n_stores`` stores per day. ``seed`` makes it reproducible.

    ``read_days`` returns the readable rows of the sampled days. A sampled day with none is reported as ``skipped``.
    """
    sampled_days = distinct_days(sampling.sample_days(days, n_days, seed))
    if not sampled_days:
        log.error("There are no stored days to audit.")
        return Audit(
            no_rows(days.sparkSession, _SAMPLE_VERDICTS_SCHEMA),
            0,
            0,
            0,
            all_clear=False,
        )
    stored = read_days(sampled_days)
    sample = materialize(sampling.sample_stores_per_day(stored, n_stores, seed))
    unreadable_days = sorted(sampled_days - distinct_days(sample))
    for day in unreadable_days:
        log.warning("Audit: skipping %s, which cannot be read", day)

    verdicts = audit.verdicts_for_store_days(
        sample, stored, audit_responses.filter(obs_date_in(sampled_days))
    )
    tested = sample.join(verdicts, ["obs_date", "store_id"])
    skipped = days_to_df(days.sparkSession, unreadable_days).withColumn(
        "verdict", F.lit("skipped")
    )
    return _build_audit_result(tested.unionByName(skipped, allowMissingColumns=True))


def audit_lake_sample(
    lake: Lake, audit_responses: DataFrame, **sample_options: int
) -> Audit:
    """Run ``audit_sample`` on the lake's daily table, reading only the sampled partitions."""
    days = days_to_df(lake.spark, lake.daily.days())
    return audit_sample(
        days,
        lambda sampled_days: lake.daily.read(sampled_days, skip_unreadable=True),
        audit_responses,
        **sample_options
    )


def estimate_failure_rate(
    stored: DataFrame, audit_responses: DataFrame, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate the store-day failure rate from a uniform sample. A size of 1000 gives a standard error below 0.016."""
    store_days = materialize(distinct_store_days(stored))
    sample = materialize(sampling.sample_store_days(store_days, size, seed))
    return (
        audit.verdicts_for_store_days(sample, stored, audit_responses)
        .agg(*audit.verdict_aggregates())
        .select(
            store_days.agg(F.count("*")).scalar().alias("n_store_days"),
            F.col("n_tested").alias("n_sampled"),
            "n_failed",
            F.try_divide("n_failed", "n_tested").alias("failure_rate"),
        )
    )


def repair_store_days(
    lake: Lake, audit_responses: DataFrame, superseded_arrival: int | None = None
) -> DataFrame:
    """Delete store-days for which the source has no data, and overwrite mismatched ones with the source rows.

    Unaffected partitions are not rewritten. Returns one row per changed store-day, with its row counts before the
    repair and as read back afterwards.

    Each repaired store-day gets a watermark: the latest arrival among its old rows, or ``superseded_arrival`` if that
    is greater. Later ingests ignore responses up to and including the watermark. Newer ones still take precedence.
    """
    table = lake.daily
    audited = table.read(distinct_days(audit_responses))
    changes = materialize(
        audit.repairs(audited, audit.decode_audit_answers(audit_responses, audited))
    )
    repair_plan = report(
        "Repairing",
        changes.groupBy("obs_date", "action").agg(F.count("*").alias("n_stores")),
    )
    affected_days = {change["obs_date"] for change in repair_plan.rows}
    if affected_days:
        deleted = changes.filter(F.col("action") == "deleted")
        emptied_days = affected_days - {
            change["obs_date"]
            for change in repair_plan.rows
            if change["action"] == "replaced"
        }
        if emptied_days:
            emptied_days -= distinct_days(
                distinct_store_days(table.read(emptied_days)).join(
                    deleted, STORE_DAY_KEY, "left_anti"
                )
            )
        latest_arrivals = (
            table.read(affected_days)
            .groupBy(*STORE_DAY_KEY)
            .agg(F.max("arrival").alias("arrival"))
        )
        watermark = F.greatest(
            "arrival", F.lit(superseded_arrival), F.lit(_MIN_ARRIVAL)
        )
        lake.repairs.add(
            latest_arrivals.join(changes, STORE_DAY_KEY, "left_semi").withColumn(
                "superseded_arrival", watermark
            )
        )
        table.write_arranged(
            to_table_schema(audit.apply_repairs(table.read(affected_days), changes)),
            emptied_days,
        )

    after_repair = table.read(affected_days).groupBy(*STORE_DAY_KEY)
    after_repair = after_repair.agg(
        F.count("*").alias("rows_after"), F.sum("wait_data").alias("wait_sum_after")
    )
    return changes.join(after_repair, STORE_DAY_KEY, "left").select(
        "obs_date",
        "store_id",
        "action",
        F.col("stored_rows").alias("rows_before"),
        or_zero("rows_after"),
        "wait_sum_after",
    )
