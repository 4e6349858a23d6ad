"""Helpers for sets of dates, which are small enough to collect to the driver and use for partition pruning."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_day(text: str) -> date | None:
    """Parse a date in strict ``yyyy-mm-dd`` format, returning None for any other string."""
    try:
        day = date.fromisoformat(text)
    except ValueError:
        return None
    return day if day.isoformat() == text else None


def distinct_days(rows: DataFrame) -> set[date]:
    return {
        row.obs_date for row in rows.select("obs_date").dropna().distinct().collect()
    }


def days_to_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Convert ``days`` to a DataFrame with a single ``obs_date`` column."""
    literals = _date_literals(days)
    return spark.sql(
        f"SELECT explode(CAST(array({literals}) AS ARRAY<DATE>)) AS obs_date"
    )


def obs_date_in(days: Iterable[date]) -> Column:
    """Build a predicate that restricts ``obs_date`` to ``days`` and supports partition pruning."""
    literals = _date_literals(days)
    return F.expr(f"obs_date IN ({literals})") if literals else F.lit(False)


def _date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(days))
