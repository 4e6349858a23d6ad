"""Deterministic fixed-size sampling. A row's sort key depends only on the seed and the row's own values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.operators.skew import top_per_key
from waitlake.schemas import STORE_DAY_KEY


def _sampling_hash(seed: int, *columns: str) -> Column:
    """Return a pseudorandom sort key: the MD5 of the seed and values joined by ``|``, with nulls as empty strings."""
    string_values = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns
    )
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *string_values))


def sample_days(days: DataFrame, n_days: int, seed: int) -> DataFrame:
    return (
        days.select("obs_date").orderBy(_sampling_hash(seed, "obs_date")).limit(n_days)
    )


def sample_stores_per_day(stored: DataFrame, n_stores: int, seed: int) -> DataFrame:
    """Sample from each day's distinct (id, name, region) rows. A store saved under two names is a candidate twice."""
    columns = ["obs_date", "store_id", "store_name", "region"]
    order = [_sampling_hash(seed, *columns), "store_id", "store_name", "region"]
    return top_per_key(
        stored.select(*columns).distinct(), ["obs_date"], order, n_stores, "draw_no"
    ).drop("draw_no")


def sample_store_days(store_days: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a uniform sample without replacement. Each task keeps only its local top ``size`` rows."""
    return store_days.orderBy(
        F.xxhash64(F.lit(seed), *STORE_DAY_KEY), *STORE_DAY_KEY
    ).limit(size)
