"""Wait prediction models. Each trains on the days before a cutoff and predicts from the cutoff onwards.

All models train on per-store aggregates in a fixed number of passes, and fall back to chain-wide estimates for
stores with little or no history.
"""

import math
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlake.analytics.intraday import RUSH_WAIT_THRESHOLD
from waitlake.functions.dates import is_weekend, iso_weekday
from waitlake.operators.cleaning import cumulative_day_window
from waitlake.schemas import STORE_DAY_KEY
from waitlake.session import materialize

# The source sends this sentinel value, or a negative number, when no wait is available.
PLACEHOLDER_WAIT = 999

AFTERNOON_END_MINUTE = 15 * 60
EVENING_START_MINUTE = 17 * 60

# Prior strength: a store's own bias has the same weight as the chain's once its announced minutes sum to this.
_PRIOR_MINUTES = 100.0
# The logistic function with this slope approximates the standard normal CDF to within 0.01.
_PROBIT_SLOPE = 1.702


def _valid_wait_or_null(col_name: str) -> Column:
    return F.when(
        (F.col(col_name) >= 0) & (F.col(col_name) != PLACEHOLDER_WAIT),
        F.col(col_name).cast("double"),
    )


def predict_actual_waits(waits: DataFrame, cutoff: date) -> DataFrame:
    """Predict actual waits by correcting announced waits for chain-wide hourly bias and per-store bias.

    Placeholders are forward-filled with the store's last valid announced wait of the day.
    """
    filled_quote = F.coalesce(
        F.last(_valid_wait_or_null("wait_data"), ignorenulls=True).over(
            cumulative_day_window()
        ),
        F.lit(0.0),
    )
    training_pairs = waits.filter(F.col("obs_date") < cutoff).select(
        "store_id",
        "hour_of_day",
        _valid_wait_or_null("wait_data").alias("quote"),
        _valid_wait_or_null("actual_wait_data").alias("actual"),
    )
    hourly_totals = materialize(
        training_pairs.dropna()
        .groupBy("store_id", "hour_of_day")
        .agg(F.sum("quote").alias("quote"), F.sum("actual").alias("actual"))
    )

    def estimate_bias(expected: Column) -> Column:
        return (F.sum("actual") + _PRIOR_MINUTES) / (F.sum(expected) + _PRIOR_MINUTES)

    bias_by_hour = dict(
        hourly_totals.groupBy("hour_of_day")
        .agg(estimate_bias(F.col("quote")))
        .collect()
    )
    hour_bias = F.get(
        F.lit([bias_by_hour.get(hour, 1.0) for hour in range(24)]), F.col("hour_of_day")
    )
    bias_by_store = hourly_totals.groupBy("store_id").agg(
        estimate_bias(F.col("quote") * hour_bias).alias("store_bias")
    )
    return (
        waits.filter(F.col("obs_date") >= cutoff)
        .withColumn("quote", filled_quote)
        .join(bias_by_store, "store_id", "left")
        .select(
            *STORE_DAY_KEY,
            F.col("minute").alias("minute_of_day"),
            "wait_data",
            "actual_wait_data",
            (F.col("quote") * hour_bias * F.coalesce("store_bias", F.lit(1.0))).alias(
                "predicted_wait"
            ),
        )
    )


def forecast_hourly_waits(waits: DataFrame, cutoff: date, n_days: int = 7) -> DataFrame:
    """Forecast each store's hourly wait as its historical mean times a weekday factor times a store factor.

    The weekday factor is the chain-wide median over past weeks, so it is robust to holidays. The store factor
    (``habit``) is the store's typical ratio to the chain on weekdays or on weekends. Readings from the cutoff
    onwards only populate ``observed_wait``.
    """
    last_day = cutoff + timedelta(days=n_days - 1)
    hourly_totals = materialize(
        waits.filter(F.col("obs_date") <= last_day)
        .groupBy(*STORE_DAY_KEY, "hour_of_day")
        .agg(
            F.sum(F.col("wait_data").cast("double")).alias("total"),
            F.count("*").alias("n"),
            F.sum(_valid_wait_or_null("wait_data")).alias("genuine_total"),
            F.count(_valid_wait_or_null("wait_data")).alias("genuine_n"),
        )
    )
    history = hourly_totals.filter(F.col("obs_date") < cutoff)
    store_hour_key = ["store_id", "hour_of_day"]
    hourly_means = history.groupBy(*store_hour_key).agg(
        (F.sum("total") / F.sum("n")).alias("baseline_wait"),
        F.try_divide(F.sum("genuine_total"), F.sum("genuine_n")).alias("usual"),
    )
    # Observed and expected wait totals per store-day, covering only the hours that have readings.
    daily_totals = materialize(
        history.join(hourly_means, store_hour_key)
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.sum("genuine_total").alias("seen"),
            F.sum(F.col("usual") * F.col("genuine_n")).alias("usual"),
        )
    )
    chain_factors = daily_totals.groupBy("obs_date").agg(
        F.try_divide(F.sum("seen"), F.sum("usual")).alias("chain")
    )
    factor_by_weekday = dict(
        chain_factors.dropna()
        .groupBy(F.weekday("obs_date"))
        .agg(F.median("chain"))
        .collect()
    )
    weekday_factor = F.get(
        F.lit([factor_by_weekday.get(weekday, 1.0) for weekday in range(7)]),
        F.weekday("obs_date"),
    )

    ratio_to_chain = F.try_divide("seen", F.col("usual") * F.col("chain"))
    weekend = is_weekend(F.col("obs_date"))
    # Safe to broadcast: the chain factors have one row per calendar day.
    store_factors = (
        daily_totals.join(F.broadcast(chain_factors), "obs_date")
        .groupBy("store_id", weekend.alias("weekend"))
        .agg(
            (
                (F.median(ratio_to_chain) * F.count(ratio_to_chain) + 1)
                / (F.count(ratio_to_chain) + 1)
            ).alias("habit")
        )
    )
    observed = hourly_totals.filter(F.col("obs_date") >= cutoff).withColumn(
        "observed_wait", F.col("total") / F.col("n")
    )
    forecast = (
        F.coalesce("usual", F.lit(0.0))
        * weekday_factor
        * F.coalesce("habit", F.lit(1.0))
    )
    return (
        hourly_means.withColumn(
            "obs_date", F.explode(F.sequence(F.lit(cutoff), F.lit(last_day)))
        )
        .withColumn("weekend", weekend)
        .join(store_factors, ["store_id", "weekend"], "left")
        .join(observed, [*STORE_DAY_KEY, "hour_of_day"], "left")
        .select(
            *STORE_DAY_KEY,
            "hour_of_day",
            "baseline_wait",
            "observed_wait",
            forecast.alias("forecast_wait"),
        )
    )


def predict_evening_rushes(waits: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability, as of 15:00, that a store's wait reaches ``RUSH_WAIT_THRESHOLD`` from 17:00 onwards.

    A linear model predicts the log of the evening peak from the day's earlier readings and the store's historical
    afternoon-to-evening change. The model's RMSE is used to convert that prediction into a probability.
    """
    is_early = F.col("minute") < AFTERNOON_END_MINUTE
    is_evening = F.col("minute") >= EVENING_START_MINUTE

    def compute_log_wait(agg_func, in_period: Column) -> Column:
        return F.log1p(
            F.coalesce(
                agg_func(F.when(in_period, _valid_wait_or_null("wait_data"))),
                F.lit(0.0),
            )
        )

    samples = (
        waits.groupBy(*STORE_DAY_KEY)
        .agg(
            F.bool_or(is_early).alias("has_afternoon"),
            (
                F.max(F.when(is_evening, F.col("wait_data"))) >= RUSH_WAIT_THRESHOLD
            ).alias("rush"),
            compute_log_wait(F.avg, is_early).alias("early_mean"),
            compute_log_wait(F.max, is_early).alias("early_peak"),
            compute_log_wait(F.max, is_evening).alias("late_peak"),
        )
        .filter(F.col("has_afternoon") & F.col("rush").isNotNull())
    )

    is_training = F.col("obs_date") < cutoff
    weekend = is_weekend(F.col("obs_date"))

    def leave_one_out_mean(value: Column) -> Column:
        """Average ``value`` over the store's other training days, shrinking towards 0 when there are few."""
        row_value = F.when(is_training, value).otherwise(0.0)
        weight = is_training.cast("double")
        store_window = Window.partitionBy("store_id")
        return (F.sum(row_value).over(store_window) - row_value) / (
            F.sum(weight).over(store_window) - weight + 0.5
        )

    history_weight = leave_one_out_mean(F.lit(1.0))
    features = {
        "experience": history_weight,
        "usual_rise": leave_one_out_mean(F.col("late_peak") - F.col("early_mean")),
        "busier_than_usual": history_weight * F.col("early_mean")
        - leave_one_out_mean(F.col("early_mean")),
        "weekend": weekend.cast("double"),
        "friday": (iso_weekday(F.col("obs_date")) == 5).cast("double"),
    }
    samples = materialize(samples.withColumns(features))
    predicted_log_peak, rmse = _fit_ridge_regression(
        samples.filter(is_training),
        ["early_mean", "early_peak", *features],
        "late_peak",
    )
    if predicted_log_peak is None:
        predicted_log_peak = F.col("early_peak")
        rmse = 1.0
    z_score = (predicted_log_peak - math.log1p(RUSH_WAIT_THRESHOLD)) / max(rmse, 0.05)
    probability = 1 / (1 + F.exp(-_PROBIT_SLOPE * z_score))
    return samples.filter(~is_training).select(
        *STORE_DAY_KEY, "rush", probability.alias("probability")
    )


def _fit_ridge_regression(
    samples: DataFrame, feature_cols: list[str], label_col: str
) -> tuple[Column | None, float]:
    """Fit a ridge regression and return its prediction expression and RMSE, or ``(None, nan)`` for empty input."""
    if samples.isEmpty():
        return None, math.nan
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        samples
    )
    model = LinearRegression(labelCol=label_col, solver="normal", regParam=1e-3).fit(
        vectors
    )
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept)), model.summary.rootMeanSquaredError
