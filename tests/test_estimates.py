"""Test results that have no SQL equivalent against brute-force references or held-out days."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    body,
    day,
    frame,
    make_response,
    setting,
    make_observation_rows,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables
from waitlake.analytics import prediction
from waitlake.analytics.profiles import PROFILE_HOURS, cluster_by_shape
from waitlake.operators.cleaning import readings_with_announced_wait
from waitlake.operators.neighbours import nearest_neighbours
from waitlake.operators.redating import redate
from waitlake.operators.skew import HOT_GROUP_ROWS
from waitlake.queries import ingest, storage, waits
from waitlake.queries.equivalents import with_shared_relations
from waitlake.sources.tables import load

CUTOFF = date(2024, 3, 4)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


def run_reference_sql(data_dir: str, sql: str):
    return run_sql(data_dir, with_shared_relations(sql))


def load_hourly_profiles(data_dir: str) -> pd.DataFrame:
    means = run_reference_sql(
        data_dir,
        "SELECT store_id, hour_of_day, avg(wait_data) AS mean FROM clean_waits GROUP BY ALL",
    )
    profiles = means.to_pandas().pivot(
        index="store_id", columns="hour_of_day", values="mean"
    )
    return profiles.reindex(columns=PROFILE_HOURS).fillna(0)


def assert_nearest_neighbours(
    actual: list[tuple], ids: list[int], vectors: np.ndarray, k: int
):
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    expected = [
        (point_id, rank, neighbour_id, pytest.approx(distance))
        for point_id, row in sorted(zip(ids, distances.tolist()))
        for rank, (distance, neighbour_id) in enumerate(
            sorted(pair for pair in zip(row, ids) if pair[1] != point_id)[:k], 1
        )
    ]
    assert actual == expected


def test_similar_stores_match_brute_force(spark, sample_dir):
    profiles = load_hourly_profiles(sample_dir)
    assert_nearest_neighbours(
        values(waits.similar_stores(spark, sample_dir)),
        list(profiles.index),
        profiles.to_numpy(),
        5,
    )


@pytest.mark.parametrize("n_points", [1, 3, 400])
def test_knn_is_exact_with_ties_duplicates_and_outliers(spark, n_points):
    vectors = np.random.default_rng(3).integers(0, 9, (n_points, 3)).astype(float)
    vectors[::3] = 0
    vectors[1::97] *= 1000
    ids = random.Random(3).sample(range(10_000), n_points)
    points = frame(
        spark, "id BIGINT, vector ARRAY<DOUBLE>", list(zip(ids, vectors.tolist()))
    )
    with setting(spark, {HOT_GROUP_ROWS: "15"}):
        assert_nearest_neighbours(
            values(nearest_neighbours(points, 3, k=4, cell_size=20)), ids, vectors, 4
        )


def test_knn_is_exact_with_many_candidate_cells(spark):
    vectors = np.random.default_rng(4).random((600, 11))
    points = frame(
        spark, "id BIGINT, vector ARRAY<DOUBLE>", list(enumerate(vectors.tolist()))
    )
    assert_nearest_neighbours(
        values(nearest_neighbours(points, 11, k=5, cell_size=16)),
        list(range(600)),
        vectors,
        5,
    )


def test_knn_has_full_recall_on_large_noisy_dataset(spark, sample_dir):
    rng = np.random.default_rng(0)
    vectors = rng.choice(
        load_hourly_profiles(sample_dir).to_numpy(), 20_000
    ) * rng.normal(1, 0.25, (20_000, 11))
    points = frame(
        spark, "id BIGINT, vector ARRAY<DOUBLE>", list(enumerate(vectors.tolist()))
    )
    actual = set(
        values(
            nearest_neighbours(points, 11, k=5).where("id < 400"), "id", "neighbour_id"
        )
    )
    expected = (
        np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:6]
        for vector in vectors[:400]
    )
    assert len(actual) == 2000
    assert all(
        (point_id, neighbour_id) in actual
        for point_id, neighbour_ids in enumerate(expected)
        for neighbour_id in neighbour_ids
    )


def test_clusters_are_compact_and_deterministic(spark, sample_dir):
    result = waits.cluster_store_profiles(spark, sample_dir).toArrow()
    assert_same_rows(waits.cluster_store_profiles(spark, sample_dir).toArrow(), result)
    assignments = result.to_pandas().set_index("store_id").sort_index()
    profiles = load_hourly_profiles(sample_dir)
    normalised = profiles.div(profiles.sum(axis=1), axis=0)[profiles.sum(axis=1) > 0]
    centroids = normalised.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        normalised.to_numpy()[:, None] - centroids.to_numpy()[None], axis=2
    )

    assert list(assignments.index) == list(normalised.index)
    assert (
        list(centroids.index) == list(assignments.drop_duplicates("cluster_id").index)
        and len(centroids) == 4
    )
    assert np.allclose(
        assignments.distance,
        np.linalg.norm(
            normalised.to_numpy() - centroids.loc[assignments.cluster_id], axis=1
        ),
    )
    assert np.isclose(assignments.distance, distances.min(axis=1)).mean() >= 0.98
    assert (assignments.distance**2).sum() <= (
        (normalised - normalised.mean()) ** 2
    ).to_numpy().sum() / 2


@pytest.mark.parametrize("n_shapes", [1, 3, 5])
def test_cluster_count_is_capped_by_distinct_profiles(spark, n_shapes):
    rows = [
        (
            store_id,
            1,
            f"{hour}:00",
            10 + store_id * 50 if hour == 11 + store_id < 10 + n_shapes else 1,
        )
        for store_id in range(100)
        for hour in PROFILE_HOURS
    ]
    zero_wait_row = (-1, 1, "12:00", 0)
    clusters = values(
        cluster_by_shape(
            readings_with_announced_wait(
                frame(
                    spark, "observations", make_observation_rows(*rows, zero_wait_row)
                )
            )
        )
    )
    assert [store_id for store_id, _, _ in clusters] == list(range(100))
    assert len({cluster_id for _, cluster_id, _ in clusters}) == min(n_shapes, 4)


def test_approx_quantiles_are_within_rank_error(spark, sample_dir):
    exact = run_reference_sql(
        sample_dir,
        "SELECT region, hour_of_day, list(wait_data) AS waits FROM clean_waits GROUP BY ALL",
    )
    groups = {
        (row["region"], row["hour_of_day"]): np.array(row["waits"])
        for row in exact.to_pylist()
    }
    rows = waits.approx_wait_quantiles(spark, sample_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row.region, row.hour_of_day]
        assert row.n_readings == len(group) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in group
            assert (group < estimate).sum() <= (quantile + 0.005) * len(group) + 1
            assert (group <= estimate).sum() >= (quantile - 0.005) * len(group) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, sample_dir):
    exact = run_reference_sql(
        sample_dir,
        """SELECT grain, period_start, count(*), count(DISTINCT store_id),
            count(DISTINCT (obs_date, store_id, obs_time))
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
            unnest([obs_date, date_trunc('week', obs_date)::DATE, NULL]) AS period_start FROM observations)
        GROUP BY ALL ORDER BY ALL""",
    )
    expected = [
        (
            *exact_fields,
            pytest.approx(n_stores, rel=0.05, abs=2),
            pytest.approx(n_keys, rel=0.05, abs=2),
        )
        for *exact_fields, n_stores, n_keys in (
            row.values() for row in exact.to_pylist()
        )
    ]
    assert values(storage.approx_distinct_coverage(spark, sample_dir)) == expected


def test_predicted_wait_has_lower_mae_than_announced_wait(spark, sample_dir):
    rows = waits.predict_actual_wait(spark, sample_dir).toArrow().to_pandas().dropna()
    mae = (rows.predicted_wait - rows.actual_wait_data).abs().mean()
    assert mae <= 0.8 * (rows.wait_data - rows.actual_wait_data).abs().mean()


def test_forecast_has_lower_mae_than_historical_mean(spark, sample_dir):
    rows = waits.forecast_hourly_wait(spark, sample_dir).toArrow().to_pandas().dropna()
    mae = (rows.forecast_wait - rows.observed_wait).abs().mean()
    assert mae <= 0.95 * (rows.baseline_wait - rows.observed_wait).abs().mean()


def test_evening_rush_model_meets_auc_threshold(spark, sample_dir):
    rows = waits.predict_evening_rush(spark, sample_dir).toArrow().to_pandas()
    margins = (
        rows.probability[rows.rush].to_numpy()[:, None]
        - rows.probability[~rows.rush].to_numpy()
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.9


# Per model: the prediction column, SQL for the rows it must cover, and a (column, condition) pair to perturb.
# The perturbation checks for data leakage and must not affect the predictions.
MODELS = {
    prediction.predict_actual_waits: (
        "predicted_wait",
        """SELECT store_id, obs_date, minutes AS minute_of_day, wait_data, actual_wait_data
        FROM clean_waits WHERE obs_date >= DATE '2024-03-04'""",
        ("actual_wait_data", "true"),
    ),
    prediction.forecast_hourly_waits: (
        "forecast_wait",
        """SELECT store_id, obs_date, hour_of_day, baseline_wait, avg(wait_data) AS observed_wait
        FROM (SELECT store_id, hour_of_day, avg(wait_data) AS baseline_wait,
            DATE '2024-03-04' + unnest(range(7))::INT AS obs_date
            FROM clean_waits past WHERE past.obs_date < DATE '2024-03-04' GROUP BY store_id, hour_of_day)
        LEFT JOIN clean_waits USING (store_id, obs_date, hour_of_day) GROUP BY ALL""",
        ("wait_data", "true"),
    ),
    prediction.predict_evening_rushes: (
        "probability",
        """SELECT store_id, obs_date, bool_or(wait_data >= 60 AND minutes >= 1020) AS rush FROM clean_waits
        WHERE obs_date >= DATE '2024-03-04' GROUP BY ALL HAVING min(minutes) < 900 AND max(minutes) >= 1020""",
        ("wait_data", "minute >= 900"),
    ),
}


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_models_cover_edge_cases_without_data_leakage(spark, odd_dir, model):
    prediction_col, coverage_sql, (perturbed_col, condition) = MODELS[model]
    readings = readings_with_announced_wait(load(spark, odd_dir, "observations"))
    result = model(readings, CUTOFF).toArrow()
    assert_same_rows(
        result.drop(prediction_col), run_reference_sql(odd_dir, coverage_sql)
    )
    assert all(0 <= value < np.inf for value in result[prediction_col].to_pylist())

    perturbed = readings.withColumn(
        perturbed_col,
        F.expr(f"if(obs_date >= DATE'{CUTOFF}' AND {condition}, 77, {perturbed_col})"),
    )
    compared_cols = [
        name
        for name in result.column_names
        if name not in ("actual_wait_data", "observed_wait", "rush")
    ]
    assert_same_rows(
        model(perturbed, CUTOFF).toArrow().select(compared_cols),
        result.select(compared_cols),
    )


def test_redating_recovers_known_dates(spark):
    rng = random.Random(5)
    times = [f"{hour}:{minute:02}" for hour in range(10, 16) for minute in (0, 30)]
    responses, existing_rows, expected = [], [], []
    # Per store: days with data, the subset already stored, and corrupted times by position.
    store_cases = [
        ([1, 2, 3, 4, 5], [], {3: "12:00", 4: "11:30"}),
        ([1, 2, 3, 4, 5], [], {11: None, 15: "25:99", 30: "-1:30"}),
        ([1, 2, 4, 5], [1, 2, 4, 5], {}),
        ([1, 2, 5], [2], {17: "10:00"}),
        ([1, 3], [1, 3], {}),
        ([4, 5], [], {}),
        ([1, 2, 3, 5], [], {}),
    ]
    for store_id, (days, stored_days, corrupt_times) in enumerate(store_cases):
        readings = [
            (day_num, time, rng.randrange(100)) for day_num in days for time in times
        ]
        response_body = body(
            [corrupt_times.get(pos, row[1]) for pos, row in enumerate(readings)],
            [row[2] for row in readings],
        )
        responses.append(make_response(store_id, store_id, 1, 5, response_body))
        existing_rows += [
            (store_id, *reading) for reading in readings if reading[0] in stored_days
        ]
        expected += [
            (store_id, pos, day(reading[0])) for pos, reading in enumerate(readings)
        ]
    responses.append(make_response(99, 6, 4, 4, "{}"))

    tables = [
        ("payloads", responses),
        ("observations", make_observation_rows(*existing_rows)),
        ("open_dates", [(5, day(4))]),
    ]
    assert (
        values(
            redate(*(frame(spark, *table) for table in tables)),
            "arrival",
            "pos",
            "obs_date",
        )
        == expected
    )


def test_redating_preserves_short_days_and_day_boundaries(spark):
    full_day = [f"{hour}:00" for hour in range(10, 20)]
    out_of_order_day = [*full_day[:5], "9:00", *full_day[6:]]
    responses = [
        make_response(1, 1, 1, 3, body(["10:00", "20:00"] * 3)),
        make_response(2, 2, 2, 3, body(full_day * 3)),
        make_response(3, 3, 1, 3, body(full_day + out_of_order_day, list(range(20)))),
        make_response(4, 4, 1, 3, body(full_day + full_day[:2] + full_day)),
        make_response(
            5, 5, 1, 2, body([*full_day[:4], full_day[5], full_day[4], *full_day[6:]])
        ),
    ]
    existing_rows = make_observation_rows(
        *((3, 3, time, wait) for wait, time in enumerate(out_of_order_day, 10))
    )
    tables = [
        ("payloads", responses),
        ("observations", existing_rows),
        ("open_dates", []),
    ]
    actual = values(
        redate(*(frame(spark, *table) for table in tables)),
        "arrival",
        "pos",
        "obs_date",
        "basis",
    )
    assert [row[2:] for row in actual] == [
        *((day(day_num), "complete") for day_num in (1, 1, 2, 2, 3, 3)),
        *((day(day_num), "surplus") for day_num in (1, 2, 3) for _ in full_day),
        *[(day(2), "inferred")] * 10,
        *[(day(3), "matched")] * 10,
        *((day(day_num), "complete") for day_num in [1] * 10 + [2] * 2 + [3] * 10),
        *[(day(2), "inferred")] * 10,
    ]


def test_redating_keeps_every_reading_in_order_and_in_range(spark, odd_dir):
    result = ingest.redate_gapped_series(spark, odd_dir).toArrow()
    expected_sql = """SELECT arrival, pos, store_id, obs_time, obs_date AS rule_date,
        wait_data, actual_wait_data, calls_data, new_tickets_data FROM dated_readings WHERE chunk_start < chunk_end"""
    assert_same_rows(
        result.drop(["obs_date", "basis"]), run_reference_sql(odd_dir, expected_sql)
    )
    rows = (
        result.to_pandas()
        .merge(run_reference_sql(odd_dir, "SELECT * FROM payloads").to_pandas())
        .sort_values("pos")
    )
    assert (rows.obs_date <= rows.chunk_end).all()
    assert set(rows.arrival[rows.obs_date < rows.chunk_start]) == set(
        rows.arrival[rows.basis == "surplus"]
    )
    assert rows.groupby("arrival").obs_date.is_monotonic_increasing.all()
