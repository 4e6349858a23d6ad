from tests.builders import (
    body,
    read_daily_rows,
    write_corrupt_file,
    day,
    get_file_mtimes,
    populate_lake,
    frame,
    make_response,
    make_observation_rows,
    values,
)
from tests.comparison import run_sql
from waitlake.plans.audit import audit_everything, audit_lake_sample, repair_store_days
from waitlake.queries.audit import estimate_audit_failure_rate
from waitlake.queries.equivalents import with_shared_relations

TIMES = ["10:00", "10:05"]


def test_audit_assigns_expected_verdict_per_failure_type(spark):
    cases = {
        body(TIMES, ["5.0", 6]): ("pass", None, None),
        body(TIMES, [5.00001, 6]): ("pass", None, None),
        None: ("no_answer", None, None),
        "{}": ("ghost", None, None),
        body(TIMES, [5]): ("ragged", None, None),
        body([*TIMES, "10:10"]): ("length_mismatch", None, None),
        body(TIMES[::-1], [6, 5]): ("cell_mismatch", 0, "time"),
        body(["10:00", "10:06"], [9, 6]): ("cell_mismatch", 0, "wait_data"),
        body(TIMES, [5, 6], calls_data=["nan", "closed"]): (
            "cell_mismatch",
            1,
            "calls_data",
        ),
    }
    stored_rows = make_observation_rows(
        *(
            (store, 1, time, wait)
            for store in range(len(cases))
            for time, wait in zip(TIMES, [5, 6])
        )
    )
    responses = [
        make_response(store, store, 1, 1, text) for store, text in enumerate(cases)
    ]
    audit = audit_everything(
        frame(spark, "observations", stored_rows),
        frame(spark, "audit_payloads", responses),
    )
    actual = values(audit.verdicts, "store_id", "verdict", "first_pos", "first_column")
    assert [row[1:] for row in actual] == list(cases.values())
    assert (audit.n_tested, audit.n_passed, audit.n_failed, audit.all_clear) == (
        9,
        2,
        7,
        False,
    )


def test_sample_audit_skips_unreadable_partition(spark, lake):
    populate_lake(lake, rows=[(store, 1, "10:00") for store in range(6)])
    write_corrupt_file(lake, 2)
    responses = frame(
        spark,
        "audit_payloads",
        [make_response(store, store, 1, 1, body(["10:00"])) for store in range(6)],
    )
    audit = audit_lake_sample(lake, responses, n_days=3, n_stores=2, seed=5)
    assert values(audit.verdicts, "obs_date", "verdict") == [
        (day(1), "pass"),
        (day(1), "pass"),
        (day(2), "skipped"),
    ]
    assert (audit.n_tested, audit.all_clear) == (2, True)


def test_sample_audit_reports_first_mismatch(spark, lake):
    populate_lake(lake, rows=[(1, 1, "10:00", 5), (1, 1, "10:05", 6), (2, 1, "9:05")])
    responses = [
        make_response(1, 1, 1, 1, body(TIMES, [5, 7])),
        make_response(2, 2, 1, 1, body(["09:05"])),
    ]
    verdicts_df = audit_lake_sample(
        lake, frame(spark, "audit_payloads", responses)
    ).verdicts
    actual = values(
        verdicts_df,
        "store_id",
        "source_rows",
        "first_pos",
        "first_column",
        "stored_value",
        "source_value",
    )
    assert actual == [
        (1, 2, 1, "wait_data", "6.0", "7.0"),
        (2, 1, 0, "time", "9:05", "09:05"),
    ]


def test_empty_lake_is_not_audited(spark, lake, caplog):
    audit = audit_lake_sample(lake, frame(spark, "audit_payloads", []))
    assert (audit.n_tested, audit.all_clear) == (0, False)
    assert "no stored days" in caplog.text


def test_repaired_table_passes_audit(spark, lake):
    rows = [
        (1, 1, "10:00", 1),
        (2, 1, "11:00", 2),
        (2, 1, "10:00", 3),
        (1, 2, "10:00", 4),
        (1, 3, "10:00", 5),
    ]
    populate_lake(lake, rows=rows)
    mtimes_before = get_file_mtimes(lake.daily.folder(day(3)))
    responses = [
        make_response(1, 1, 1, 1, body(["12:00", "09:00", "09:00"], [7, 8, 8])),
        make_response(2, 2, 1, 1, body(["11:00", "10:00"], [2, 3])),
        make_response(3, 1, 2, 2, "{}"),
        make_response(4, 1, 3, 3, body(["10:00"], [5])),
    ]
    responses = frame(spark, "audit_payloads", responses)
    assert values(repair_store_days(lake, responses)) == [
        (day(1), 1, "replaced", 1, 3, 23),
        (day(2), 1, "deleted", 1, 0, None),
    ]
    assert [row[3] for row in read_daily_rows(lake)] == [7, 8, 8, 5, 2, 3]
    assert get_file_mtimes(lake.daily.folder(day(3))) == mtimes_before
    assert audit_everything(lake.daily.read(), responses).all_clear
    assert (day(2), True, 0, 0) in values(lake.daily.health())


def test_estimated_failure_rate_is_within_tolerance_and_deterministic(spark, data_root):
    sql = with_shared_relations(
        "SELECT count(*) AS n, avg((verdict <> 'pass')::INT) AS rate FROM audit_verdicts"
    )
    for scale_factor, tolerance in [("sf0.001", 1e-12), ("sf0.01", 0.05)]:
        [expected] = run_sql(f"{data_root}/{scale_factor}", sql).to_pylist()
        estimate = estimate_audit_failure_rate(
            spark, f"{data_root}/{scale_factor}"
        ).first()
        assert (estimate.n_store_days, estimate.n_sampled) == (
            expected["n"],
            min(expected["n"], 1000),
        )
        assert abs(estimate.failure_rate - expected["rate"]) <= tolerance
    assert estimate_audit_failure_rate(spark, f"{data_root}/sf0.01").first() == estimate
