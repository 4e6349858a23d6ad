"""Small synthetic input tables with far more data quality issues than real data."""

import json
import random
from datetime import date, datetime

from tests.builders import body, day, make_response

NAN, INFINITY = float("nan"), float("inf")
METRICS = ["wait_data", "actual_wait_data", "calls_data", "new_tickets_data"]
EDGE_CASE_TIMES = [
    None,
    "",
    "9:05",
    "09:05",
    " 9: 5",
    "+9:05",
    "25:99",
    "-1:30",
    "0:-1",
    "10:05:00",
    "1305",
    "nan",
    "暂停",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "<html>",
    '{"times": ["10:00"',
    '{"times": ["10:00"]} trailing',
    '{"times": null}',
    '{"times": [], "wait_data": 3}',
    '{"times": "10:00"}',
    '{"times": ["10:00"], "wait_data": null}',
    '{"times": ["10:00"], "calls_data": "[1]"}',
    '{"times": ["10:00", "10:30"], "calls_data": [1]}',
    '{"times": ["10:00"], "wait_data": [1.5]}',
    '{"times": ["10:00"], "calls_data": ["closed"]}',
    '{"times": ["10:00"], "wait_data": ["16", "surplus"], "calls_data": ["NaN"], "new_tickets_data": ["<NA>"]}',
    '{"extra": {"times": 1}, "actual_wait_data": [1.6e1], "times": ["10:00"], "wait_data": [5000000000]}',
]
STORES = [
    (1, "b", "north", ' padded, "quoted"\nand broken '),
    (1, "a", None, ""),
    (2, None, "north", "NA"),
    (2, None, "north", "NA"),
    (3, "寿", "", "line\r\nbreak\rand \\ slash"),
    (4, "four", "south", None),
    (5, "five", "south", "#5"),
    (6, "six", None, "x"),
    (10**12, "far", "south", "y"),
]
DAYS = [-26, -25, -24, -10, -3, 0, *range(1, 12), 13, 15]


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    series = {
        (store, day_num): _generate_series(rng)
        for store in range(1, 8)
        for day_num in range(-31, 16)
    }
    series[2, 9] = series[2, 5] = series[2, 4]
    stored_keys = [
        key for key in series if key[1] in DAYS and (key[0] == 2 or rng.random() < 0.7)
    ]
    stored_keys = [key for key in stored_keys if key not in [(1, 15), (3, 15), (4, 15)]]
    return {
        "stores": STORES,
        "open_dates": [
            (1, day(-40)),
            (2, day(-40)),
            (3, day(2)),
            (4, day(-20)),
            (6, day(30)),
            (9, day(1)),
        ],
        "observations": _generate_observations(rng, series, stored_keys),
        "payloads": _generate_payloads(rng, series),
        "audit_payloads": _generate_audit_payloads(rng, series),
        **_make_refresh_tables(),
        "legacy_files": _make_legacy_files(series),
        "day_files": [
            (name, datetime(2024, 3, 16))
            for name in [
                f"queue_{day(day_num)}.parquet"
                for day_num in [-28, -27, 12, *DAYS[:-2]]
            ]
            + [
                "queue_2024-02-30.parquet",
                "queue_2024-03-14.parquet.tmp",
                "Queue_2024-03-14.parquet",
                "notes",
            ]
        ],
        "crawl_runs": [
            (1, datetime(2024, 2, 29, 15, 59, 59), None, None, None, None),
            (2, datetime(2024, 2, 29, 16), "2024-02-20", None, 4, "fastscan"),
            (3, datetime(2024, 3, 1), "2024-02-30", "2024-03-01", 1, "full"),
            (4, datetime(2024, 3, 1), "2024-2-1", "2024-03-01", 1, "full"),
            (5, datetime(2024, 3, 1), "2024-03-02", "2024-03-01", 1, "full"),
            (6, datetime(2024, 3, 1), "2024-02-01", "2024-02-03", 0, "full"),
            (
                7,
                datetime(2024, 3, 1),
                "2024-02-01",
                "2024-02-03",
                2**31 - 1,
                "FASTSCAN",
            ),
            (8, datetime(2024, 3, 1), "2024-02-01", "2024-02-03", -(2**31), None),
        ],
    }


def _generate_series(rng: random.Random) -> list[tuple]:
    """Generate one store-day of ``(time, metrics...)`` rows with gaps, stale values, duplicates and edge-case times."""
    readings, metrics = [], None
    for minute in range(660, 1260, 30):
        if metrics is None or rng.random() < 0.5:
            wait = rng.choice([None, -1, 0, 5, 20, 45, 60, 60, 90, 999])
            metrics = (
                wait,
                rng.choice([None, 0, 30, 70]),
                rng.choice([None, 0.1, 7.5]),
                rng.random() * 9,
            )
        time = (
            rng.choice(EDGE_CASE_TIMES)
            if rng.random() < 0.03
            else f"{minute // 60}:{minute % 60:02}"
        )
        readings += [(time, *metrics)] * rng.choices([0, 1, 2], [8, 20, 0.3])[0]
    return readings


def _make_body(readings: list[tuple]) -> str:
    times, *columns = map(list, zip(*readings))
    return body(times, **dict(zip(METRICS, columns)))


def _generate_observations(
    rng: random.Random, series: dict, stored_keys: list
) -> list[dict]:
    rows = [
        {
            "store_id": store,
            "obs_date": day(day_num),
            **dict(zip(["obs_time", *METRICS], reading)),
        }
        for store, day_num in stored_keys
        for reading in series[store, day_num]
    ]
    rows += [
        row | {"wait_data": 7, "calls_data": INFINITY} for row in rng.sample(rows, 8)
    ]
    for index, row in enumerate(rows):
        row["row_no"] = index * 1_000_003 - 50
        row["store_name"] = rng.choices(["four", "", None], [20, 1, 1])[0]
        row["region"] = rng.choices(["south", "north", None], [10, 3, 1])[0]
        if row["calls_data"] is None and rng.random() < 0.5:
            row["calls_data"] = NAN
    rng.shuffle(rows)
    return rows


def _simulate_responses(rng: random.Random, requests: list[tuple]) -> list[dict]:
    """Generate up to three responses per ``(store, start_day, end_day, body)``, shuffled and with injected failures."""
    responses = []
    for store, start_day, end_day, text in requests:
        for _ in range(rng.choices([0, 1, 2, 3], [1, 12, 3, 1])[0]):
            status = rng.choices([200, 302, 400, None], [20, 1, 3, 3])[0]
            response_body = rng.choice(EDGE_CASE_BODIES) if rng.random() < 0.1 else text
            responses.append((store, start_day, end_day, response_body, status))
    responses += [(7, 2, 2, text, 200) for text in EDGE_CASE_BODIES]
    rng.shuffle(responses)
    responses += [
        (3, 15, 15, body(["12:00", "12:00", "11:00", "11:00"], [1, 2, 3, 4]), 200)
    ]
    responses += [(5, 14, 14, None, None)] * 3
    return [
        make_response(arrival_seq, *response)
        for arrival_seq, response in enumerate(responses)
    ]


def _generate_payloads(rng: random.Random, series: dict) -> list[dict]:
    chunks = [(start_day, min(start_day + 6, 15)) for start_day in range(-31, 16, 7)]
    requests = []
    for store in range(1, 8):
        for start_day, end_day in [*chunks, (15, 15), (12, 12), (9, 9), (3, 5)]:
            included_days = [
                day_num
                for day_num in range(start_day, end_day + 1)
                if day_num == end_day or rng.random() < 0.9
            ]
            requests.append(
                (
                    store,
                    start_day,
                    end_day,
                    _make_body(
                        [
                            row
                            for day_num in included_days
                            for row in series[store, day_num]
                        ]
                    ),
                )
            )
    return _simulate_responses(rng, [*requests, (1, 5, 3, _make_body(series[1, 3]))])


def _generate_audit_payloads(rng: random.Random, series: dict) -> list[dict]:
    def perturb(readings: list[tuple]) -> list[tuple]:
        scale = rng.choices([1, 1 + 1e-7, 1.01], [6, 1, 1])[0]
        readings = [(*reading[:-1], reading[-1] * scale) for reading in readings]
        with_non_numeric = [(*readings[0][:3], "closed", None), *readings[1:]]
        return rng.choices(
            [readings, readings[:-1], readings[::-1], with_non_numeric], [9, 1, 1, 1]
        )[0]

    audit_keys = [(store, day_num) for store, day_num in series if day_num in DAYS]
    return _simulate_responses(
        rng,
        [
            (store, day_num, day_num, _make_body(perturb(series[store, day_num])))
            for store, day_num in audit_keys
        ],
    )


def _make_refresh_tables() -> dict[str, list]:
    def make_stores_json(*stores: tuple) -> str:
        records = [
            store and dict(zip(["id", "name", "region", "address"], store))
            for store in stores
        ]
        return json.dumps({"stores": records})

    two_regions = '{"regions": ["north", null, "s\\u006futh", "north"]}'
    region_bodies = [
        "{}",
        two_regions,
        two_regions,
        None,
        two_regions,
        '{"regions": ["west"]}',
        two_regions,
        '{"regions": "north"}',
        two_regions,
        two_regions,
    ]
    north_body = make_stores_json(*STORES[:5])
    south_body = make_stores_json(*STORES[5:])
    updated_south_body = make_stores_json(
        (8, "five", "south", "z"),
        (7, "eight", "south", "z"),
        (11, "", "south"),
        (None, "a"),
        None,
    )
    responses = [
        *[
            (refresh_id, "north", 200, north_body)
            for refresh_id in (1, 2, 3, 4, 7, 8, 9, 10, 11)
        ],
        *[
            (refresh_id, "south", 200, south_body)
            for refresh_id in (2, 3, 5, 7, 7, 9, 10)
        ],
        (5, "north", 200, north_body[:-5]),
        (6, "west", 200, '{"stores": {"id": 1}}'),
        (9, "south", 503, south_body),
        (10, "south", 200, updated_south_body),
        (10, "east", 200, south_body),
    ]
    return {
        "region_payloads": [
            (i, datetime(2024, 3, i), 200, text)
            for i, text in enumerate(region_bodies, 1)
        ],
        "store_payloads": [
            (arrival_seq, *response) for arrival_seq, response in enumerate(responses)
        ],
    }


def _make_legacy_files(series: dict) -> list[tuple]:
    def to_csv(readings: list[tuple]) -> str:
        lines = [["time", *METRICS], *readings]
        return "\n".join(
            ",".join("" if field is None else str(field) for field in line)
            for line in lines
        )

    edge_case_files = {
        "north_1_A B+C_店 100%#.csv": (
            '\N{BYTE ORDER MARK}\r\n"note",time,b,wait_data\r\n"a ""b"", c", 9:05,1,15.0\r\n\r\n,\r\n'
        ),
        "_2_.csv": "calls_data,time\nNaN\n1e1,10:00\n1e1,10:00",
        "south_003_header only.csv": "time,wait_data\n",
        "south_9_header only.csv": "time\n",
        "south_4_empty.csv": "",
        "south_4_twice.csv": "time,time\n1,2",
        "south_4_nameless.csv": "time,\n1,2",
        "south_4_long.csv": "time\n1,2",
        "south_4_open.csv": 'time,note\n10:00,"never closed',
        "south_4_fraction.csv": "time,wait_data\n10:00,12.5",
        "south_x_id.csv": "time\n10:00",
        "south_4.csv": "time\n10:00",
        "south_4_a.CSV": "time\n10:00",
        "deep/south_4_a.csv": "time\n10:00",
    }
    folders = [
        day(-31),
        day(-29),
        day(-28),
        day(-26),
        "2024-02-30",
        "2024-01-29 copy",
        "backup",
    ]
    return [
        *(
            (f"{folder}/{name}", content)
            for folder in folders
            for name, content in edge_case_files.items()
        ),
        *(
            (f"{day(day_num)}/north_{store}_shop.csv", to_csv(series[store, day_num]))
            for store in (1, 2, 5, 7)
            for day_num in (-31, -29, -28, -26, -25)
        ),
        (f"{date(2024, 1, 30)}/north_1_header only.csv", "time"),
    ]
