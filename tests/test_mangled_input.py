"""Fuzz the JSON and CSV parsers with randomly mutated synthetic input, using Python's parsers as the reference."""

import csv
import json
import math
import random
import re
from decimal import Decimal

from tests.builders import frame, make_response
from waitlake.operators import legacy
from waitlake.operators.responses import decode
from waitlake.schemas import METRICS, WAIT_COLUMNS

N_CASES = 4000


def mutate_text(rng: random.Random, text: str, tokens: list[str]) -> str:
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(tokens) + text[pos + rng.randrange(3) :]
    return text


def parse_metric_value(metric: str, value):
    """Parse a metric value, returning None if it is missing and raising ValueError if it is invalid."""
    if value is None or (
        isinstance(value, str) and (value.lower() == "nan" or value == "<NA>")
    ):
        return None
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", str(value)
    ) or math.isinf(float(value)):
        raise ValueError(value)
    number = Decimal(value)
    if metric in WAIT_COLUMNS and not (abs(number) < 2**63 and number == int(number)):
        raise ValueError(value)
    return int(number) if metric in WAIT_COLUMNS else float(number)


def reference_parse_body(text: str) -> tuple[str, dict | None]:
    try:
        payload = json.loads(text, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return "failed", None
    if not isinstance(payload, dict):
        return "failed", None
    times = payload.get("times")
    if times is None or times == []:
        return "empty", None
    arrays = [times, *(payload[metric] for metric in METRICS if metric in payload)]
    if not all(
        isinstance(array, list) and len(array) >= len(times) for array in arrays
    ):
        return "ragged", None
    try:
        columns = {metric: payload.get(metric, [])[: len(times)] for metric in METRICS}
        return "ok", {
            metric: [parse_metric_value(metric, value) for value in column]
            for metric, column in columns.items()
        }
    except ValueError:
        return "bad_value", None


def test_response_decoder_matches_reference_parser(spark):
    rng = random.Random(11)
    edge_values = [
        None,
        "7",
        "nan",
        "x",
        "",
        2.5,
        True,
        [1],
        {"times": ["9:00"]},
        {},
        2**40,
    ]

    def make_metric_array() -> list:
        return [
            rng.choice(edge_values) if rng.random() < 0.08 else rng.randrange(9)
            for _ in range(2)
        ]

    bodies = []
    for _ in range(N_CASES):
        fields = [
            ("times", ["10:00", "10:05"]),
            ("meta", {"wait_data": 1}),
            *((name, make_metric_array()) for name in METRICS),
        ]
        fields = rng.sample(fields, rng.choice([5, 6, 6]))
        fields = {
            name: rng.choice(edge_values) if rng.random() < 0.03 else value
            for name, value in fields
        }
        bodies.append(
            mutate_text(
                rng,
                json.dumps(fields),
                ["", "", " ", "1", *"[]{},:\"\\'.-e\n", "null", "NaN"],
            )
        )

    rows = decode(
        frame(spark, "payloads", [make_response(0, 1, 1, 1, text) for text in bodies])
    ).collect()
    for row in rows:
        columns = (
            {metric: row[metric][: row.n_times] for metric in METRICS}
            if row.state == "ok"
            else None
        )
        assert (row.state, columns) == reference_parse_body(row.body), row.body
    assert len({row.state for row in rows}) == 5


def reference_parse_csv(text: str) -> tuple[str, dict | None]:
    lines = [line for line in re.split(r"\r?\n", text) if line]
    # Append a newline to detect unclosed quotes: it ends up in the last field if a quote is still open.
    parsed = [next(csv.reader([line + "\n"])) for line in lines]
    if not parsed or any(fields[-1].endswith("\n") for fields in parsed):
        return "bad_content", None
    header, *records = parsed
    if (
        "" in header
        or len(set(header)) < len(header)
        or any(len(fields) > len(header) for fields in records)
    ):
        return "bad_content", None
    try:
        records = [dict(zip(header, fields)) for fields in records]
        columns = {
            metric: [
                parse_metric_value(metric, record.get(metric) or None)
                for record in records
            ]
            for metric in METRICS
        }
        return "ok", columns | {
            "times": [record.get("time") or None for record in records]
        }
    except ValueError:
        return "bad_content", None


def test_legacy_csv_parser_matches_reference_parser(spark):
    rng = random.Random(12)
    valid_csv = 'time,"wait_data",note,calls_data\n10:00,15.0,"a ""b"", c",1.5\n"10:05",,,NaN\n10:10,-1\n'
    contents = [
        mutate_text(rng, valid_csv, ["", "1", "0", '""', *'",\n.-e '])
        for _ in range(N_CASES)
    ]
    files = frame(
        spark,
        "legacy_files",
        [("2024-03-01/north_1_shop.csv", content) for content in contents],
    )
    for row in legacy.parse_files(legacy.with_path_identity(files)).collect():
        columns = (
            {name: row[name] for name in [*METRICS, "times"]}
            if row.state == "ok"
            else None
        )
        assert (row.state, columns) == reference_parse_csv(row.content), row.content
