"""Small test corpora. All texts, names and addresses are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame
from waitlake.llm.queries import TABLES

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "digest",
    "claim",
    "size",
    "score",
    "fingerprint",
    "place",
    "origin",
    "a.b",
    "c d",
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ba ke li mo nu pra sti tor ul ven wy xa zed é",
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows covering nulls, blanks, duplicates, ties and very long texts."""
    duplicate_row = (1005, generate_text(1005, 60), "en", "web")
    return [
        (1000, None, "en", "web"),
        (1001, "", None, None),
        (1002, " \t\r\n\x0b\x0c", "en", ""),
        (1003, "Éa b \U0001f600 \x00 Z", None, "web"),
        (None, generate_text(1004, 50), "en", None),
        (None, None, None, None),
        duplicate_row,
        duplicate_row,
        (1005, generate_text(1006, 70), "en", "books"),
        (1007, generate_text(1007, 30_000), "en", "books"),
        (1008, "x" * 20_000, "en", "web"),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns whose names or types could break an operator."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": F.create_map(F.lit("a"), F.lit(1))
    }
    return (
        frame(spark, TABLES["documents"], rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


def load_sample_rows(
    data_root: str, table: str = "documents", size: str = "sf0.001"
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_root}/{size}/{table}.parquet").to_pylist()
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort rows as tuples, nulls first, to match ``tests.builders.values``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_min_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
