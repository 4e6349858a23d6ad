import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tests.builders import build_arrow_table
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from waitlake.llm.documents import stored
from waitlake.llm.queries import TABLES

BENCHMARK_ITEM = generate_text(99, 30)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        build_arrow_table(TABLES["benchmark"], [(1, BENCHMARK_ITEM)]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        build_arrow_table(TABLES["documents"], []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    clean_rows = [
        (doc_id, generate_text(doc_id, 4000), "en", ["web", "books"][doc_id % 2])
        for doc_id in range(6)
    ]
    bad_rows = [
        (10, "123 456", "en", "web"),
        (11, clean_rows[0][1].replace(" ", "", 1), "en", "web"),
        (12, clean_rows[1][1] + " end", "en", "web"),
        (13, f"{generate_text(13, 100)} {BENCHMARK_ITEM}", "en", "web"),
    ]
    docs, removed_ids = (
        create_documents_df(spark, [*clean_rows, *bad_rows, *make_edge_case_rows()]),
        {},
    )
    for name, stage in STAGES[:-1]:
        output_df = stored(stage(spark, docs, data_dir))
        assert output_df.columns == docs.columns
        removed_ids[name] = {
            row.doc_id
            for row in docs.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        }
        docs = output_df
    assert removed_ids == {
        "language_id": {10, 1000, 1001, 1002, None},
        "exact_dedup": {11, 1005},
        "simhash_near_dedup": {12},
        "decontamination": {13},
    }
    mixed_rows = STAGES[-1][1](spark, docs, data_dir).collect()
    assert sum(row.taken for row in mixed_rows) == pytest.approx(
        sum(len(row.text.split()) for row in docs.collect()), abs=2
    )
    assert max(row.epoch for row in mixed_rows) == 2


def test_empty_corpus_returns_empty_mix(spark, data_dir):
    mixed_df = run(spark, data_dir)
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "slot",
        "taken",
    ]
    assert mixed_df.collect() == []
