"""Query plan tests. The text column dominates corpus size, so no operator may shuffle it more than once."""

import re
from unittest.mock import patch

import pytest

from tests.builders import setting
from waitlake.llm import simhash
from waitlake.llm.documents import keep_one_per_key, to_keyed_texts, stored
from waitlake.llm.queries import load
from waitlake.llm.substring_dedup import remove_repeated_substrings
from waitlake.llm.token_counts import UnigramModel, count_tokens


@pytest.fixture
def docs(spark, data_root):
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield load(spark, f"{data_root}/sf0.001", "documents")


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def test_count_tokens_does_not_shuffle(docs, final_plan):
    assert "Exchange" not in final_plan(
        count_tokens(docs, UnigramModel.of({"the": -1.0}))
    )


def test_keep_one_per_key_shuffles_texts_and_keys_once_each(docs, final_plan):
    keys_df = stored(to_keyed_texts(docs).select("key"))
    assert final_plan(keep_one_per_key(docs, keys_df)).count("Exchange") == 2


def test_substring_dedup_reuses_text_shuffle(docs, final_plan):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[doc_id#\w+,text#",
                final_plan(remove_repeated_substrings(docs)),
            )
        )
        == 1
    )


def test_fingerprint_keys_are_not_broadcast_despite_small_size_estimate(
    spark, final_plan
):
    fingerprints_df = stored(
        spark.range(200).selectExpr("xxhash64(id div 2) ^ (id % 2) AS fingerprint")
    )
    with patch.object(simhash, "stored", wraps=stored) as stored_spy:
        edges_df = simhash.find_similarity_edges(fingerprints_df)
    assert "Broadcast" not in final_plan(stored_spy.call_args.args[0]) + final_plan(
        edges_df
    )
    assert edges_df.distinct().count() == 100


def test_keep_one_per_key_does_not_broadcast_keys(spark, final_plan):
    docs_df = stored(spark.range(200).selectExpr("id AS doc_id", "string(id) AS text"))
    assert "Broadcast" not in final_plan(
        keep_one_per_key(docs_df, stored(to_keyed_texts(docs_df).select("key")))
    )


def test_components_join_to_documents_without_broadcast(spark, final_plan):
    docs_df = spark.range(200).selectExpr("id AS doc_id", "string(id div 2) AS text")
    assert "Broadcast" not in final_plan(simhash.find_near_duplicates(docs_df))
