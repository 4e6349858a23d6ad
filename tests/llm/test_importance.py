import math
import re

import numpy as np
import pytest
import xxhash

from tests.builders import frame, values
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    load_sample_rows,
)
from waitlake.llm.blocks import assign_buckets, hash_ngrams
from waitlake.llm.importance import (
    fit_unwanted_log_ratios,
    fit_log_ratios,
    keep_resampled,
    sample_labelled_targets,
    resample,
)
from waitlake.llm.queries import load, quality_selection


def count_features(text: str | None, bits: int) -> np.ndarray:
    words = re.findall(r"[^\s!]+|!+", text or "", re.ASCII)
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(word.casefold().encode()) for word in words],
        np.uint64,
    )
    bigrams = hash_ngrams(hashes, np.arange(len(words) - 1), 2)
    return np.bincount(
        assign_buckets(np.concatenate([hashes, bigrams]), bits), minlength=1 << bits
    )


def test_weights_match_likelihood_ratio_and_top_k_are_selected(spark):
    target_rows = [
        (doc_id, generate_text(doc_id, 300, "ba ke li")) for doc_id in range(5)
    ]
    rows = [*make_edge_case_rows(), *target_rows, (7, "Buy!!! NOW!!!")]
    docs = create_documents_df(spark, rows)
    log_ratios = fit_log_ratios(create_documents_df(spark, target_rows), docs, bits=8)
    ranked_rows = sorted(
        resample(docs, log_ratios, k=4).collect(), key=lambda row: row.rank
    )

    raw_counts = sum(count_features(row[1], 8) for row in rows) + 1
    target_counts = (
        sum(count_features(row[1], 8) for row in target_rows)
        + 10 * 256 * raw_counts / raw_counts.sum()
    )
    expected_log_ratios = np.log(target_counts / target_counts.sum()) - np.log(
        raw_counts / raw_counts.sum()
    )
    expected = [
        (
            row[0],
            (counts := count_features(row[1], 8)).sum(),
            counts @ expected_log_ratios,
        )
        for row in rows
    ]
    assert sort_rows(row[:3] for row in ranked_rows) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]
    assert [(row.rank, row.selected) for row in ranked_rows] == [
        (rank + 1, rank < 4) for rank in range(len(rows))
    ]
    assert ranked_rows == sorted(
        ranked_rows, key=lambda row: (not row.n_features, -row.sample_key)
    )
    assert {row.doc_id for row in ranked_rows if row.selected} < set(range(5))
    assert values(resample(docs.repartition(5), log_ratios, k=4)) == sort_rows(
        ranked_rows
    )
    assert all(
        row.selected == bool(row.n_features)
        for row in resample(docs, log_ratios, k=100).collect()
    )


def test_documents_are_sampled_in_proportion_to_weight(spark):
    log_ratios = count_features("heavy", 8) * math.log(3)
    docs = frame(
        spark,
        "doc_id long, text string",
        [(n, ["light", "heavy"][n % 2]) for n in range(40_000)],
    )
    sampled_ids = [
        doc_id
        for (doc_id,) in values(
            resample(docs, log_ratios, k=1000).filter("selected"), "doc_id"
        )
    ]
    assert len(sampled_ids) == 1000
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(750, abs=50)


def test_keep_resampled_returns_full_rows_without_duplicates(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    resampled_df = keep_resampled(docs, np.zeros(256), k=100)
    assert resampled_df.columns == docs.columns
    assert values(resampled_df, "doc_id", "text") == sort_rows(
        {row[:2] for row in make_edge_case_rows() if (row[1] or "").strip()}
    )


def test_labelled_sample_is_capped_at_max_documents(spark):
    docs = create_documents_df(spark, [(doc_id, "text") for doc_id in range(30)])
    duplicated_labels = docs.filter("doc_id < 20").union(docs.filter("doc_id < 20"))
    sparse_labels = docs.filter("doc_id IN (19, 25)")
    capped_df, complete_df = sample_labelled_targets(
        docs, duplicated_labels, sparse_labels, max_documents=7
    )
    assert capped_df.count() == capped_df.filter("doc_id < 20").count() == 7
    assert values(complete_df) == [(19, "text"), (25, "text")]


def test_unwanted_terms_exclude_document_without_affecting_others(spark):
    # Nonsense words stand in for toxic terms.
    toxic_phrase = "Grubwit, snorfle and blarg!"
    acceptable = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(60)]
    unwanted = [
        (doc_id, f"{generate_text(doc_id, 100)} {toxic_phrase}")
        for doc_id in range(60, 90)
    ]
    unwanted_log_ratios = fit_unwanted_log_ratios(
        create_documents_df(spark, [*unwanted, (90, None)]),
        create_documents_df(spark, [*acceptable, (91, "")]),
    )

    docs = create_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (1, f"{toxic_phrase.upper()} {generate_text(101, 200)}"),
            (2, generate_text(102, 200)),
        ],
    )
    result_df = resample(docs, np.zeros(256), k=100, avoidance=unwanted_log_ratios)
    assert values(result_df.filter("unwanted"), "doc_id", "selected") == [(1, False)]
    other_docs_filter = "doc_id IS DISTINCT FROM 1"
    assert values(result_df.filter(other_docs_filter)) == values(
        resample(docs, np.zeros(256), k=100).filter(other_docs_filter)
    )
    assert values(
        keep_resampled(docs, np.zeros(256), 100, avoidance=unwanted_log_ratios).filter(
            "doc_id < 9"
        ),
        "doc_id",
    ) == [(2,)]


def test_detects_unwanted_passage_at_any_offset_in_long_text(spark):
    # Nonsense words stand in for toxic terms.
    unwanted_log_ratios = np.where(
        count_features("grubwit", 20) + count_features("snorfle", 20), 4.0, -0.02
    )
    passage = f"grubwit {generate_text(1, 150)} snorfle"
    filler = generate_text(2, 5000)
    unwanted = [
        passage,
        f"{passage} {filler}",
        f"{filler} {passage}",
        f"grubwit {filler} {passage} {filler}",
    ]
    acceptable = [filler, f"grubwit {filler} snorfle", "grubwit " * 50, "snorfle"]
    docs = create_documents_df(spark, list(enumerate(unwanted + acceptable)))
    result_df = resample(docs, np.zeros(256), k=100, avoidance=unwanted_log_ratios)
    assert values(result_df, "doc_id", "unwanted") == [
        (doc_id, doc_id < 4) for doc_id in range(8)
    ]


def test_word_repeated_in_single_unwanted_document_is_not_penalized(spark):
    rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(40)]
    unwanted_log_ratios = fit_unwanted_log_ratios(
        create_documents_df(spark, [*rows[:20], (50, "again " * 1000)]),
        create_documents_df(spark, rows[20:]),
    )
    assert np.abs(unwanted_log_ratios).max() < 1e-6


def test_empty_inputs_produce_uniform_weights_and_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert fit_log_ratios(
        empty_df, create_documents_df(spark, [(1, "some words")])
    ) == pytest.approx(0, abs=1e-9)
    assert not fit_unwanted_log_ratios(
        empty_df, create_documents_df(spark, [(1, "some words")])
    ).any()
    assert not fit_unwanted_log_ratios(
        create_documents_df(spark, [(1, "some words")]), empty_df
    ).any()
    assert resample(empty_df, fit_log_ratios(empty_df, empty_df), k=3).collect() == []


def test_weights_predict_quality_on_held_out_labels(spark, data_root):
    docs, labels = (
        load(spark, f"{data_root}/sf0.01", name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        *sample_labelled_targets(docs, labels.filter("quality = 1 AND doc_id % 2 = 0")),
        docs,
    )
    held_out = (
        resample(docs, log_ratios, k=0)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    positive_scores, negative_scores = (
        np.array([row.log_weight for row in held_out if row.quality == label])
        for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.85


def test_held_out_toxic_documents_are_flagged_as_unwanted(spark, data_root):
    docs, labels = (
        load(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels")
    )
    examples = sample_labelled_targets(
        docs,
        *(labels.filter(f"toxic = {label} AND doc_id % 3 > 0") for label in (1, 0)),
    )
    result_df = resample(
        docs, np.zeros(256), k=0, avoidance=fit_unwanted_log_ratios(*examples)
    )
    held_out = result_df.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([row.unwanted for row in held_out if row.toxic]) > 0.85
    assert np.mean([row.unwanted for row in held_out if not row.toxic]) < 0.005


def test_sample_selection_keeps_high_quality_and_drops_low_quality_and_toxic_documents(
    spark, data_root
):
    selected = dict(
        values(quality_selection(spark, f"{data_root}/sf0.01"), "doc_id", "selected")
    )
    labels = load_sample_rows(data_root, "labels", "sf0.01")
    assert len(selected) == 1000
    assert (
        np.mean(
            [
                selected[doc_id]
                for doc_id, quality, toxic in labels
                if quality and not toxic
            ]
        )
        > 0.95
    )
    assert (
        np.mean([selected[doc_id] for doc_id, quality, _ in labels if not quality])
        < 0.3
    )
    assert np.mean([selected[doc_id] for doc_id, _, toxic in labels if toxic]) < 0.4
