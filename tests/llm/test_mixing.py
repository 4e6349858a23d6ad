import math
from collections import Counter
from itertools import cycle

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import values
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    load_sample_rows,
)
from waitlake.llm.mixing import find_golden_ratio_stride, mix_sources
from waitlake.llm.queries import source_mix


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_expected_targets(rows: list[tuple]) -> dict:
    """Allocate the total word count by weights 5, 2, 1, capping sources at three epochs and redistributing the excess."""
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += count_words(text)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        budget, uncapped = (
            sizes.total() - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(result_df, rows: list[tuple]) -> None:
    actual = result_df.collect()
    targets = compute_expected_targets(rows)
    assert sort_rows((row.doc_id, row.size) for row in actual) == sort_rows(
        (row[0], count_words(row[1])) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = target / max(source_rows[0].source_size, 1)
        assert all(
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
            for row in source_rows
        )


@given(st.integers(1, 10**12))
def test_stride_is_coprime_with_slot_count(n_slots):
    assert math.gcd(find_golden_ratio_stride(n_slots), n_slots) == 1


def test_sample_mix_meets_targets(spark, data_root):
    assert_meets_targets(
        source_mix(spark, f"{data_root}/sf0.001"), load_sample_rows(data_root)
    )


def test_mix_meets_targets_with_capped_sources_and_edge_cases(
    spark, every_group_is_hot
):
    rows = [
        *make_edge_case_rows(),
        *((i, generate_text(i, 40 * i), "en", f"s{i % 5}") for i in range(20)),
    ]
    assert_meets_targets(
        mix_sources(create_documents_df(spark, rows), [5, 2, 1]).per_document(), rows
    )


def test_stream_is_deterministic_and_matches_weights_in_sliding_windows(spark):
    rows = [
        (i, generate_text(i, 25 + i % 2 * 50), "en", "abcd"[i % 4]) for i in range(160)
    ]
    weights = {"a": 5, "b": 2, "c": 1}
    stream = values(
        mix_sources(
            create_documents_df(spark, rows), weights, block_words=10, max_epochs=6
        ).stream()
    )
    rerun = mix_sources(
        create_documents_df(spark, rows[::-1]).repartition(5),
        weights,
        block_words=10,
        max_epochs=6,
    )
    assert values(rerun.stream()) == stream

    slot_sizes = Counter()
    source_by_slot = {}
    sampled_words = []
    for slot, offset, source, doc_id, epoch, first_word, n_words in stream:
        assert (
            offset == slot_sizes[slot]
            and source_by_slot.setdefault(slot, source) == source == "abcd"[doc_id % 4]
        )
        slot_sizes[slot] += n_words
        sampled_words += [
            (doc_id, epoch, word) for word in range(first_word, first_word + n_words)
        ]
    assert slot_sizes == dict.fromkeys(range(800), 10)
    assert len(set(sampled_words)) == len(sampled_words)
    for window_start in range(0, 720, 7):
        counts = Counter(
            source_by_slot[slot] for slot in range(window_start, window_start + 80)
        )
        assert all(
            abs(counts[source] - 10 * weight) <= 3 for source, weight in weights.items()
        )
    first_epoch, second_epoch = (
        [row[3] for row in stream if row[2] == "a" and row[4] == epoch]
        for epoch in (0, 1)
    )
    assert sorted(first_epoch) != first_epoch != second_epoch


def test_stream_fills_each_slot_once_when_slots_exceed_cells(spark):
    rows = [
        (doc_id, "word " * 30_000, "en", source) for doc_id, source in enumerate("abc")
    ]
    stream = (
        mix_sources(create_documents_df(spark, rows), [5, 2, 1], block_words=1)
        .stream()
        .toArrow()
    )
    assert sorted(stream["slot"].to_pylist()) == list(range(90_000))
    assert Counter(stream["source"].to_pylist()) == {
        "a": 56_250,
        "b": 22_500,
        "c": 11_250,
    }


def test_take_from_preserves_columns_and_total_word_count(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    sampled_df = mix_sources(docs, [5, 2, 1]).take_from(docs)
    assert sampled_df.columns == [*docs.columns, "epoch", "slot", "taken"]
    actual = sampled_df.collect()
    assert sum(row.taken for row in actual) == sum(
        count_words(row[1]) for row in make_edge_case_rows()
    )
    assert all(
        0 < row.taken <= count_words(row.text) and row.key == "key" for row in actual
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "en", "web")]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    assert values(
        mix_sources(create_documents_df(spark, rows), [1]).per_document()
    ) == [(1, 0, 0, 0.0, 0, "web")] * len(rows)
