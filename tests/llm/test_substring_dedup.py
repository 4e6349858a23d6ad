import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import values
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    load_sample_rows,
)
from waitlake.llm.blocks import concat_with_offsets
from waitlake.llm.prefix_free import PrefixFreeParser, compute_suffix_ranks
from waitlake.llm.queries import repeated_substrings
from waitlake.llm.substring_dedup import remove_repeated_substrings

fragments = st.sampled_from(
    [b"a", b"\0", b"\xff", b"abab", b"the quick brown ", b"fox jumps over the lazy dog"]
)
repetitive_texts = st.lists(
    st.lists(fragments, max_size=14).map(b"".join), min_size=1, max_size=5
)


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return ``(doc_id, n_bytes, spans, kept)`` for each row by counting every substring of ``length`` bytes."""
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                row[0],
                len(text),
                spans,
                bytes(byte for byte, masked in zip(text, duplicate_mask) if not masked),
            )
        )
    return results


@given(
    st.lists(
        st.binary(min_size=1, max_size=9) | st.just(b"aaaaa"), min_size=1, max_size=4
    )
)
def test_suffix_ranks_match_sorted_suffixes(strings):
    data, offsets = concat_with_offsets(strings)
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    distinct = sorted(set(suffixes))
    assert compute_suffix_ranks(
        np.frombuffer(data, np.uint8), offsets
    ).tolist() == list(map(distinct.index, suffixes))


@settings(deadline=None)
@given(repetitive_texts, st.integers(10, 31))
def test_prefix_free_parse_produces_correct_suffix_order(texts, depth):
    parser, (data, offsets) = PrefixFreeParser(depth), concat_with_offsets(texts)
    _, starts, _, ends = parser.contexts(data, offsets)
    contexts = [data[start:end] for start, end in zip(starts, ends)]
    substrings = [
        text[i : i + depth] for text in texts for i in range(len(text) - depth + 1)
    ]
    assert [
        context[i : i + depth]
        for context in contexts
        for i in range(len(context) - depth + 1)
    ] == substrings
    if contexts:
        data, offsets = concat_with_offsets(contexts)
        order = parser.suffix_array(data, offsets)
        suffixes = [
            data[start:end]
            for start, end in zip(
                order, offsets[np.searchsorted(offsets, order, "right")]
            )
        ]
        assert suffixes == sorted(
            context[i:] for context in contexts for i in range(len(context) - depth + 1)
        )


@pytest.mark.parametrize(("length", "max_contexts"), [(200, 512), (200, 3), (33, 512)])
def test_injected_duplicates_and_edge_cases_match_brute_force(
    spark, length, max_contexts
):
    passage = generate_text(1, 90)
    ascii_passage = generate_text(2, 200, "ab cd ef gh ij kl")
    page = generate_text(3, 150)
    rows = [
        *make_edge_case_rows(),
        *(
            (i, f"{generate_text(i, 30)}{passage}{generate_text(-i - 99, 30)}")
            for i in range(10, 22)
        ),
        (30, f"<{ascii_passage[:200]}>"),
        (31, ascii_passage[:200]),
        (32, f"<{ascii_passage[300:499]}>"),
        (33, f"({ascii_passage[300:499]})"),
        (34, f"{page} | {page}"),
        (35, "yz" * 101),
        (36, "q" * 200),
        (37, ascii_passage[600:750]),
        (38, ascii_passage[750:900]),
        (39, ascii_passage[600:900]),
    ]
    result = values(
        remove_repeated_substrings(
            create_documents_df(spark, rows), length, max_contexts
        )
    )
    assert result == sort_rows(brute_force_substring_dedup(rows, length))
    if length == 200:
        spans = {
            doc_id: [tuple(span) for span in doc_spans]
            for doc_id, _, doc_spans, _ in result
        }
        assert [spans[doc_id] for doc_id in (30, 32, 35, 36, 39)] == [
            [(1, 201)],
            [],
            [(0, 202)],
            [],
            [],
        ]


def test_large_periodic_text_is_removed_as_single_span(spark):
    result_df = remove_repeated_substrings(
        create_documents_df(
            spark, [(1, f"<{'-' * 2_000_000}>"), (2, "tick tock " * 200_000)]
        )
    )
    assert values(result_df) == [
        (1, 2_000_002, [(1, 2_000_001)], b"<>"),
        (2, 2_000_000, [(0, 2_000_000)], b""),
    ]


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []


def test_rejects_length_below_minimum(spark):
    with pytest.raises(ValueError, match="at least 10"):
        remove_repeated_substrings(create_documents_df(spark, []), 9)


def test_sample_digests_match_brute_force(spark, data_root):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_text in brute_force_substring_dedup(
            load_sample_rows(data_root), 200
        )
    ]
    assert values(repeated_substrings(spark, f"{data_root}/sf0.001")) == sort_rows(
        expected
    )
