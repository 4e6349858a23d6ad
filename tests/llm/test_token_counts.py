import math
import os
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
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
from waitlake.llm.queries import document_token_counts
from waitlake.llm.token_counts import (
    PieceIndex,
    PreTokenTrie,
    UnigramModel,
    count_block_tokens,
    count_tokens,
    pre_tokenize,
)

MODEL = UnigramModel.of(
    {
        " ": -2,
        "a": -2,
        "b": -3,
        "ab": -5,
        " a": -1,
        "ba": -6,
        "aab": -4,
        "  ": -1,
        "é": -3,
        "xx": -1,
    }
)
PIECE_INDEX = PieceIndex(MODEL)


def reference_viterbi(text: bytes, model: UnigramModel) -> tuple[int, float]:
    """Return ``(n_tokens, log_prob)`` from Viterbi decoding of the full text, without pre-tokenization or a trie."""
    text, max_piece_len = b" " + text if text else text, max(map(len, model.log_probs))
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        starts = range(max(end - max_piece_len, 0), end)
        best.append(
            max(
                (
                    best[i][0] + model.log_probs.get(text[i:end], -math.inf),
                    best[i][1] - 1,
                )
                for i in starts
            )
        )
    return -best[-1][1], best[-1][0]


def collect_token_counts(texts: list[str]) -> list[tuple]:
    return [
        tuple(row.values())
        for row in count_block_tokens(
            pa.array(texts, pa.binary()), PIECE_INDEX
        ).to_pylist()
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab é\nz", max_size=14), max_size=5))
def test_shared_trie_matches_per_text_viterbi(texts):
    assert [row[1:] for row in collect_token_counts(texts)] == [
        reference_viterbi(text.encode(), MODEL) for text in texts
    ]


@settings(deadline=None)
@given(st.text("ab éx", max_size=40), st.integers(1, 8))
def test_long_pre_token_score_is_independent_of_chunk_size(text, trie_bytes):
    [actual] = count_block_tokens(
        pa.array([text], pa.binary()), PIECE_INDEX, trie_bytes
    ).to_pylist()
    assert (actual["n_tokens"], actual["log_prob"]) == reference_viterbi(
        text.encode(), MODEL
    )


def test_shared_prefix_is_scored_once():
    scores, _ = PreTokenTrie(
        pre_tokenize(pa.array([b"abab abaa abab ab"]), PIECE_INDEX).distinct
    ).forward_scores(PIECE_INDEX)
    assert len(scores) == 1 + len(" abab") + len("a")


def test_tie_break_prefers_fewer_tokens():
    assert collect_token_counts(["\nab"]) == [(3, 3, -2 - 16 - 5)]


@pytest.mark.parametrize("trie_bytes", [50, 1_000_000])
def test_edge_cases_match_brute_force_across_trie_sizes(spark, trie_bytes):
    rows = [*make_edge_case_rows(), *((i, generate_text(i, 40)) for i in range(10))]
    expected = [
        (doc_id, *reference_viterbi((text or "").encode(), MODEL))
        for doc_id, text, *_ in rows
    ]
    counts_df = count_tokens(create_documents_df(spark, rows), MODEL, trie_bytes)
    assert values(counts_df, "doc_id", "n_tokens", "log_prob") == sort_rows(expected)


def build_unigram_model_file(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic SentencePiece unigram model that uses byte fallback and preserves whitespace."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [
        encode_piece(
            text.replace(" ", "\N{LOWER ONE EIGHTH BLOCK}"), score, normal_type
        )
        for text, score in scores.items()
    ]
    return (
        b"".join(pieces)
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, preserve_whitespace)
    )


def test_unigram_model_counts_match_sentencepiece_encoder(spark, tmp_path):
    rng = random.Random(0)
    sample = generate_text(0, 400)
    pieces = sorted(
        {sample[start : start + rng.randint(1, 6)] for start in range(len(sample))}
        | set(sample)
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model_file({piece: -rng.uniform(2, 12) for piece in pieces})
    )
    rows = [*make_edge_case_rows(), *((i, generate_text(i, 200)) for i in range(30))]
    encoder = sentencepiece.SentencePieceProcessor(str(path))
    expected = [
        (doc_id, len(encoder.encode(text or "")))
        for doc_id, text, *_ in rows
        if doc_id != 1007
    ]
    counts_df = count_tokens(
        create_documents_df(spark, rows), UnigramModel.from_sentencepiece(str(path))
    )
    # Exclude the longest text: SentencePiece sums scores in float32, which is too imprecise to find its best path.
    assert values(
        counts_df.filter("doc_id IS DISTINCT FROM 1007"), "doc_id", "n_tokens"
    ) == sort_rows(expected)


def test_empty_table_returns_no_counts(spark):
    assert count_tokens(create_documents_df(spark, []), MODEL).collect() == []


def test_sample_counts_match_viterbi_and_approximate_bpe(spark, data_root):
    texts = [row[1] for row in load_sample_rows(data_root)]
    counts = [
        count
        for _, count in values(
            document_token_counts(spark, f"{data_root}/sf0.001"), "doc_id", "n_tokens"
        )
    ]
    model = UnigramModel.from_sentencepiece()
    assert counts[:10] == [
        reference_viterbi(text.encode(), model)[0] for text in texts[:10]
    ]
    bpe_encoder = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    assert sum(counts) == pytest.approx(
        sum(map(len, bpe_encoder.encode(texts))), rel=0.05
    )
