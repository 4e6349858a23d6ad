import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from waitlake.llm.blocks import (
    SPLIT_KEEP_PUNCTUATION,
    SPLIT_DROP_PUNCTUATION,
    Words,
    to_byte_strings,
    iter_text_blocks,
)

texts = st.lists(
    st.text("aB é.!\n\t\x00\x1c", max_size=12).map(str.encode), min_size=1, max_size=6
)


def to_word_lists(words: Words) -> list[list[bytes]]:
    tokens = to_byte_strings(words.distinct.take(words.ids))
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(texts)
def test_words_split_on_ascii_whitespace_and_text_boundaries(batch):
    assert to_word_lists(Words.of(pa.array(batch), lower_ascii=True)) == [
        text.lower().split() for text in batch
    ]


@given(texts)
def test_punctuation_is_dropped_or_tokenized_separately(batch):
    word_pattern = rb"[^\s.!]+"
    assert to_word_lists(Words.of(pa.array(batch), SPLIT_DROP_PUNCTUATION)) == [
        re.findall(word_pattern, text) for text in batch
    ]
    with_punctuation = [re.findall(word_pattern + rb"|[.!]+", text) for text in batch]
    assert (
        to_word_lists(Words.of(pa.array(batch), SPLIT_KEEP_PUNCTUATION))
        == with_punctuation
    )


@given(texts, st.integers(1, 4))
def test_ngrams_do_not_cross_text_boundaries(batch, n):
    assert len(Words.of(pa.array(batch)).ngram_starts(n)) == sum(
        max(len(text.split()) - n + 1, 0) for text in batch
    )


@given(texts, st.integers(1, 20))
def test_blocks_preserve_rows_and_have_bounded_size(batch, max_bytes):
    blocks = [
        to_byte_strings(block["text"])
        for block in iter_text_blocks([pa.record_batch({"text": batch})], max_bytes)
    ]
    assert sum(blocks, []) == batch
    assert all(sum(map(len, block[:-1])) < max_bytes for block in blocks)
