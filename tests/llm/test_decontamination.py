import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import frame, values
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from waitlake.llm.alignment import smith_waterman
from waitlake.llm.decontamination import (
    flag_contaminated,
    drop_contaminated,
    find_leaks,
)
from waitlake.llm.queries import TABLES, benchmark_contamination

ITEM = generate_text(1, 40)
LONG_ITEM = generate_text(2, 900)
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, LONG_ITEM),
    (3, None),
    (4, ""),
    (5, "ba ke li"),
    (None, generate_text(1005, 60)),
]

sequences = st.lists(st.integers(0, 3), max_size=12)


def embed_passage_in_text(seed: int, passage: str, n_before: int = 120) -> str:
    return f"{generate_text(seed, n_before)} {passage} {generate_text(seed + 500, 50)}"


@pytest.fixture(scope="module")
def benchmark(spark):
    return frame(spark, TABLES["benchmark"], BENCHMARK_ITEMS)


@given(sequences, sequences)
def test_smith_waterman_score_matches_reference_recurrence(item, passage):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i][j] + (2 if item_token == passage_token else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    alignment = smith_waterman(np.array(item), np.array(passage))
    assert alignment.score == max(map(max, scores)) <= 2 * alignment.matches
    assert (
        smith_waterman(
            np.array(item), np.array(passage[alignment.start : alignment.end])
        ).score
        == alignment.score
    )


def test_detects_exact_and_fuzzy_matches_at_any_offset(spark, benchmark):
    words = ITEM.split()
    reworded = " ".join(
        "other" if index % 5 == 2 else word for index, word in enumerate(words)
    )
    rows = [
        (10, embed_passage_in_text(10, ITEM)),
        (11, embed_passage_in_text(11, ", ".join(words).upper())),
        (12, embed_passage_in_text(12, reworded)),
        (
            13,
            embed_passage_in_text(
                13, " ".join([*words[:10], "put", "in", *words[10:25], *words[28:]])
            ),
        ),
        (14, embed_passage_in_text(14, ITEM, n_before=40_000)),
        (15, " ".join(["so", *LONG_ITEM.split()[500:515], "on"])),
        (16, " ".join(["just", *words[:6], "here"])),
        (17, " ".join(reversed(words))),
        *((doc_id, generate_text(doc_id, 300)) for doc_id in range(20, 40)),
    ]
    leaks = find_leaks(create_documents_df(spark, rows), benchmark)
    assert values(
        leaks, "doc_id", "item_id", "score", "matches", "first_word", "end_word"
    ) == [
        (10, 1, 80, 40, 120, 160),
        (11, 1, 80, 40, 120, 160),
        (12, 1, 56, 32, 120, 160),
        (13, 1, 69, 37, 120, 159),
        (14, 1, 80, 40, 40_000, 40_040),
        (15, 2, 30, 15, 1, 16),
    ]


def test_detects_high_frequency_item_and_handles_edge_case_rows(spark, benchmark):
    rows = [*make_edge_case_rows(), *((doc_id, ITEM) for doc_id in range(900))]
    actual = values(flag_contaminated(create_documents_df(spark, rows), benchmark))
    assert len(actual) == len(rows)
    expected_contaminated = [(doc_id, True, 1, 1, 80, 1.0) for doc_id in range(900)] + [
        (1005, True, 1, None, 120, 1.0)
    ] * 2
    assert [row for row in actual if row[1]] == expected_contaminated
    assert {row[1:] for row in actual if not row[1]} == {(False, 0, None, 0, 0.0)}


def test_detects_very_long_item_in_full_and_from_excerpts(spark):
    book_words = generate_text(7, 100_000).split()
    excerpts = [
        (start, " ".join(book_words[start : start + 20]))
        for start in (0, 246, 374, 50_000, 99_980)
    ]
    items = frame(
        spark, TABLES["benchmark"], [(1, " ".join(book_words)), (2, "la " * 100_000)]
    )
    docs = create_documents_df(
        spark, [(-2, "la " * 100_000), (-1, " ".join(book_words)), *excerpts]
    )
    assert values(
        find_leaks(docs, items), "doc_id", "item_id", "score", "first_word"
    ) == [
        (-2, 2, 768, 0),
        (-1, 1, 768, 0),
        *((start, 1, 40, 0) for start, _ in excerpts),
    ]


def test_instruction_shared_by_all_items_is_not_a_leak(spark):
    instruction = generate_text(8, 20, "qua ji fo")
    items = [
        (item_id, f"{instruction} {generate_text(item_id, 30)}")
        for item_id in range(100, 250)
    ]
    rows = [
        *(
            (doc_id, embed_passage_in_text(doc_id, instruction))
            for doc_id in range(300, 350)
        ),
        (1, items[7][1]),
    ]
    leaks = find_leaks(
        create_documents_df(spark, rows), frame(spark, TABLES["benchmark"], items)
    )
    assert values(leaks, "doc_id", "item_id", "similarity") == [(1, 107, 1.0)]


@pytest.mark.parametrize("n_items", [100, 101])
def test_shared_reading_passage_is_flagged_regardless_of_item_count(spark, n_items):
    passage = generate_text(9, 60, "qua ji fo")
    items = [
        (item_id, f"{passage} {item_id} {generate_text(item_id, 29)}")
        for item_id in range(100, 100 + n_items)
    ]
    benchmark = frame(spark, TABLES["benchmark"], [*items, (1, ITEM)])
    rows = [
        (1, f"{generate_text(10, 120)} {passage}"),
        (2, f"{items[7][1]} {ITEM}"),
        (3, generate_text(11, 200)),
        (4, ITEM),
    ]
    docs = create_documents_df(spark, rows)
    passage_only, two_items, clean, other_item = values(
        flag_contaminated(docs, benchmark)
    )
    assert passage_only == (1, True, n_items, 100, 120, pytest.approx(2 / 3))
    assert two_items[:3] == (2, True, n_items + 1)
    assert (clean, other_item) == (
        (3, False, 0, None, 0, 0.0),
        (4, True, 1, 1, 80, 1.0),
    )
    assert values(drop_contaminated(docs, benchmark), "doc_id") == [(3,)]


def test_matches_all_duplicate_and_near_duplicate_items(spark):
    items = [
        (item_id, f"{ITEM} {item_id}" if item_id % 2 else ITEM)
        for item_id in range(300)
    ]
    flagged_df = flag_contaminated(
        create_documents_df(spark, [(1, embed_passage_in_text(10, ITEM))]),
        frame(spark, TABLES["benchmark"], items),
    )
    assert values(flagged_df) == [(1, True, 300, 0, 80, 1.0)]


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, benchmark):
    docs = create_documents_df(spark, make_edge_case_rows())
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert [doc_id for (doc_id,) in values(clean_df, "doc_id")] == [
        None,
        None,
        1000,
        1001,
        1002,
        1003,
        1005,
        1007,
        1008,
    ]


def test_empty_inputs_have_no_contamination(spark, benchmark):
    assert flag_contaminated(create_documents_df(spark, []), benchmark).collect() == []
    assert values(
        flag_contaminated(create_documents_df(spark, [(1, ITEM)]), benchmark.limit(0)),
        "contaminated",
    ) == [(False,)]


def test_sample_contamination_flags_match_substring_search(spark, data_root):
    items = [
        " ".join(text.split())
        for _, text in load_sample_rows(data_root, "benchmark", "sf0.01")
    ]
    texts = [
        (row[0], " ".join(row[1].split()))
        for row in load_sample_rows(data_root, size="sf0.01")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(flag for _, flag in expected)
    assert (
        values(
            benchmark_contamination(spark, f"{data_root}/sf0.01"),
            "doc_id",
            "contaminated",
        )
        == expected
    )
