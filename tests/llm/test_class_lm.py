import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.builders import frame, values
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    load_sample_rows,
)
from waitlake.llm.class_lm import score_documents, train_model
from waitlake.llm.queries import language_model_scores
from waitlake.llm.word_classes import (
    exchange_classes,
    insertion_gains,
    log_likelihood,
    move_gains,
)

END_TOKEN = None


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def compute_unigram_scores(rows: list[tuple], train_rows: list[tuple]) -> list[tuple]:
    """Compute reference ``(doc_id, n_tokens, n_known, base_score)`` rows using an add-one smoothed unigram model."""
    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    total = counts.total() + len(counts) + 1
    freqs_by_doc = (
        (row[0], [counts[token] for token in tokenize(row[1])]) for row in rows
    )
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 1) / total) for c in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert actual == [pytest.approx(row, abs=1e-6) for row in sort_rows(expected)]


def test_insertion_gains_match_log_likelihood_deltas():
    classes = np.array([0, 1, 1, 2, 2, 3, 0])
    tokens = np.random.default_rng(0).integers(0, 7, 300)
    bigrams = np.zeros((7, 7))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    fixed_membership = np.eye(4)[classes[:6]]
    fixed_counts = fixed_membership.T @ bigrams[:6, :6] @ fixed_membership
    gains = insertion_gains(
        fixed_counts,
        bigrams[6, :6] @ fixed_membership,
        bigrams[:6, 6] @ fixed_membership,
        bigrams[6, 6],
    )
    memberships = [np.eye(4)[[*classes[:6], target_class]] for target_class in range(4)]
    likelihoods = np.array(
        [
            log_likelihood(membership.T @ bigrams @ membership)
            for membership in memberships
        ]
    )
    assert gains - gains[0] == pytest.approx(likelihoods - likelihoods[0])


def test_vectorized_move_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    classes = rng.integers(0, 4, 12)
    tokens = rng.zipf(1.5, 200) % 12
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    membership = np.eye(4)[classes]
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    counts = membership.T @ bigrams @ membership
    gains = move_gains(
        counts,
        classes,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        bigrams.diagonal(),
    )
    for (unit, target_class), gain in np.ndenumerate(gains):
        new_membership = np.eye(4)[
            np.where(np.arange(12) == unit, target_class, classes)
        ]
        assert gain == pytest.approx(
            log_likelihood(new_membership.T @ bigrams @ new_membership)
            - log_likelihood(counts),
            abs=1e-9,
        )


def test_every_word_in_large_vocabulary_is_clustered_by_context(spark):
    # All 6,000 words share a suffix, so only context distinguishes the two classes.
    def make_sentence(word: int, word_class: int) -> str:
        return ["the {}zz sleeps", "we {}zz it"][word_class].format(word)

    word_classes = random.Random(0).choices([0, 1], k=6000)
    train_rows = [
        (word, make_sentence(word, word_class))
        for word, word_class in enumerate(word_classes)
    ]
    swapped_rows = [
        (word, make_sentence(word, 1 - word_class))
        for word, word_class in enumerate(word_classes)
    ]
    model = train_model(create_documents_df(spark, train_rows * 2))
    train_scores, swapped_scores = (
        np.array(
            values(
                score_documents(create_documents_df(spark, rows), model),
                "doc_id",
                "score",
            )
        )[:, 1]
        for rows in (train_rows, swapped_rows)
    )
    assert (train_scores > swapped_scores + 1).all()


def test_classes_are_independent_of_head_words_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr("waitlake.llm.word_classes._TOKENS_PER_SHARD", 500)
    docs = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 80)) for doc_id in range(40)]
    )
    baseline = train_model(docs, 6, sweeps=2)
    variant = train_model(docs.repartition(7), 6, sweeps=2, head_words=0)
    assert (
        baseline.classes == variant.classes
    ).all() and baseline.n_tokens == variant.n_tokens == 40 * 81


def test_exchange_clustering_recovers_parts_of_speech(spark):
    rng = random.Random(0)
    pos_groups = [range(1, 5), range(5, 15), range(15, 22)]
    tokens = [unit for _ in range(1500) for unit in (*map(rng.choice, pos_groups), 0)]
    bigrams = [
        (*pair, count) for pair, count in Counter(zip([0, *tokens], tokens)).items()
    ]
    classes, counts = exchange_classes(
        frame(spark, "left int, right int, count long", bigrams), 22, 4, 6
    )
    assert sorted(sorted(set(classes[group])) for group in pos_groups) == [
        [1],
        [2],
        [3],
    ]
    assert classes[0] == 0 and counts.sum() == len(tokens)


@pytest.mark.parametrize("head_words", [20, 100_000])
def test_scores_match_reference_class_model(spark, head_words):
    train_rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, 80)) for doc_id in range(20)),
    ]
    rows = [*train_rows, (50, generate_text(50, 200).upper()), (51, "never seen")]
    model = train_model(
        create_documents_df(spark, train_rows),
        6,
        endings=8,
        sweeps=2,
        head_words=head_words,
    )

    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    words = list({token for row in rows for token in tokenize(row[1])} - {END_TOKEN})
    units = dict(values(model.vocabulary, "word", "unit"))
    assert sorted(units.values()) == list(range(1, len(counts)))
    class_by_token = {
        word: model.classes[units.get(word, zlib.crc32(word[-2:]) % 8 - 8)]
        for word in words
    } | {END_TOKEN: 0}
    transitions, weights = np.full((6, 6), 0.5), np.bincount(
        model.classes[-8:], minlength=6
    )
    for row in train_rows:
        class_sequence = [
            class_by_token[token] for token in [END_TOKEN, *tokenize(row[1])]
        ]
        np.add.at(transitions, (class_sequence[:-1], class_sequence[1:]), 1)
    for token, count in counts.items():
        weights[class_by_token[token]] += count + 1
    transitions /= transitions.sum(axis=1, keepdims=True)

    def log_probability(previous, token) -> float:
        weight = counts[token] + 1
        return math.log10(
            transitions[class_by_token[previous], class_by_token[token]]
            * weight
            / weights[class_by_token[token]]
        )

    scores = [
        sum(map(log_probability, [END_TOKEN, *tokenize(row[1])], tokenize(row[1])))
        for row in rows
    ]
    expected = [
        (*base, score, 10 ** (-score / base[1]))
        for base, score in zip(compute_unigram_scores(rows, train_rows), scores)
    ]
    assert_close(
        values(score_documents(create_documents_df(spark, rows), model)), expected
    )


def test_model_trained_on_empty_input_scores_all_tokens_as_unknown(spark):
    model = train_model(create_documents_df(spark, []), sweeps=1)
    assert score_documents(create_documents_df(spark, []), model).collect() == []
    scored_rows = score_documents(
        create_documents_df(spark, [(1, "some words"), (2, None)]), model
    ).collect()
    assert sort_rows(row[:4] for row in scored_rows) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_class_model_beats_unigram_baseline_on_held_out_sample(spark, data_root):
    rows = load_sample_rows(data_root)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored_rows = language_model_scores(spark, f"{data_root}/sf0.001").collect()
    base_scores = sort_rows(
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    )
    assert_close(base_scores, compute_unigram_scores(rows, train_rows))
    assert {row.doc_id for row in scored_rows if not row.held_out} == {
        row[0] for row in train_rows
    }
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokenize(row[1])) for row in train_rows)
    }
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
    held_out_ppl, train_ppl = (
        np.median([row.perplexity for row in scored_rows if row.held_out == held_out])
        for held_out in (True, False)
    )
    assert held_out_ppl > train_ppl
