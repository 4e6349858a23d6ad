import math
import random
import zlib

import numpy as np
import pytest

from tests.builders import values
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from waitlake.llm.language_id import SpectrumKernel, keep_identified, train_identifier
from waitlake.llm.queries import predicted_languages

SYLLABLES = {
    "el": "κα λη με ρα σου το",
    "en": "ba ke li mo nu pra sti tor ul ven wy xa zed é",
    "fi": "hy vää päi ssä kk",
}


def make_labelled_rows(first_id: int, n_per_language: int, n_words: int) -> list[tuple]:
    languages = list(SYLLABLES) * n_per_language
    return [
        (doc_id, generate_text(doc_id, n_words, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages, first_id)
    ]


def reference_kernel(text_a: str, text_b: str) -> float:
    ngrams_a, ngrams_b = (
        {f" {t} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)}
        for t in (text_a, text_b)
    )
    return len(ngrams_a & ngrams_b) / math.sqrt(len(ngrams_a) * len(ngrams_b))


def collect_predictions(docs, identifier) -> list[tuple]:
    return values(
        docs.select("doc_id", identifier.prediction().alias("found")).select(
            "doc_id", "found.*"
        )
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_rows = make_labelled_rows(0, 3, 3)
    test_rows = [
        (20, f"{train_rows[0][1]} {train_rows[1][1][:5]}"),
        *make_labelled_rows(30, 1, 3),
    ]
    identifier = train_identifier(
        create_documents_df(spark, train_rows),
        landmarks=9,
        ridge=0.5,
        kernel=SpectrumKernel(3, 20),
    )

    train_kernel, test_kernel = np.split(
        np.array(
            [
                [reference_kernel(a[1], b[1]) for b in train_rows]
                for a in train_rows + test_rows
            ]
        ),
        [9],
    )
    one_hot_labels = np.array(
        [[row[2] == lang for lang in SYLLABLES] for row in train_rows]
    )
    outputs = (
        test_kernel @ np.linalg.solve(train_kernel + 0.5 * np.eye(9), one_hot_labels)
    ).clip(min=0)
    expected = [
        (row[0], list(SYLLABLES)[scores.argmax()], scores.max() / scores.sum())
        for row, scores in zip(test_rows, outputs)
    ]
    assert collect_predictions(create_documents_df(spark, test_rows), identifier) == [
        pytest.approx(row, abs=1e-3) for row in expected
    ]


def test_handles_edge_case_rows_and_drops_low_confidence_texts(spark):
    mixed_language_text = " ".join(
        generate_text(7, 30, syllables) for syllables in SYLLABLES.values()
    )
    digit_prefixed_text = "12 " * 50_000 + generate_text(8, 30, SYLLABLES["el"])
    unlabelled = [
        (2000, "12 + 3 = 15!"),
        (2001, mixed_language_text),
        (2002, digit_prefixed_text),
    ]
    docs = create_documents_df(
        spark, [*make_labelled_rows(0, 30, 30), *make_edge_case_rows(), *unlabelled]
    )
    identifier = train_identifier(docs, texts_per_language=20, landmarks=12)

    predictions = collect_predictions(docs, identifier)
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (None, 1000, 1001, 1002, 2000)
    ]
    languages = {doc_id: lang for doc_id, lang, _ in predictions}
    assert all(
        languages[doc_id] == lang for doc_id, _, lang in make_labelled_rows(0, 30, 30)
    )
    assert (languages[1007], languages[2002]) == ("en", "el")

    identified_df = keep_identified(docs, identifier)
    assert identified_df.columns == docs.columns
    assert values(identified_df, "doc_id") == [
        (doc_id,) for doc_id, _, score in predictions if score >= 0.5
    ]
    assert (2001,) not in values(identified_df, "doc_id")


def test_long_text_saturating_ngram_buckets_scores_like_its_prefix(spark):
    # Synthetic languages of random letters; each alphabet is (first code point, size).
    alphabets = {"en": (0x61, 26), "ru": (0x430, 32), "zh": (0x4E00, 3000)}
    rng = random.Random(0)

    def generate_zipf_text(lang: str, length: int) -> str:
        start, size = alphabets[lang]
        frequencies = [1 / rank for rank in range(1, size + 1)]
        return "".join(
            map(chr, rng.choices(range(start, start + size), frequencies, k=length))
        )

    long_rows = [
        (doc_id, generate_zipf_text(lang, 1_000_000), lang)
        for doc_id, lang in enumerate(alphabets)
    ]
    train_rows = [
        (doc_id, generate_zipf_text(lang, 100 * doc_id), lang)
        for doc_id, lang in enumerate(list(alphabets) * 10, 3)
    ]
    identifier = train_identifier(create_documents_df(spark, train_rows))
    predictions = collect_predictions(create_documents_df(spark, long_rows), identifier)
    assert [(lang, score >= 0.5) for _, lang, score in predictions] == [
        (lang, True) for lang in alphabets
    ]
    prefixes_df = create_documents_df(
        spark, [(doc_id, text[:4000]) for doc_id, text, _ in long_rows]
    )
    assert predictions == [
        pytest.approx(row, abs=0.03)
        for row in collect_predictions(prefixes_df, identifier)
    ]


def test_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = create_documents_df(spark, [(1, "words"), (2, "12"), (3, None, "en")])
    identifier = train_identifier(docs)
    assert collect_predictions(docs, identifier) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
    ]
    assert values(keep_identified(docs, identifier), "doc_id") == [(1,)]
    assert (
        collect_predictions(
            create_documents_df(spark, []),
            train_identifier(create_documents_df(spark, [])),
        )
        == []
    )


def test_held_out_sample_documents_are_identified(spark, data_root):
    true_labels = {row[0]: row[2] for row in load_sample_rows(data_root, size="sf0.01")}
    predictions = predicted_languages(spark, f"{data_root}/sf0.01").collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        i: zlib.crc32(str(i).encode()) % 5 == 0 for i in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
