"""Queries that run the corpus operators with production parameters, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlake.llm import (
    class_lm,
    decontamination,
    exact_dedup,
    importance,
    language_id,
    mixing,
    simhash,
    substring_dedup,
    token_counts,
)
from waitlake.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
}

# Mixing weights, cycled over the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most probable segmentation under a SentencePiece model."""
    model = token_counts.UnigramModel.from_sentencepiece(model_path)
    return token_counts.count_tokens(load(spark, data_dir, "documents"), model)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a hash of the remainder."""
    return substring_dedup.remove_repeated_substrings(
        load(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the minimum id in its connected component.

    Two documents are linked if their fingerprints are within Hamming distance 2.
    """
    components = simhash.find_near_duplicates(load(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with at most three epochs per source."""
    return mixing.mix_sources(
        load(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).per_document()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class bigram model. A seventh is ``held_out`` from training."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = class_lm.train_model(docs.filter(~held_out))
    return class_lm.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item or an edited copy of one, and identify the matching item."""
    return decontamination.flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting those labelled high quality, and whether it is sampled.

    The sampling fraction is the share of high-quality documents among those with a quality label. Documents that
    resemble those labelled toxic are flagged as ``unwanted`` and excluded from the sample.
    """
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    label_filters = [
        "quality = 1 AND toxic IS DISTINCT FROM 1",
        "toxic = 1",
        "toxic = 0",
    ]
    high_quality, toxic, non_toxic = importance.sample_labelled_targets(
        docs, *map(labels.where, label_filters)
    )
    sample_fraction = (
        labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0] or 0.0
    )
    log_ratios = importance.fit_log_ratios(high_quality, docs)
    unwanted_log_ratios = importance.fit_unwanted_log_ratios(toxic, non_toxic)
    return importance.resample(
        docs,
        log_ratios,
        k=round(docs.count() * sample_fraction),
        avoidance=unwanted_log_ratios,
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its group of exact duplicates, ignoring whitespace differences."""
    return exact_dedup.flag_exact_duplicates(load(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents is ``held_out`` from training to measure accuracy."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    identifier = language_id.train_identifier(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), identifier.prediction().alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")
