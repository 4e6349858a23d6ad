"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source mixing.

Each stage takes a Spark session, the output of the previous stage, and the directory of input tables.
All but the last only filter rows, so extra columns pass through unchanged regardless of their names.
Empty input produces empty output, and texts are evaluated in full, without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from waitlake.llm.decontamination import drop_contaminated
from waitlake.llm.documents import stored
from waitlake.llm.exact_dedup import drop_exact_duplicates
from waitlake.llm.language_id import keep_identified, train_identifier
from waitlake.llm.mixing import mix_sources
from waitlake.llm.queries import SOURCE_WEIGHTS, load
from waitlake.llm.simhash import drop_near_duplicates


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled rows and drop documents without a confident prediction.

    Null texts, empty texts and texts with no letters are dropped. A null ``lang`` is allowed, and duplicate rows
    get the same result.
    """
    return keep_identified(docs, train_identifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and treating null as empty. Keep the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an exact or fuzzy match of a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with its stream position ``slot`` and word count ``taken``.

    Documents with no words are excluded. Null is treated as its own source, and duplicate rows count separately.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).take_from(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
