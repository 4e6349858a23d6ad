"""Apply one corpus operator to a table, and write its result as a new Parquet table."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from waitlake.llm.class_lm import score_documents, train_model
from waitlake.llm.decontamination import drop_contaminated
from waitlake.llm.exact_dedup import drop_exact_duplicates
from waitlake.llm.importance import (
    fit_unwanted_log_ratios,
    fit_log_ratios,
    keep_resampled,
)
from waitlake.llm.language_id import keep_identified, train_identifier
from waitlake.llm.mixing import mix_sources
from waitlake.llm.revisits import resolve_revisits
from waitlake.llm.simhash import drop_near_duplicates
from waitlake.llm.substring_dedup import MIN_LENGTH, remove_repeated_substrings
from waitlake.llm.token_counts import UnigramModel, count_tokens
from waitlake.llm.warc import read_warc
from waitlake.session import build_session
from waitlake.sources import files

Step = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _language(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the labelled data."""
    identifier = train_identifier(spark.read.parquet(args.labelled or args.input))
    return keep_identified(spark.read.parquet(args.input), identifier)


def _exact_dedup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop exact duplicate documents, ignoring whitespace."""
    return drop_exact_duplicates(spark.read.parquet(args.input))


def _near_dedup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop near-duplicates, keeping one document per cluster of similar SimHashes."""
    return drop_near_duplicates(spark.read.parquet(args.input))


def _substring_dedup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove long repeated substrings, and write each document's spans and remaining bytes."""
    return remove_repeated_substrings(spark.read.parquet(args.input), args.min_length)


def _decontaminate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        spark.read.parquet(args.input), spark.read.parquet(args.benchmark)
    )


def _resample(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sample documents that resemble the target texts, and exclude those that resemble the texts to avoid."""
    docs = spark.read.parquet(args.input)
    target = spark.read.parquet(args.target)
    unwanted_log_ratios = (
        fit_unwanted_log_ratios(spark.read.parquet(args.avoid), target)
        if args.avoid
        else None
    )
    return keep_resampled(
        docs, fit_log_ratios(target, docs), args.count, args.seed, unwanted_log_ratios
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each document's probability and perplexity under a class bigram model."""
    return score_documents(
        spark.read.parquet(args.input),
        train_model(spark.read.parquet(args.train or args.input)),
    )


def _tokens(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each document's token count."""
    return count_tokens(
        spark.read.parquet(args.input), UnigramModel.from_sentencepiece(args.model)
    )


def _mix(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Mix sources by weight, and write each document with its position in the stream."""
    docs = spark.read.parquet(args.input)
    return mix_sources(docs, dict(args.weights), args.share, seed=args.seed).take_from(
        docs
    )


def _revisits(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Resolve the not-modified revisit records in a directory of WARC files."""
    return resolve_revisits(read_warc(spark, args.input))


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m waitlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, step: Step) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(step=step)
        return subparser

    add_command("language", _language).add_argument(
        "--labelled", help="documents to learn from; default the input"
    )
    add_command("exact-dedup", _exact_dedup)
    add_command("near-dedup", _near_dedup)
    add_command("substring-dedup", _substring_dedup).add_argument(
        "--min-length", type=int, default=MIN_LENGTH
    )
    add_command("decontaminate", _decontaminate).add_argument(
        "--benchmark", required=True, help="has item_id and text"
    )
    resample_parser = add_command("resample", _resample)
    resample_parser.add_argument(
        "--target", required=True, help="a table of texts of the wanted kind"
    )
    resample_parser.add_argument(
        "--avoid", help="a table of texts of an unwanted kind, such as toxic ones"
    )
    resample_parser.add_argument(
        "--count", type=int, required=True, help="documents to draw"
    )
    add_command("score", _score).add_argument(
        "--train", help="documents to learn from; default the input"
    )
    add_command("tokens", _tokens).add_argument(
        "--model", help="a SentencePiece file; default the one in $TOKENIZER_DIR"
    )
    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "weights", nargs="+", type=_parse_source_weight, metavar="SOURCE=WEIGHT"
    )
    mix_parser.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="the size of the mix against that of the input",
    )
    for sampling_parser in (resample_parser, mix_parser):
        sampling_parser.add_argument("--seed", type=int, default=0)
    add_command("revisits", _revisits)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already.")
    args.step(spark, args).write.parquet(args.output)
