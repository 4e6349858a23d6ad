"""Read WARC files (ISO 28500), parse their records and HTTP responses, and canonicalize URLs."""

import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlake.llm.blocks import BLOCK_BYTES
from waitlake.llm.gzip_members import iter_readable_streams
from waitlake.sources import files

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2

_URL = r"(?is)\Ahttps?://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the requested resource.
_TRACKING_PARAMETER = r"(?i)\A(utm_\w*|gclid|fbclid)(=|\z)"
_MAX_HEAD_BYTES = 1 << 20
_FILE_BUFFER_BYTES = 1 << 20


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``input_dir`` into ``file`` and binary ``record`` columns.

    Tasks stream the files, so any file size is supported. Incomplete records also produce a row, and each run of
    corrupt or truncated gzip members produces a null record; ``split_records`` marks both as not intact. Reading
    resumes at the next valid member.
    """
    file_system, base_path = files.get_task_file_system(spark, input_dir)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(
                file_system.open_input_file(base_path + path), _FILE_BUFFER_BYTES
            ) as file:
                for stream in (
                    iter_readable_streams(file) if path.endswith(".gz") else [file]
                ):
                    for records in (
                        _batch_records(_iter_records(stream)) if stream else [[None]]
                    ):
                        yield pa.record_batch(
                            {
                                "file": [path[1:]] * len(records),
                                "record": pa.array(records, pa.binary()),
                            }
                        )

    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_path = F.substr(
        "path", F.lit(len(files.qualify_path(spark, input_dir).rstrip("/")) + 1)
    )
    return (
        reader.load(input_dir)
        .select(relative_path.alias("path"))
        .mapInArrow(read_files, "file string, record binary")
    )


def _iter_records(stream: io.BufferedReader) -> Iterator[bytes]:
    head = bytearray()
    while line := stream.readline(_MAX_HEAD_BYTES):
        if line.strip() and len(head) < _MAX_HEAD_BYTES:
            head += line
        elif head:
            length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d{1,9})\b", head)
            yield bytes(head) + line + stream.read(
                int(length_match[1]) if length_match else 0
            )
            head = bytearray()
    if head:
        yield bytes(head)


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        if (batch_bytes := batch_bytes + len(record)) >= BLOCK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def split_records(records: DataFrame) -> DataFrame:
    """Split each binary ``record`` into ``warc_head``, ``http_head`` and a binary ``payload``.

    ``intact`` is false if the record is null, lacks the version line or Content-Length, or is shorter than declared.
    ``record_md5`` distinguishes records whose ids are not unique.
    """
    record = F.col("record").cast("binary")
    with_head = records.select(
        record.alias("record"), _up_to_blank_line(record).alias("warc_head")
    )
    with_length = with_head.withColumn(
        "length", field("warc_head", "Content-Length").try_cast("int")
    )
    with_block = with_length.withColumn(
        "block",
        F.substring("record", _body_start_position("warc_head"), F.col("length")),
    )
    is_intact = F.col("warc_head").startswith("WARC/") & (
        F.octet_length("block") == F.col("length")
    )
    return with_block.withColumn("http_head", _up_to_blank_line(F.col("block"))).select(
        F.md5("record").alias("record_md5"),
        F.coalesce(is_intact, F.lit(False)).alias("intact"),
        "warc_head",
        "http_head",
        F.substring("block", _body_start_position("http_head"), F.col("length")).alias(
            "payload"
        ),
    )


def field(head: Column | str, name: str) -> Column:
    """Return the first non-empty value of the header ``name`` (case-insensitive), or null if there is none."""
    return F.get(
        F.regexp_extract_all(head, F.lit(rf"\n(?i:{name}):[ \t]*+([^\r\n]*\S)")), 0
    )


def unfold_headers(head: Column | str) -> Column:
    """Convert a header section to valid UTF-8 and unfold each header onto a single line."""
    return F.regexp_replace(F.make_valid_utf8(head), r"\r\n[ \t]+", " ")


def status_code(http_head: Column | str) -> Column:
    return F.regexp_extract(http_head, r"\AHTTP/[\d.]+ +(\d{3})\b", 1).try_cast("int")


def header_lines(http_head: Column | str) -> Column:
    """Return the ``Name: value`` lines of an unfolded header section, preserving order and duplicates."""
    return F.filter(
        F.split(http_head, LINE_END),
        lambda line, index: (index > 0) & line.contains(":"),
    )


def header_name(line: Column) -> Column:
    return F.lower(F.substring_index(line, ":", 1))


def canonical_url(url: Column) -> Column:
    """Normalize HTTP and HTTPS URLs so that equivalent ones compare equal. Other values are returned unchanged.

    The scheme, user info, ``www.``, default port, trailing slash, fragment and tracking parameters are removed. The
    host is lowercased, and the remaining query parameters are sorted.
    """
    host, path, query = (F.regexp_extract(url, _URL, group) for group in (1, 2, 3))
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    base_url = F.concat(
        F.regexp_replace(F.lower(host), r"\Awww\.|\.?(:(80|443)?)?\z", ""),
        F.rtrim(path, F.lit("/")),
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(url.rlike(_URL), F.concat_ws("?", base_url, sorted_query)).otherwise(
        url
    )


def _up_to_blank_line(data: Column) -> Column:
    return F.substring_index(data.cast("string"), BLANK_LINE, 1)


def _body_start_position(head_col: str) -> Column:
    return F.octet_length(head_col) + len(BLANK_LINE) + 1
