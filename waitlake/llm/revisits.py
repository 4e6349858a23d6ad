"""Restore the content of "304 Not Modified" captures in a web archive.

These captures have headers but no payload. The original is the latest earlier full response for the same canonical
URL, found by an as-of join on headers only. If their validators match, the capture inherits the original's payload
and headers, with the headers that a 304 may update taken from the capture (RFC 9110, section 15.4.5).
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.llm.documents import stored
from waitlake.llm.warc import (
    canonical_url,
    field,
    header_lines,
    header_name,
    split_records,
    status_code,
    unfold_headers,
)
from waitlake.operators.skew import (
    broadcast_if_small,
    join_lookup,
    never_broadcast,
    apply_with_skew_split,
    with_forward_fill,
)

# Headers that a 304 may update. None of them describes the payload bytes or is connection-specific.
PERMITTED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def resolve_revisits(
    records: DataFrame, permitted_headers: Collection[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified capture or malformed record in the binary WARC ``record`` column.

    A not-modified capture is a revisit with the profile ``server-not-modified``, or a response with status 304. A full
    response has status 200 and is not truncated. The original must be strictly earlier than the capture, and timestamp
    ties between originals are broken by the greatest record id. ``outcome`` is the first of these that applies:

    ``malformed``    the record is null or incomplete, or the capture has no URL or date
    ``no_original``  there is no earlier full response
    ``mismatch``     the ETags (or, as a fallback, the Last-Modified dates) differ, or the capture references another
                     record or payload digest; the page changed in between, and that version is not in the archive
    ``unvalidated``  the capture and the original have no validator in common
    ``resolved``     the validators match; only these rows have merged ``headers`` and a ``payload``

    The other columns are ``record_id``, ``url``, ``canonical_url``, ``captured_at``, ``original_id`` and
    ``original_captured_at``. Duplicate captures produce duplicate rows, while originals are deduplicated. Other
    input columns are ignored, and empty input produces no rows.
    """
    record_parts = split_records(records)
    captures = stored(_parse_captures(record_parts))
    timeline = captures.filter("kind IN ('full', 'not_modified')").withColumn(
        "is_full", F.col("kind") == "full"
    )
    original = F.when(
        F.col("is_full"),
        F.struct("record_md5", "record_id", "captured_at", "http_head", "validators"),
    )
    order_cols = ["captured_at", "is_full", "record_id", "record_md5"]
    paired = with_forward_fill(
        timeline, ["canonical_url"], order_cols, original, "original"
    ).filter("NOT is_full")
    revisits = paired.unionByName(
        captures.filter("kind = 'malformed'"), allowMissingColumns=True
    )

    is_resolved = F.col("outcome") == "resolved"
    revisits = revisits.withColumn("outcome", _revisit_outcome()).select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_captured_at"),
        F.when(
            is_resolved, _merged_headers([name.lower() for name in permitted_headers])
        ).alias("headers"),
        F.when(is_resolved, F.col("original.record_md5")).alias("record_md5"),
    )
    revisits = stored(revisits)
    restored = _with_payloads(
        revisits.filter(is_resolved), record_parts.select("record_md5", "payload")
    )
    return restored.unionByName(
        revisits.filter(~is_resolved), allowMissingColumns=True
    ).drop("record_md5")


def _parse_captures(record_parts: DataFrame) -> DataFrame:
    """Parse each record's headers and classify it by ``kind``, which is null for irrelevant records."""
    unfolded = record_parts.withColumns(
        {name: unfold_headers(name) for name in ("warc_head", "http_head")}
    )
    validators = F.struct(
        F.regexp_replace(field("http_head", "ETag"), r"\AW/", "").alias("etag"),
        field("http_head", "Last-Modified").alias("modified"),
        field("warc_head", "WARC-Payload-Digest").alias("digest"),
        field("warc_head", "WARC-Refers-To").alias("refers_to"),
    )
    parsed = unfolded.withColumns(
        {
            "record_id": field("warc_head", "WARC-Record-ID"),
            "type": F.lower(field("warc_head", "WARC-Type")),
            "url": F.btrim(field("warc_head", "WARC-Target-URI"), F.lit("<>")),
            "captured_at": field("warc_head", "WARC-Date").try_cast("timestamp"),
            "status": status_code("http_head"),
            "validators": validators,
        }
    )
    is_response = F.col("type") == "response"
    is_revisit = (F.col("type") == "revisit") & field(
        "warc_head", "WARC-Profile"
    ).contains("/server-not-modified")
    is_not_modified = is_revisit | (is_response & (F.col("status") == 304))
    is_full = (
        is_response
        & (F.col("status") == 200)
        & field("warc_head", "WARC-Truncated").isNull()
    )
    has_url_and_date = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    kind = F.when(~F.col("intact") | (is_not_modified & ~has_url_and_date), "malformed")
    kind = kind.when(is_not_modified, "not_modified").when(
        is_full & has_url_and_date, "full"
    )
    http_head = (
        F.when(F.col("status").isNotNull(), F.col("http_head"))
        .otherwise("")
        .alias("http_head")
    )
    output_cols = [
        "record_md5",
        "record_id",
        "url",
        "captured_at",
        http_head,
        "validators",
    ]
    return parsed.select(
        *output_cols,
        canonical_url(F.col("url")).alias("canonical_url"),
        kind.alias("kind"),
    )


def _revisit_outcome() -> Column:
    def validator_matches(name: str) -> Column:
        return F.col(f"validators.{name}") == F.col(f"original.validators.{name}")

    refers_to_original = F.col("validators.refers_to") == F.col("original.record_id")
    # least() skips nulls, so the result is false if any check fails, and null only if all checks are null.
    is_match = F.least(
        F.coalesce(validator_matches("etag"), validator_matches("modified")),
        validator_matches("digest"),
        refers_to_original,
    )
    return (
        F.when(F.col("kind") == "malformed", "malformed")
        .when(F.col("original").isNull(), "no_original")
        .when(is_match.isNull(), "unvalidated")
        .when(is_match, "resolved")
        .otherwise("mismatch")
    )


def _merged_headers(permitted_headers: list[str]) -> Column:
    """Return the original's header lines, dropping those the capture overrides and appending the updates."""
    updates = F.filter(
        header_lines("http_head"),
        lambda line: header_name(line).isin(permitted_headers),
    )

    def drop_overridden(lines: Column, update: Column) -> Column:
        return F.filter(lines, lambda line: header_name(line) != header_name(update))

    return F.concat(
        F.aggregate(updates, header_lines("original.http_head"), drop_overridden),
        updates,
    )


def _with_payloads(captures: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join each original's payload. Payloads are shuffled once, but those of hot keys are redistributed."""

    def join_payloads(subset: DataFrame, is_hot: bool) -> DataFrame:
        if not is_hot:
            return subset.join(
                never_broadcast(payloads.dropDuplicates(["record_md5"])), "record_md5"
            )
        hot_payloads = payloads.join(
            broadcast_if_small(subset.select("record_md5").distinct()),
            "record_md5",
            "left_semi",
        )
        return join_lookup(
            subset, hot_payloads.dropDuplicates(["record_md5"]), ["record_md5"]
        )

    return apply_with_skew_split(captures, ["record_md5"], join_payloads)
