"""Read and write deduplicated WARC archives, storing repeated payloads as revisit records.

A *capture* is a row of ``page_id``, ``url``, ``date`` (an ISO 8601 string), ``http_head`` and
``payload`` (bytes). Originals are selected and looked up using only the headers, so payloads are
never grouped by digest, and even a payload shared by a third of the pages causes no task skew.
"""

import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    sha1,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chainframe.llm import warc_format
from chainframe.llm.frames import attach, deduplicate_repeated_keys, settle
from chainframe.llm.words import iter_batch_slices
from chainframe.operators.joins import lookup_join
from chainframe.session import map_concurrently
from chainframe.sources.filesystem import glob, resolve_hadoop_path

CAPTURE_COLUMNS = ("page_id", "url", "date", "http_head", "payload")

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "other_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20
# Default values for required record fields.
_NO_URL = "about:blank"
_NO_DATE = "1970-01-01T00:00:00Z"
_CAPTURE_ORDER_COLUMNS = "page_id IS NULL AS last, page_id, date, url, record_id"


def build_page_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert ``pages`` (``page_id``, ``url``, ``html``) to captures, treating null HTML as empty."""
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    payload = expr("CAST(coalesce(html, '') AS BINARY)")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        col("page_id").cast("long"),
        "url",
        lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        format_string(header_template, length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame, folder: str, min_bytes: int = 0, records_per_file: int = 5_000
) -> None:
    """Write one record per capture, with new WARC headers, to ``.warc.gz`` files in a new folder.

    Among captures with identical payloads of at least ``min_bytes``, the one with the smallest
    ``page_id`` (nulls last, ties broken by date and URL) is written as a response. The rest,
    including exact duplicate rows, become revisits that refer to it. A null payload defaults to
    empty, a null URL to ``about:blank`` and a null date to the Unix epoch. If there are no HTTP
    headers, only the payload is stored. Other columns are ignored. Spark commits the files, so a
    retried task leaves no partial or duplicate archive.
    """
    hashed_df = (
        captures.select(*CAPTURE_COLUMNS)
        .withColumn("payload", expr("coalesce(payload, X'')"))
        .withColumn("sha1", sha1("payload"))
        .withColumn("record_id", md5(to_json(struct(*CAPTURE_COLUMNS[:4], "sha1"))))
    )
    headers = settle(
        hashed_df.where(f"length(payload) >= {min_bytes}")
        .drop("payload")
        .withColumn("row", monotonically_increasing_id())
    )
    originals = (
        headers.groupBy("sha1")
        .agg(
            expr(f"min(struct({_CAPTURE_ORDER_COLUMNS}, row)) AS original"),
            count("*").alias("captures"),
        )
        .where("captures > 1")
    )
    revisits = settle(
        lookup_join(headers, originals, ["sha1"], "inner").where("row <> original.row")
    )

    join_keys = {"record_id": "record_id"}
    replaced_ids = (
        revisits.where("record_id <> original.record_id").select(*join_keys).distinct()
    )
    duplicate_ids = (
        revisits.where("record_id = original.record_id").select(*join_keys).distinct()
    )
    responses = deduplicate_repeated_keys(
        attach(hashed_df, replaced_ids, join_keys, "left_anti", "64"),
        duplicate_ids,
        join_keys,
    )
    revisits = revisits.withColumns(
        {"record_id": expr("md5(concat(record_id, row))"), "payload": expr("X''")}
    )
    records = responses.unionByName(
        revisits.drop("row", "captures"), allowMissingColumns=True
    )
    _write_records(records, folder, records_per_file)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the ``.warc`` and ``.warc.gz`` files in a folder.

    Returns the capture columns plus ``record_id``, ``record_type``, ``payload_bytes`` and
    ``payload_digest``. For a response, ``payload_digest`` is the recomputed SHA-1; if its header
    declares a different digest, such as a SHA-256, that is returned as ``other_digest``. If
    ``payloads`` is false, ``payload`` is null. Each task holds one file in memory at a time, and a
    corrupt file raises an error.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("content").mapInArrow(
        lambda batches: _decode_batches(batches, payloads),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` and ``payload_bytes`` from the response with the same digest.

    Adds ``refers_to``, the matching response's ``page_id``, which is null for responses. All three
    columns are null for a revisit with no matching response in ``records``. A revisit that matches
    on ``other_digest`` also takes the response's ``payload_digest``, but a match on the computed
    digest takes precedence.
    """
    records = settle(records)
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload", "payload_bytes")
    revisits = revisits.withColumnRenamed("payload_digest", "digest")
    digests_expr = (
        "explode(array_compact(array(payload_digest, other_digest))) AS digest"
    )
    candidates = responses.selectExpr("*", digests_expr)
    revisit_digests = revisits.select("digest").distinct()
    payload_columns = ["payload_digest", "payload_bytes", "payload"]
    best_match_expr = f"min(struct(digest <> payload_digest AS unproven, {_CAPTURE_ORDER_COLUMNS}, {', '.join(payload_columns)}))"
    originals = (
        attach(
            candidates,
            revisit_digests,
            {"digest": "digest"},
            "left_semi",
            "2 * length(digest)",
        )
        .groupBy("digest")
        .agg(expr(f"{best_match_expr} AS o"))
        .selectExpr(
            "digest",
            "o.page_id AS refers_to",
            *(f"o.{name}" for name in payload_columns),
        )
    )
    resolved_revisits = (
        lookup_join(revisits, originals, ["digest"])
        .withColumn("payload_digest", coalesce("payload_digest", "digest"))
        .drop("digest")
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> None:
    """Rewrite a folder of archives so that each payload is stored once.

    Raises ``ValueError`` before writing if a revisit's response is missing, since its payload
    cannot be recovered.
    """
    captures = resolve_revisits(read_records(spark, source))
    if orphan := captures.where("payload_bytes IS NULL").select("record_id").first():
        raise ValueError(
            f"the response that {orphan.record_id} revisits is not in {source}"
        )
    write_archives(captures, target, min_bytes)


def _write_records(records: DataFrame, folder: str, records_per_file: int) -> None:
    # The text writer passes bytes through and appends a separator to each row. A gzip member ends
    # in a zero byte, which ``_encode_batches`` omits so that the separator supplies it.
    members = records.mapInArrow(_encode_batches, "member binary").selectExpr(
        "CAST(member AS STRING)"
    )
    writer = members.write.option("maxRecordsPerFile", records_per_file)
    writer.text(folder, compression="none", lineSep="\0")

    def rename_part_file(location: str) -> None:
        filesystem, path = resolve_hadoop_path(spark, location)
        if not filesystem.rename(
            path, resolve_hadoop_path(spark, f"{location[:-4]}.warc.gz")[1]
        ):
            raise OSError(f"cannot name the archive {location}")

    spark = records.sparkSession
    map_concurrently(spark, rename_part_file, glob(spark, f"{folder}/part-*.txt"))


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_batch_slices(batch["payload"], _BATCH_BYTES):
            yield pa.record_batch(
                {
                    "member": [
                        _encode_gzip_member(row) for row in batch[chunk].to_pylist()
                    ]
                }
            )


def _encode_gzip_member(record: dict) -> bytes:
    original = record["original"]
    http_head = record["http_head"] or b""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_uuid_urn(record["record_id"]),
        "WARC-Date": record["date"] or _NO_DATE,
        "WARC-Target-URI": record["url"] or _NO_URL,
        "WARC-Payload-Digest": f"sha1:{warc_format.encode_base32(bytes.fromhex(record['sha1']))}",
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response" if http_head else None,
    }
    if original:
        fields["WARC-Profile"] = warc_format.REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_uuid_urn(original["record_id"])
        fields["WARC-Refers-To-Target-URI"] = original["url"] or _NO_URL
        fields["WARC-Refers-To-Date"] = original["date"] or _NO_DATE
    member = warc_format.encode_record(fields, http_head + record["payload"])
    # The last byte is the high byte of the uncompressed size. It can be nonzero for records of
    # 16 MiB or more, in which case an empty member is appended so the output still ends in zero.
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _format_uuid_urn(hex_id: str) -> str:
    return f"<urn:uuid:{hex_id[:8]}-{hex_id[8:12]}-{hex_id[12:16]}-{hex_id[16:20]}-{hex_id[20:]}>"


def _decode_batches(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive in (content for batch in batches for content in batch["content"]):
        for fields, block in warc_format.decode_records(archive.as_py()):
            if fields.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(fields, block, payloads))
                buffered_bytes += len(block) + 512
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    http_head, payload = warc_format.split_block(fields, block)
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "http_head": http_head,
    }
    declared_digest = warc_format.get_declared_digest(fields)
    if row["record_type"] == "revisit":
        return {**row, "payload_digest": declared_digest}
    computed_digest = warc_format.encode_base32(hashlib.sha1(payload).digest())
    return {
        **row,
        "payload_digest": computed_digest,
        "other_digest": None if declared_digest == computed_digest else declared_digest,
        "payload_bytes": len(payload),
        "payload": payload if payloads else None,
    }
