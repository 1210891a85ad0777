"""Write web pages to WARC archives and read them back with a corruption-tolerant reader."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.columns import SLICE_SIZE, sanitize_text
from tillhouse.llm.salvage import TRAILER, CorruptRange, Record, recover_records
from tillhouse.operators.skew import skew_join
from tillhouse.session import distribute_package
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

QUARANTINED = "quarantined"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Punctuation that is valid in a URI and is not percent-encoded.
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
SCAN_SCHEMA = """archive string, offset long, offset_in_member long, record_type string, record_id string,
    captured_at string, page_id long, url string, payload binary, payload_bytes long, payload_digest string,
    refers_to long, refers_to_record string, gap_bytes long, fault string"""
ROWS_PER_BATCH = 5000


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest page ID (then URL) is stored
    as a response, and the others as revisits that refer to it. Exact duplicates of that row are also responses. Null
    HTML is treated as empty, a null URL becomes ``about:blank``, and a null ID sorts lowest. Other columns are ignored.

    Each task writes one ``.warc.gz`` with a gzip member per record. The file has a hidden name until it is complete,
    so readers never see partial output from a failed task. ``_SUCCESS`` marks a complete folder.
    """
    spark = pages.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(folder)
    folder = files.make_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    distribute_package(spark)
    counts = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        partial(_write, folder, date), "records long"
    )
    total = counts.agg(F.sum("records")).first()[0]
    files.write_text(spark, f"{folder}/_SUCCESS", "")
    return total or 0


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read plain or gzipped archives, returning one row per valid record or corrupt byte range.

    A corrupt range has ``record_type`` "quarantined", its offsets, ``gap_bytes`` and ``fault``; see ``quarantine_log``.
    A revisit has no ``payload`` but reports the size and SHA-1 of the original. Missing fields are null. Each archive
    is streamed by one task. If ``payloads`` is false, payloads are validated in that task but not returned.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path")
    )
    schema = StructType.fromDDL(SCAN_SCHEMA)
    distribute_package(spark)
    return archives.mapInArrow(
        partial(_read, to_arrow_schema(schema), payloads), schema
    )


def quarantine_log(scan: DataFrame) -> DataFrame:
    """Return the byte ranges that ``read_archives`` skipped, with the reason for each."""
    corrupt_ranges = scan.where(F.col("record_type") == QUARANTINED)
    return corrupt_ranges.select(
        "archive", "offset", "offset_in_member", "gap_bytes", "fault"
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page``, ``payload`` and, for revisits, the ``original`` page. Aggregates digests, never payloads."""
    page = F.struct(
        F.col("page_id").cast("long").alias("id"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
    )
    df = pages.select(
        page.alias("page"), sanitize_text("html").cast("binary").alias("payload")
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_digest = df.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    originals = materialize(originals.where(F.col("copies") > 1).drop("copies"))
    df = skew_join(df, originals, "content", "left")
    return df.select("page", "payload", F.nullif("original", "page").alias("original"))


def _write(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    if not (first_row := next(rows, None)):
        return
    filesystem, path = files.resolve_arrow_path(folder)
    temp_path = f"{path}/.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=SLICE_SIZE) as archive:
        for record_count, row in enumerate(chain([first_row], rows), 1):
            archive.write(gzip.compress(build_page_record(date, *row), 6, mtime=0))
    filesystem.move(
        temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    )
    yield pa.record_batch({"records": [record_count]})


def build_page_record(
    date: str, page: dict, payload: bytes, original: dict | None = None
) -> bytes:
    """Build a response record for a page (``id``, ``url``), or a revisit of an ``original`` with the same payload."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        block += payload
    digest = _prefixed_sha1(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], URI_PUNCTUATION),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _prefixed_sha1(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(date, original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], URI_PUNCTUATION),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["id"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + TRAILER


def _record_id(date: str, page: dict, digest: str) -> str:
    """Derive a deterministic record ID so that a revisit can reference a response written by another task."""
    return (
        f"<{uuid5(NAMESPACE_URL, f'{page['url']} {page['id']} {date} {digest}').urn}>"
    )


def _prefixed_sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read(
    schema: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        filesystem, path = files.resolve_arrow_path(uri)
        with io.BufferedReader(filesystem.open_input_file(path), 2**16) as archive:
            for entry in recover_records(archive):
                row = (
                    _gap_to_row(entry)
                    if isinstance(entry, CorruptRange)
                    else _record_to_row(entry, payloads)
                )
                rows.append(
                    dict(
                        row,
                        archive=uri,
                        offset=entry.offset,
                        offset_in_member=entry.offset_in_member,
                    )
                )
                buffered_bytes += len(row.get("payload") or b"")
                if buffered_bytes >= SLICE_SIZE or len(rows) >= ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _gap_to_row(corrupt_range: CorruptRange) -> dict:
    return {
        "record_type": QUARANTINED,
        "gap_bytes": corrupt_range.length,
        "fault": corrupt_range.fault,
    }


def _record_to_row(record: Record, include_payload: bool) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    row = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "captured_at": fields["warc-date"],
        "page_id": _parse_long(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_long(fields.get("warc-refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
    }
    if fields["warc-type"] == "revisit":
        length_match = re.search(
            r"(?im)^content-length:\s*(\d+)", http_header.decode("latin-1")
        )
        digest = _sha1_to_hex(fields.get("warc-payload-digest", ""))
        return dict(
            row,
            payload_bytes=_parse_long(length_match and length_match[1]),
            payload_digest=digest,
        )
    digest = hashlib.sha1(payload).hexdigest()
    return dict(
        row,
        payload=payload if include_payload else None,
        payload_bytes=len(payload),
        payload_digest=digest,
    )


def _parse_long(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def _sha1_to_hex(prefixed_digest: str) -> str | None:
    match = re.fullmatch(
        r"sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", prefixed_digest.lower()
    )
    return match and (match[1] or base64.b32decode(match[2], casefold=True).hex())
