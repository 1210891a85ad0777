"""Test WARC writing and recovery from corrupt archives. All pages and corruption are synthetic."""

import gzip
import hashlib
import io
import random
from itertools import accumulate

import duckdb
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose, table
from tests.support import sort_rows, collect_rows
from tillhouse.llm import jobs, warc
from tillhouse.llm.salvage import CorruptRange, Record, recover_records

PAGE_SCHEMA = "page_id long, url string, html string"
RECORDS = [
    warc.build_page_record(
        "2024-01-01T00:00:00Z",
        {"id": n, "url": f"http://example.org/{n}"},
        prose(n, 10 + n**5).encode(),
    )
    for n in range(7)
]
GZIP_MEMBERS = [gzip.compress(record) for record in RECORDS]
parametrize_compression = pytest.mark.parametrize(
    "parts", [RECORDS, GZIP_MEMBERS], ids=["plain", "gzip"]
)


def read(data):
    """Return the page IDs of the recovered records and the corrupt byte ranges."""
    results = list(recover_records(io.BufferedReader(io.BytesIO(data))))
    page_ids = [
        int(record.fields["warc-page-id"])
        for record in results
        if isinstance(record, Record)
    ]
    return page_ids, [item for item in results if isinstance(item, CorruptRange)]


@pytest.mark.parametrize(
    "parts",
    [
        RECORDS,
        GZIP_MEMBERS,
        [gzip.compress(b"".join(RECORDS))],
        RECORDS[:3] + GZIP_MEMBERS[3:],
    ],
)
def test_valid_archives_have_no_corrupt_ranges(parts):
    assert read(b"".join(parts)) == (list(range(7)), [])


@parametrize_compression
@pytest.mark.parametrize("hit", range(7))
@pytest.mark.parametrize(
    "damage",
    [
        lambda part: part[:-30] + bytes([part[-30] ^ 1]) + part[-29:],
        lambda part: part[:-5],
        lambda part: part[:40],
        lambda part: part[1:],
        lambda part: part[:-20] + b"\0" * 20_000 + part[-20:],
    ],
    ids=["flipped bit", "lost end", "lost body", "lost start", "inserted zeros"],
)
def test_recovery_skips_only_the_corrupt_record(parts, hit, damage):
    parts = [damage(part) if index == hit else part for index, part in enumerate(parts)]
    page_ids, corrupt_ranges = read(b"".join(parts))
    assert page_ids == [index for index in range(7) if index != hit]
    assert [(span.offset, span.length) for span in corrupt_ranges] == [
        (len(b"".join(parts[:hit])), len(parts[hit]))
    ]


@parametrize_compression
def test_recovers_all_records_despite_noise_with_false_start_markers(parts):
    rng = random.Random(1)
    noise = [
        b"?" + rng.randbytes(8170 + n * 3) + b"WARC/1.0\r\n\x1f\x8b\x08" * (n % 3)
        for n in range(7)
    ]
    interleaved = [chunk for pair in zip(noise, parts) for chunk in pair]
    page_ids, corrupt_ranges = read(b"".join(interleaved))
    assert page_ids == list(range(7))
    noise_offsets = [0, *accumulate(map(len, interleaved))][::2]
    assert [(span.offset, span.length) for span in corrupt_ranges] == list(
        zip(noise_offsets, map(len, noise))
    )


@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Date", b"WARC Date", "bad header"),
        (b"Content-Length: ", b"Content-Length: -", "bad header"),
        (b"Content-Length: ", b"Content-Length: 99999999999", "wrong length"),
        (b"200 OK", b"404 No", "wrong block digest"),
    ],
)
def test_corrupt_range_reports_failure_reason(old, new, fault):
    corrupt_record = RECORDS[0].replace(old, new, 1)
    assert read(corrupt_record + RECORDS[1]) == (
        [1],
        [CorruptRange(0, len(corrupt_record), fault)],
    )


def test_rejects_intact_record_with_invalid_gzip_checksum():
    assert read(GZIP_MEMBERS[0][:-8] + bytes(8) + GZIP_MEMBERS[1]) == (
        [1],
        [CorruptRange(0, len(GZIP_MEMBERS[0]), "broken gzip member")],
    )


def test_recovers_from_corruption_inside_multi_record_gzip_member():
    member_records = [*RECORDS[1:5], RECORDS[5][:-9], RECORDS[6]]
    corrupt_range = CorruptRange(
        len(GZIP_MEMBERS[0]),
        len(member_records[4]),
        "wrong length",
        offset_in_member=len(b"".join(member_records[:4])),
    )
    assert read(GZIP_MEMBERS[0] + gzip.compress(b"".join(member_records))) == (
        [0, 1, 2, 3, 4, 6],
        [corrupt_range],
    )


def test_gzip_member_is_not_decompressed_once_per_corrupt_record():
    class CountingBytesIO(io.BytesIO):
        total = 0

        def readinto(self, buffer):
            size = super().readinto(buffer)
            self.total += size
            return size

    compressed = gzip.compress((RECORDS[6] * 3 + RECORDS[6][:-9]) * 100 + RECORDS[0], 1)
    results = list(
        recover_records(io.BufferedReader(archive := CountingBytesIO(compressed)))
    )
    assert [type(item) for item in results] == [
        Record,
        Record,
        Record,
        CorruptRange,
    ] * 100 + [Record]
    assert archive.total < 6 * len(compressed)


def test_reading_corrupt_archives_returns_records_and_quarantine_log(spark, tmp_path):
    archive_dir = tmp_path / "crawl 100%"
    archive_dir.mkdir()
    (archive_dir / "a.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:-9] + GZIP_MEMBERS[2]
    )
    (archive_dir / "b.warc").write_bytes(b"junk" + RECORDS[3])
    (archive_dir / "empty.warc").touch()
    scan_df = warc.read_archives(spark, str(archive_dir))
    assert collect_rows(
        scan_df.filter("record_type = 'response'").select("page_id")
    ) == [(0,), (2,), (3,)]
    assert [
        (archive.rpartition("/")[2], *rest)
        for archive, *rest in collect_rows(warc.quarantine_log(scan_df))
    ] == [
        (
            "a.warc.gz",
            len(GZIP_MEMBERS[0]),
            None,
            len(GZIP_MEMBERS[1]) - 9,
            "broken gzip member",
        ),
        ("b.warc", 0, None, 4, "no version line"),
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, RECORDS[0].decode(), "\r\n\r\n", prose(1, 600_000)]
    urls = [
        None,
        "http://example.org/ä b\r\nWARC-Type: forged",
        *["http://example.org/?a=%20#b"] * len(texts),
    ]
    pages_df = table(
        spark,
        [(n, urls[n], text, "x") for n, text in enumerate(texts)],
        f"{PAGE_SCHEMA}, payload string",
    )
    assert warc.write_archives(pages_df, str(tmp_path)) == len(texts)
    actual = (
        warc.read_archives(spark, str(tmp_path))
        .toArrow()
        .sort_by("page_id")
        .to_pydict()
    )
    assert actual["payload"] == [(text or "").encode() for text in texts]
    assert actual["url"][:3] == [
        "about:blank",
        "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20forged",
        urls[2],
    ]
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*.warc.gz")
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "e" * 999
    pages = [(page_id, "u", large_html) for page_id in [None, *range(300), 299]] + [
        (500, "u", small_html),
        (501, "u", small_html),
    ]
    warc.write_archives(table(spark, pages, PAGE_SCHEMA), str(tmp_path))
    scan_df = warc.read_archives(spark, str(tmp_path))
    large_sha1, small_sha1 = (
        hashlib.sha1(html.encode()).hexdigest() for html in (large_html, small_html)
    )
    expected = [
        (page_id, "revisit", 299, 1000, large_sha1) for page_id in [None, *range(299)]
    ]
    expected += [(299, "response", None, 1000, large_sha1)] * 2
    expected += [(page_id, "response", None, 999, small_sha1) for page_id in (500, 501)]
    actual_df = scan_df.select(
        "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
    )
    assert collect_rows(actual_df) == sort_rows(expected)
    revisits_df = (
        scan_df.filter("record_type = 'revisit'")
        .select("refers_to_record", "payload")
        .distinct()
    )
    assert collect_rows(revisits_df) == [
        (scan_df.filter("page_id = 299").first().record_id, None)
    ]


def test_empty_input_writes_no_records_and_overwrite_is_rejected(spark, tmp_path):
    assert warc.write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path)) == 0
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path))


def test_archived_pages_job_matches_reference_sql(spark, typical_tables, tmp_path):
    pages_df = spark.read.parquet(f"{typical_tables}/pages.parquet")
    with_duplicates_df = pages_df.union(
        pages_df.filter("page_id % 3 = 0").withColumn(
            "page_id", pages_df.page_id + 1000
        )
    )
    with_duplicates_df.write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        expected = connection.sql(jobs.ARCHIVED_PAGES_SQL).fetchall()
    assert collect_rows(jobs.archived_pages(spark, str(tmp_path))) == sort_rows(
        expected
    )
