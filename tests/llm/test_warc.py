import gzip
import io
import random
from datetime import UTC, datetime
from hashlib import sha1, sha256

import pytest

from coldtrail.llm import queries
from coldtrail.llm.warc import read_warc, restore_revisits, write_warc
from coldtrail.llm.warc_format import gzip_member, read_records
from tests.llm.corpus import write_tables
from tests.support import to_multiset, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block, **headers):
    """Build a WARC record that mimics the output of a third-party writer."""
    fields = {"content-length": len(block)} | {
        name.replace("_", "-"): value for name, value in headers.items()
    }
    header_text = "".join(f"{name}:{value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def read(data):
    return [entry.problem or entry.payload for entry in read_records(io.BytesIO(data))]


def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, sample, tmp_path, no_broadcast
):
    large = "é" * 500
    small = "x" * 999
    other = "y" * 1000
    # Each row is (page ID, HTML, expected revisit target).
    rows = [
        *[(-3, large, -1), (-1, large, None), (-1, large, None), (None, large, -1)],
        *[
            (None, other, None),
            (None, other, None),
            (-4, small, None),
            (-5, small, None),
        ],
        *[(-6, None, None), (-7, "", None), (-8, "\r\n\r\nWARC/1.1\r\n\r\n\0", None)],
        *[(page["page_id"], page["html"], None) for page in sample["pages"]],
    ]

    def expected_row(page_id, html, original_id):
        payload = (html or "").encode()
        return (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )

    folder = write_tables(
        tmp_path,
        pages=[{"page_id": page_id, "html": html} for page_id, html, _ in rows],
    )
    assert to_multiset(queries.warc_round_trip(spark, folder)) == to_multiset(
        expected_row(*row) for row in rows
    )


@pytest.mark.parametrize("max_loaded_bytes", [0, 1 << 30])
def test_archives_are_standard_gzip_and_round_trip_all_pages(
    spark, tmp_path, max_loaded_bytes
):
    htmls = [
        "a" * 2000,
        "a" * 2000,
        random.Random(0).randbytes(50_000).hex(),
        "b" * (17 << 20),
        "c",
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://example.com/{n}\r\nx: y", html) for n, html in enumerate(htmls)],
    )
    folder = tmp_path / "a crawl"
    write_warc(
        pages_df.coalesce(1),
        str(folder),
        captured_at=datetime(2026, 9, 1, tzinfo=UTC),
        records_per_file=3,
    )
    contents = [gzip.decompress(path.read_bytes()) for path in folder.glob("*.warc.gz")]
    assert sorted(
        content.count(b"WARC-Date: 2026-09-01T00:00:00Z\r\n") for content in contents
    ) == [2, 3]

    records_df = read_warc(spark, str(folder), max_loaded_bytes=max_loaded_bytes)
    rows = (
        restore_revisits(records_df)
        .selectExpr("url", "sha1(payload)", "headers")
        .orderBy("url")
        .collect()
    )
    assert [row[:2] for row in rows] == [
        (f"http://example.com/{n}%0D%0Ax: y", sha1(html.encode()).hexdigest())
        for n, html in enumerate(htmls)
    ]
    assert rows[0].headers["warc-refers-to"] == rows[1].headers["warc-record-id"]


def test_reads_records_from_third_party_writers():
    first_record = make_warc_record(
        b"one",
        warc_block_digest=f"SHA-256:{sha256(b'one').hexdigest()}",
        note="folded\r\n  line",
    )
    assert read(
        gzip.compress(first_record + make_warc_record(b""))
        + gzip.compress(make_warc_record(b"two"))
    ) == [b"one", b"", b"two"]
    assert (
        next(read_records(io.BytesIO(gzip.compress(first_record)))).headers["note"]
        == "folded line"
    )


# Each input is intentionally corrupt.
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (gzip.compress(make_warc_record(b"abc", content_length=2)), "Content-Length"),
        (
            gzip.compress(make_warc_record(b"abc", content_length=99)),
            "ends inside the record",
        ),
        (
            gzip.compress(make_warc_record(b"abc", content_length="-1")),
            "not a WARC header",
        ),
        (
            gzip.compress(
                make_warc_record(b"abc", warc_block_digest="sha1:" + "A" * 32)
            ),
            "warc-block-digest",
        ),
        (
            gzip.compress(make_warc_record(b"abc", warc_payload_digest="sha1:?")),
            "warc-payload-digest",
        ),
        (
            gzip.compress(make_warc_record(b"abc"))[:-8] + bytes(8),
            "incorrect data check",
        ),
        (b"not gzip" * 5000, "incorrect header check"),
    ],
    ids=["short", "long", "negative", "block", "payload", "checksum", "junk"],
)
def test_reports_corrupt_record_and_continues_reading(damaged, problem):
    before, error, after = read(
        gzip_member({}, b"before") + damaged + gzip_member({}, b"after")
    )
    assert (before, after) == (b"before", b"after") and problem in error


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    member = gzip_member({}, b"whole")
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:-12])
    with pytest.raises(Exception, match=f"cut.warc.gz at byte {len(member)}"):
        read_warc(spark, str(tmp_path)).collect()
    problems_df = read_warc(spark, str(tmp_path), strict=False).select(
        "offset", "problem"
    )
    assert problems_df.collect() == [
        (0, None),
        (len(member), "the file ends inside a gzip member"),
    ]
