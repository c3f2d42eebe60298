"""Write web pages to WARC archives with payload deduplication, and read WARC archives into a DataFrame."""

import gzip
import io
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coldtrail.llm.frames import utf8_bytes
from coldtrail.llm.warc_format import (
    CorruptRecordError,
    gzip_member,
    labelled_digest,
    read_records,
)
from coldtrail.operators.skew import lookup_join
from coldtrail.storage.location import Location
from coldtrail.storage.scratch import materialize

# Custom headers that link a record, and the response it revisits, to their source rows.
PAGE_HEADER = "page-id"
ORIGINAL_HEADER = "refers-to-page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 2 << 10

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 10_000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row, each a gzip member, to ``.warc.gz`` files in ``output_dir``, which must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is written as a response
    and its duplicates as revisit records. Rows tied for the largest id are all responses, and a row with a null id is
    a response only if no row with the same payload has an id. Null HTML is written as an empty payload, and a null URL
    as ``about:blank``.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    @F.arrow_udf("binary")
    def warc_record_udf(
        ids: pa.Array, urls: pa.Array, payloads: pa.Array, original_ids: pa.Array
    ) -> pa.Array:
        rows = (
            [value.as_py() for value in row]
            for row in zip(ids, urls, payloads, original_ids)
        )
        return pa.array(
            (_strip_trailing_zero(_build_page_record(date, *row)) for row in rows),
            pa.binary(),
        )

    url = F.make_valid_utf8(url_column).alias("url")
    df = pages.select(
        F.col(id_column).alias("id"), url, utf8_bytes(html_column).alias("payload")
    )
    df = _with_originals(df, min_revisit_bytes)
    members = df.select(
        warc_record_udf(
            F.col("id").cast("string"),
            "url",
            "payload",
            F.col("original").cast("string"),
        )
    )
    # Spark's text writer commits each task's files exactly once on any file system, and writes bytes unchanged.
    members = members.toDF("member").select(F.col("member").cast("string"))
    members.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    output = Location(pages.sparkSession, output_dir)
    for name in output.child_names():
        if name.endswith(".txt"):
            (output / name).rename(output / f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_loaded_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path`` as one row per record, validating framing and digests.

    The columns are ``path``, ``offset``, ``headers`` (keyed by lowercase name), ``payload``, ``payload_bytes``,
    ``payload_digest`` (hex SHA-1), ``problem``, ``record_type`` and ``url``. Revisit records have a null payload and
    report their declared size and digest. A corrupt record fails the job if ``strict`` is set; otherwise it produces a
    row with the error in ``problem``.

    Spark loads files of up to ``max_loaded_bytes`` into memory. Larger files are streamed and must be on a file system
    that pyarrow supports.
    """
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    small_files = files.where(F.col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > max_loaded_bytes).select("path")
    schema = from_arrow_schema(_RECORD_SCHEMA)
    records = small_files.mapInArrow(
        partial(_read_files, _open_in_memory, strict), schema
    )
    records = records.unionByName(
        large_files.mapInArrow(partial(_read_files, _open_stream, strict), schema)
    )
    return records.selectExpr(
        "*", "headers['warc-type'] AS record_type", "headers['warc-target-uri'] AS url"
    )


def restore_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit record's payload from the response in ``records`` with the same digest, if any."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    revisit_digests = revisits.select("payload_digest").distinct()
    matched_responses = records.where("record_type = 'response'").join(
        revisit_digests, "payload_digest"
    )
    payloads = materialize(
        matched_responses.select("payload_digest", "payload").dropDuplicates(
            ["payload_digest"]
        )
    )
    restored = lookup_join(
        revisits, payloads, ["payload_digest"], "left", spread_by="offset"
    )
    return records.where(~is_revisit).unionByName(restored)


def _with_originals(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` row's id to duplicates. Compares payloads by SHA-256, as SHA-1 collisions can be forged."""
    df = df.withColumn(
        "digest",
        F.when(F.length("payload") >= min_bytes, F.unhex(F.sha2("payload", 256))),
    )
    digests = materialize(df.select("id", "digest"))
    by_digest = digests.where("digest IS NOT NULL").groupBy("digest")
    originals = materialize(
        by_digest.agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = lookup_join(
        df, originals, ["digest"], "left", spread_by="id", key_source=digests
    )
    return joined.withColumn(
        "original",
        F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")),
    )


def _build_page_record(
    date: str,
    page_id: str | None,
    url: str | None,
    payload: bytes,
    original_id: str | None,
) -> bytes:
    digest = labelled_digest(payload)
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        PAGE_HEADER: page_id,
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if original_id is None:
        return gzip_member(headers, http_header + payload)
    refers_to = {
        "WARC-Refers-To": _record_id(date, original_id, digest),
        ORIGINAL_HEADER: original_id,
    }
    return gzip_member(
        headers | {"WARC-Profile": _REVISIT_PROFILE} | refers_to, http_header
    )


def _record_id(date: str, page_id: str | None, digest: str) -> str:
    """Build a deterministic record id, so revisits can derive their response's id and task retries are idempotent."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {digest}').urn}>"


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer adds back as the line separator.

    This is the most significant byte of the uncompressed size. It is nonzero for records of 16 MiB or more, so an empty
    member is appended to those first.
    """
    return (member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0))[
        :-1
    ]


def _open_in_memory(file: pa.RecordBatch) -> BinaryIO:
    return io.BytesIO(file["content"][0].as_py())


def _open_stream(file: pa.RecordBatch) -> BinaryIO:
    uri = quote(file["path"][0].as_py().replace("s3a://", "s3://", 1), safe=":/@")
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _read_files(
    open_file: Callable[[pa.RecordBatch], BinaryIO],
    strict: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        path = file["path"][0].as_py()
        with open_file(file) as stream:
            for record in read_records(stream):
                if strict and record.problem:
                    raise CorruptRecordError(
                        f"{path} at byte {record.offset}: {record.problem}"
                    )
                rows.append({"path": path, **record._asdict()})
                buffered_bytes += _ROW_BYTES + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
