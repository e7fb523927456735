"""Read and write deduplicated WARC 1.1 archives, storing each payload once and duplicates as revisit records.

Only headers are shuffled by payload digest. I/O uses Spark's built-in reader and writer, so archives work on
any file system that Spark supports, and task retries leave no orphaned files.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.llm.columns import join_lookup, join_skewed_lookup, text_or_empty
from windrow.llm.texts import slice_batches
from windrow.operators.skew import salted_join
from windrow.runtime import broadcast_if_small, materialize, release
from windrow.sources.files import FileSystemClient

# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = """
    record_id STRING, record_type STRING, page_id LONG, url STRING, date STRING, refers_to_record STRING,
    payload_digest STRING, payload_bytes LONG, payload BINARY
"""


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_file: int = 50_000,
    compression_level: int = 3,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `.warc.gz` files in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response
    record and the rest become revisit records. Each record gets newly generated headers and its own gzip member.

    A null `html` becomes an empty payload, and payloads are never truncated. A null id sorts last and is omitted
    from the headers, and a null URL becomes `about:blank`. Rows tied for the smallest id are all responses; duplicate
    rows produce identical records. Other columns are ignored, and empty input produces a folder with no records.
    """
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 used for WARC digests has known collisions.
    header = struct("page_id", "url", sha2("payload", 256).alias("digest"))
    headers = materialize(
        pages.where(length("payload") >= min_revisit_bytes).select(
            inline(array(header))
        )
    )
    first_page = F.min(struct(col("page_id").isNull().alias("last"), "page_id", "url"))
    by_digest = headers.groupBy("digest").agg(
        first_page.alias("original"), count("*").alias("captures")
    )
    originals = materialize(by_digest.where("captures > 1"))
    revisits = materialize(
        salted_join(headers, originals, "digest", spread_by="page_id")
        .where(~col("page_id").eqNullSafe(col("original.page_id")))
        .select(struct("page_id", "url", "digest").alias("key"), "original")
        .distinct()
    )
    records = join_lookup(pages, header, broadcast_if_small(revisits))
    members = records.mapInArrow(
        partial(_encode_gzip_members, date=date, level=compression_level),
        "member BINARY",
    )
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")
    release(headers, originals, revisits)

    fs = FileSystemClient(pages.sparkSession, folder)
    for name in fs.names(f"{folder}/part-*.txt"):
        fs.move(f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a folder's `.warc.gz` files, which are streamed and can be any size.

    Responses include `payload` (null unless `payloads` is set), `payload_bytes` and `payload_digest`, the
    unprefixed base32 SHA-1 of the bytes read. Revisits include only their declared digest. A truncated record
    or a payload digest mismatch fails the read.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _split_records(
            chunk.as_py() for batch in batches for chunk in batch["value"]
        )
        rows = (
            _describe(fields, block, payloads)
            for fields, block in records
            if fields["warc-type"] in ("response", "revisit")
        )
        while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    chunks = spark.read.text(
        folder, lineSep=_MAGIC.decode(), pathGlobFilter="*.warc.gz"
    )
    return chunks.select(col("value").cast("binary")).mapInArrow(
        parse_partition, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from `read_archives` to its response to fill in `payload`, `payload_bytes` and `refers_to`.

    A revisit matches the response it references or, if it has no reference, the response with the same digest and
    the smallest page id. `refers_to` is that response's page id. All three columns stay null for unmatched revisits.
    """
    records = materialize(records)
    original = struct(
        col("page_id").isNull().alias("last"), "page_id", "payload_bytes", "payload"
    )
    ref_ids = explode(array("record_id", lit(None))).alias("refers_to_record")
    join_key = struct("payload_digest", "refers_to_record")
    responses = records.where("record_type = 'response'").select(
        "payload_digest", original.alias("original"), ref_ids
    )
    originals = materialize(
        responses.groupBy(join_key.alias("key")).agg(
            F.min("original").alias("original")
        )
    )
    joined = join_skewed_lookup(
        records.where("record_type = 'revisit'"),
        join_key,
        originals,
        spread_by="record_id",
    )
    revisits = joined.withColumns(
        {
            "payload_bytes": col("original.payload_bytes"),
            "payload": col("original.payload"),
            "refers_to": col("original.page_id"),
        }
    )
    return records.where("record_type = 'response'").unionByName(
        revisits.drop("original"), allowMissingColumns=True
    )


def _encode_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Encode each record as a gzip member, dropping the final zero byte that the writer's line separator restores.

    That byte is the most significant byte of the uncompressed size. If it is nonzero, an empty member is appended.
    """

    def compress_member(content: bytes) -> bytes:
        compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
        compressed = compressor.compress(content) + compressor.flush()
        return compressed + compress_member(b"") if compressed[-1] else compressed[:-1]

    for batch in slice_batches(batches, "payload"):
        members = [
            compress_member(_serialize_record(page, date)) for page in batch.to_pylist()
        ]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _digest(page["payload"])
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_headers + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
            "WARC-Refers-To-Date": date,
        }
    header_lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return _MAGIC + b"1" + header_lines.encode() + _BLANK_LINE + block + _BLANK_LINE


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so task retries write the same id and a revisit can derive its response's id."""
    capture_key = f"{page['url']} {date} {page['page_id']} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, capture_key)}>"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, content block) from chunks split on `_MAGIC`, reassembling records that contain it."""

    def read_next_chunk() -> bytes:
        if (chunk := next(chunks, None)) is None:
            raise ValueError("a WARC file ends within a record")
        return _MAGIC + chunk

    for first_chunk in filter(None, chunks):
        record = bytearray(first_chunk)
        while (header_end := record.find(_BLANK_LINE)) < 0:
            record += read_next_chunk()
        header_lines = (
            line.partition(":")
            for line in record[:header_end].decode().split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip() for name, _, value in header_lines}
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        while len(record) < block_end + len(_BLANK_LINE):
            record += read_next_chunk()
        if record[block_end:].strip(b"\r\n"):
            raise ValueError(
                f"WARC record {fields.get('warc-record-id')} doesn't have its stated length"
            )
        yield fields, bytes(record[block_start:block_end])


def _describe(fields: dict[str, str], block: bytes, include_payload: bool) -> dict:
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    row = {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": (
            declared_digest.upper() if algorithm.lower() == "sha1" else None
        ),
    }
    if row["record_type"] == "revisit":
        return row
    payload = block.partition(_BLANK_LINE)[2]
    digest = _digest(payload)
    if row["payload_digest"] not in (None, digest):
        raise ValueError(
            f"the payload of WARC record {row['record_id']} doesn't match its digest"
        )
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload if include_payload else None,
    }
