"""Read ARC and WARC web archives, and convert legacy ARC files to WARC 1.1 with payload deduplication.

Files are parsed on the executors, one file per task at a time, and may be plain or gzipped. A file must be smaller
than 2 GB; crawlers rotate them at 100 MB to 1 GB.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, concat_ws, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicspark.operators.relational import skew_join
from civicspark.session import materialize_as_table

# The header line of an ARC record: URL, IP address, date and content type; in version 2 also result code, checksum,
# location, offset and file name; then the length. Old crawlers left spaces in URLs and types, and truncated dates.
_ARC_START = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<type>.+?)"
_ARC_HEADERS = {
    b"1": re.compile(_ARC_START + rb" (?P<length>\d{1,10})\r?\n"),
    b"2": re.compile(
        _ARC_START + rb" (?:\d{1,3}|-) \S+ \S+ \d+ \S+ (?P<length>\d{1,10})\r?\n"
    ),
}
_MAX_LINE_BYTES = 2**16
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = "\r\n\r\n"
_BATCH_BYTES = 4 * 2**20
# Use the fastest level: at the default, compression takes longer than the rest of the conversion combined.
_gzip_member = partial(gzip.compress, compresslevel=1, mtime=0)

RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, ip string, content_type string, "
    "warcinfo_id string, block_digest string, payload_digest string, http_head binary, payload binary"
)
_CAPTURE_SCHEMA = (
    f"file string, offset long, fault string, head_digest string, {RECORD_SCHEMA}"
)


def read_arc(spark: SparkSession, location: str) -> DataFrame:
    """Read the ARC files (version 1 or 2) at ``location``, mapping each capture to the equivalent WARC fields.

    A capture containing an HTTP response is a ``response`` and is split into ``http_head`` and ``payload``; any other
    is a ``resource``. A version block becomes a ``warcinfo`` record, which subsequent captures reference through
    ``warcinfo_id``. Digests are base32 SHA-1, and ``date`` is ISO 8601. ``record_id`` is a UUID derived from ``file``
    and the uncompressed ``offset``, so ids are stable across reruns on the same files.

    Corrupt input is reported rather than skipped: each run of invalid header lines and each truncated capture or file
    produces a row with ``fault`` set and null record fields. Parsing resumes at the next valid header. Empty files
    produce no rows.
    """
    return _parse_files(spark, location, _parse_arc_captures, _CAPTURE_SCHEMA)


def mark_revisits(
    captures: DataFrame, precedence: Column | None = None, min_bytes: int = 0
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes``, turning duplicates into payload-free ``revisit`` records.

    Among responses with the same digest and size, the one with the lowest ``precedence`` (by default, the earliest) is
    kept. Null precedence sorts last, and the record id breaks ties. Revisits reference the retained response in a new
    ``original`` column. Rows with a ``fault`` and input columns outside the record schema are dropped.
    """
    precedence = col("date") if precedence is None else precedence
    original = struct("record_id", "url", "date").alias("original")
    sort_key = struct(
        precedence.isNull().alias("unranked"), precedence.alias("precedence"), original
    ).alias("claim")
    responses = captures.where(
        (col("record_type") == "response") & (F.length("payload") >= min_bytes)
    )
    responses = materialize_as_table(
        responses.select("payload_digest", F.length("payload").alias("size"), sort_key),
        "responses",
    )
    originals = responses.groupBy("payload_digest", "size").agg(
        F.min("claim")["original"].alias("original")
    )
    duplicates = skew_join(responses, originals, ["payload_digest", "size"]).where(
        "claim.original != original"
    )
    revisits = materialize_as_table(
        duplicates.select("claim.original.record_id", "original").distinct(), "revisits"
    )

    def replace_if_revisit(value: Column, name: str) -> Column:
        return when(col("original").isNotNull(), value).otherwise(col(name))

    overrides = {
        "record_type": lit("revisit"),
        "block_digest": col("head_digest"),
        "payload": lit(b""),
    }
    records = captures.where("fault is null").select(
        *StructType.fromDDL(RECORD_SCHEMA).names, "head_digest"
    )
    joined = records.join(revisits, "record_id", "left")
    return joined.withColumns(
        {name: replace_if_revisit(value, name) for name, value in overrides.items()}
    ).drop("head_digest")


def write_warc(
    records: DataFrame,
    output_dir: str,
    compressed: bool = True,
    records_per_file: int = 2_000,
) -> None:
    """Write the result of ``mark_revisits`` as WARC files to a new ``output_dir``. Empty input gives an empty archive.

    If ``compressed``, each record is a separate gzip member, so replay tools can fetch it by offset. Spark's text
    writer passes bytes through unchanged and commits a task's files only if the task succeeds. It also chooses the
    file names, which therefore end in ``.txt``.
    """
    block = concat("http_head", "payload")
    fields = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Warcinfo-ID": col("warcinfo_id"),
        "WARC-Target-URI": col("url"),
        "WARC-IP-Address": col("ip"),
        "WARC-Profile": when(col("original").isNotNull(), _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": col("original.date"),
        "WARC-Block-Digest": concat(lit("sha1:"), "block_digest"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
        "Content-Type": col("content_type"),
        "Content-Length": (F.length("http_head") + F.length("payload")).cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))
    record = concat(header.cast("binary"), block)
    separator = _RECORD_END
    if compressed:
        record = arrow_udf(_gzip_without_last_byte, "binary")(record)
        separator = "\0"
    writer = records.select(record.cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, "none", lineSep=separator)


def _gzip_without_last_byte(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte, which the writer adds back as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero for records of
    16 MB or more, so an empty member is appended to those.
    """
    members = (
        _gzip_member(record.as_py() + _RECORD_END.encode()) for record in records
    )
    return pa.array(
        [
            (member + _gzip_member(b"") if member[-1] else member)[:-1]
            for member in members
        ],
        pa.binary(),
    )


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_bytes: int = 0,
) -> DataFrame:
    """Convert the ARC files at ``source`` to WARC in the new directory ``target``, and return any parse errors.

    See ``read_arc`` for the records and ``mark_revisits`` for ``precedence`` and ``min_bytes``.
    """
    captures = read_arc(spark, source)
    write_warc(mark_revisits(captures, precedence, min_bytes), target)
    return captures.where("fault is not null").select("file", "offset", "fault")


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the WARC files at ``location``. For revisit records, ``refers_to`` holds the id of the original.

    A truncated record or a SHA-1 digest mismatch fails the job.
    """
    return _parse_files(
        spark, location, _parse_warc_records, f"{RECORD_SCHEMA}, refers_to string"
    )


def _parse_files(
    spark: SparkSession,
    location: str,
    parse: Callable[[str, BinaryIO], Iterator[dict]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            for row in parse(
                path.as_py(),
                gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream,
            ):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b"")) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return files.select("path", "content").mapInArrow(parse_partition, schema)


def _parse_arc_captures(path: str, stream: BinaryIO) -> Iterator[dict]:
    version = b"1"
    warcinfo_id = None
    offset = 0
    resyncing = False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            position = {"file": path, "offset": offset}
            is_version_block = line.startswith(b"filedesc:")
            # The version block sets the format of later headers; its own header always matches the version 1 pattern.
            header = _ARC_HEADERS[b"1" if is_version_block else version].fullmatch(line)
            if header and (date := _to_iso_date(header["date"].decode())):
                block, resyncing = _read_up_to(stream, int(header["length"])), False
                if len(block) < int(header["length"]):
                    yield position | {"fault": "cut off"}
                elif not is_version_block:
                    yield position | _to_warc_record(
                        f"{path}#{offset}", header, date, block
                    ) | {"warcinfo_id": warcinfo_id}
                elif (version := block[:1]) not in _ARC_HEADERS:
                    yield position | {"fault": "unknown version"}
                    return
                else:
                    warcinfo = _to_warc_record(f"{path}#{offset}", header, date, block)
                    warcinfo_id = warcinfo["record_id"]
                    yield position | warcinfo | {
                        "record_type": "warcinfo",
                        "url": None,
                        "ip": None,
                    }
            elif line.strip() and not resyncing:
                resyncing = True
                yield position | {"fault": "not a header"}
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"file": path, "offset": offset, "fault": "broken compression"}


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length field cannot cause an oversized allocation."""
    chunks = []
    while chunk := stream.read(min(length, _BATCH_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _to_iso_date(digits: str) -> str | None:
    try:
        return (
            f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:]:0<6}').isoformat()}Z"
        )
    except ValueError:
        return None


def _to_warc_record(source_uri: str, header: re.Match, date: str, block: bytes) -> dict:
    head, payload = _split_http(block)
    return {
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).urn}>",
        "record_type": "response" if head else "resource",
        "url": quote(header["url"], _URI_SAFE_CHARS),
        "date": date,
        "ip": (
            None
            if header["ip"] in (b"-", b"0.0.0.0")
            else header["ip"].decode("latin-1")
        ),
        "content_type": (
            "application/http;msgtype=response"
            if head
            else header["type"].decode("latin-1")
        ),
        "block_digest": _sha1_base32(block),
        "payload_digest": _sha1_base32(payload),
        "head_digest": _sha1_base32(head),
        "http_head": head,
        "payload": payload,
    }


def _parse_warc_records(path: str, stream: BinaryIO) -> Iterator[dict]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record in {path}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = _read_up_to(stream, int(fields.get("content-length", 0)))
        if stream.read(len(_RECORD_END)) != _RECORD_END.encode():
            raise ValueError(f"a WARC record is cut off in {path}")
        is_http = fields.get("content-type", "").startswith("application/http")
        head, payload = _split_http(block) if is_http else (b"", block)
        expected = {
            part: fields.get(f"warc-{part}-digest", "") for part in ("block", "payload")
        }
        digests = {"block": _sha1_base32(block), "payload": _sha1_base32(payload)}
        if fields["warc-type"] == "revisit":
            digests["payload"] = expected["payload"].removeprefix("sha1:")
        if any(
            value.startswith("sha1:") and value != f"sha1:{digests[part]}"
            for part, value in expected.items()
        ):
            raise ValueError(f"a WARC record contradicts its digest in {path}")
        yield {
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "date": fields["warc-date"],
            "ip": fields.get("warc-ip-address"),
            "content_type": fields.get("content-type"),
            "warcinfo_id": fields.get("warc-warcinfo-id"),
            "block_digest": digests["block"],
            "payload_digest": digests["payload"],
            "http_head": head,
            "payload": payload,
            "refers_to": fields.get("warc-refers-to"),
        }


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    head = _HTTP_HEAD.match(block)
    return (head[0], block[head.end() :]) if head else (b"", block)


def _sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()
