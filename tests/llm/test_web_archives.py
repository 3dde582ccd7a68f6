"""Tests for ARC and WARC handling. All archives are synthetic, and some are intentionally corrupt."""

import gzip
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, substring_index

from civicspark.llm.web_archives import (
    convert_arc_to_warc,
    mark_revisits,
    read_arc,
    read_warc,
    write_warc,
)
from tests.support.data import assert_same_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
ADVERSARIAL_PAYLOAD = (
    b"\xff\x00\r\n\r\nWARC/1.1\r\nhttp://x.example/ 192.0.2.9 19990101000000 text/html 3\n"
    * 100_000
)


def make_arc_record(fields: str, block: bytes) -> bytes:
    return f"{fields} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address ...\n",
    ),
    make_arc_record(
        "http://a.example/my page 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_HEADER + b"abc",
    ),
    make_arc_record("dns:a.example - 199611041421 text/dns", b"abc"),
    make_arc_record(
        "http://a.example/empty 192.0.2.1 19961105000000 no-type", HTTP_HEADER
    ),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Test\nURL ...\n",
    ),
    make_arc_record(
        "http://b.example/ 192.0.2.2 19970101000000 text/html 200 fac069 - 209 two.arc",
        HTTP_HEADER + b"abc",
    ),
    make_arc_record(
        "http://b.example/big 192.0.2.2 19970102000000 image/gif 200 - - 300 two.arc",
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
    ),
    make_arc_record(
        "http://b.example/empty 192.0.2.2 19970103000000 text/html 302 - http://c.example/ 400 two.arc",
        HTTP_HEADER,
    ),
]


@pytest.fixture
def archives(tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (tmp_path / "arc/two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    (tmp_path / "arc/empty.arc").touch()
    return str(tmp_path / "arc")


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, archives, tmp_path):
    assert convert_arc_to_warc(
        spark, archives, str(tmp_path / "warc"), min_bytes=1
    ).isEmpty()
    warc_rows = (
        read_warc(spark, str(tmp_path / "warc")).orderBy("date", "payload").collect()
    )
    v1_warcinfo, v2_warcinfo, *records = warc_rows
    assert [
        (r.record_type, r.url, r.date, r.payload[:8], r.warcinfo_id)
        for r in (v1_warcinfo, v2_warcinfo)
    ] == [
        ("warcinfo", None, "1996-09-23T14:21:03Z", b"1 0 Test", None),
        ("warcinfo", None, "1996-09-23T14:21:03Z", b"2 0 Test", None),
    ]
    assert [r.warcinfo_id for r in records] == [v1_warcinfo.record_id] * 3 + [
        v2_warcinfo.record_id
    ] * 3
    assert [
        (r.record_type, r.url, r.date, r.ip, r.http_head, r.payload) for r in records
    ] == [
        ("resource", "dns:a.example", "1996-11-04T14:21:00Z", None, b"", b"abc"),
        (
            "response",
            "http://a.example/my%20page",
            "1996-11-04T14:21:03Z",
            "192.0.2.1",
            HTTP_HEADER,
            b"abc",
        ),
        (
            "response",
            "http://a.example/empty",
            "1996-11-05T00:00:00Z",
            "192.0.2.1",
            HTTP_HEADER,
            b"",
        ),
        (
            "revisit",
            "http://b.example/",
            "1997-01-01T00:00:00Z",
            "192.0.2.2",
            HTTP_HEADER,
            b"",
        ),
        (
            "response",
            "http://b.example/big",
            "1997-01-02T00:00:00Z",
            "192.0.2.2",
            HTTP_HEADER,
            ADVERSARIAL_PAYLOAD,
        ),
        (
            "response",
            "http://b.example/empty",
            "1997-01-03T00:00:00Z",
            "192.0.2.2",
            HTTP_HEADER,
            b"",
        ),
    ]
    assert [r.refers_to for r in records] == [
        None,
        None,
        None,
        records[1].record_id,
        None,
        None,
    ]
    assert (
        records[1].payload_digest
        == records[3].payload_digest
        == "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    )
    assert sorted({r.record_id for r in warc_rows}) == sorted(
        r.record_id for r in read_arc(spark, archives).collect()
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    large_record = make_arc_record(
        "http://a.example/film 192.0.2.1 19961106000000 video/mpeg",
        HTTP_HEADER + b"frame" * 2**22,
    )
    (tmp_path / "one.arc").write_bytes(
        b"".join([*ARC_V1_RECORDS[:2], large_record, *ARC_V1_RECORDS[2:]])
    )
    write_warc(
        mark_revisits(read_arc(spark, str(tmp_path / "one.arc"))),
        str(tmp_path / "warc"),
    )
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("warc/part-*"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    framing = [
        (member[:8], member.count(b"WARC-Type"), member[-4:])
        for member in members
        if member
    ]
    assert framing == [(b"WARC/1.1", 1, b"\r\n\r\n")] * 5
    assert (
        read_warc(spark, str(tmp_path / "warc"))
        .agg(F.max(length("payload")))
        .first()[0]
        == 5 * 2**22
    )


def test_empty_arc_converts_to_empty_warc(spark, tmp_path):
    (tmp_path / "empty.arc").touch()
    assert convert_arc_to_warc(
        spark, str(tmp_path / "empty.arc"), str(tmp_path / "warc")
    ).isEmpty()
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()


def test_record_layout_and_digest_mismatch_detection(spark, archives, tmp_path):
    capture_df = (
        read_arc(spark, archives)
        .filter("record_type = 'resource'")
        .withColumn("original", lit("clash"))
    )
    write_warc(mark_revisits(capture_df), str(tmp_path / "warc"), compressed=False)
    warc_bytes = b"".join(file.read_bytes() for file in tmp_path.glob("warc/part-*"))
    assert warc_bytes.decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: {capture_df.first().record_id}",
        "WARC-Date: 1996-11-04T14:21:00Z",
        f"WARC-Warcinfo-ID: {capture_df.first().warcinfo_id}",
        "WARC-Target-URI: dns:a.example",
        "WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "Content-Type: text/dns",
        "Content-Length: 3",
        *["", "abc", "", ""],
    ]
    (tmp_path / "changed.warc").write_bytes(warc_bytes.replace(b"\nabc", b"\nabd"))
    with pytest.raises(PythonException, match="contradicts its digest"):
        read_warc(spark, str(tmp_path / "changed.warc")).collect()


def test_marks_all_but_one_tied_duplicate_as_revisits(spark, tmp_path):
    (tmp_path / "same.arc").write_bytes(ARC_V1_RECORDS[0] + ARC_V1_RECORDS[1] * 50)
    marked_df = mark_revisits(
        read_arc(spark, str(tmp_path)), precedence=lit(None).cast("int")
    )
    assert_same_rows(
        marked_df.groupBy("record_type").count(),
        [("warcinfo", 1), ("response", 1), ("revisit", 49)],
    )


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    header_record, page_record = ARC_V1_RECORDS[:2]
    (tmp_path / "junk.arc").write_bytes(
        header_record
        + b"junk\nhttp://x/ 192.0.2.1 19961399000000 text/html 1\n"
        + page_record
    )
    (tmp_path / "short.arc").write_bytes(header_record + page_record[:-3])
    (tmp_path / "future.arc").write_bytes(
        header_record.replace(b"1 0 Test", b"3 0 Test") + page_record
    )
    (tmp_path / "torn.arc.gz").write_bytes(
        gzip.compress(header_record) + gzip.compress(page_record)[:20]
    )
    captures_df = read_arc(spark, str(tmp_path)).filter(
        "record_type is distinct from 'warcinfo'"
    )
    result_df = captures_df.select(substring_index("file", "/", -1), "fault")
    expected = [
        ("junk.arc", "not a header"),
        ("junk.arc", None),
        ("short.arc", "cut off"),
    ]
    assert_same_rows(
        result_df,
        [
            *expected,
            ("future.arc", "unknown version"),
            ("torn.arc.gz", "broken compression"),
        ],
    )
