"""Test WARC archives and derived records. All records, including corrupt ones, are synthetic."""

import gzip
import json
import zlib

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import table
from tests.support import assert_same_rows
from tripflow.llm import warc
from tripflow.llm.derivatives import derive_archives, derive_records

PAGE = (
    "<title>Caf&eacute;</title><meta name=robots content='all'><script>hidden()</script>"
    "<nav><a href='/a?b=1&amp;c=2'>Menu</a></nav><p>Crème <b>brû</b>lée<br>for two"
)
TEXT = "Café\nMenu\nCrème brûlée\nfor two"


def response(
    name, payload=PAGE.encode(), headers="Content-Type: text/html", **overrides
):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2020-02-02T00:00:00Z",
        "WARC-Target-URI": f"https://example.com/{name}",
        "WARC-Payload-Digest": warc.digest(payload),
    } | {key.replace("_", "-"): value for key, value in overrides.items()}
    return warc.build_record(
        fields.items(), f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    )


def make_archive_df(spark, records):
    return table(spark, [(record,) for record in records], "record binary")


def test_derived_records_are_linked_and_preserve_source_metadata(spark):
    source = response(
        "a", headers="Content-Type: text/html\r\nVia: one\r\nVia: two\r\n and more"
    )
    rows = {
        row.warc_type: row
        for row in derive_records(make_archive_df(spark, [source])).collect()
    }
    metadata, text = (
        warc.Message(bytes(rows[warc_type].record))
        for warc_type in ("metadata", "conversion")
    )
    for record, sibling in ((metadata, text), (text, metadata)):
        assert record.get("WARC-Refers-To") == "<urn:test:a>"
        assert record.get("WARC-Concurrent-To") == sibling.get("WARC-Record-ID")
        assert record.get("WARC-Record-ID") != sibling.get("WARC-Record-ID")
        assert record.get("WARC-Target-URI") == "https://example.com/a"
        assert record.get("WARC-Source-Payload-Digest") == warc.digest(PAGE.encode())
        assert int(record.get("Content-Length")) == len(record.body)
        assert warc.digest_matches(record.get("WARC-Block-Digest"), record.body)
    assert text.body.decode() == TEXT
    envelope = json.loads(metadata.body)["Envelope"]
    assert (
        list(map(tuple, envelope["WARC-Header-Metadata"]))
        == warc.Message(source).fields
    )
    assert envelope["HTTP-Response-Metadata"]["Headers"][1:] == [
        ["Via", "one"],
        ["Via", "two and more"],
    ]
    assert envelope["HTML-Metadata"] == {
        "Title": "Café",
        "Metas": [{"name": "robots", "content": "all"}],
        "Links": [{"tag": "a", "url": "/a?b=1&c=2"}],
    }


def test_derive_records_handles_edge_case_responses(spark):
    gzipped = gzip.compress(PAGE.encode())
    html = "Content-Type: text/html"
    chunks = b"9\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:9],
        len(gzipped) - 9,
        gzipped[9:],
    )
    chunked_headers = f"{html}\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    cases = {
        "chunked": (response("chunked", chunks, chunked_headers), TEXT, None),
        "latin": (
            response("latin", PAGE.encode("latin-1"), f"{html}; charset=latin1"),
            TEXT,
            None,
        ),
        "charset": (
            response("charset", headers=f"{html}; charset=unheard-of"),
            TEXT,
            None,
        ),
        "plain": (
            response("plain", b"a <b>", "Content-Type: text/plain"),
            "a <b>",
            None,
        ),
        "image": (
            response("image", b"\x89PNG\xff", "Content-Type: image/png"),
            None,
            None,
        ),
        "empty": (response("empty", b""), "", None),
        "long": (
            response("long", b"<p>word" * 200_000),
            "\n".join(["word"] * 200_000),
            None,
        ),
        "cut": (response("cut")[:-4], TEXT[:-4], "truncated"),
        "altered": (
            response("altered", WARC_Payload_Digest=warc.digest(b"")),
            TEXT,
            "wrong_digest",
        ),
        "garbled": (
            response("garbled", b"\x1fjunk", chunked_headers),
            None,
            "undecodable",
        ),
    }
    records = [record for record, _, _ in cases.values()]
    extra_records = [
        None,
        b"",
        b"junk",
        response("asked", WARC_Type="request"),
        records[0],
    ]
    input_df = make_archive_df(spark, records + extra_records).withColumns(
        {"fault": lit(1), "derived": lit(2)}
    )
    rows = derive_records(input_df).collect()
    assert len(rows) == 20 and len({row.record_id for row in rows}) == 18
    for name, (_, text, fault) in cases.items():
        by_type = {
            row.warc_type: row for row in rows if row.refers_to == f"<urn:test:{name}>"
        }
        assert (by_type["metadata"].fault, by_type["metadata"].derived) == (
            fault,
            2,
        ), name
        converted = by_type.get("conversion")
        assert (
            converted and warc.Message(bytes(converted.record)).body.decode()
        ) == text, name
    assert derive_records(input_df.limit(0)).collect() == []


def test_large_compressed_page_is_converted_without_truncation(spark):
    gzipped = gzip.compress(b" " * 257 * 1024**2 + PAGE.encode(), compresslevel=1)
    source = response(
        "long", gzipped, "Content-Type: text/html\r\nContent-Encoding: gzip"
    )
    rows = derive_records(make_archive_df(spark, [source])).collect()
    assert {row.warc_type: row.fault for row in rows} == {
        "metadata": None,
        "conversion": None,
    }
    metadata, text = (warc.Message(bytes(row.record)).body for row in rows)
    page = json.loads(metadata)["Envelope"]["HTML-Metadata"]
    assert (text.decode(), page["Title"], len(page["Links"])) == (TEXT, "Café", 1)


def test_decompression_bomb_is_flagged_as_oversized(spark):
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    deflated_mib = compressor.compress(b" " * 1024**2) + compressor.flush(
        zlib.Z_FULL_FLUSH
    )
    headers = "Content-Type: text/plain\r\nContent-Encoding: deflate"
    source = response("bomb", deflated_mib * 2048 + compressor.flush(), headers)
    [row] = derive_records(make_archive_df(spark, [source])).collect()
    assert (row.warc_type, row.fault) == ("metadata", "oversized")


@pytest.mark.parametrize("compressed", [True, False])
def test_files_round_trip_byte_for_byte(spark, tmp_path, compressed):
    nested = response("outer", b"\r\n\r\n" + response("inner") + b"\r\n\r\n")
    records = [
        response("a"),
        response("a"),
        response("bytes", bytes(range(256))),
        nested,
    ]
    warc.write_warc(
        make_archive_df(spark, [*records, None]).coalesce(2),
        f"{tmp_path}/out",
        compressed,
    )
    actual = warc.read_warc(spark, f"{tmp_path}/out").collect()
    assert sorted(bytes(row.record) for row in actual) == sorted(records)
    derived = derive_records(make_archive_df(spark, records))
    assert_same_rows(derive_archives(spark, f"{tmp_path}/out"), derived)


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    records = [response("a"), response("large", bytes(17 * 1024**2)), response("b")]
    warc.write_warc(make_archive_df(spark, records).coalesce(1), f"{tmp_path}/out")
    [part_file] = (tmp_path / "out").glob("part-*")
    remaining, members = part_file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    actual = [warc.digest(member) for member in members if member]
    assert actual == [warc.digest(record + warc.BLANK_LINE) for record in records]
    assert warc.read_warc(spark, f"{tmp_path}/out").count() == len(records)


def test_recovers_records_from_corrupt_archives(spark, tmp_path):
    first, second = response("one"), response("two")
    (tmp_path / "junk.warc").write_bytes(
        b"noise\n" + first + b"\r\n\r\nmore noise\n" + second[:-9]
    )
    members = [gzip.compress(record + warc.BLANK_LINE) for record in (first, second)]
    (tmp_path / "cut.warc.gz").write_bytes(members[0] + members[1][:12])
    actual = warc.read_warc(spark, str(tmp_path)).orderBy("file", "offset").collect()
    expected = [(0, first), (6, first), (21 + len(first), second[:-9])]
    assert [(row.offset, bytes(row.record)) for row in actual] == expected
