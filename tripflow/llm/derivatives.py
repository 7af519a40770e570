"""Convert WARC responses into linked metadata and plain-text records (the WAT and WET formats)."""

import json
import re
import uuid
import zlib
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.pandas.types import from_arrow_type

from tripflow.llm import markup, tasks
from tripflow.llm.warc import (
    Message,
    build_record,
    digest,
    digest_matches,
    map_archives,
)

# Maximum size of a binary value in Spark and Arrow, and therefore of an uncompressed record.
MAX_PAYLOAD_BYTES = 2**31 - 1

# Deflate's maximum compression ratio is about 1000:1, so this many bytes expand to at most 17 MB.
_SERIALIZE_BATCH_SIZE = 16 * 1024
_TEXT_FIELDS = (
    "warc_type record_id refers_to concurrent_to target_uri source_digest fault".split()
)
_DERIVED_RECORDS_TYPE = pa.list_(
    pa.struct({**dict.fromkeys(_TEXT_FIELDS, pa.string()), "record": pa.binary()})
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[^\n]*\n")
# Maps each linking tag to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "form": "action",
}


def derive_records(archive_df: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record from each response ``record``, plus a ``conversion`` for text.

    The metadata is JSON with the source's WARC and HTTP headers, its digests, and the page's title,
    meta tags and links. The conversion holds all visible text in UTF-8. Both reference the response
    in ``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``. Their ids and dates are derived
    deterministically from the source, so a retried task writes identical bytes.

    The result has the new ``record``, ready for :func:`~tripflow.llm.warc.write_warc`, and its
    ``warc_type``, ``record_id``, ``refers_to``, ``concurrent_to``, ``target_uri``, the
    ``source_digest`` of the payload, and a ``fault`` if the source is ``truncated``, has a
    ``wrong_digest`` or is ``undecodable``. Faulty sources are converted on a best-effort basis. A
    payload that decompresses to 2 GB or more exceeds the uncompressed record limit, so it is
    marked ``oversized`` and gets only a metadata record.

    Nulls and other record types are skipped, and duplicate records produce duplicate rows. An
    empty payload produces empty text, and long payloads are not truncated. Other columns are
    copied to both records, unless their names collide with an output column.
    """
    temp_col = tasks.get_unique_column_name(archive_df, "derived")
    result_type = from_arrow_type(_DERIVED_RECORDS_TYPE).simpleString()
    derived = tasks.apply_batched_udf(
        archive_df.sparkSession, _derive_batch, "record", result_type
    )
    exploded_df = (
        archive_df.withColumn(temp_col, derived)
        .drop("record")
        .withColumn(temp_col, explode(temp_col))
    )
    return tasks.with_struct_fields(exploded_df, col(temp_col)).drop(temp_col)


def derive_archives(spark: SparkSession, path: str) -> DataFrame:
    """Decompress the archives at ``path`` and convert as in :func:`derive_records`, in one pass."""

    def convert(records: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            _derive_batch(records["record"]).flatten()
        )

    return map_archives(
        spark, path, convert, from_arrow_type(_DERIVED_RECORDS_TYPE.value_type)
    )


def _derive_batch(records: pa.Array) -> pa.Array:
    return pa.array(
        [_derive_from_record(record or b"") for record in records.to_pylist()],
        _DERIVED_RECORDS_TYPE,
    )


@dataclass
class _ParsedPage:
    """The text extracted from a payload and, for HTML, its title, meta tags and links."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def _derive_from_record(record: bytes) -> list[dict]:
    source = Message(record)
    if (
        not source.first_line.startswith("WARC/")
        or source.get("WARC-Type") != "response"
    ):
        return []
    length = source.get("Content-Length", "")
    length = (
        int(length) if length.isdecimal() and len(length) < 19 else len(source.body)
    )
    block = source.body[:length]
    http = Message(block) if block.startswith(b"HTTP/") else None
    payload = http.body if http else block
    fault = None
    content_type = (http or source).get("Content-Type", "")
    try:
        page = _parse_page(_decode_http_body(http) if http else block, content_type)
    except (ValueError, zlib.error):
        page, fault = None, "undecodable"
    except OverflowError:
        page, fault = None, "oversized"
    digest_inputs = {"WARC-Block-Digest": block, "WARC-Payload-Digest": payload}
    if len(block) < length or source.get("WARC-Truncated"):
        fault = "truncated"
    elif any(
        digest_matches(source.get(name), data) is False
        for name, data in digest_inputs.items()
    ):
        fault = "wrong_digest"

    block_digest, payload_digest = (
        source.get(name) or digest(data) for name, data in digest_inputs.items()
    )
    envelope = {
        "WARC-Header-Metadata": source.fields,
        "Block-Digest": block_digest,
        "Payload-Digest": payload_digest,
        "Payload-Length": len(payload),
        "Fault": fault,
        "HTTP-Response-Metadata": http
        and {"Status-Line": http.first_line, "Headers": http.fields},
        "HTML-Metadata": page
        and {"Title": page.title, "Metas": page.metas, "Links": page.links},
    }
    blocks = {"metadata": ("application/json", json.dumps({"Envelope": envelope}))}
    if page:
        blocks["conversion"] = ("text/plain; charset=utf-8", page.text)

    refers_to, uri, date = map(
        source.get, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    seeds = {
        warc_type: f"{warc_type} {refers_to} {block_digest}" for warc_type in blocks
    }
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, seed).urn}>"
        for warc_type, seed in seeds.items()
    }
    derived = []
    for warc_type, (content_type, text) in blocks.items():
        concurrent_to = ids.get("conversion" if warc_type == "metadata" else "metadata")
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": refers_to,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Source-Payload-Digest": payload_digest,
            "Content-Type": content_type,
        }
        values = (
            warc_type,
            ids[warc_type],
            refers_to,
            concurrent_to,
            uri,
            payload_digest,
            fault,
        )
        serialized = build_record(headers.items(), text.encode(errors="replace"))
        derived.append(dict(zip(_TEXT_FIELDS, values), record=serialized))
    return derived


def _decode_http_body(http: Message) -> bytes:
    """Decode the transfer and content encodings of a response body."""
    body = http.body
    if "chunked" in http.get("Transfer-Encoding", "").lower() and _CHUNK_SIZE.match(
        body
    ):
        chunks, position = [], 0
        while (header := _CHUNK_SIZE.match(body, position)) and (
            size := int(header[1], 16)
        ):
            position = header.end() + size
            chunks.append(body[header.end() : position])
        body = b"".join(chunks)
    encoding = http.get("Content-Encoding", "").lower()
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"Unknown content encoding {encoding}")
    has_header = body[:1] in (b"\x1f", b"\x78")
    wbits = 32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
    # Measure the size first to reject a decompression bomb without holding it in memory.
    decompressor, size = zlib.decompressobj(wbits), 0
    for start in range(0, len(body), _SERIALIZE_BATCH_SIZE):
        size += len(
            decompressor.decompress(body[start : start + _SERIALIZE_BATCH_SIZE])
        )
        if size > MAX_PAYLOAD_BYTES:
            raise OverflowError("The payload unpacks to more than a record can hold")
        if decompressor.eof:
            break
    return zlib.decompressobj(wbits).decompress(body)


def _parse_page(content: bytes, content_type: str) -> _ParsedPage | None:
    """Extract text and HTML metadata, or return None if the content is neither HTML nor text."""
    media_type = content_type.partition(";")[0].strip().lower()
    is_html = (
        "html" in media_type or not media_type and content.lstrip().startswith(b"<")
    )
    if not is_html and not media_type.startswith("text/"):
        return None
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        content[: 1024 * is_html]
    )
    try:
        text = content.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    if not is_html:
        return _ParsedPage(text)

    page, lines, line_buffer = _ParsedPage(), [], []
    for preceding_text, tag, is_closing, rest in markup.tokenize_html(text):
        if preceding_text:
            line_buffer.append(preceding_text)
        if line_buffer and tag not in markup.INLINE_TAGS and tag[0] != "#":
            lines.append(markup.plain("".join(line_buffer)))
            line_buffer = []
        if tag == "#title" and page.title is None:
            page.title = markup.plain(rest)
        elif tag == "meta" and not is_closing:
            page.metas.append(markup.parse_attributes(rest))
        elif (
            rest
            and tag in _LINK_ATTRIBUTES
            and (url := markup.parse_attributes(rest).get(_LINK_ATTRIBUTES[tag]))
        ):
            page.links.append({"tag": tag, "url": url})
    page.text = "\n".join(
        filter(None, [page.title, *lines, markup.plain("".join(line_buffer))])
    )
    return page
