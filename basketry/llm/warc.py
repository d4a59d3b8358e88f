"""Derived records of web archives.

Every archived response becomes two linked records: a ``metadata`` record
with the server's headers, digests, title and links, and, for web pages
and plain text, a ``conversion`` record with the text.  Both refer to the
response they come from.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DERIVED_SCHEMA = ("source_key long, warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
                  "block_digest string, headers array<struct<name: string, value: string>>, content string")
_HIDDEN = ("script", "style", "noscript", "template")
_BLOCKS = frozenset("address article aside blockquote br dd div dl dt footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p "
                    "pre section table td th title tr ul".split())
_TAG_NAME = re.compile(r"/?([a-zA-Z][a-zA-Z0-9]*)")
_LINK = re.compile(r"""\shref\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_RECORD_START = re.compile(rb"(?<=\n)WARC/\d+\.\d+\r\n")
# Compressed bytes handed to the decompressor at once.
READ_BYTES = 1 << 16
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([A-Za-z0-9_:.-]+)", re.IGNORECASE)


def digest(content: bytes) -> str:
    """SHA-1 in base 32, as archive headers carry it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_record(headers: list[tuple[str, str]], content: bytes) -> bytes:
    """A record in archive format; its length header is added."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers), f"Content-Length: {len(content)}", "", ""]
    return "\r\n".join(lines).encode() + content + b"\r\n\r\n"


def _parse_headers(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    first, *lines = block.decode("utf-8", "replace").split("\r\n")
    headers: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and headers:
            headers[-1] = (headers[-1][0], headers[-1][1] + " " + line.strip())
        elif ":" in line:
            name, value = line.split(":", 1)
            headers.append((name.strip(), value.strip()))
    return first, headers


def _value(headers: list[tuple[str, str]], name: str) -> str | None:
    return next((value for key, value in headers if key.lower() == name.lower()), None)


def _members(content: bytes) -> Iterator[bytes]:
    """The decompressed members of a gzip file; damaged bytes come as they are, up to the next readable member."""
    at, damaged = 0, 0
    while at < len(content):
        member, parts, end = zlib.decompressobj(31), [], at
        try:
            while not member.eof and end < len(content):
                parts.append(member.decompress(content[end:end + READ_BYTES]))
                end = min(len(content), end + READ_BYTES)
        except zlib.error:
            # What was read before the damage is kept.
            if damaged == at and any(parts):
                yield b"".join(parts)
            following = content.find(b"\x1f\x8b\x08", at + 1)
            at = len(content) if following < 0 else following
            continue
        if damaged < at:
            yield content[damaged:at]
        yield b"".join(parts)
        at = damaged = end - len(member.unused_data)
    if damaged < at:
        yield content[damaged:at]


def split_records(content: bytes) -> Iterator[bytes]:
    """The records of an archive file, which may be compressed as a whole or record by record.

    After a record whose length is wrong or missing, reading goes on at the
    next record header.  The damaged record and bytes that belong to no
    record are returned too, up to that header.
    """
    if content[:2] == b"\x1f\x8b":
        for member in _members(content):
            if member[:2] == b"\x1f\x8b":
                yield member
            else:
                yield from split_records(member)
        return
    at = 0
    while at < len(content):
        head_end = content.find(b"\r\n\r\n", at) if content.startswith(b"WARC/", at) else -1
        length = _value(_parse_headers(content[at:head_end])[1], "Content-Length") if head_end >= 0 else None
        if (length or "").isdecimal():
            end = head_end + 4 + int(length) + 4
            if content[end - 4:end] == b"\r\n\r\n":
                yield content[at:end]
                at = end
                continue
        following = _RECORD_START.search(content, at + 1)
        end = following.start() if following else len(content)
        yield content[at:end]
        at = end


def _damage(source: list[tuple[str, str]], message: bytes) -> str | None:
    """What is wrong with the length of a record, if anything."""
    length = _value(source, "Content-Length") or ""
    if not length.isdecimal():
        return "no valid Content-Length"
    if len(message) < int(length):
        return "shorter than its Content-Length"
    return "longer than its Content-Length" if message[int(length):].strip(b"\r\n") else None


def page_text(html: str, base: str = "") -> tuple[str, str, list[str]]:
    """Title, visible text and link targets of a web page, read in one pass.

    Blocks start new lines, runs of white space become one space, and
    scripts, styles and comments are left out.
    """
    lowered = html.lower() if len(html.lower()) == len(html) else html
    title, parts, links, at, in_title = "", [], [], 0, False
    while (tag := html.find("<", at)) >= 0:
        said = html[at:tag]
        if in_title:
            title += said
        else:
            parts.append(said.replace("\n", " "))
        if html.startswith("<!--", tag):
            end = html.find("-->", tag + 4)
            at = len(html) if end < 0 else end + 3
            continue
        name = _TAG_NAME.match(html, tag + 1)
        if not name:
            if html[tag + 1:tag + 2] not in ("!", "?"):
                # A lone bracket is text.
                parts.append("<")
                at = tag + 1
                continue
            kind = ""
        else:
            kind = name[1].lower()
        end = html.find(">", tag)
        if end < 0:
            at = len(html)
            break
        closing = html[tag + 1] == "/"
        if kind in _HIDDEN and not closing:
            end = lowered.find(f"</{kind}", end)
            at = len(html) if end < 0 else end
            continue
        if kind == "title":
            in_title = not closing
        if kind == "a" and (link := _LINK.search(html, tag, end + 1)):
            links.append(urljoin_or_keep(base, unescape(link[1].strip("\"'"))))
        if kind in _BLOCKS:
            parts.append("\n")
        at = end + 1
    parts.append(html[at:].replace("\n", " "))
    lines = (" ".join(line.split()) for line in unescape("".join(parts)).split("\n"))
    return " ".join(unescape(title).split()), "\n".join(line for line in lines if line), links


def urljoin_or_keep(base: str, link: str) -> str:
    """The absolute link, or the link as it is if it cannot be resolved."""
    try:
        return urljoin(base, link)
    except ValueError:
        return link


def _codings(headers: list[tuple[str, str]], name: str) -> list[str]:
    """The encodings that all headers of a name list, in the order they were applied."""
    return [part.strip().lower() for key, value in headers if key.lower() == name for part in value.split(",") if part.strip()]


def _join_chunks(body: bytes) -> bytes:
    """A chunked body without its chunk sizes; one that is stored without them stays as it is.

    A body that was cut off gives what is there.
    """
    parts, at = [], 0
    while at < len(body):
        size = _CHUNK_SIZE.match(body, at)
        if not size:
            if not parts:
                return body
            if b"\n" not in body[at:]:
                break
            raise ValueError("damaged chunk size")
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
        if body[at:at + 2] not in (b"\r\n", b"\r", b""):
            raise ValueError("damaged chunk")
        at += 2
    return b"".join(parts)


def _inflate(body: bytes, window: int) -> bytes:
    """All members of a zlib stream; one that was cut off gives what is there."""
    parts = []
    while body:
        member = zlib.decompressobj(window)
        parts.append(member.decompress(body))
        body = member.unused_data if member.unused_data[:2] == b"\x1f\x8b" else b""
    return b"".join(parts)


def _decode(body: bytes, coding: str) -> bytes:
    """Undo one encoding of a body; raises an error if that is not possible."""
    if coding == "identity" or not body:
        return body
    if coding == "chunked":
        return _join_chunks(body)
    if coding in ("gzip", "x-gzip"):
        # Some archives store the plain body under the server's headers.
        return _inflate(body, 31) if body[:2] == b"\x1f\x8b" else body
    if coding == "deflate":
        try:
            return _inflate(body, 15)
        except zlib.error:
            # Some servers leave out the zlib header.
            return _inflate(body, -15)
    if coding in ("br", "zstd"):
        with pa.CompressedInputStream(pa.BufferReader(body), {"br": "brotli"}.get(coding, coding)) as stream:
            return stream.read()
    raise ValueError("unknown encoding")


def derive(record: bytes | None) -> list[tuple]:
    """The derived records of one archived record, as rows without their key; none for anything but a response."""
    head, _, message = (record or b"").partition(b"\r\n\r\n")
    version, source = _parse_headers(head)
    if not version.startswith("WARC/") or (_value(source, "WARC-Type") or "").lower() != "response":
        return []
    damage = _damage(source, message)
    message = message.removesuffix(b"\r\n\r\n") if damage else message[:int(_value(source, "Content-Length"))]
    source_id, uri, date = (_value(source, name) for name in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"))
    http_head, _, payload = message.partition(b"\r\n\r\n")
    status, http = _parse_headers(http_head)
    kind = (_value(http, "Content-Type") or "").lower()

    stored = _value(source, "WARC-Payload-Digest")
    fields = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in http),
              ("payload-digest", digest(payload)), ("payload-digest-matches", "unknown" if stored is None else str(stored == digest(payload)).lower())]
    if damage:
        fields.append(("record-damaged", damage))
    text = None
    for coding in reversed(_codings(http, "content-encoding") + _codings(http, "transfer-encoding")):
        try:
            payload = _decode(payload, coding)
        except (ValueError, OSError, zlib.error) as error:
            fields.append(("not-converted", " ".join(f"{coding}: {error}".split())))
            kind = ""
            break
    if "html" in kind or kind.startswith("text/plain"):
        charset = _CHARSET.search(kind) or _CHARSET.search(payload[:1024].decode("latin-1"))
        try:
            text = payload.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            text = payload.decode("utf-8", "replace")
        if "html" in kind:
            title, text, links = page_text(text, uri or "")
            fields += [("title", title), *(("outlink", " ".join(link.split())) for link in links)]

    def row(warc_type: str, content_type: str, content: str) -> tuple:
        name = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {uri} {date} {warc_type}')}"
        block = digest(content.encode("utf-8", "replace"))
        # The source's own headers stay readable beside those of the new record.
        headers = [("WARC-Type", warc_type), ("WARC-Record-ID", f"<{name}>"), ("WARC-Refers-To", source_id),
                   ("WARC-Refers-To-Target-URI", uri), ("WARC-Refers-To-Date", date), ("WARC-Target-URI", uri), ("WARC-Date", date),
                   ("WARC-Block-Digest", block), ("Content-Type", content_type),
                   *((f"Source-{key}", value) for key, value in source if key.lower() not in ("warc-type", "content-length"))]
        return (warc_type, f"<{name}>", source_id, uri, date, block, [{"name": k, "value": v} for k, v in headers if v is not None], content)

    rows = [row("metadata", "application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields))]
    return rows + ([row("conversion", "text/plain; charset=utf-8", text)] if text is not None else [])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archive files in a folder, as ``source_key`` (null) and ``record``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for record in split_records(content.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([record], pa.binary())], ["source_key", "record"])

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(cut, "source_key long, record binary")


def build_derivatives(records: DataFrame, key_col: str = "source_key", record_col: str = "record") -> DataFrame:
    """The metadata and conversion records of all archived responses.

    ``record_col`` holds one whole record in archive format; ``key_col`` is
    carried over as ``source_key``.  ``headers`` are those of the new record
    and ``content`` its body; ``make_record`` joins them to an archive
    record.  Requests, other records, nulls and unreadable bytes give no
    rows; responses that are no text give a metadata record only, and so do
    those whose encoding cannot be undone, with the reason as ``not-converted``.  Repeated
    responses are converted each time.
    """
    names = [part.split(" ")[0] for part in re.split(r", (?![^<]*>)", DERIVED_SCHEMA)]
    pair = pa.struct([("name", pa.string()), ("value", pa.string())])
    kinds = [pa.int64(), *[pa.string()] * 6, pa.list_(pair), pa.string()]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                some = batch.slice(first, 64)
                rows = [(key, *row) for key, record in zip(some.column(0).to_pylist(), some.column(1), strict=True)
                        for row in derive(record.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return (records.select(F.col(key_col).cast("long").alias("source_key"), F.col(record_col).alias("record"))
            .mapInArrow(convert, DERIVED_SCHEMA))
