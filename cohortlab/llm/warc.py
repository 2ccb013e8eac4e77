"""Derived WARC records: for each response a metadata record and its text as a conversion record.

Both new records name the response in ``WARC-Refers-To`` and keep its target address and date. The
metadata record lists the response's own WARC and HTTP headers, digests included, so they outlive the
response. Record ids follow from the response's id: running again gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
HIDDEN = ("script", "style", "template", "noscript", "svg", "iframe")
#: Elements that run on within a line; any other tag ends it.
INLINE = frozenset("a abbr b bdi bdo cite code em font i kbd mark q s small span strong sub sup time tt u var wbr".split())
SCHEMA = "source_id string, kind string, record_id string, target_uri string, record binary, error string"
_NAME = re.compile(r"/?([a-zA-Z][a-zA-Z0-9]*)")

Headers = list[tuple[str, str]]


def page_text(page: str) -> str:
    """The visible text of an HTML page, a line per block; markup that never closes hides the rest, as in browsers."""
    parts, at = [], 0
    lower = page.lower() if page.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), page)
    while (tag := page.find("<", at)) >= 0:
        name = _NAME.match(page, tag + 1)
        if not name and page[tag + 1 : tag + 2] not in ("!", "?"):
            parts.append(page[at : tag + 1])
            at = tag + 1
            continue
        parts.append(page[at:tag])
        comment = page.startswith("<!--", tag)
        close = page.find("-->" if comment else ">", tag)
        at = len(page) if close < 0 else close + (3 if comment else 1)
        if name:
            element = name[1].lower()
            if element in HIDDEN and page[tag + 1] != "/" and page[at - 2 : at] != "/>":
                end = lower.find("</" + element, at)
                at = len(page) if end < 0 else end
            elif element not in INLINE:
                parts.append("\n")
    text = html.unescape("".join([*parts, page[at:]]))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def read_headers(block: bytes) -> Headers:
    """Header fields in their order; a line that begins with white space continues the one before."""
    fields: Headers = []
    for line in block.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def field(headers: Headers, name: str) -> str | None:
    return next((v for k, v in headers if k.lower() == name), None)


def unpacked(body: bytes, headers: Headers) -> bytes:
    """The body without its transfer and content encodings; one that isn't encoded as declared stays as it is."""
    try:
        if "chunked" in (field(headers, "transfer-encoding") or "").lower():
            parts, at = [], 0
            while (line := body.find(b"\r\n", at)) >= 0 and (size := int(body[at:line].split(b";")[0], 16)):
                parts.append(body[line + 2 : line + 2 + size])
                at = line + 4 + size
            body = b"".join(parts)
        coding = (field(headers, "content-encoding") or "").lower()
        return gzip.decompress(body) if "gzip" in coding else zlib.decompress(body) if "deflate" in coding else body
    except (ValueError, OSError, EOFError, zlib.error):
        return body


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def build_record(kind: str, source: Headers, content_type: str, block: bytes) -> tuple[str, bytes]:
    """Id and bytes of a record of ``kind`` that refers to the record with the headers ``source``."""
    refers_to = field(source, "warc-record-id") or ""
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    headers = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", refers_to)]
    headers += [(name, v) for name in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID") if (v := field(source, name.lower()))]
    headers += [("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return own, head.encode() + block + b"\r\n\r\n"


def derive(record: bytes | None) -> list[tuple]:
    """Rows (source_id, kind, record_id, target_uri, record, error) for one response record."""
    head, gap, rest = (record or b"").partition(b"\r\n\r\n")
    source = read_headers(head)
    source_id, uri = field(source, "warc-record-id"), field(source, "warc-target-uri")
    size = field(source, "content-length") or ""
    wrong = (
        "not a WARC record" if not gap or not head.startswith(b"WARC/")
        else "not a response" if (field(source, "warc-type") or "").lower() != "response"
        else "no record id" if not source_id
        else "length missing or beyond the record" if not size.isdecimal() or int(size) > len(rest)
        else None
    )
    if wrong:
        return [(source_id, "rejected", None, uri, None, wrong)]
    http_head, _, body = rest[: int(size)].partition(b"\r\n\r\n")
    http = read_headers(http_head)
    content_type = field(http, "content-type") or "text/html"
    charset = re.search(r"charset=[\"']?([\w-]+)", content_type, re.I)
    raw = unpacked(body, http)
    try:
        page = raw.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = raw.decode("utf-8", "replace")
    text = page_text(page) if "html" in content_type.lower() else page if content_type.lower().startswith("text/") else ""
    conversion, converted = build_record("conversion", source, "text/plain; charset=utf-8", text.encode("utf-8", "replace"))
    fields = [("conversion", conversion), ("http-status", http_head.split(b"\r\n")[0].decode("utf-8", "replace"))]
    fields += [(f"source-{k}", v) for k, v in source] + [(f"http-{k}", v) for k, v in http]
    listed = "".join(f"{k}: {v}\r\n" for k, v in fields).encode("utf-8", "replace")
    metadata, described = build_record("metadata", source, "application/warc-fields", listed)
    return [(source_id, "metadata", metadata, uri, described, None), (source_id, "conversion", conversion, uri, converted, None)]


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """A metadata and a conversion record for every response in the binary column ``record``.

    Returns ``source_id``, ``kind``, ``record_id``, ``target_uri``, ``record`` and ``error``. What is no
    complete response record, null included, gives one row of kind ``rejected`` with the reason in
    ``error``. A response that isn't text has an empty conversion. Repeated responses are each converted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 4 + [pa.binary(), pa.string()]
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        for batch in batches:
            for begin in range(0, len(batch), 64):
                rows = [row for x in batch.column(0).slice(begin, 64) for row in derive(x.as_py())]
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return responses.select(F.col(record).cast("binary")).mapInArrow(run, SCHEMA)
