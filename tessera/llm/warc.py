"""Derived WARC records: metadata and plain text of captured pages.

Each response record yields a metadata record (the source's HTTP headers and digest, the
title, the links) and a conversion record (the page's text). Both refer to the response
by its identifier and to each other as concurrent."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textbatch import slices

DERIVED = (
    "warc_type string, record_id string, refers_to string, concurrent_to string, target_uri string, date string, "
    "content_type string, block_digest string, content_length long, header string, block string"
)

# An element that is never closed reaches to the end of the page.
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BREAK = re.compile(
    r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|title|body|head|blockquote|pre)\b[^<>]*>", re.I
)
# A tag ends before the next one begins, so tags that are never closed cost no more than others.
_TAG = re.compile(r"</?[a-z!?][^<>]*>", re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")
_TITLE, _TITLE_END = re.compile(r"<title\b[^<>]*>", re.I), re.compile("</title", re.I)
_LINK = re.compile(r"""<a\b[^<>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block, without markup."""
    text = _TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub(" ", page)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as WARC headers carry it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _one_line(value: str) -> str:
    return " ".join(html.unescape(value).split())


def _metadata(page: str, headers: str, payload_digest: str) -> str:
    fields = [("source-payload-digest", payload_digest)]
    fields += [("source-http-header", line) for line in headers.splitlines() if line.strip()]
    unseen = _UNSEEN.sub(" ", page)
    if (title := _TITLE.search(unseen)) and (end := _TITLE_END.search(unseen, title.end())):
        fields.append(("title", _one_line(unseen[title.end() : end.start()])))
    fields += [("outlink", _one_line("".join(link))) for link in dict.fromkeys(_LINK.findall(unseen))]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def _record(kind: str, own: str, source: str, other: str, uri: str, date: str, content_type: str, block: str) -> tuple:
    data = block.encode("utf-8", "replace")
    block_digest = digest(data)
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source, "WARC-Concurrent-To": other,
        "WARC-Target-URI": uri, "WARC-Date": date, "WARC-Block-Digest": block_digest,
        "Content-Type": content_type, "Content-Length": str(len(data)),
    }
    header = "WARC/1.1\r\n" + "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields.items() if v)
    return kind, own, source, other, uri, date, content_type, block_digest, len(data), header, block


def derive(source: str | None, uri: str | None, date: str | None, headers: str | None, page: str | None, payload_digest: str | None) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    page, headers, name = page or "", headers or "", source or f"{uri} {date}"
    ids = [f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {name}')}>" for kind in ("metadata", "conversion")]
    known = payload_digest or digest(page.encode("utf-8", "replace"))
    return [
        _record("metadata", ids[0], source or "", ids[1], uri or "", date or "", "application/warc-fields", _metadata(page, headers, known)),
        _record("conversion", ids[1], source or "", ids[0], uri or "", date or "", "text/plain; charset=utf-8", plain_text(page)),
    ]


def derived_records(responses: DataFrame) -> DataFrame:
    """Two rows for each row of ``responses``, with the columns of DERIVED after all other
    columns of the source.

    ``responses`` has record_id, target_uri, date, http_headers, payload (HTML) and
    payload_digest, all strings. A missing digest is computed from the payload; a null
    payload is an empty page; other nulls leave their WARC header out. New identifiers
    follow from the source's (or from address and date without one), so a repeated run
    gives the same records. Columns named like one of DERIVED are replaced."""
    source = ["record_id", "target_uri", "date", "http_headers", "payload", "payload_digest"]
    made = [f.name for f in responses.sparkSession.createDataFrame([], DERIVED).schema]
    extra = [c for c in responses.columns if c not in {*source, *made}]
    shape = responses.select(*extra).schema
    for field in responses.sparkSession.createDataFrame([], DERIVED).schema:
        shape = shape.add(field)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "payload"):
                found = [r for row in zip(*(part.column(i).to_pylist() for i in range(6)), strict=True) for r in derive(*row)]
                twice = pa.array([i // 2 for i in range(2 * part.num_rows)])
                columns = [part.column(i).take(twice) for i in range(6, part.num_columns)]
                columns += [pa.array(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [*extra, *made])

    return responses.select(*[F.col(c).cast("string") for c in source], *extra).mapInArrow(build, shape)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as uncompressed WARC text files, a file for each partition."""
    record = F.concat("header", F.lit("\r\n"), "block")
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)
