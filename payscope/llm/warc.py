"""Metadata and plain-text records derived from archived web responses.

For each response of a WARC archive two records are made: ``metadata``, with the
page's title, links, source headers and digests, and ``conversion``, with its
plain text. Both name the response they refer to, so either can be traced back
and checked without the archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE = ("record_id", "target_uri", "warc_date", "http_headers", "payload")
"""Columns of a response: WARC-Record-ID, WARC-Target-URI, WARC-Date, HTTP status line and headers, body."""

DERIVED = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, block_digest string, headers string, block string"

END_OF_TITLE = r"(?:</title\s*>|(?=</head\b|<body\b)|$)"
UNSEEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|$)|<title(?:\s[^<>]*)?(?<!/)>.*?" + END_OF_TITLE, re.S | re.I,
)
"""Parts without text to see. Of a head, which need not be closed, only these hold text: any other text ends it.

A tag ends before the next ``<`` at the latest, here and below, and what is left
open runs to the end of the page. So no part of a page is searched again and again.
"""

BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|main|pre|blockquote|dd|dt)\b[^<>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^<>]*>")
BLANK = re.compile(r"[^\S\n]+")
EMPTY_LINES = re.compile(r"\s*\n\s*")
TITLE = re.compile(r"<title(?:\s[^<>]*)?>(.*?)" + END_OF_TITLE, re.S | re.I)
LINK = re.compile(r"""<a\b[^<>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s<>]+))""", re.I)
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)

DECLARED_WITHIN = 1024
"""Bytes at a page's start in which it may name its own character set."""


def decoded(payload: bytes, headers: str) -> str:
    """The page's text by the character set that its headers name, else by its own, else as UTF-8; odd bytes are replaced."""
    for place in (headers, payload[:DECLARED_WITHIN].decode("latin-1")):
        named = CHARSET.search(place)
        if named:
            try:
                return payload.decode(named[1], errors="replace")
            except (LookupError, ValueError):  # no such character set, or none for text
                continue
    return payload.decode(errors="replace")


def plain_text(html: str) -> str:
    """The text a reader sees, a line per block, without scripts, styles and comments."""
    text = TAG.sub("", BREAKS.sub("\n", UNSEEN.sub(" ", html.replace("\n", " "))))
    return EMPTY_LINES.sub("\n", BLANK.sub(" ", unescape(text))).strip()


def one_line(text: str) -> str:
    return " ".join(unescape(text).split())


def digest(block: bytes) -> str:
    """A block's digest as WARC headers give it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_id(record_id: str | None, kind: str) -> str:
    """A record id that is the same whenever the same response is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>"


def derive(record_id: str | None, uri: str | None, date: str | None, http: str | None, payload: bytes | None) -> Iterator[tuple]:
    """The metadata and the conversion record of one response, in the order of ``DERIVED``."""
    html = decoded(payload or b"", http or "")
    source = digest(payload or b"")
    sent = [line.strip() for line in (http or "").splitlines() if line.strip()]
    title = TITLE.search(html)
    fields = [f"source-header: {line}" for line in sent] + [f"source-payload-digest: {source}"]
    fields += [f"title: {one_line(TAG.sub('', title[1]))}"] if title else []
    fields += [f"outlink: {one_line(''.join(link))}" for link in LINK.findall(html)]
    blocks = {
        "metadata": ("application/warc-fields", "\r\n".join(fields) + "\r\n"),
        "conversion": ("text/plain; charset=utf-8", plain_text(html)),
    }
    for kind, (content, block) in blocks.items():
        other = "conversion" if kind == "metadata" else "metadata"
        own, raw = derived_id(record_id, kind), block.encode()
        headers = {
            "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": record_id,
            "WARC-Concurrent-To": derived_id(record_id, other), "WARC-Target-URI": uri, "WARC-Date": date,
            "WARC-Block-Digest": digest(raw), "Content-Type": content, "Content-Length": str(len(raw)),
        }
        lines = [f"{name}: {one_line(value)}" for name, value in headers.items() if value]
        yield own, kind, record_id, uri, source, digest(raw), "\r\n".join(["WARC/1.1", *lines]) + "\r\n\r\n", block


def derived_records(responses: DataFrame, key: str) -> DataFrame:
    """Two records per response, each with its response's ``key`` column.

    ``responses`` has the columns ``RESPONSE`` and an integer ``key``. ``headers``
    followed by ``block`` and two line ends is the record as a WARC file holds
    it. The body may be binary or text; its digest is that of its own bytes. A null
    body is an empty one; null ids, addresses and dates leave their headers out.
    Repeated responses give repeated records with the same ids.
    """
    names = [key, *(c.split()[0] for c in DERIVED.split(", "))]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = [
                (own, *record) for own, *response in zip(*(column.to_pylist() for column in batch.columns))
                for record in derive(*response)
            ]
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.record_batch([pa.array(c, pa.string() if i else pa.int64()) for i, c in enumerate(columns)], names=names)

    slim = responses.select(F.col(key).cast("long"), *[F.col(c).cast("string") for c in RESPONSE[:-1]], F.col(RESPONSE[-1]).cast("binary"))
    return slim.mapInArrow(batches, f"{key} long, {DERIVED}")
