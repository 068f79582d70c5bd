"""Derived records refer to their response and keep its headers and digests. All pages here are made up."""

import base64
import hashlib
import time

from payscope.llm.warc import RESPONSE, derive, derived_records, plain_text
from pyspark.sql import functions as F

SCHEMA = "id long, " + ", ".join(f"{c} string" for c in RESPONSE)
HTML = """<!DOCTYPE html><html><head><title>A &amp; B
two</title><style>p{}</style></head><body><!-- hidden --><script>var t = "</p>";</script>
<h1>Head</h1><p>One <b>bold</b>&nbsp;word, 3 < 4.<br>Next &lt;tag&gt;<p><a href="/x?a=1&amp;b=2">link</a> <a class=c href='y'>other</a></body>"""


def sha1(text):
    return "sha1:" + base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_records_are_linked_and_digested(spark):
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Own: é\r\n\r\n"
    rows = [(7, "<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", http, HTML)]
    meta, text = sorted(derived_records(spark.createDataFrame(rows, SCHEMA), "id").collect(), key=lambda r: r.record_type, reverse=True)
    for record, other in ((meta, text), (text, meta)):
        assert (record.id, record.refers_to, record.target_uri) == (7, "<urn:uuid:1>", "http://a.example/")
        head, rest = record.headers.split("\r\n", 1)
        headers = dict(line.split(": ", 1) for line in rest.strip().split("\r\n"))
        assert head == "WARC/1.1" and record.headers.endswith("\r\n\r\n")
        assert headers["WARC-Refers-To"] == "<urn:uuid:1>" and headers["WARC-Concurrent-To"] == other.record_id
        assert headers["WARC-Block-Digest"] == record.block_digest == sha1(record.block)
        assert headers["Content-Length"] == str(len(record.block.encode()))
        assert record.payload_digest == sha1(HTML)
    assert text.block == "Head\nOne bold word, 3 < 4.\nNext <tag>\nlink other"
    assert meta.block.split("\r\n") == [
        "source-header: HTTP/1.1 200 OK", "source-header: Content-Type: text/html", "source-header: X-Own: é",
        f"source-payload-digest: {sha1(HTML)}", "title: A & B two", "outlink: /x?a=1&b=2", "outlink: y", "",
    ]


def test_broken_html_ends(spark):
    assert plain_text("a <script>b") == "a"
    assert plain_text("a <!-- b") == "a"
    assert plain_text("<" * 50_000 + "x") .endswith("x")
    assert plain_text("<p" * 50_000) == "<p" * 50_000
    assert plain_text(" \n\t ") == ""


def test_a_head_may_be_left_open():
    head = "<html><head><title>T</title><meta name=a content=b><style>p{}</style><script>x</script>"
    assert plain_text(f"{head}<body><p>One</p>two</body></html>") == "One\ntwo"
    assert plain_text(f"{head}<p>One</p>two") == "One\ntwo"
    assert plain_text(f"{head}One<p>two") == "One\ntwo"
    assert plain_text("<head><title>T</head><body>One <svg><title/></svg>two") == "One two"


def test_nulls_repeats_clashes_and_an_empty_table(spark):
    df = spark.createDataFrame([(None,) * 6, (1, "r") + (None,) * 4, (1, "r") + (None,) * 4], SCHEMA).withColumn("block", F.lit(1))
    got = derived_records(df, "id").collect()
    assert len(got) == 6 and len({r.record_id for r in got}) == 4
    assert derived_records(df.limit(0), "id").count() == 0


def test_open_tags_take_time_in_proportion_to_the_page():
    for part in ("<a ", "<title ", "<title>", "<p", "<a href=", "<script ", '<a href="x', "<!-", "charset="):
        page = (part * 400_000)[:1_000_000].encode()
        start = time.process_time()
        assert len(list(derive("r", None, None, None, page))) == 2
        assert time.process_time() - start < 5, part


def test_bodies_are_digested_as_bytes_and_decoded_by_their_character_set(spark):
    page = "<title>Café</title><p>Größe"
    sent = [  # headers, body, text
        ("Content-Type: text/html; charset=ISO-8859-1", page.encode("latin-1"), "Größe"),
        ("Content-Type: text/html", ("<meta charset=latin1>" + page).encode("latin-1"), "Größe"),
        ("Content-Type: text/html; charset=none-such", page.encode(), "Größe"),
        (None, page.encode("latin-1"), "Gr��e"),
    ]
    rows = [(i, f"r{i}", None, None, headers, body) for i, (headers, body, _) in enumerate(sent)]
    df = spark.createDataFrame(rows, SCHEMA.replace("payload string", "payload binary"))
    got = {r.id: r for r in derived_records(df, "id").where("record_type = 'conversion'").collect()}
    for i, (_, body, text) in enumerate(sent):
        assert got[i].block == text
        assert got[i].payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
