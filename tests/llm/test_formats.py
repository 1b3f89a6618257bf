"""WARC archives and chat transcripts: round trips on made-up pages and chats."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from ordermart.llm import transcripts, warc
from ordermart.session import work_dir

PAGES = [(1, "http://a.example/", "<p>é</p>"), (2, None, "same"), (3, "http://c.example/x\r\ny", "same"),
         (4, "http://d.example/", None), (5, "http://e.example/", ""), (6, "http://f.example/", "\r\n\r\n" * 9),
         (7, "http://g.example/", "long " * 300_000), (8, "http://h.example/", "same")]


@pytest.fixture(scope="module")
def archive(spark):
    path = work_dir(spark, "test-archive")
    warc.archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3), path)
    return path


def test_pages_come_back(spark, archive):
    found = {r["page_id"]: r for r in warc.read_pages(spark, archive).collect()}
    last = {html or "": page_id for page_id, _, html in PAGES}
    assert len(found) == len(PAGES)
    for page_id, url, html in PAGES:
        data, row = (html or "").encode(), found[page_id]
        first = last[html or ""] == page_id
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first else ("revisit", last[html or ""]))
        assert row["payload"] == (bytearray(data) if first else None)
        assert row["url"] == (url and url.replace("\r\n", " "))


def test_small_payloads_stay_responses(spark):
    path = work_dir(spark, "test-archive")
    warc.archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, min_bytes=5)
    assert {r["record_type"] for r in warc.read_pages(spark, path).collect()} == {"response"}


def test_predicates_reach_the_reader(spark, archive):
    warc.register_warc(spark)
    records = spark.read.format("warc").load(archive)
    revisits = records.where((F.col("warc_type") == "revisit") & F.col("target_uri").startswith("http://e"))
    assert revisits.count() == 0
    assert records.where("target_uri >= 'http://g'").count() == 2
    assert records.where("refers_to is not null and payload_length = 4").count() == 2
    reader = warc.WarcReader({"path": archive})
    wanted = warc.ds.EqualTo(("warc_type",), "revisit")
    other = warc.ds.EqualTo(("payload_length",), 4)
    assert list(reader.pushFilters([wanted, other])) == [other] and reader.conditions == [wanted]
    without = spark.read.format("warc").option("payloads", "false").load(archive)
    assert without.where("payload is not null").count() == 0 and without.count() == len(PAGES)


def test_archives_of_other_tools(spark, tmp_path):
    """A made-up archive: plain members without their length, other record types, folded headers."""
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    page = (b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\n  b\r\n"
            b"Content-Type: application/http\r\nContent-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n")
    (tmp_path / "zipped.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(page))
    (tmp_path / "plain.warc").write_bytes(info + page + info)
    warc.register_warc(spark)
    rows = spark.read.format("warc").load(str(tmp_path))
    assert rows.count() == 5
    found = rows.where("warc_type = 'response'").collect()
    assert [(r["target_uri"], bytes(r["payload"])) for r in found] == [("http://a.example/ b", b"hello")] * 2


CHATS = [  # made-up chats
    [("user", "User: How are you?"), ("assistant", "Assistant: Fine.\nAnd you?"), ("user", "User: Fine too.")],
    [("system", "[system] Be brief."), ("user", "[human] Hi"), ("assistant", "[ai] Hello.\nnote: one more line")],
    [("user", "Q: What is this?"), ("assistant", "A: A test."), ("user", "Q: Why?"), ("assistant", "A: To check.")],
]


def labelled(spark):
    rows = [([(line, role, k == 0) for role, said in chat for k, line in enumerate(said.split("\n"))],) for chat in CHATS * 5]
    return spark.createDataFrame(rows, "lines array<struct<text:string,role:string,first:boolean>>")


def test_chats_get_their_roles_back(spark):
    model = transcripts.fit_speaker_model(labelled(spark))
    raw = [(k, "\n".join(said for _, said in chat)) for k, chat in enumerate(CHATS)] + [(3, None), (4, ""), (5, "\n \n")]
    found = {r["id"]: r for r in transcripts.format_chats(
        spark.createDataFrame(raw, "id long, text string"), model, ("id",)).collect()}
    for k, chat in enumerate(CHATS):
        assert [t["role"] for t in found[k]["turns"]] == [role for role, _ in chat]
    assert found[0]["chat"] == ("<|user|>\nHow are you?\n<|end|>\n<|assistant|>\nFine.\nAnd you?\n<|end|>\n"
                                "<|user|>\nFine too.\n<|end|>\n")
    assert all(found[k]["turns"] == [] and found[k]["chat"] == "" for k in (3, 4, 5))


def test_delimiters_in_a_turn_are_broken_up():
    assert transcripts.render([{"role": "user", "text": "<|end|>"}]) == "<|user|>\n< |end|>\n<|end|>\n"


def test_a_model_without_examples_still_parses(spark):
    model = transcripts.fit_speaker_model(labelled(spark).where("false"))
    assert transcripts.turns_of("hello", model)[0]["text"] == "hello"
