"""Archives of a few pages made up for the tests: written, read back, and read as WARC files by plain code."""

import base64
import gzip
import hashlib
from datetime import datetime

from pyspark.sql import functions as F

from loanlens.llm import jobs, warc

PAGES = [(1, "http://a.example/", "<p>one</p>"), (5, "http://b.example/\r\nWARC-Type: resource", "<p>one</p>"),
         (5, "again", "<p>one</p>"), (None, "no id", "<p>one</p>"), (3, None, None), (4, "u", ""),
         (9, "ü", "ä😀\r\n\r\nWARC/1.1\r\n" * 9_000)]
SCHEMA = "page_id long, url string, html string"


def records_of(data):
    """Header lines and body of every record in the bytes of a WARC file."""
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        lines = head.decode().split("\r\n")
        assert lines[0] == "WARC/1.1"
        headers = dict(line.split(": ", 1) for line in lines[1:])
        length = int(headers["Content-Length"])
        assert rest[length:length + 4] == b"\r\n\r\n"
        yield headers, rest[:length]
        data = rest[length + 4:]


def test_pages_come_back_whole(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA).withColumn("digest", F.lit("a column of the caller"))
    warc.write_archive(pages, f"{tmp_path}/archive", at=F.lit(datetime(2024, 5, 6, 7, 8, 9)))
    rows = warc.read_archive(spark, f"{tmp_path}/archive").collect()
    assert all(r["intact"] for r in rows)
    assert sorted((r["key"] or 0, bytes(r["payload"]).decode()) for r in rows) == sorted(
        (key or 0, html or "") for key, _, html in PAGES)
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3

    warc.write_warc_files(spark, f"{tmp_path}/archive", f"{tmp_path}/files")
    found = [r for f in (tmp_path / "files").glob("*.gz") for r in records_of(gzip.decompress(f.read_bytes()))]
    assert len(found) == len(PAGES)
    for headers, body in found:
        assert headers["WARC-Date"] == "2024-05-06T07:08:09Z"
        payload = body.split(b"\r\n\r\n", 1)[1]
        if headers["WARC-Type"] == "response":
            assert "WARC-Refers-To" not in headers
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert headers["WARC-Payload-Digest"] == f"sha1:{digest}"
        else:
            assert headers["WARC-Type"] == "revisit" and payload == b""
    referred = sorted((h["WARC-Record-ID"], h["WARC-Refers-To"]) for h, _ in found if h["WARC-Type"] == "revisit")
    five, four = "<urn:x-page:5>", "<urn:x-page:4>"
    assert referred == [("<urn:x-page:1>", five), ("<urn:x-page:3>", four), (five, five), ("<urn:x-page:>", five)]
    assert {h.get("WARC-Target-URI") for h, _ in found} >= {None, "http://b.example/%0D%0AWARC-Type: resource"}


def test_small_payloads_are_all_responses(spark, tmp_path):
    warc.write_archive(spark.createDataFrame(PAGES, SCHEMA), f"{tmp_path}/archive", least_bytes=1)
    rows = warc.read_archive(spark, f"{tmp_path}/archive").select("key", warc.header_value("WARC-Type").alias("type"))
    assert {r["key"] for r in rows.collect() if r["type"] == "response"} == {3, 4, 5, 9}


def test_damaged_and_lost_payloads_are_told(spark, tmp_path):
    folder = f"{tmp_path}/archive"
    warc.write_archive(spark.createDataFrame(PAGES, SCHEMA), folder)
    stored = spark.read.parquet(f"{folder}/payloads")
    empty = F.octet_length("payload") == 0
    changed = stored.where(F.octet_length("payload") < 1_000).withColumn(
        "payload", F.when(empty, F.lit(b"damage made for the test")).otherwise(F.col("payload")))
    damaged = f"{tmp_path}/damaged"
    changed.write.parquet(f"{damaged}/payloads")
    spark.read.parquet(f"{folder}/records").write.parquet(f"{damaged}/records")
    rows = {r["key"]: r for r in warc.read_archive(spark, damaged).collect()}
    assert {key for key, r in rows.items() if not r["intact"]} == {3, 4, 9} and rows[9]["payload"] is None


def test_facts_per_page_and_an_empty_table(spark, tmp_path):
    spark.createDataFrame(PAGES[4:], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: tuple(r)[1:6] for r in jobs.archived_pages(spark, str(tmp_path)).collect()}

    def digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()

    long = PAGES[-1][2]
    assert got == {3: (0, digest(""), "revisit", 4, True), 4: (0, digest(""), "response", None, True),
                   9: (len(long.encode()), digest(long), "response", None, True)}
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert jobs.archived_pages(spark, f"{tmp_path}/none").collect() == []
