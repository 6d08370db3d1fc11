"""Archives: an exact round trip, revisits, filters and skipped payloads."""

from __future__ import annotations

import gzip
import hashlib
import io

from pyspark.sql.datasource import EqualTo

from tidemark.config import scratch_path
from tidemark.llm.warc import WarcReader, WarcSource, archived_pages, decode_records, page_records, register

LONG = "é\r\n\r\nWARC/1.1\r\n" * 200


def table(spark):
    pages = [(1, "http://a/", "short"), (2, "http://b/\n", "short"), (3, None, LONG), (9, "http://c/", LONG), (5, "http://d/", LONG),
             (6, "http://e/", None), (7, "", ""), (None, "http://f/", LONG), (8, "http://g/", "x" * 1000), (1, "http://a/", "short")]
    return pages, spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")


def test_round_trip(spark, scratch):
    pages, df = table(spark)
    df.write.mode("overwrite").parquet(f"{scratch}/warc/pages.parquet")
    got = archived_pages(spark, f"{scratch}/warc").collect()
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        again = html == LONG and page_id != 9
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 9 if again else None))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_filters_reach_the_reader(spark):
    register(spark)
    folder = scratch_path(spark, "archive")
    page_records(table(spark)[1]).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    assert read.count() == 10
    assert {r["record_id"] for r in read.where("record_type = 'revisit'").collect()} == {"<urn:page:3>", "<urn:page:5>", "<urn:page:>"}
    assert read.where("target_uri in ('http://c/', 'http://g/') and record_type = 'response'").count() == 2
    reader = WarcReader(folder, ["record_id"])
    left = list(reader.pushFilters([EqualTo(("record_type",), "revisit"), EqualTo(("payload_length",), 3)]))
    assert len(left) == 1 and len([row for part in reader.partitions() for row in reader.read(part)]) == 3


def test_plain_archives_from_elsewhere():
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    rows = list(decode_records(io.BytesIO(record * 2), lambda row: True, True))
    assert [(r["record_type"], r["payload_length"], r["payload"]) for r in rows] == [("warcinfo", 4, b"abcd")] * 2
    assert not list(decode_records(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(record))), lambda row: False, True))


def test_a_path_without_a_file_system_lies_on_the_default_one():
    cluster = type("OnCluster", (WarcSource,), {"default_store": "hdfs://names:8020/"})
    assert cluster({"path": "/a/b"}).folder == "hdfs://names:8020/a/b"
    assert cluster({"path": "file:/a/b"}).folder == "file:/a/b"
    assert WarcSource({"path": "/a/b"}).folder == "file:///a/b"


def test_no_pages(spark, scratch):
    table(spark)[1].limit(0).write.mode("overwrite").parquet(f"{scratch}/none/pages.parquet")
    assert archived_pages(spark, f"{scratch}/none").count() == 0
