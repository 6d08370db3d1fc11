"""Read and write WARC archives as a Spark data source.

    df.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

One file is written by each task and read by one task.  Filters on the record type
and on other header columns are applied to the headers, and the payload of a
record that they exclude is skipped without being decoded.  So is every payload
where the schema has no column ``payload``.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tidemark.config import scratch_path
from tidemark.llm.corpus import read, staged

# Each column and the header that holds it.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "identified_type": "WARC-Identified-Payload-Type",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length bigint, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "_files.json"


def _store(folder: str):
    """The file system of a folder's address, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def encode_record(row: dict) -> bytes:
    """One record: WARC headers, the HTTP headers and the payload.

    The HTTP header Content-Length keeps the payload's full length, also in a
    revisit record, which has no payload.
    """
    payload = bytes(row["payload"] or b"")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    headers = [f"{name}: {' '.join(str(row[c]).split())}" for c, name in HEADERS.items() if row.get(c) is not None]
    if row["record_type"] == "revisit":
        headers.append(f"WARC-Profile: {SAME_PAYLOAD}")
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(headers).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Headers up to an empty line, their names in lower case."""
    found = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def decode_records(stream, wanted, with_payload: bool) -> Iterator[dict]:
    """The records of an archive whose header columns pass ``wanted``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = _headers(iter(stream.readline, b""))
        size = int(headers.get("content-length", 0))
        row = {c: headers.get(name.lower()) for c, name in HEADERS.items()}
        if not wanted(row):
            stream.seek(size, io.SEEK_CUR)
            continue
        row["payload_length"], rest = size, size
        if headers.get("content-type", "").startswith("application/http"):
            lines = []
            while rest > 0 and (line := stream.readline(rest)):
                lines.append(line)
                rest -= len(line)
                if not line.strip():
                    break
            length = _headers(iter(lines[1:])).get("content-length")
            row["payload_length"] = int(length) if length is not None else rest
        if with_payload:
            row["payload"] = stream.read(rest) if rest else b""
        else:
            stream.seek(rest, io.SEEK_CUR)
        yield row


@dataclass
class Written(WriterCommitMessage):
    """The file that one task wrote, if it had rows."""

    file: str | None


class WarcWriter(DataSourceWriter):
    """Writes gzipped archives and, once all tasks are done, a list of their names.

    Only listed files are read, so what a lost or repeated task leaves behind never counts.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator) -> Written:
        store, path = _store(self.folder)
        store.create_dir(path)
        first = next(iterator, None)
        if first is None:
            return Written(None)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            out.write(gzip.compress(encode_record(first.asDict()), 6))
            for row in iterator:
                # One gzip member for each record, as the format asks.
                out.write(gzip.compress(encode_record(row.asDict()), 6))
        return Written(name)

    def commit(self, messages: list) -> None:
        store, path = _store(self.folder)
        store.create_dir(path)
        names = _listed(store, path) or []
        names += sorted(m.file for m in messages if m and m.file)
        with store.open_output_stream(f"{path}/{MANIFEST}", compression=None) as out:
            out.write(json.dumps(names).encode())


def _listed(store, path: str) -> list[str] | None:
    from pyarrow import fs

    if store.get_file_info(f"{path}/{MANIFEST}").type == fs.FileType.NotFound:
        return None
    with store.open_input_stream(f"{path}/{MANIFEST}") as file:
        return json.loads(file.read())


class WarcReader(DataSourceReader):
    """Reads one archive in each partition and filters by header."""

    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns, self.tests = folder, columns, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column not in HEADERS:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.tests[column] = self.tests.get(column, values) & values

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        store, path = _store(self.folder)
        names = _listed(store, path)
        if names is None:  # archives from elsewhere
            found = store.get_file_info(fs.FileSelector(path))
            names = sorted(f.base_name for f in found if f.base_name.endswith((".warc", ".warc.gz")))
        return [InputPartition(name) for name in names]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition is None:  # no archives at all
            return
        store, path = _store(self.folder)
        with store.open_input_file(f"{path}/{partition.value}") as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.value.endswith(".gz") else io.BufferedReader(raw)
            wanted = lambda row: all(row[c] in values for c, values in self.tests.items())
            for row in decode_records(stream, wanted, "payload" in self.columns):
                yield tuple(row[c] for c in self.columns)


class WarcSource(DataSource):
    """Format ``warc``: a folder of archives.

    A path that names no file system lies on ``default_store``.
    """

    default_store = "file:///"

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    @property
    def folder(self) -> str:
        path = self.options["path"]
        if ":" in path.split("/")[0]:
            return path
        if not path.startswith("/"):
            raise ValueError(f"give the full path of the archives, not {path!r}")
        scheme, _, rest = self.default_store.partition("://")
        return f"{scheme}://{rest.split('/')[0]}{path}"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.folder, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode 'append'")
        return WarcWriter(self.folder)


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let it take filters.

    Paths without a file system lie on the cluster's default one, as for Spark's own formats.
    """
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or WarcSource.default_store
    spark.dataSource.register(type("ClusterWarcSource", (WarcSource,), {"default_store": default}))
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_bytes: int = 1000) -> DataFrame:
    """A WARC record for each page, with repeated payloads replaced by revisits.

    Of equal payloads of at least ``revisit_bytes``, the page with the largest id is the
    response and the others refer to it; a null id is never referred to while
    another exists.  A null html is an empty payload.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    every = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size")
    )
    # Only payloads that occur more than once are in this table, so a join with the pages is cheap.
    originals = staged(
        every.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "original"),
        "repeated-payloads",
    )
    again = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    return every.join(originals, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        uri("id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("record_date"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(again, uri("original")).alias("refers_to"),
        F.lit("text/html").alias("identified_type"),
        F.col("size").alias("payload_length"),
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each page's payload.

    Lengths and digests of responses are taken from the payload as read; those of
    revisits come from their headers.
    """
    register(spark)
    folder = scratch_path(spark, "archive")
    page_records(read(spark, root, "pages")).write.format("warc").mode("append").save(folder)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:(.*)>', 1) as bigint)")
    result = lambda df, size, digest: df.select(
        number("record_id").alias("page_id"), size.cast("long").alias("payload_bytes"), digest.alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"),
    )
    responses = spark.read.format("warc").load(folder).where("record_type = 'response'")
    headers = ", ".join(c for c in SCHEMA.split(", ") if not c.startswith("payload "))
    revisits = spark.read.format("warc").schema(headers).load(folder).where("record_type = 'revisit'")
    return result(responses, F.octet_length("payload"), F.sha1("payload")).unionByName(
        result(revisits, F.col("payload_length"), F.expr("substring(payload_digest, 6)"))
    )
