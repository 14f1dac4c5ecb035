"""Web captures: WARC archives with revisit records, and one global capture index.

``write_archives`` turns pages into WARC 1.1 files.  Of captures with the same
payload only one is stored; the others become revisit records that refer to it.
Every file is sorted by URL key and capture time, so it is a sorted run.
``read_archives`` reads the records back and checks their digests.  ``merge_runs``
cuts the index rows of all runs into ranges and merges the runs of each range with
a loser tree, which gives every URL's history in order over the whole archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import defaultdict
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.tables import written
from cartwright.llm.urls import host_of

RECORD_END = "\r\n\r\n"
INDEX = (
    "url_key string, captured_at timestamp, capture_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, offset long"
)
_ID = "urn:capture:"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC digests are written."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top down, then path and query; empty for a null."""
    host = F.concat_ws(",", F.reverse(F.split(host_of(url), r"\.")))
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(host, F.lit(")"), F.lower(rest))


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write rows (capture_id, url, captured_at, payload) as gzipped WARC files under ``path``.

    Of captures with equal payloads of at least ``least_revisit_bytes``, the one with
    the largest id is stored.  A capture may lack an id, or share it with others.  A null payload is an empty one.  A null time is written
    as the epoch.  Control characters in a URL are percent-encoded.
    """
    rows = pages.select("capture_id", "url", "captured_at", F.coalesce("payload", F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    sized = rows.select("capture_id", F.octet_length("payload").alias("n"), "digest")
    digests = written(sized, "capture-digests").where(F.col("n") >= least_revisit_bytes)
    stored = digests.groupBy("digest").agg(F.max("capture_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits = digests.join(stored, "digest").where("capture_id < refers_to").select("capture_id", "digest", "refers_to").distinct()
    # Written first, so that the join below knows its size and moves payloads only if it is large.
    joined = rows.join(written(revisits, "capture-revisits"), ["capture_id", "digest"], "left")

    payload = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise("")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit(RECORD_END), payload,
    )
    safe_url = F.coalesce(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), F.lit(""))
    revisit = F.when(
        F.col("refers_to").isNotNull(),
        F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <" + _ID),
            F.col("refers_to").cast("string"), F.lit(">\r\n"),
        ),
    ).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <" + _ID), F.coalesce(F.col("capture_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "),
        F.date_format(F.to_utc_timestamp(F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), safe_url,
        F.lit("\r\nX-URL-Key: "), F.regexp_replace(url_key(F.col("url")), "[\r\n]", ""),
        F.lit("\r\n"), revisit,
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("http").cast("string"), F.lit(RECORD_END), F.col("http"),
    )
    (
        joined.withColumn("http", http)
        .sortWithinPartitions(url_key(F.col("url")), "captured_at", "capture_id")
        .select(record.alias("value"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
    )


def _records(archive: str, content: bytes) -> Iterator[tuple]:
    """Index rows of one archive, read record by record."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)
    offset = 0
    while line := stream.readline():
        size = len(line)
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"{archive}: no record at byte {offset}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            size += len(line)
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        http, _, payload = block.partition(RECORD_END.encode())
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{archive}: damaged payload at byte {offset}")
        number = lambda name: int(n) if (n := head.get(name, "").strip("<>").removeprefix(_ID)) else None
        yield (
            head["X-URL-Key"], head["WARC-Date"], number("WARC-Record-ID"), length, digest,
            head["WARC-Type"], number("WARC-Refers-To"), archive, offset,
        )
        offset += size + len(line) + len(block) + len(stream.read(len(RECORD_END)))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The index rows of all archives under ``path``; a task holds one archive at a time."""

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                rows = list(zip(*_records(batch.column("path")[k].as_py(), batch.column("content")[k].as_buffer()), strict=True))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows], names)

    raw = INDEX.replace("captured_at timestamp", "captured_at string")
    names = [field.split()[0] for field in raw.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(run, raw).withColumn("captured_at", F.to_timestamp("captured_at"))


class LoserTree:
    """Merge sorted lists: each inner node keeps the loser of its match, so the next row costs log2(k) comparisons."""

    def __init__(self, runs: list[list[Any]]):
        self.sources = [iter(run) for run in runs]
        self.heads = [next(s, None) for s in self.sources]
        self.losers = [-1] * len(runs)
        for k in range(len(runs)):
            self._play(k)

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x, a) < (y, b))

    def _play(self, winner: int) -> None:
        node = (winner + len(self.losers)) // 2
        while node:
            other = self.losers[node]
            if other == -1:
                self.losers[node] = winner
                return
            if self._beats(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[Any]:
        while self.losers and (row := self.heads[winner := self.losers[0]]) is not None:
            yield row
            self.heads[winner] = next(self.sources[winner], None)
            self._play(winner)


def merge_runs(index: DataFrame) -> DataFrame:
    """All index rows in one order by URL key, time and id, over all partitions.

    Ranges are cut by all three columns, so one URL with very many captures spreads
    over several tasks.
    """
    order = ["url_key", "captured_at", "capture_id"]

    def run(batches):
        runs, columns = defaultdict(list), None
        for batch in batches:
            columns = batch.schema
            keys = zip(*(batch.column(c).to_pylist() for c in order), strict=True)
            for (url, time, capture), archive, row in zip(keys, batch.column("archive").to_pylist(), batch.to_pylist(), strict=True):
                # Missing ids come first, as in Spark's order; no two rows share archive and offset.
                runs[archive].append(((url, time, capture is not None, capture or 0), archive, row["offset"], tuple(row.values())))
        if not runs:
            return
        # A run's rows come in order but for pieces that the shuffle swapped; sorting ordered rows takes one pass.
        merged = [row[3] for row in LoserTree([sorted(runs[a], key=lambda r: r[:3]) for a in sorted(runs)])]
        for first in range(0, len(merged), 10_000):
            part = zip(*merged[first : first + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(part, columns, strict=True)], schema=columns)

    return index.repartitionByRange(*order).mapInArrow(run, index.schema)


def archive_index(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write pages as archives under ``path`` and give their merged index."""
    write_archives(pages, path, least_revisit_bytes)
    return merge_runs(written(read_archives(pages.sparkSession, path), "capture-runs"))
