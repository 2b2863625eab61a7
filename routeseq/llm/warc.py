r"""Web archives: pages written as WARC records, read back, and merged into capture histories.

``write_archive`` turns captures into WARC 1.1 records and lets Spark's text writer store
them, with the two line ends that close a record as its separator.  Files therefore
appear only when their task has succeeded, on any file system that Spark can write.
Payloads that occur more than once are stored once: the capture with the largest id
keeps its payload, and the others become revisit records that refer to it.

Archive files hold about ``FILE_BYTES`` of payload each, or one payload that is larger.

``read_archive`` reads the records of an archive file one after the other, by their lengths.

``capture_history`` is the index over many archives.  Each archive file is one run of
captures sorted by URL key and time.  Runs are cut at common key ranges, and each range
is merged by a loser tree, which compares one capture per run at a time.

Null payloads count as empty, null URLs as an empty target.  Captures without an id
are stored as responses that have none.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeseq.sources.paths import fresh_dir, stored

END = "\r\n\r\n"

#: Payload bytes per archive file, before compression.  A reader holds one compressed file at a time.
FILE_BYTES = 256 << 20

#: A file has no more records than this, however small they are.
RECORDS_PER_FILE = 20_000

#: A reader hands on records of about this many payload bytes at once.
BATCH_BYTES = 4 << 20

RECORD = "page_id long, url string, url_key string, captured string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest of a binary column in base 32 (32 letters and digits without padding)."""
    digits = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    hexadecimal = F.sha1(payload)
    # Ten hexadecimal digits are 40 bits, which are eight digits of base 32.
    parts = [F.conv(F.substring(hexadecimal, 1 + 10 * i, 10), 16, 10).cast("long") for i in range(4)]
    places = [F.shiftright(part, 35 - 5 * j).bitwiseAND(31).cast("int") + 1 for part in parts for j in range(8)]
    return F.concat(*(F.substring(digits, place, F.lit(1)) for place in places))


def plan_records(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``captured`` and ``html`` with payload length, digest, and what each record refers to.

    Captures whose payload has fewer than ``least_bytes`` bytes never refer to another.
    """
    html = F.coalesce("html", F.lit(""))
    described = captures.select("page_id", "url", "captured", "html", F.octet_length(html).cast("long").alias("payload_bytes"), sha1_base32(F.encode(html, "UTF-8")).alias("payload_digest"))
    slim = stored(described.select("page_id", "payload_bytes", "payload_digest"), "payloads")
    large = slim.filter(F.col("payload_bytes") >= least_bytes)
    shared = large.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = large.join(shared, "payload_digest").filter("page_id <> refers_to").select("page_id", "payload_digest", "refers_to").distinct()
    # Into as many parts as the payloads need files; the join keeps them.
    files = math.ceil((slim.agg(F.sum("payload_bytes")).first()[0] or 0) / FILE_BYTES)
    keys = ["page_id", "payload_digest"]
    dealt = described.repartition(max(files, captures.sparkSession.sparkContext.defaultParallelism), *keys)
    return dealt.join(revisits, keys, "left")


def write_archive(captures: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``captures`` (``page_id``, ``url``, ``captured`` as an ISO time, ``html``) as compressed WARC files below ``path``."""
    records = plan_records(captures, least_bytes)
    clean = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    revisit = F.col("refers_to").isNotNull()

    def name(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))

    body = F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit("")))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), clean),
        F.concat(F.lit("WARC-Date: "), F.coalesce("captured", F.lit(""))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    )
    (
        records.select(F.concat(head, F.lit(END), body).alias("value"))
        .write.option("lineSep", END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (by lower-case name) and content of the records of one archive, as they are read."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:20]!r}")
        headers = {}
        while line := archive.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))
        archive.read(len(END))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``, with the file it is in.

    Length and digest of the payload are taken from the content; revisit records carry those of the payload they refer to.
    """

    def page(name: str | None) -> int | None:
        return int(name.removeprefix("<urn:page:").removesuffix(">")) if name else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("url_key", pa.string()), ("captured", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for file, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for h, content in records(gzip.GzipFile(fileobj=io.BytesIO(data.as_py()))):
                    kind, size = h["warc-type"], len(content)
                    if kind == "revisit":
                        size, digest = int(h["warc-payload-length"]), h["warc-payload-digest"].removeprefix("sha1:")
                    else:
                        digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
                    target = h["warc-target-uri"]
                    row = (file, page(h.get("warc-record-id")), target, url_key(target), h["warc-date"], kind, page(h.get("warc-refers-to")), size, digest, content)
                    rows.append(dict(zip(schema.names, row)))
                    held += len(content)
                    if held >= BATCH_BYTES or len(rows) >= 2_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(run, f"file string, {RECORD}")


def url_key(url: str | None) -> str:
    """A key that sorts the pages of a host, and the hosts of a domain, next to each other."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return (url or "").lower()
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){parts.path.lower() or '/'}{query.lower()}"


class LoserTree:
    """Merges sorted iterators; every step costs one comparison per level of the tree."""

    def __init__(self, sources: list[Iterator[tuple]]):
        self.sources = sources
        self.heads = [next(s, None) for s in sources]
        self.losers = [-1] * len(sources)
        for i in range(len(sources)):
            self.replay(i)

    def replay(self, winner: int) -> None:
        """Play the head of one source up to the root; each inner place keeps the loser."""
        at = (winner + len(self.sources)) // 2
        while at:
            other = self.losers[at]
            if other < 0:  # the tree is being built: wait here for the other side
                self.losers[at] = winner
                return
            if self.later(winner, other):
                self.losers[at], winner = winner, other
            at //= 2
        self.losers[0] = winner

    def later(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[a] is None
        return self.heads[b] < self.heads[a]

    def __iter__(self) -> Iterator[tuple]:
        while self.sources and (head := self.heads[winner := self.losers[0]]) is not None:
            yield head
            self.heads[winner] = next(self.sources[winner], None)
            self.replay(winner)


def capture_history(captures: DataFrame, ranges: int | None = None, block: int = 1_000) -> DataFrame:
    """All captures in order of URL key, time and id, as ``range`` and ``place`` in it, with ``url_key`` and the capture's columns.

    ``captures`` has ``file``, ``url_key``, ``captured`` and ``page_id``; each file is one run.  Spark cuts the runs into
    ``ranges`` of about equal size (by default as many as a shuffle has partitions), by time too where one URL has very
    many captures.  A task merges one range.
    """
    kept = captures.select("file", F.coalesce("url_key", F.lit("")).alias("url_key"), F.coalesce("captured", F.lit("")).alias("captured"), F.coalesce("page_id", F.lit(-1)).alias("page_id"))
    keys = ["url_key", "captured", "page_id"]
    ranged = kept.repartitionByRange(ranges, *keys) if ranges else kept.repartitionByRange(*keys)
    dealt = ranged.sortWithinPartitions("file", *keys)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[pa.RecordBatch]] = {}
        for batch in batches:
            files = batch.column(0).to_pylist()
            start = 0
            for i in range(1, len(files) + 1):
                if i == len(files) or files[i] != files[start]:
                    runs.setdefault(files[start], []).append(batch.slice(start, i - start).select([1, 2, 3]))
                    start = i

        def rows(parts: list[pa.RecordBatch]) -> Iterator[tuple]:
            for part in parts:
                for at in range(0, part.num_rows, block):
                    yield from zip(*(c.to_pylist() for c in part.slice(at, block).columns))

        out, place = [], 0
        for row in LoserTree([rows(r) for r in runs.values()]):
            out.append((*row, place))
            place += 1
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["url_key", "captured", "page_id", "place"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["url_key", "captured", "page_id", "place"])

    return dealt.mapInArrow(merge, "url_key string, captured string, page_id long, place long").withColumn("range", F.spark_partition_id())


def archive(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``captures`` to a fresh shared folder and return the records read back from it."""
    path = f"{fresh_dir(captures.sparkSession, 'archive')}/warc"
    write_archive(captures, path, least_bytes)
    return read_archive(captures.sparkSession, path)
