"""Documents drawn from a corpus so that they resemble a target, by importance resampling of hashed features.

Features are all runs of up to ``longest`` words, hashed into buckets.  A bucket's gain is how much
more often the target has it than the corpus; the gains of a document's features are its weight.
A fixed random number for each document, added to its weight, turns the highest scores into a
weighted draw without replacement.

Corpora repeat themselves line by line: menus, notices, quotes, whole copies.  Texts are therefore
cut into lines at their line ends, which part words as well.  The features of every distinct line
are computed once and counted as often as the line occurs, and its weight is looked up for each of
its documents.  Runs of words that go on across a line end are taken from the texts and added
separately.  Null texts count as empty; texts without words have no features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeseq.llm.arrays import as_lists, runs
from routeseq.operators.lookup import look_up
from routeseq.operators.ordering import numbered
from routeseq.sources.paths import stored

#: Digits, letters and all signs beyond ASCII make words; A-Z count as a-z.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

#: Longer stretches of bytes are hashed one by one.
MOST_STEPS = 64


@cache
def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


def crc32_of_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each byte range: a byte of all ranges at once, then the next of those that go on."""
    table, sizes = _crc_table(), ends - starts
    order = np.argsort(-sizes, kind="stable")  # long ranges first, so that those that go on are a prefix
    at, shorter = starts[order], -sizes[order]
    crc = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    for step in range(MOST_STEPS):
        live = int(np.searchsorted(shorter, -step))
        if not live:
            break
        crc[:live] = table[(crc[:live] ^ data[at[:live] + step]) & np.uint32(0xFF)] ^ (crc[:live] >> np.uint32(8))
    out = np.empty_like(crc)
    out[order] = ~crc
    for i in order[: int(np.searchsorted(shorter, -MOST_STEPS))]:
        out[i] = zlib.crc32(data[starts[i] : ends[i]])
    return out


def features(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int, across: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all features of texts that lie end to end, and how many each text has.

    A feature is the words of a run joined by one blank.  ``across`` takes only the runs that go on across a line end.
    """
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = _WORD[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    text = np.searchsorted(offsets, starts, side="right") - 1
    # Words end to end with a blank after each: a run of words is then one stretch of bytes.
    sizes = ends - starts + 1
    until = np.cumsum(sizes)
    joined = np.full(int(until[-1]) if len(until) else 0, 0x20, dtype=np.uint8)
    inside = np.ones(len(joined), dtype=bool)
    inside[until - 1] = False
    joined[inside] = _LOWER[data[_WORD[data]]]
    line = np.cumsum(np.concatenate([[False], data == 0x0A]))[starts] if across else None
    found, owners = [], []
    for n in range(2 if across else 1, longest + 1):
        first = np.arange(max(0, len(starts) - n + 1))
        last = first + n - 1
        whole = text[first] == text[last]
        if across:
            whole &= line[first] != line[last]
        first, last = first[whole], last[whole]
        found.append(crc32_of_ranges(joined, (until - sizes)[first], until[last] - 1) % np.uint32(buckets))
        owners.append(text[first])
    if not found:
        return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets) - 1, dtype=np.int64)
    values, owner = np.concatenate(found), np.concatenate(owners)
    return values[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(offsets) - 1)


def feature_lists(df: DataFrame, text: str, longest: int, buckets: int, across: bool = False) -> DataFrame:
    """``df`` with the column ``text`` replaced by the ``features`` of each text."""
    kept = [f for f in df.schema if f.name != text]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in runs(batch.column(text)):
                part = batch.slice(first, end - first)
                found = as_lists(*features(data, offsets, longest, buckets, across), pa.int32())
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), found], names=[*names, "features"])

    return df.mapInArrow(run, StructType([*kept, *StructType.fromDDL("features array<int>")]))


def bucket_counts(lists: DataFrame, buckets: int) -> DataFrame:
    """``bucket`` and ``n``: how often each bucket occurs in ``features``, each list counted ``times`` over."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task sends one row for each bucket, whatever it reads.
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            lists, times = batch.column(0), batch.column(1).to_numpy()
            sizes = lists.value_lengths().to_numpy()
            found, times = lists.flatten().to_numpy(), np.repeat(times, sizes)
            order = np.argsort(found, kind="stable")
            found, times = found[order], times[order]
            new = np.flatnonzero(np.diff(found, prepend=-1))
            if len(new):
                total[found[new]] += np.add.reduceat(times, new)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some], pa.int64())], names=["bucket", "n"])

    return lists.select("features", "times").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def count_array(counts: DataFrame, buckets: int) -> np.ndarray:
    """Bucket counts as an array; no more than a few numbers for each bucket reach the driver."""
    total = np.zeros(buckets, dtype=np.int64)
    for row in counts.collect():
        total[row.bucket] += row.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more often the target has each bucket than the corpus: a thousand times the logarithm, as whole numbers."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(lists: DataFrame, gain: np.ndarray) -> DataFrame:
    """``lists`` with ``features`` replaced by ``n`` and ``weight``: their number and the sum of their gains."""
    kept = [f for f in lists.schema if f.name != "features"]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("features")
            sums = np.concatenate([[0], np.cumsum(gain[found.flatten().to_numpy()])])
            until = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())])
            columns = pa.array(np.diff(until), pa.int64()), pa.array(np.diff(sums[until]), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], names=[*names, "n", "weight"])

    return lists.mapInArrow(run, StructType([*kept, *StructType.fromDDL("n long, weight long")]))


def word_count(text: str) -> Column:
    """How many words a text has."""
    return F.size(F.regexp_extract_all(text, F.lit(WORD), 0)).cast("long")


def noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate, as a whole number that depends on ``seed`` and ``key`` alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
    longest: int = 2, buckets: int = 10_000, least_words: int = 20, percent: int = 10, seed: int = 2024,
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; the drawn ones have a rank, 1 the best.

    Of the documents with ``least_words`` words or more, ``percent`` percent are drawn, rounded down.  Ties go to the smaller key.
    Rows that share a key are one document, and that of the null key isn't drawn.  ``target`` needs a column ``text``.  An empty
    target or corpus has no features, and every bucket then counts as if it had occurred once.
    """
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    once = F.lit(1).cast("long").alias("times")
    target = feature_lists(target.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), once), "text", longest, buckets)
    lines = docs.select("id", F.explode(F.split("text", "\n")).alias("line")).filter("line <> ''")
    digest = F.unhex(F.md5("line")).alias("digest")  # 128 bits tell the lines of any corpus apart
    distinct = lines.groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    listed = stored(feature_lists(distinct.select("line", digest, word_count("line").alias("words"), "times"), "line", longest, buckets), "line_features")
    corpus = bucket_counts(listed, buckets)
    across = None
    if longest > 1:
        across = stored(feature_lists(docs, "text", longest, buckets, across=True), "features_across_lines")
        corpus = corpus.unionByName(bucket_counts(across.withColumn("times", once), buckets))
    gain = gains(count_array(corpus, buckets), count_array(bucket_counts(target, buckets), buckets))

    places = stored(lines.select("id", digest), "lines_of_documents")
    sums = ["words", "n", "weight"]
    parts = [look_up(places, weigh(listed.drop("times"), gain), ["digest"]).select("id", *sums)]
    if across is not None:
        parts.append(weigh(across, gain).select("id", F.lit(0).alias("words"), "n", "weight"))
    parts.append(docs.select("id", *[F.lit(0).alias(c) for c in sums]))  # texts without words have no lines to look up
    found = reduce(DataFrame.unionByName, parts).groupBy("id").agg(*[F.sum(c).cast("long").alias(c) for c in sums])
    found = stored(found.withColumn("score", F.col("weight") + noise(F.col("id"), seed)), "weights")

    may_be_drawn = (F.col("words") >= least_words) & F.col("id").isNotNull()
    candidates = found.filter(may_be_drawn)
    drawn = percent * candidates.count() // 100
    ranked = numbered(candidates.withColumn("worst", -F.col("score")), ["worst", "id"], "rank").drop("worst")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = found.filter(~may_be_drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("id").alias(key), F.col("n").alias("n_features"), "weight", "score", "rank")
