"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its runs of ``width`` words.  Two documents are linked when
their sets' Jaccard similarity reaches ``similarity``; linked documents, directly or
through others, form a class.

1. Every set is reduced to its ``SKETCH`` smallest hashes.  Documents with equal sets
   become one representative, so exact copies never meet in pairs.
2. Inverted lists of the retained values generate candidates.  Linked documents share
   most of a sketch, so each document is listed only under its rarest values: as few as
   must still include a shared one.  A passage that many documents quote is frequent and
   brings nobody together.
3. Each list first compares all its documents with one hub, the document whose values are
   the most common in its lists.  A large group of near copies so costs about one
   comparison per document.  Documents of lists that still hold several classes are listed
   once more, now under the rarest values of their whole sets, and compared where their
   classes differ; long lists in blocks, which give a row for each link and not for each pair.
4. The sketch of the union, made of the two sketches, estimates the similarity; pairs
   well below the limit are dropped.  All others are confirmed on the full sets.

A pair at the very limit is missed with a probability of about ``MISS`` at most; nothing
else is dropped.  Texts without words are linked with nothing.  Words are separated by
ASCII white space, and A-Z count as a-z.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeseq.llm.arrays import add_columns, as_lists, mix, shingle_sets
from routeseq.llm.components import connected_components
from routeseq.sources.paths import stored

SKETCH = 32
MISS = 1e-6
#: Lists of up to so many documents are compared pair by pair, longer ones in blocks of so many.
SHORT_LIST = 16
BLOCK = 500
#: Long texts make smaller blocks: a task holds two blocks of about so many shingles each.
BLOCK_SHINGLES = 400_000


def least_shared(similarity: float, size: int = SKETCH) -> int:
    """How many of the ``size`` smallest hashes of a union both documents hold, but for a chance of ``MISS``."""
    chance, k = 0.0, 0
    while True:
        chance += math.comb(size, k) * similarity**k * (1 - similarity) ** (size - k)
        if chance > MISS:
            return k
        k += 1


def sketches(docs: DataFrame, width: int, text: str = "text", size: int | None = SKETCH) -> DataFrame:
    """``docs`` with the size of each shingle set, the ``sketch`` of its smallest hashes, and a 128-bit digest of the set.

    Without a ``size`` the sketch is the whole set.
    """
    place = docs.columns.index(text)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, kept, digests = [], [np.zeros(0, dtype=np.uint64)], []
        for found in shingle_sets(batch.column(place), width):
            sizes.append(len(found))
            kept.append(found[:size])
            pair = [found.sum(dtype=np.uint64), mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]
            digests.append(np.array(pair, dtype=np.uint64).tobytes())
        # Signed longs keep the order of the hashes once their highest bit is flipped.
        values = (np.concatenate(kept) ^ np.uint64(1 << 63)).view(np.int64)
        return [pa.array(sizes, pa.int64()), as_lists(values, np.array([len(x) for x in kept[1:]], dtype=np.int64), pa.int64()), pa.array(digests, pa.binary())]

    return add_columns(docs, "n_shingles long, sketch array<long>, digest binary", make)


def rare_values(sets: DataFrame, least: Column) -> DataFrame:
    """``value``, ``id`` and ``common`` for the sketch values under which each document of ``sets`` is listed.

    Linked documents share ``least`` values of a sketch, so one of the others and one more must be among them.
    """
    exploded = sets.select("id", F.size("sketch").alias("held"), least.alias("least"), F.explode("sketch").alias("value"))
    counts = exploded.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    shared = exploded.join(counts, "value").groupBy("id", "held", "least").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared"))
    listed = F.size("shared") - F.col("least") + 1  # values that nobody shares come first and are spent
    common = F.aggregate("shared", F.lit(0).cast("long"), lambda s, x: s + x["n"])
    kept = shared.select("id", common.alias("common"), listed.cast("int").alias("listed"), "shared").filter("listed > 0")
    return kept.select("id", "common", F.explode(F.slice("shared", F.lit(1), F.col("listed"))).alias("x")).select("id", "common", "x.value")


def may_link(similarity: float) -> Column:
    """Whether two representatives ``a`` and ``b`` can be similar enough, by their sizes and the sketch of their union."""
    small, large = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    union = F.slice(F.array_sort(F.array_union("a.sketch", "b.sketch")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("a.sketch", "b.sketch"), union))
    least = F.when(F.size(union) < SKETCH, F.ceil(F.size(union) * similarity - 1e-9)).otherwise(least_shared(similarity))
    return (small >= large * similarity - 1e-9) & (shared >= least)


def confirm(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are similar enough; ``texts`` has ``id`` and ``text``."""
    needed = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    texts = stored(texts.join(needed, "id", "left_semi"), "candidate_texts")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("one")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("two")), "b")
    percent = round(similarity * 100)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        linked = []
        places = [batch.schema.get_field_index(c) for c in ("one", "two")]
        for x, y in zip(*(shingle_sets(batch.column(i), width) for i in places)):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return [pa.array(linked, pa.bool_())]

    return stored(add_columns(both, "linked boolean", make).filter("linked").select("a", "b"), "links")


def links_of_long_lists(left: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between documents of one list that are in different classes, without a row for every pair.

    A list is cut into blocks, and a task holds two of them.  It marks which document has which value in a matrix, whose
    product with itself is the number of shared values of every pair.
    """
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = left.select("value", "id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.select("value", "id", "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    percent = round(similarity * 100)

    def compare(table: pa.Table) -> pa.Table:
        ids, classes = (table.column(c).to_numpy() for c in ("id", "component"))
        sketches = table.column("sketch").combine_chunks()
        sizes = sketches.value_lengths().to_numpy().astype(np.int64)
        _, value, count = np.unique(sketches.flatten().to_numpy(), return_inverse=True, return_counts=True)
        document = np.repeat(np.arange(len(ids)), sizes)
        common = count[value] > 1
        place = (np.cumsum(count > 1) - 1)[value[common]]
        document, shared = document[common], np.zeros((len(ids), len(ids)), dtype=np.float32)
        order = np.argsort(place, kind="stable")
        document, place = document[order], place[order]
        for first in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
            a, b = np.searchsorted(place, [first, first + 4096])
            has = np.zeros((len(ids), 4096), dtype=np.float32)
            has[document[a:b], place[a:b] - first] = 1
            shared += has @ has.T
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        a, b = np.nonzero(linked & (classes[:, None] != classes[None, :]) & (ids[:, None] < ids[None, :]))
        # One link between two classes joins them as well as many do.
        _, one = np.unique(np.stack([classes[a], classes[b]]), axis=1, return_index=True)
        return pa.table({"a": pa.array(ids[a[one]], pa.int64()), "b": pa.array(ids[b[one]], pa.int64())})

    return dealt.join(sets.select("id", "sketch"), "id").groupBy("value", "one", "two").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key of the document's class, for every row of ``docs``.

    ``key`` holds whole numbers that tell documents apart.  ``similarity`` counts in whole percents.
    """
    slim = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = stored(sketches(slim, width).drop("text"), "sketches")
    filled = sketched.filter("n_shingles > 0")
    representatives = stored(
        filled.groupBy("digest").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "representatives"
    )
    # Both sets of a pair are known whole if even the larger one fits into a sketch.
    whole = F.ceil(F.col("n_shingles") * similarity - 1e-9)
    least = F.when(F.col("n_shingles") / similarity <= SKETCH, whole).otherwise(F.least(F.lit(least_shared(similarity)), whole))
    lists = stored(rare_values(representatives, least), "lists")
    sets = representatives.select("id", "n_shingles", "sketch")

    def candidates(pairs: DataFrame) -> DataFrame:
        a, b = sets.select(F.col("id").alias("a"), F.struct("n_shingles", "sketch").alias("x")), sets.select(F.col("id").alias("b"), F.struct("n_shingles", "sketch").alias("y"))
        joined = pairs.distinct().join(a, "a").join(b, "b").select(F.col("a").alias("i"), F.col("b").alias("j"), F.col("x").alias("a"), F.col("y").alias("b"))
        return stored(joined.filter(may_link(similarity)).select(F.col("i").alias("a"), F.col("j").alias("b")), "pairs")

    hubs = lists.groupBy("value").agg(F.max(F.struct("common", F.negative("id").alias("id"))).alias("hub"), F.count("*").alias("n")).filter("n > 1")
    star = lists.join(hubs, "value").select(F.col("id").alias("a"), F.negative("hub.id").alias("b")).filter("a <> b")
    star = star.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = confirm(candidates(star), slim, width, similarity)
    classes = connected_components(links)

    # Lists whose documents are in different classes now are made anew from whole sets, which need far fewer values.
    placed = lists.join(classes, "id", "left").select("value", "id", F.coalesce("component", "id").alias("component"))
    open_lists = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).filter("low < high and n > 2")
    unsure = placed.join(open_lists.select("value"), "value", "left_semi").select("id", "component").distinct()
    sets_left = stored(sketches(slim.join(unsure, "id"), width, size=None).drop("text", "digest"), "whole_sets")
    listed = stored(rare_values(sets_left, whole).join(sets_left.select("id", "component", "n_shingles"), "id").select("value", "id", "component", "n_shingles"), "lists")
    sizes = listed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    left = listed.join(sizes.filter("low < high").select("value", "n", "shingles"), "value")
    short = left.filter(F.col("n") <= SHORT_LIST)
    a, b = short.select("value", F.col("id").alias("a"), F.col("component").alias("ca")), short.select("value", F.col("id").alias("b"), F.col("component").alias("cb"))
    rest = a.join(b, "value").filter("a < b and ca <> cb").select("a", "b")
    more = confirm(candidates(rest), slim, width, similarity)
    more = more.unionByName(stored(links_of_long_lists(left.filter(F.col("n") > SHORT_LIST), sets_left, similarity), "links"))
    classes = connected_components(links.unionByName(more))

    of_set = representatives.join(classes, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    found = sketched.select("id", "n_shingles", "digest").join(of_set, "digest", "left")
    return found.select(F.col("id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
