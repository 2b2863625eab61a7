"""Alignment of the tokens that two tokenizers make of the same text.

A byte-level BPE vocabulary (A) and a sentencepiece model (B) cut a text at different places.
Both token sequences cover the same bytes, so for the start of each token the other side has one
token that covers it.  An as-of merge finds it, keyed by document and for a whole block of
documents at once; both directions together give every overlapping pair.  Where a token and its
covering one start at the same byte, both sides have ended together, and a new group begins.

Tokens of one group are linked with each other.  How often a pair of ids is linked shows which
token of B stands for one of A, as when embeddings move from one vocabulary to another.  The
pairs of all documents are counted in three steps, so that a pair found everywhere burdens no
task: within a block of documents, across blocks, and back to each block.

B sets a blank before every text, so A reads the text with one too.  Names of special tokens
inside a text are plain text.  Texts that are null or empty, or whose tokens don't give the same
bytes back on both sides (B normalizes some signs), have no tokens.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeseq.llm.arrays import as_lists, gather, range_hashes, text_bytes
from routeseq.llm.bpe import MOST_WORDS, WordTable, pieces

#: A block has documents of about so many bytes; a longer one is a block of its own.
BLOCK_BYTES = 1 << 20

#: Ids of B are below this number, so that a pair of ids fits into one.
PAIR = 1 << 24


@functools.lru_cache(maxsize=2)
def plain_words(path: str) -> WordTable:
    """The ids of A by word, for texts in which special tokens have no meaning."""
    table = WordTable(path)
    table.special, table.tokenizer.encode_special_tokens = [], True
    return table


class PieceWords:
    """Ids of B by word: a word with the blanks before it, as no piece goes on past a blank after a sign."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = not any("▁" in name.lstrip("▁") for name in names)
        table = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        sizes = np.array([len(p) for p in table])
        self.pieces = np.frombuffer(b"".join(table), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes
        self.known: dict[int, list[int]] = {}

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of texts, each without the blank that B sets before it."""
        blank = [self.model.piece_to_id("▁")]
        return [ids if word else blank for word, ids in zip(words, self.model.encode(words, num_threads=1))]

    def encode_run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that lie end to end, each after a blank, and how many each text has."""
        blank = data == 0x20
        start = blank.copy()
        if self.by_word:
            start[1:] &= ~blank[:-1]
        else:
            start[:] = False
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(data))
        distinct, example, word = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        distinct, raw = distinct.tolist(), data.tobytes()
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = [i for i, h in enumerate(distinct) if h not in self.known]
        words = [raw[starts[j] + 1 : ends[j]].decode() for j in example[new]] if new else []
        self.known.update(zip([distinct[i] for i in new], self.encode(words)))
        found = [self.known[h] for h in distinct]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        flat = np.fromiter(chain.from_iterable(found), dtype=np.int64, count=int(sizes.sum()))
        ids = gather(flat, (np.cumsum(sizes) - sizes)[word], sizes[word])
        until = np.concatenate([[0], np.cumsum(sizes[word])])
        return ids, np.diff(until[np.searchsorted(starts, offsets)])


@functools.lru_cache(maxsize=2)
def piece_words(path: str) -> PieceWords:
    return PieceWords(path)


class Tokens:
    """The tokens that one side made of a block's texts, end to end."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]):
        data, starts, sizes = table
        self.ids, self.counts = ids.astype(np.int64), counts
        self.sizes = sizes[self.ids]
        self.bytes = gather(data, starts[self.ids], self.sizes)
        self.text = np.repeat(np.arange(len(counts)), counts)
        until = np.concatenate([[0], np.cumsum(self.sizes)])
        self.starts = until[:-1]
        self.offsets = until[np.concatenate([[0], np.cumsum(counts)])]

    def keep(self, texts: np.ndarray) -> None:
        """Drop the tokens of all texts but the marked ones, and count offsets anew."""
        kept = texts[self.text]
        self.ids, self.sizes, self.text = self.ids[kept], self.sizes[kept], self.text[kept]
        self.counts = np.where(texts, self.counts, 0)
        self.starts = np.cumsum(self.sizes) - self.sizes


def same_bytes(tokens: Tokens, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text's tokens give back its bytes."""
    same = np.diff(tokens.offsets) == np.diff(offsets)
    if same.all():
        wrong = np.flatnonzero(tokens.bytes != data)
        same[np.searchsorted(offsets, wrong, side="right") - 1] = False
        return same
    pairs = zip(tokens.offsets[:-1], tokens.offsets[1:], offsets[:-1], offsets[1:])
    return same & np.array([np.array_equal(tokens.bytes[a:b], data[c:d]) for a, b, c, d in pairs])


def covering(one: Tokens, other: Tokens) -> np.ndarray:
    """For the start of each token of ``one``, the token of ``other`` that covers it."""
    left = pd.DataFrame({"start": one.starts, "text": one.text})
    right = pd.DataFrame({"start": other.starts, "text": other.text, "token": np.arange(len(other.ids))})
    return pd.merge_asof(left, right, on="start", by="text")["token"].to_numpy(dtype=np.int64)


def groups_of(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group of each token, for both sides; numbers run through the whole block."""
    if not len(a.ids):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    of_a = np.cumsum(b.starts[covering(a, b)] == a.starts) - 1
    return of_a, of_a[covering(b, a)]


def group_texts(a: Tokens, b: Tokens, of_a: np.ndarray, of_b: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, in decimal ids."""
    ids = np.concatenate([a.ids, b.ids])
    side = np.concatenate([2 * of_a, 2 * of_b + 1])
    order = np.argsort(side, kind="stable")
    ids, side = ids[order], side[order]
    digits, starts, sizes = _decimals(max(int(ids.max(initial=0)), 65_535).bit_length())
    written = gather(digits, starts[ids], sizes[ids]).copy()
    ends = np.cumsum(sizes[ids])
    last = np.flatnonzero(np.diff(side, append=-1))
    written[ends[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
    # Every text's last separator is left out.
    until = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(a.counts + b.counts)])]
    whole = written.tobytes().decode()
    return pa.array([whole[x : y - 1] if y > x else "" for x, y in zip(until[:-1].tolist(), until[1:].tolist())], pa.string())


@functools.cache
def _decimals(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = [b"%d," % i for i in range(1 << bits)]
    sizes = np.array([len(t) for t in table])
    return np.frombuffer(b"".join(table), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes


def distinct_in_groups(tokens: Tokens, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of occurrences of the distinct ids of each group."""
    found, times = np.unique(groups * PAIR + tokens.ids, return_counts=True)
    return found // PAIR, found % PAIR, times


def linked_pairs(a: Tokens, b: Tokens, of_a: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair of ids and number of links of every distinct pair that a text links, by text and pair."""
    group_a, id_a, times_a = distinct_in_groups(a, of_a)
    group_b, id_b, times_b = distinct_in_groups(b, of_b)
    text_of = np.zeros(int(of_a[-1]) + 1 if len(of_a) else 0, dtype=np.int64)
    text_of[of_a] = a.text
    first, until = np.searchsorted(group_b, group_a), np.searchsorted(group_b, group_a, side="right")
    partners = until - first
    other = gather(np.arange(len(id_b)), first, partners)
    pair = np.repeat(id_a, partners) * PAIR + id_b[other]
    text, times = np.repeat(text_of[group_a], partners), np.repeat(times_a, partners) * times_b[other]
    order = np.lexsort((pair, text))
    text, pair, times = text[order], pair[order], times[order]
    new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(pair, prepend=-1))
    return text[new], pair[new], np.add.reduceat(times, new) if len(new) else times


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string"
BLOCK = "block long, links array<int>, times array<int>, block_pairs array<long>, block_docs array<int>"


def align_block(column: pa.Array, block: int, byte_bpe: str, piece_bpe: str) -> list[pa.Array]:
    """The columns ALIGNED and BLOCK for one block of texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    blank, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, offsets = text_bytes(pc.if_else(pc.equal(column, none), none, pc.binary_join_element_wise(blank, column, none)))
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    a = Tokens(*plain_words(byte_bpe).encode_run(data, offsets), pieces(byte_bpe))
    b = Tokens(*piece_words(piece_bpe).encode_run(data, offsets), piece_words(piece_bpe).pieces)
    same = same_bytes(a, data, offsets) & same_bytes(b, data, offsets)
    a.keep(same)
    b.keep(same)
    of_a, of_b = groups_of(a, b)
    text, pair, times = linked_pairs(a, b, of_a, of_b)
    size = len(column)
    groups = np.bincount(a.text[np.flatnonzero(np.diff(of_a, prepend=-1))], minlength=size)
    links = np.bincount(text, weights=times, minlength=size).astype(np.int64)
    # The block's distinct pairs stand on its first document; the others point to their places in that list.
    distinct, place, docs = np.unique(pair, return_inverse=True, return_counts=True)
    on_first, held = np.zeros(size, dtype=np.int64), np.bincount(text, minlength=size)
    on_first[0] = len(distinct)
    return [
        *(pa.array(x, pa.int64()) for x in (a.counts, b.counts, groups, links)),
        group_texts(a, b, of_a, of_b),
        pa.array(np.full(size, block), pa.int64()),
        as_lists(place, held, pa.int32()),
        as_lists(times, held, pa.int32()),
        as_lists(distinct, on_first, pa.int64()),
        as_lists(docs, on_first, pa.int32()),
    ]


def align(docs: DataFrame, byte_bpe: str, piece_bpe: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of each document's ``text`` under both vocabularies, aligned in groups.

    One row per row of ``docs``, with its ``key`` (which may be null or repeat), the number of tokens on both sides, of
    groups and of links, and ``groups`` in page order, like ``a1,a2|b1;a3|b2,b3``.  The other columns are for ``count_links``.
    """
    slim = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    fresh = StructType.fromDDL(f"{ALIGNED}, {BLOCK}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            first = 0
            while first < batch.num_rows:
                end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column(0), *align_block(part.column(1), block, byte_bpe, piece_bpe)], names=[key, *fresh.names])
                first, block = end, block + 1

    return slim.mapInArrow(run, StructType([slim.schema[0], *fresh]))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each ``pair`` of an ``a`` and a ``b`` id, and whether no other partner of ``a`` has more."""
    pairs = aligned.select(F.inline(F.arrays_zip("block_pairs", "block_docs"))).groupBy("block_pairs").agg(F.sum("block_docs").alias("docs"))
    pair = F.col("block_pairs")
    pairs = pairs.select(pair.alias("pair"), F.floor(pair / PAIR).cast("int").alias("a"), (pair % PAIR).cast("int").alias("b"), "docs")
    # One id has at most as many partners as the other vocabulary has pieces.
    return pairs.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned``, a stored table, with ``n_best`` and ``count_sum`` and without the columns that only serve this.

    A link counts the documents that hold its pair of ids.  ``count_sum`` adds that up over a document's links; ``n_best``
    are the links whose count is the highest of their A id, ties included.
    """
    helpers = set(StructType.fromDDL(BLOCK).names)
    kept = [f for f in aligned.schema if f.name not in helpers]
    names = [f.name for f in kept]
    needed = aligned.select(F.col("block").alias("of_block"), F.posexplode("block_pairs").alias("place", "pair")).join(pair_counts(aligned), "pair")

    def add_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs.column("place").to_numpy()
        count, best = np.zeros(len(place), dtype=np.int64), np.zeros(len(place), dtype=np.int64)
        count[place], best[place] = pairs.column("docs").to_numpy(), pairs.column("best").to_numpy()
        links, times = (docs.column(c).combine_chunks() for c in ("links", "times"))
        row = np.repeat(np.arange(len(docs)), links.value_lengths().to_numpy().astype(np.int64))
        links, times = links.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)

        def total(values: np.ndarray) -> pa.Array:
            sums = np.zeros(len(docs), dtype=np.int64)
            np.add.at(sums, row, values[links] * times)
            return pa.array(sums)

        return docs.select(names).append_column("n_best", total(best)).append_column("count_sum", total(count))

    schema = StructType([*kept, *StructType.fromDDL("n_best long, count_sum long")])
    slim = aligned.select(*names, "block", "links", "times")
    return slim.groupBy("block").cogroup(needed.select("of_block", "place", "docs", "best").groupBy("of_block")).applyInArrow(add_up, schema)
