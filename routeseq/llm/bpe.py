"""Byte-level BPE encoding and decoding of whole text columns.

Texts split into words by array operations.  A word table holds the ids of every
distinct word a task has met, so the merges run once per word and not once per
occurrence; ids return to their places in the text by position.  Decoding joins
ids with the table of pieces, again by position.  Nothing is shuffled.

Null texts count as empty.  Results equal those of the ``tokenizers`` library for
the same file, special tokens written in a text included.
"""

from __future__ import annotations

import functools
import hashlib
import os
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routeseq.llm.arrays import add_columns, as_lists, gather, range_hashes, runs

#: A task forgets its word table when it holds this many words, which bounds memory; they are then encoded again.
MOST_WORDS = 150_000

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)


@functools.cache
def _classes() -> np.ndarray:
    """The class of each code point by which words end.  Those that this Python does not know are UNKNOWN."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.full(0x110000, OTHER, dtype=np.uint8)
    for c in range(0x110000):
        name = unicodedata.category(chr(c))
        out[c] = UNKNOWN if name == "Cn" else kinds.get(name[0], OTHER)
    out[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return out


def word_starts(points: np.ndarray, kind: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the code points at which a word starts; ``first`` marks those that start a text.

    Words are runs of letters, of digits or of other signs, each with one blank before it if there is one;
    the endings 's 't 're 've 'm 'll 'd; and the white space that is left.
    """
    n = len(points)
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word stands alone, or joins the word if it is a blank.
    before = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:])
    start[before] = True
    start[before[points[before] == 0x20] + 1] = False
    marks = np.flatnonzero(start & (points == ord("'")))
    padded = np.concatenate([points, np.zeros(3, dtype=points.dtype)])
    closed = np.concatenate([first, np.ones(3, dtype=bool)])
    a, b = padded[marks + 1], padded[marks + 2]
    one = np.isin(a, [ord(c) for c in "stmd"]) & ~closed[marks + 1]
    two = np.zeros(len(marks), dtype=bool)
    for x, y in ("re", "ve", "ll"):
        two |= (a == ord(x)) & (b == ord(y)) & ~closed[marks + 1] & ~closed[marks + 2]
    start[marks[one | two] + 1] = False
    ends = np.concatenate([marks[one] + 2, marks[two] + 3])
    ends = ends[ends < n]
    # What follows an ending starts a word of its own, but a blank there was marked above.
    start[ends] = True
    return start


class WordTable:
    """Ids of the distinct words met so far."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.sizes = np.zeros(1 << 16, dtype=np.int64)
        self.used = 0

    def add(self, hashes: list[int], words: list[str]) -> None:
        if len(self.place) + len(hashes) > len(self.starts):
            more = np.zeros(len(self.starts) + len(hashes), dtype=np.int64)
            self.starts, self.sizes = np.concatenate([self.starts, more]), np.concatenate([self.sizes, more])
        for h, e in zip(hashes, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            ids, row = e.ids, len(self.place)
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), dtype=np.uint32)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.place[h], self.starts[row], self.sizes[row] = row, self.used, len(ids)
            self.used += len(ids)

    def encode_run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts of one run, end to end, and how many each text has."""
        raw = data.tobytes()
        points = np.frombuffer(raw.decode().encode("utf-32-le"), dtype=np.uint32)
        kind = _classes()[points]
        if UNKNOWN in kind or any(s.encode() in raw for s in self.special):
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])]
            until = np.cumsum([0, *(len(t) for t in texts)])
            unknown = np.diff(np.concatenate([[0], np.cumsum(kind == UNKNOWN)])[until]) > 0
            whole = unknown | np.array([any(s in t for s in self.special) for t in texts])
            # Only these texts need the tokenizer; the stretches of texts between them go by words.
            if whole.any():
                edges = [0, *(np.flatnonzero(whole[1:] != whole[:-1]) + 1).tolist(), len(texts)]
                parts = []
                for a, b in zip(edges[:-1], edges[1:]):
                    if whole[a]:
                        found = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts[a:b], add_special_tokens=False)]
                        parts.append((np.concatenate(found), np.array([len(x) for x in found])))
                    else:
                        parts.append(self.encode_run(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
                return np.concatenate([ids for ids, _ in parts]), np.concatenate([sizes for _, sizes in parts])
        if not len(points):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets) - 1, dtype=np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80)  # the byte where each code point starts
        first = np.zeros(len(points), dtype=bool)
        first[np.searchsorted(at, offsets[:-1][offsets[:-1] < len(data)])] = True
        starts = at[word_starts(points, kind, first)]
        ends = np.append(starts[1:], len(data))
        distinct, example, word = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.place) > MOST_WORDS:
            self.forget()
        distinct = distinct.tolist()
        new = [i for i, h in enumerate(distinct) if h not in self.place]
        self.add([distinct[i] for i in new], [raw[starts[j] : ends[j]].decode() for j in example[new]] if new else [])
        rows = np.array([self.place[h] for h in distinct])
        sizes = self.sizes[rows][word]
        ids = gather(self.ids, self.starts[rows][word], sizes)
        until = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(until[np.searchsorted(starts, offsets)])


@functools.lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    return WordTable(path)


@functools.lru_cache(maxsize=2)
def pieces(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes that each id stands for, end to end, with starts and sizes by id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shown = {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    byte = {c: b for b, c in shown.items()}
    table = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for piece, i in tokenizer.get_vocab().items():
        table[i] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    sizes = np.array([len(p) for p in table])
    return np.frombuffer(b"".join(table), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, their number ``n_tokens``, and ``ids_sha256``, a digest of the ids as 32-bit little-endian integers.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can open.
    """
    place = docs.columns.index(text)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, sizes, digests = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)], []
        for _, _, data, offsets in runs(batch.column(place)):
            found, size = word_table(tokenizer).encode_run(data, offsets)
            ids.append(found)
            sizes.append(size)
            ends = np.cumsum(size)
            digests += [hashlib.sha256(found[b - n : b].tobytes()).hexdigest() for b, n in zip(ends, size)]
        sizes = np.concatenate(sizes)
        return [as_lists(np.concatenate(ids).astype(np.int32), sizes, pa.int32()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())]

    return add_columns(docs, "ids array<int>, n_tokens long, ids_sha256 string", make)


def decode(tokens: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded``, the text that the ids stand for, special tokens included.

    Bytes that are not UTF-8 become U+FFFD.  Null ids count as none.
    """
    place = tokens.columns.index(ids)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column(place)
        data, starts, sizes = pieces(tokenizer)
        flat, lists = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        texts, done = [], 0
        for n in lists:
            own = flat[done : done + n]
            texts.append(gather(data, starts[own], sizes[own]).tobytes().decode("utf-8", "replace") if n else "")
            done += n
        return [pa.array(texts, pa.string())]

    return add_columns(tokens, "decoded string", make)
