"""Benchmark passages in documents, copied exactly or with edits.

The words of a passage are embedded by a random walk (CGK): at each step the current
word is put out, and a random bit drawn for that step and word says whether the walk
moves on to the next word.  Two walks over texts that differ by few insertions, deletions
and replacements soon run in step again, so edit distance becomes Hamming distance.
Bit sampling then finds small Hamming distances: each of several repetitions has a walk of
its own and looks only at a few of its steps, and passages agree if they agree there.

Windows start at anchors, the longest words of an item, which are rare.  From each anchor a
window runs to the item's end, so documents are read only where an anchor occurs.

Walks over words lose items in which single signs are changed everywhere, since then hardly a
word is left, and texts without blanks, which have no words.  For those, places are proposed where
an item and a document share several stretches of ``STRETCH`` bytes at nearly the same distance:
far fewer than remain after as many edits as the limit allows, if they are spread at random.  The
number of short runs of signs that a match must share with the item rules out more of them.

Candidates of both kinds are confirmed by the exact edit distance between the whole item and the best
matching stretch of the document around the window.  Items of up to three words are too
short for a walk; their words are looked up as they are, without punctuation around them.

A leak is a stretch of text that differs from an item by at most ``1 - similarity`` of the
item's characters.  Case and the amount of white space don't count.  Null or empty texts and
items leak nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeseq.llm.arrays import gather, mix, range_hashes, runs, words

REPETITIONS = 6
SAMPLED = 3
#: Short items have fewer anchors, or common words would be among them.
ANCHORS = 8
#: Items of at most so many words are looked up exactly.
SHORT = 3
#: Bytes of a shared stretch, and what share of an item's stretches must be found near each other, in this many places.
STRETCH = 8
LEAST_SHARED = 0.07
LEAST_PLACES = 2
#: Items are looked for in blocks of so many, so that what a task holds is bounded.
ITEMS_PER_BLOCK = 20_000


@dataclass
class Index:
    """Sampled walks of the items of a block: by repetition and window size, sorted keys with item and anchor."""

    texts: list[str]
    ids: list[int]
    starts: np.ndarray  # sorted hashes of all anchor words
    walks: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]  # repetition, steps, keys, items, bytes before the anchor
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words, sorted keys of short items and the items
    stretches: tuple[np.ndarray, np.ndarray, np.ndarray]  # sorted keys of all stretches, their items and places in these
    common: np.ndarray  # for each value of a key's first bits, whether there is such a stretch


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def walk_keys(hashes: np.ndarray, at: np.ndarray, until: np.ndarray, repetition: int, steps: np.ndarray) -> np.ndarray:
    """The key of each walk that starts at ``at``: what it puts out at the sampled ``steps``.  Past ``until`` it puts out 0."""
    at, keys = at.copy(), np.zeros(len(at), dtype=np.uint64)
    for step in range(int(steps[-1]) + 1):
        now = np.where(at < until, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
        if step in steps:
            keys = mix(keys + now + np.uint64(step + 1))
        at += (mix(now + np.uint64(1 + step + 4096 * repetition)) >> np.uint64(63)).astype(np.int64)
    return keys


_SIGN = np.zeros(256, dtype=bool)
_SIGN[list(b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~""")] = True


def bare_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word without up to three signs of punctuation on either side."""
    starts, ends = starts.copy(), ends.copy()
    for _ in range(3):
        starts += (starts < ends - 1) & _SIGN[data[starts]]
        ends -= (starts < ends - 1) & _SIGN[data[ends - 1]]
    return range_hashes(data, starts, ends)


def phrase_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of ``size`` words."""
    n = max(0, len(hashes) - size + 1)
    keys = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        keys = mix(keys + hashes[k : k + n] + np.uint64(k + 1))
    return keys


def sampled_steps(repetition: int, size: int) -> np.ndarray:
    """The steps that one repetition looks at in windows of ``size`` words, the first among them."""
    random = np.random.default_rng((repetition, size))
    return np.sort(np.append(random.choice(np.arange(1, 2 * size - 2), SAMPLED - 1, replace=False), 0))


def without_wide_blanks(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with a blank for every byte of no-break spaces and the like, so that offsets stay."""
    at = np.flatnonzero(np.isin(data, [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]))
    padded = np.concatenate([data, np.zeros(2, dtype=np.uint8)]).astype(np.int64)
    one, two, three = padded[at], padded[at + 1], padded[at + 2]
    code = one << 16 | two << 8 | three
    pair = (one == 0xC2) & ((two == 0x85) | (two == 0xA0))
    triple = np.isin(code, [int.from_bytes(chr(c).encode()) for c in (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
    out = data.copy()
    out[np.concatenate([at[(one < 0x20) | pair | triple], at[pair | triple] + 1, at[triple] + 2])] = 0x20
    return out


def stretch_keys(data: np.ndarray) -> np.ndarray:
    """A key for the ``STRETCH`` bytes from each byte on."""
    if len(data) < STRETCH:
        return np.zeros(0, dtype=np.uint64)
    one = data.astype(np.uint64)
    two = one[:-1] | one[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    return mix(four[:-4] | four[4:] << np.uint64(32))


def first_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(42)).astype(np.int64)


def sign_runs(text: str, size: int) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    n = max(0, len(points) - size + 1)
    return sum((points[k : k + n] << np.uint64(16 * k) for k in range(size)), np.zeros(n, dtype=np.uint64))


def may_match(item: str, text: str, edits: int) -> bool:
    """Whether ``text`` has enough runs of signs of ``item``: each edit spoils no more of them than they are long."""
    return all(np.isin(sign_runs(item, size), sign_runs(text, size)).sum() >= len(item) - size + 1 - size * edits for size in (3, 4))


def build_index(items: list[tuple[int, str | None]]) -> Index:
    texts, ids = [plain(t) for _, t in items], [i for i, _ in items]
    anchored: dict[int, list[tuple[int, int, int, int]]] = {}
    phrases: dict[int, list[tuple[int, int]]] = {}
    parts, place = [], 0
    for k, text in enumerate(texts):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        hashes, starts, ends, _ = words(data, np.array([0, len(data)]))
        parts.append(hashes)
        # Anchors leave a window of at least a third of the item.
        n = len(hashes)
        if 0 < n <= SHORT:
            phrases.setdefault(n, []).append((int(phrase_keys(bare_hashes(data, starts, ends), n)[0]), k))
        inside = np.arange(max(1, n - max(4, n // 3))) if n else []
        longest = sorted(inside, key=lambda i: (starts[i] - ends[i], i))[: min(ANCHORS, 2 + n // 6)]
        for a in longest:
            size = 4
            while size * 2 <= n - a:
                size *= 2
            anchored.setdefault(size, []).append((k, int(starts[a]), place + a, place + n))
        place += n
    hashes = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
    walks = []
    for size, found in anchored.items():
        item, before, at, until = np.array(found).T
        for r in range(REPETITIONS):
            steps = sampled_steps(r, size)
            keys = walk_keys(hashes, at, until, r, steps)
            order = np.argsort(keys)
            walks.append((r, steps, keys[order], item[order], before[order]))
    all_starts = np.concatenate([np.array(f)[:, 2] for f in anchored.values()]) if anchored else np.zeros(0, dtype=np.int64)
    short = {n: (np.array([key for key, _ in sorted(p)], dtype=np.uint64), np.array([k for _, k in sorted(p)])) for n, p in phrases.items()}
    stretches = [stretch_keys(np.frombuffer(t.encode(), dtype=np.uint8)) for t in texts]
    sizes = np.array([len(k) for k in stretches], dtype=np.int64)
    keys = np.concatenate([np.zeros(0, dtype=np.uint64), *stretches])
    order = np.argsort(keys)
    of_item, places = np.repeat(np.arange(len(texts)), sizes), np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    common = np.zeros(1 << 22, dtype=bool)
    common[first_bits(keys)] = True
    return Index(texts, ids, np.unique(hashes[all_starts]), walks, short, (keys[order], of_item[order], places[order]), common)


def distances(item: Sequence, text: Sequence) -> Iterator[int]:
    """After each element of ``text``, the least edit distance between ``item`` and any stretch of ``text`` that ends there.

    Myers' algorithm: one column of the table is two integers with a bit per element of ``item``.
    """
    masks: dict = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    for c in text:
        same = masks.get(c, 0)
        d0 = ((((same & up) + up) ^ up) | same | down) & full
        plus, minus = down | (~(d0 | up) & full), up & d0
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (~(d0 | plus) & full), plus & d0
        yield distance


def edit_distance(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any stretch of ``text``, and where that stretch ends."""
    return min(((d, j) for j, d in enumerate(distances(item, text), 1)), default=(len(item), 0))


def shared_places(index: Index, data: np.ndarray, edits: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``data`` from which on an item's stretches are found near each other, the item, and the place in it."""
    own, (keys, of_item, places) = stretch_keys(data), index.stretches
    at = np.flatnonzero(index.common[first_bits(own)])
    low = np.searchsorted(keys, own[at])
    many = np.searchsorted(keys, own[at], side="right") - low
    found = gather(np.arange(len(keys)), low, many)
    at, item, place = np.repeat(at, many), of_item[found], places[found]
    sizes = np.bincount(of_item, minlength=len(index.texts))
    slack = (sizes * edits).astype(np.int64) + 1
    # Stretches of one copy differ in their distance from it by no more than the edits between them.
    shift = item << 40 | at - place + (1 << 32)
    order = np.lexsort((at, shift))
    at, item, place, shift = at[order], item[order], place[order], shift[order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)
    end = np.searchsorted(shift, shift + slack[item], side="right")
    groups = np.concatenate([[0], np.cumsum(new)])
    here = np.arange(len(at))
    enough = (groups[end] - groups[here] >= LEAST_PLACES) & (end - here >= LEAST_SHARED * sizes[item])
    # An item with no edits nearby is one long stretch.
    enough |= end - here >= sizes[item]
    return at[enough], item[enough], place[enough]


def leaks_of_run(index: Index, data: np.ndarray, offsets: np.ndarray, similarity: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, distance, start byte, end byte) of the best match of every item in every text of a run."""
    data = without_wide_blanks(data)
    hashes, starts, ends, first = words(data, offsets)
    if not len(hashes) or not index.texts:
        return
    near = np.minimum(np.searchsorted(index.starts, hashes), len(index.starts) - 1)
    at = np.flatnonzero(index.starts[near] == hashes)
    text = np.searchsorted(first, at, side="right") - 1
    until = first[text + 1]
    # The words again, with single blanks between them, and where each one starts there.
    sizes = ends - starts + 1
    plain_starts = np.cumsum(sizes) - sizes
    joined = gather(np.append(data, np.uint8(0x20)), starts, sizes).copy()
    joined[plain_starts + sizes - 1] = 0x20
    raw, found, tried = joined.tobytes(), {}, set()

    def proposed() -> Iterator[tuple[int, int, int, int]]:
        """(place, text, item, place in the item) where an item may be; places are bytes of the joined words."""
        for repetition, steps, keys, items, before in index.walks:
            own = walk_keys(hashes, at, until, repetition, steps)
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
            for i in np.flatnonzero(high > low):
                for k in range(low[i], high[i]):
                    yield int(plain_starts[at[i]]), int(text[i]), int(items[k]), int(before[k])
        bare = bare_hashes(data, starts, ends) if index.short else hashes
        for size, (keys, items) in index.short.items():
            own = phrase_keys(bare, size)
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
            for i in np.flatnonzero(high > low):
                t = int(np.searchsorted(first, i, side="right")) - 1
                if i + size <= first[t + 1]:
                    for k in range(low[i], high[i]):
                        yield int(plain_starts[i]), t, int(items[k]), 0
        places, items, before = shared_places(index, joined, 1 - similarity)
        texts = np.searchsorted(first, np.searchsorted(plain_starts, places, side="right") - 1, side="right") - 1
        yield from zip(places.tolist(), texts.tolist(), items.tolist(), before.tolist())

    def in_text(place: int) -> int:
        """The byte of the run that stands at a byte of the joined words."""
        word = int(np.searchsorted(plain_starts, place, side="right")) - 1
        return int(min(starts[word] + place - plain_starts[word], ends[word]))

    for place, t, item, before in proposed():
        target = index.texts[item]
        edits = int(len(target) * (1 - similarity))
        # Edits move the item's start by less than the slack, and places that count as one differ by less than that again.
        slack = edits + 1
        key = (t, item, (place - before) // slack)
        if key in tried or found.get((t, item), (1,))[0] == 0:
            continue
        tried.add(key)
        size = len(target.encode())
        reach = 2 * slack * -(-size // len(target))
        a = max(place - before - reach, int(plain_starts[first[t]]))
        b = min(place - before + size + reach, int(plain_starts[first[t + 1] - 1] + sizes[first[t + 1] - 1]) - 1)
        stretch = raw[a:b].decode("utf-8", "ignore")
        if not may_match(target, stretch, edits):
            continue
        distance, end = edit_distance(target, stretch)
        if distance <= (1 - similarity) * len(target) and distance < found.get((t, item), (1 << 60,))[0]:
            begin, stop = (a + len(stretch[:x].encode()) for x in (max(0, end - len(target)), end))
            found[t, item] = (distance, in_text(begin), in_text(stop - 1) + 1)
    for (t, item), (distance, a, b) in sorted(found.items()):
        yield t, item, distance, a, b


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per document and item that leaks into it: ``key``, ``item_id``, ``distance``, ``similarity`` and about where it starts and ends, in bytes of the lower-case text.

    ``benchmark`` has ``item_id`` and ``text``; repeated rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("trim(text) <> ''").distinct()
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    schema = f"{key} long, item_id long, distance int, similarity double, start long, end long"
    slim = docs.select(F.col(key).cast("long"), text)
    out = None
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = build_index([(r["item_id"], r["text"]) for r in chosen])

        def run(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for begin, _, data, offsets in runs(pc.utf8_lower(batch.column(1))):
                    for t, item, distance, a, b in leaks_of_run(index, data, offsets, similarity):
                        like = 1 - distance / len(index.texts[item])
                        rows.append((batch.column(0)[begin + t].as_py(), index.ids[item], distance, like, a - int(offsets[t]), b - int(offsets[t])))
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
                columns = zip(*rows) if rows else [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[key, "item_id", "distance", "similarity", "start", "end"])

        found = slim.mapInArrow(run, schema)
        out = found if out is None else out.unionByName(found)
    return out
