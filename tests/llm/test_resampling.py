"""Importance resampling against the same arithmetic over whole texts, without lines or tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from routeseq.llm import corpus_tables, resampling
from tests.conftest import data_dir, spark


def plain_features(text, longest):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def expected(docs, target, longest, buckets, least_words=20, percent=10, seed=2024):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    found = {i: plain_features(text, longest) for i, text in docs}
    s = Counter(bucket(f) for features, _ in found.values() for f in features)
    t = Counter(bucket(f) for text in target for f in plain_features(text, longest)[0])
    many_s, many_t = sum(s.values()), sum(t.values())
    rows = {}
    for i, (features, words) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (many_s + buckets) / ((s[b] + 1) * (many_t + buckets)))) for b in map(bucket, features))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words]
    able = sorted((i for i, r in rows.items() if r[4] >= least_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


def found_rows(df):
    return {r[0]: (r.n_features, r.weight, r.score, r.rank) for r in df.collect()}


def test_runs_of_words_across_lines_count(spark):
    # Invented lines that repeat within and between documents.
    notice = "All rights reserved\nsee the notice"
    texts = [
        None, "", "\n\n", "...", "one", "One\nONE\none", notice, notice, f"{notice}\n{notice}", "a\n\nb c\r\nd\n", "é É 日本語\n日本語 x" + "y" * 300,
        *(f"document {i} says\nthe same line\nas all others\nand number {i * i}" for i in range(60)),
    ]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight int, digest string").repartition(3)
    target = ["the same line as all others", None, "", "number 9"]
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        got = resampling.resample(docs, targets, longest=longest, buckets=97, least_words=5, percent=30)
        assert found_rows(got) == expected(list(enumerate(texts)), target, longest, 97, least_words=5, percent=30)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a few words"), (None, "a b"), (None, None)], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    got = found_rows(resampling.resample(some, none, least_words=1, percent=100))
    assert got[1][0] == 5 and got[1][3] == 1 and got[None][0] == 3 and got[None][3] is None


def test_checksums_of_short_and_long_ranges():
    data = np.frombuffer(bytes(range(256)) * 3, dtype=np.uint8)
    starts, ends = np.array([0, 5, 5, 700, 1, 9]), np.array([1, 5, 69, 768, 600, 74])
    assert resampling.crc32_of_ranges(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


def test_all_documents_score_as_by_plain_arithmetic(spark):
    folder = data_dir("sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert found_rows(corpus_tables.benchmark_like_documents(spark, folder)) == expected(docs, target, 1, 10_000)
