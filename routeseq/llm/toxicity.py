"""Toxic passages by maximum-scoring segment search, and a toxicity score per document.

``learn`` compares in how many toxic and clean documents each word occurs.  The
log-odds of a word, shrunk by a Dirichlet prior from its overall frequency, is its
score; all words without a clear lean share one small negative score.  ``score``
scans a text once and finds every maximal segment of positive total.  A segment of
score S in a text of m words is expected about m * exp(-S) times by chance, so only
what S has above log(m) counts as evidence.  The evidence of all passages adds up and
is mapped to a probability fitted on the labelled rows.

Null and empty texts have no evidence.  Without rows of both labels every text
gets the same score, the smoothed share of toxic rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeseq.llm.arrays import add_columns
from routeseq.sources.paths import stored

WORD = re.compile(r"[^\W_]+")


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    #: The score of a word that is not in ``weights``.
    drift: float = -0.01
    #: Points of the curve from evidence to probability, which is straight between them.
    curve: tuple[list[float], list[float]] = ([0.0], [0.5])

    def passages(self, words: list[str]) -> list[tuple[int, int, float]]:
        """Every maximal scoring segment as (first word, end, score), by the linear-time stack of Ruzzo and Tompa.

        Such segments start and end at words of positive score, so only those are visited.
        """
        weights, drift = self.weights, self.drift
        found: list[tuple[int, int, float, float]] = []  # first, end, total before, total after
        total, last = 0.0, 0
        for at in [i for i, w in enumerate(words) if w in weights]:
            before = total + (at - last) * drift
            total, last = before + weights[words[at]], at + 1
            first, low = at, before
            while True:
                k = len(found) - 1
                while k >= 0 and found[k][2] >= low:
                    k -= 1
                if k < 0 or found[k][3] >= total:
                    found.append((first, last, low, total))
                    break
                first, low = found[k][0], found[k][2]
                del found[k:]
        return [(a, b, high - low) for a, b, low, high in found]

    def evidence(self, words: list[str]) -> tuple[float, list[tuple[int, int, float]]]:
        chance = math.log(len(words) + 1)
        significant = [p for p in self.passages(words) if p[2] > chance]
        return sum(p[2] - chance for p in significant), significant

    def probability(self, evidence: float) -> float:
        return float(np.interp(evidence, *self.curve))


def word_odds(labelled: DataFrame, prior: float, least_z: float, most_words: int) -> tuple[dict[str, float], float]:
    """Scores of the words that lean to toxic documents, and the score of all others.

    ``labelled`` has ``text`` and ``toxic``; each document counts a word once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update({*WORD.findall((text or "").lower())})
            words = [*seen[0].keys() | seen[1].keys()]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in seen)], names=["word", "clean", "toxic"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "word string, clean long, toxic long")
    counts = stored(counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "word_counts")
    n_clean, n_toxic = counts.agg(F.coalesce(F.sum("clean"), F.lit(0)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_clean or not n_toxic:
        return {}, -0.01
    strength = prior * (n_clean + n_toxic)
    share = (F.col("clean") + F.col("toxic")) / (n_clean + n_toxic) * strength
    toxic, clean = F.col("toxic") + share, F.col("clean") + share
    odds = F.log(toxic / (n_toxic + strength - toxic)) - F.log(clean / (n_clean + strength - clean))
    leaning = (
        counts.withColumn("odds", odds)
        .withColumn("z", F.col("odds") / F.sqrt(1 / toxic + 1 / clean))
        .filter(F.col("z") >= least_z)
        .orderBy(F.desc("z"), "word")
        .limit(most_words)
        .collect()
    )
    rest = [1 - min(0.99, sum(r[k] for r in leaning) / n) for k, n in (("toxic", n_toxic), ("clean", n_clean))]
    return {r["word"]: r["odds"] for r in leaning}, min(-0.001, math.log(rest[0] / rest[1]))


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[list[float], list[float]]:
    """Points of a rising curve from evidence to the share of toxic rows, from counts by evidence.

    Neighbouring counts are pooled wherever the share would fall (isotonic regression).
    """
    overall = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    pools: list[list[float]] = []  # toxic rows, all rows, sum of evidence
    for i in np.argsort(evidence):
        pools.append([toxic[i], toxic[i] + clean[i], evidence[i] * (toxic[i] + clean[i])])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    return [p[2] / p[1] for p in pools], [(p[0] + overall) / (p[1] + 1) for p in pools]


def learn(
    docs: DataFrame,
    labels: DataFrame,
    most_labelled: int = 20_000,
    prior: float = 0.02,
    least_z: float = 1.8,
    most_words: int = 20_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    At most ``most_labelled`` labelled rows are used, chosen by a hash of ``doc_id``; that bounds the broadcast
    and the time to learn.  Rows with a null label are left out.  The Dirichlet prior counts as much as the share
    ``prior`` of all word counts; ``least_z`` is the least score, in standard deviations, of a word that leans to
    toxic documents.  The model has a score of its own for at most ``most_words`` such words, those that lean most
    clearly, which bounds what every task holds; all others count like words without a lean.
    """
    chosen = (
        labels.filter("doc_id is not null and toxic is not null")
        .select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
        .filter("toxic in (0, 1)")
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(most_labelled)
    )
    texts = docs.select("doc_id", "text")
    labelled = stored(texts.join(F.broadcast(chosen), texts.doc_id == chosen.labelled_id).select("text", "toxic"), "labelled_texts")
    weights, drift = word_odds(labelled, prior, least_z, most_words)
    model = ToxicityModel(weights, drift)
    bins = (
        score(labelled, model)
        .groupBy(F.least(F.round(F.col("evidence") * 2) / 2, F.lit(50.0)).alias("evidence"))
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .collect()
    )
    x, toxic, n = (np.array([float(r[k]) for r in bins]) for k in ("evidence", "toxic", "n"))
    if len(x):
        model.curve = fit_curve(x, toxic, n - toxic)
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), its ``evidence``, and the ``passages`` behind it.

    A passage has the code points where it starts and ends, and its score.
    """
    place = docs.columns.index(text)
    passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        sums, passages = [], []
        for value in batch.column(place).to_pylist():
            value = value or ""
            # A few letters grow when lowered; offsets then need the text as it is.
            total, found = model.evidence(WORD.findall(value.lower()))
            if found:
                spans = [m.span() for m in WORD.finditer(value if len(value) == len(value.lower()) else "".join(c.lower()[:1] for c in value))]
                found = [{"start": spans[a][0], "end": spans[min(b, len(spans)) - 1][1], "score": s} for a, b, s in found if a < len(spans)]
            sums.append(min(total, 1e6))
            passages.append(found)
        return [pa.array([model.probability(min(x, 50.0)) for x in sums]), pa.array(sums, pa.float64()), pa.array(passages, passage)]

    return add_columns(docs, "toxicity double, evidence double, passages array<struct<start int, end int, score double>>", make)
