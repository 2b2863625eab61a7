"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode a corpus.

``run`` applies the stages in order; each one's result is stored and read back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeseq.llm import bpe, decontamination, pii, toxicity
from routeseq.llm.corpus_tables import tokenizer_path
from routeseq.llm.near_duplicates import near_duplicates
from routeseq.sources.paths import stored
from routeseq.sources.readers import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.7, by a model learned from the labels of the corpus."""
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    # Other columns travel in one, so that their names can't clash with those of the score.
    packed = docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("document"))
    kept = toxicity.score(packed, model).filter("toxicity < 0.7")
    return kept.select(*(F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies: that with the smallest id."""
    kept = near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new length."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their texts, and whether decoding the ids gives the text back."""
    # Stored in between, a task holds the words of one direction at a time.
    decoded = bpe.decode(stored(bpe.encode(docs, tokenizer_path()), "token_ids"), tokenizer_path())
    return decoded.withColumn("restored", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of every document of ``sf_dir`` that passes all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
