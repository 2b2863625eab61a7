"""One result table per operator over a data folder: each function takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeseq.llm import alignment, bpe, pii, toxicity, warc
from routeseq.llm.decontamination import find_leaks
from routeseq.llm.html_text import extract_text
from routeseq.llm.licenses import find_licenses
from routeseq.llm.near_duplicates import near_duplicates
from routeseq.llm.resampling import resample
from routeseq.llm.url_rules import judge
from routeseq.sources.paths import stored
from routeseq.sources.readers import read_table


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of ids and decoded text show that nothing was lost."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = bpe.encode(docs, tokenizer_path()).drop("text")
    return bpe.decode(ids, tokenizer_path()).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of the documents, by a checksum of the id, is held out of learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.learn(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
        "passages",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and give each record its place in the merged capture history.

    The pages carry no capture time, so their order stands in for it: one second per id.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    captured = F.date_format(F.timestamp_seconds(F.lit(1_700_000_000) + F.col("page_id") % 31_536_000), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    kept = warc.archive(pages.withColumn("captured", captured))
    records = stored(kept.drop("payload"), "archive_index")
    history = warc.capture_history(records).select("page_id", "range", "place")
    return records.join(history, "page_id").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "range", "place")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All personal data of every document: counts by kind and span lists, those of the rules as a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lists = pii.span_lists(pii.find_spans(docs))
    found = docs.select("doc_id").join(lists, "doc_id", "left").withColumn("spans", F.coalesce("spans", F.array()))
    rules = F.filter("spans", lambda s: s["rule"])
    names = F.array(*(F.lit(k) for k in pii.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(rules, lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(pii.KINDS, 1)]
    return found.select("doc_id", *counts, F.sha2(listed(rules), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document, at 85 percent of shared runs of three words; the first of each is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, width=3, similarity=0.85).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document, exactly or with edits of up to a fifth of its characters."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with how its wording differs from the usual one."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level BPE and the sentencepiece tokens of every document, and count the linked pairs of ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = alignment.align(docs, tokenizer_path(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.count_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by how much its words resemble the benchmark, and draw a tenth of those with 20 words or more."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), longest=1)


#: Whole domains with the languages that are exceptions to them.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host and path of every page's address, the rule that decides on it and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge(read_table(spark, data_dir, "pages"), rules)
