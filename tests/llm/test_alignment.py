"""Token alignment against a plain loop over tokens, odd texts included."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from pyspark.sql import functions as F

from routeseq.llm import alignment, corpus_tables
from tests.conftest import data_dir, spark


def plain_alignment(texts):
    """Groups and links of each text, one token at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    signs = {s: b for b, s in alignment_bytes().items()}
    found = []
    for text in texts:
        a = one.encode(f" {text or ''}", add_special_tokens=False)
        b = other.encode(text or "")
        bytes_a = [bytes(signs[c] for c in t) for t in a.tokens]
        bytes_b = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, other.id_to_piece(b))]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found.append([])
            continue
        groups, i, j, x, y = [], 0, 0, 0, 0
        while i < len(a.ids):
            group, i, j, x, y = ([a.ids[i]], [b[j]]), i + 1, j + 1, x + len(bytes_a[i]), y + len(bytes_b[j])
            while x != y:
                if x < y:
                    group[0].append(a.ids[i])
                    x, i = x + len(bytes_a[i]), i + 1
                else:
                    group[1].append(b[j])
                    y, j = y + len(bytes_b[j]), j + 1
            groups.append(group)
        found.append(groups)
    return found


def alignment_bytes():
    """The sign by which a byte-level vocabulary shows each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}


def expected_rows(texts):
    groups = plain_alignment(texts)
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    docs = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), n in docs.items():
        best[a] = max(n, best.get(a, 0))
    rows = []
    for g, found in zip(groups, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        rows.append((
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
            sum(n for (a, b), n in found.items() if docs[a, b] == best[a]), sum(n * docs[pair] for pair, n in found.items()), text,
        ))
    return rows


def test_odd_texts_align_as_token_by_token(spark, monkeypatch):
    # Invented texts: blanks at the ends, signs outside the vocabularies, names of special tokens, and repeats.
    texts = [
        None, "", " ", "  ", "a ", " a", "it's  two   words", "tabs\tand\nlines\r\n", "<|endoftext|> </s><s>", "日本語のテキスト 😀é​", "x" * 30_000,
        "▁ sign of a blank", "nul \x00 sign", "the same text", "the same text", "=" * 999 + " " * 77 + "end", "१२३ ٣٤", "ﬁ ½ é",
    ]
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 40)  # several blocks, so that pairs are counted across them
    docs = spark.createDataFrame([(i if i else None, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, block int, groups string")
    aligned = alignment.align(docs.repartition(3), corpus_tables.tokenizer_path(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    from routeseq.sources.paths import stored

    found = {r.doc_id or 0: r for r in alignment.count_links(stored(aligned, "aligned")).collect()}
    assert len(found) == len(texts)
    for i, row in enumerate(expected_rows(texts)):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == row, texts[i]


def test_empty_table_aligns_to_no_rows(spark):
    from routeseq.sources.paths import stored

    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align(docs, corpus_tables.tokenizer_path(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert alignment.count_links(stored(aligned, "aligned")).count() == 0


def test_all_documents_align_as_token_by_token(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: r for r in corpus_tables.token_alignment(spark, folder).collect()}
    for doc, row in zip(docs, expected_rows([d.text for d in docs])):
        r = found[doc.doc_id]
        digest = hashlib.sha256(row[6].encode()).hexdigest() if row[6] else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == (*row[:6], digest)
