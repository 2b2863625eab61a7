"""Preparation of text corpora for training: filters, deduplication, extraction, tokenizing and archives."""
