"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of texts: decontamination against a
benchmark, quality rules, near-duplicate groups, secret scans, language
identification, subword encoding, sequence scoring, web archives, and removal of
repeated lines and passages.
"""
