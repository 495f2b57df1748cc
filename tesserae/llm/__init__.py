"""Preparing text corpora for training language models.

Every operator takes and returns DataFrames. They cover language identification,
quality rules, near-duplicate detection, source mixing, tokenisation, main-text
extraction, web archives, nearest neighbours, language-model scoring, chat formatting,
collocations, whitened embeddings and the removal of repeated lines.
"""
