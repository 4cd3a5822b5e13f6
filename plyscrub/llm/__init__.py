"""Preparing text corpora for language-model training: near-duplicate and repeat
removal, language and toxicity labels, likelihood scores, token counts, benchmark
decontamination, source mixing, sharding and exact vector search.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions and,
beside it, the thin job that applies it to a folder of tables.
"""
