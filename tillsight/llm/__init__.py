"""Preparing text corpora for language-model training: clean, score, deduplicate, count and mix.

Every operator takes DataFrames and returns DataFrames; see the module of each for its method,
its parameters and what it returns for nulls, empty texts and repeated rows.
"""
