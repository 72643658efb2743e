"""Operators for preparing language-model training text: deduplication,
language and secret scans, quality, sharding, tokenising and packing.

Every operator takes DataFrames and column names and returns DataFrames;
``jobs`` wires them to a folder of input tables.
"""
