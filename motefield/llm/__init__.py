"""Corpus preparation for language model training: filtering, deduplication, mixing, formatting and sharding.

Operators take DataFrames and input column names. Row-level operators return their input with output columns added,
overwriting any existing columns of the same name. All other columns pass through unchanged.
"""
