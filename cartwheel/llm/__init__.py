"""Operators that prepare text and vectors for language-model training.

Deduplication of lines, passages, byte strings and whole documents, quality
rules, personal-data spans, source mixing, sequence packing, sharding and
nearest-neighbour search. Nothing outside this subpackage imports it.
"""
