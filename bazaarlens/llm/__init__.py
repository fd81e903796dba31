"""Operators that turn a crawled corpus into training data.

Each module holds one operator that works on any table with the columns it
names: language identification, near-duplicate joins, exact repeat removal,
source mixing, sequence packing, quality scores, archives and vector search.
``jobs`` applies them to the tables of a corpus folder.
"""
