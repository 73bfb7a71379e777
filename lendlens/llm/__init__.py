"""Prepare text corpora for training: filtering, deduplication, packing, sharding and search.

Nothing else in the library depends on this subpackage.
"""
