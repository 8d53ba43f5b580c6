"""Text corpus preparation for language model training: filtering, deduplication, scoring, packing.

Nothing else in the library imports this package.
"""
