"""Corpus preparation for language model training: scoring, filtering, deduplication, mixing and tokenisation.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. The ``with_...`` operators return one
row per input row, including duplicates, and preserve the input columns, overwriting any that share a name with an
output column. Null text is treated as empty, and an empty input produces an empty result.
"""
