"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. Other columns are never read
implicitly: operators that return whole rows pass them through, overwriting only those that share a
name with an output column. Empty input produces an empty DataFrame with the usual output schema.

A *word* is a maximal run of characters other than the space and U+0009 to U+000D. Texts are always
processed whole, so a task needs memory in proportion to its longest text.
"""
