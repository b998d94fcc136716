"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its tasks run Python on the executors, so on a
cluster each executor needs the library and its ``llm`` extra.
"""
