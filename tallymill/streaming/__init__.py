"""Streaming jobs that update stored tables as files are added to an input table's directory.

Each job processes the available files and returns the stored result, or keeps running if given a
trigger interval (``every="1 minute"``). Spark may replay a micro-batch after a restart, so every
write in this package is idempotent.
"""
