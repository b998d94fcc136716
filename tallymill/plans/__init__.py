"""Batch jobs and reports, with one package per domain.

A job takes ``(spark, data_dir)`` and keyword parameters and returns a DataFrame. Jobs that write
output also take ``out_dir`` and return the written data. Each package's ``sql`` directory defines
the expected results in DuckDB SQL; the tests compare the jobs against those queries.
"""
