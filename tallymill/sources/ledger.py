"""Constraint-checked inserts with a persistent audit ledger of each record's outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from tallymill.actions import cached, run_concurrently
from tallymill.operators.merge import flag_inserts, get_new_rows
from tallymill.sources.stored_table import StoredTable

INSERTED = "inserted"


def insert_with_ledger(
    table: StoredTable,
    ledger: StoredTable,
    records_df: DataFrame,
    refusal: Column,
    refusals: Sequence[str],
) -> dict[str, int]:
    """Insert the first valid record for each new key and return ledger row counts by outcome.

    The ledger's key identifies a record and defines arrival order. A record with a
    ``reject_reason`` or a duplicate key gets the outcome ``refusal``, one of ``refusals``.

    Each record is evaluated once, and its outcome is written to the ledger before the table
    changes. Reruns are therefore idempotent and insert only what an interrupted run missed.
    """
    key = table.spec.key
    was_inserted = col("outcome") == INSERTED
    ledger_df = ledger.read()
    existing_keys_df = (
        table.read().select(*key).union(ledger_df.filter(was_inserted).select(*key))
    )
    with cached(get_new_rows(ledger_df, records_df, ledger.spec.key)) as new_records_df:
        outcome = when(col("is_inserted"), INSERTED).otherwise(refusal)
        flagged_df = flag_inserts(
            existing_keys_df, new_records_df, key, ledger.spec.key
        )
        ledger.append(flagged_df.withColumn("outcome", outcome))

    ledger_df = ledger.read()
    counts = [
        count_if(col("outcome") == name).alias(name) for name in (INSERTED, *refusals)
    ]
    metrics, _ = run_concurrently(
        table.spark,
        ledger_df.agg(*counts).first,
        lambda: table.insert_new(ledger_df.filter(was_inserted)),
    )
    return metrics.asDict()
