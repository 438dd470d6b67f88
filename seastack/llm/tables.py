"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastack.session import scratch_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    The lineage ends there: a lost executor costs a read of the files, not the plan behind them.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Tables of up to this many rows are sent to all tasks; larger ones are joined by key.
SMALL_ROWS = 1_000_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """Mark a written table of a few narrow columns for sending to all tasks, if its row count allows."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def hash_share(key: str, rows: int, total: int) -> Column:
    """A filter on the hash of `key` that passes somewhat more than `rows` of `total` rows.

    Put before a sort with a limit, it keeps each partition from sending `rows` rows to the driver.
    """
    share = min(1.0, (1.2 * rows + 1000) / max(1, total))
    return F.xxhash64(key) <= F.lit(min(int(share * 2**64) - 2**63, 2**63 - 1))
