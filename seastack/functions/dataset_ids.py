"""Full dataset ids: '<name>[_<YYYYMM>][--ext--<part>]'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_MARK = "--ext--"
DEFAULT = "default"
_VERSIONED = r"^(.*)_(\d{6})$"


def split_dataset_id(c: Column) -> Column:
    """Struct (dataset_id, version, part) of a full dataset id."""
    has_part = F.instr(c, PART_MARK) > 0
    rest = F.when(has_part, F.substring_index(c, PART_MARK, 1)).otherwise(c)
    part = F.when(
        has_part, c.substr(F.instr(c, PART_MARK) + F.lit(len(PART_MARK)), F.length(c))
    )
    versioned = rest.rlike(_VERSIONED)
    return F.struct(
        F.when(versioned, F.regexp_extract(rest, _VERSIONED, 1))
        .otherwise(rest)
        .alias("dataset_id"),
        F.when(versioned, F.regexp_extract(rest, _VERSIONED, 2))
        .otherwise(F.lit(DEFAULT))
        .alias("version"),
        F.coalesce(part, F.lit(DEFAULT)).alias("part"),
    )
