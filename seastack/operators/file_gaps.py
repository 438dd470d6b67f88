"""Days for which a folder of daily files has none."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def file_gaps(listing: DataFrame) -> DataFrame:
    """(folder, first_missing, last_missing, days) for each run of missing days between two daily files.

    A file belongs to the '<product>/<dataset>_<version>' folder of its path, and to the day of the
    first run of eight digits in its name that is a date. Other files are ignored.
    """
    name = F.substring_index("filename", "/", -1)
    runs = F.regexp_extract_all(name, F.lit(r"(?<![0-9])([0-9]{4})([0-9]{2})([0-9]{2})(?![0-9])"), 0)
    dates = F.transform(runs, lambda r: F.concat_ws("-", r.substr(1, 4), r.substr(5, 2), r.substr(7, 2)).try_cast("date"))
    days = (
        listing.select(
            F.regexp_extract("filename", "^s3://[^/]+/native/([^/]+/[^/]+)/", 1).alias("folder"),
            F.get(F.filter(dates, lambda d: d.isNotNull()), F.lit(0)).alias("day"),
        )
        .where("folder <> '' and day is not null").distinct()
    )
    following = F.lead("day").over(Window.partitionBy("folder").orderBy("day"))
    return days.withColumn("next", following).where("datediff(next, day) > 1").select(
        "folder", F.date_add("day", 1).alias("first_missing"), F.date_sub("next", 1).alias("last_missing"),
        (F.date_diff("next", "day") - 1).cast("bigint").alias("days"),
    )
