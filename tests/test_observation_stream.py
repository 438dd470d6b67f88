"""Daily statistics from a stream: late rows, repeated deliveries and restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pandas as pd

from seastack.streaming import statistics as S

DAY = 86_400.0


def deliver(spark, folder, rows):
    """Append made-up observations (seq, platform, variable, time, value, flag) as one more delivery."""
    full = [(s, "d", p, "PF", v, t, 0.0, 0.0, -1.0, 1.0, False, x, q) for s, p, v, t, x, q in rows]
    spark.createDataFrame(full, S.OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def current(spark, work):
    return {tuple(r)[:7]: r.last_time for r in S.current_statistics(spark, work).collect()}


def test_late_and_repeated_rows_correct_their_day(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    first = [
        (1, "A___PF", "TEMP", 10 * DAY, 2.0, 1), (2, "A___TS", "TEMP", 10 * DAY + 5.25, 4.0, 2),
        (3, "A___PF", "TEMP", 11 * DAY - 0.5, 99999.0, 1), (4, "A___PF", "TEMP", 10 * DAY, float("nan"), 1),
        (5, "A___PF", "TEMP", 10 * DAY, None, 1), (6, "A___PF", "TEMP", 10 * DAY, 9.0, 4), (7, "A___PF", "TEMP", 10 * DAY, 9.0, None),
        (1, "A___PF", "TEMP", 10 * DAY, 2.0, 1),
    ]
    deliver(spark, feed, first)
    S.update_statistics(spark, feed, work)
    day = dt.date(1970, 1, 11)
    assert current(spark, work) == {("A", "TEMP", day, 2, 2.0, 4.0, 3.0): dt.datetime(1970, 1, 11, 0, 0, 5, 250000)}

    deliver(spark, feed, first[:2] + [(8, "A___PF", "TEMP", 20 * DAY, 1.0, 1)])
    S.update_statistics(spark, feed, work)
    deliver(spark, feed, [(9, "A___PF", "TEMP", 10 * DAY + 1, -3.0, 1), first[0]])
    S.update_statistics(spark, feed, work)
    S.update_statistics(spark, feed, work)
    assert set(current(spark, work)) == {
        ("A", "TEMP", day, 3, -3.0, 4.0, 1.0), ("A", "TEMP", dt.date(1970, 1, 21), 1, 1.0, 1.0, 1.0)
    }


def test_a_run_that_failed_halfway_is_repeated(spark, scratch):
    """The last batch's commit mark is lost, as if the run had stopped before it: the batch runs again."""
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    for i in range(3):
        deliver(spark, feed, [(i, "B___PF", "PSAL", i * DAY / 2, float(i), 1)])
    S.update_statistics(spark, feed, work, max_files_per_batch=1)
    want = current(spark, work)
    commits = f"{work}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    S.update_statistics(spark, feed, work, max_files_per_batch=1)
    assert current(spark, work) == want and len(want) == 2


def test_matches_one_pass_over_the_table(spark, scratch, odd_dir):
    rows = pd.read_parquet(os.path.join(odd_dir, "observations.parquet")).drop_duplicates("seq")
    kept = rows[rows.value_qc.isin([1, 2]) & rows.value.notna() & (rows.value != 99999)]
    groups = defaultdict(list)
    for r in kept.itertuples():
        groups[r.entity_id.split("___")[0], r.variable, dt.date(1970, 1, 1) + dt.timedelta(days=int(r.time // DAY))].append(r.value)
    S.update_statistics(spark, f"{odd_dir}/observations*.parquet", scratch)
    got = {(r.platform_id, r.variable, r.day): r for r in S.current_statistics(spark, scratch).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        r = got[key]
        assert (r.observations, r.value_min, r.value_max) == (len(values), min(values), max(values))
        assert abs(r.value_mean - sum(values) / len(values)) < 1e-8
