"""Platform files read back against the rows they were written from."""

from __future__ import annotations

import os

import numpy as np

from seastack.plans import observation_outputs as J
from seastack.plans.observation_jobs import platform_profiles_job, platform_summary
from seastack.sinks.platform_netcdf import DOUBLE_FILL, INT_FILL, netcdf_layout, write_platform_netcdf


def read_file(path):
    with open(path, "rb") as file:
        dims, about, variables = netcdf_layout(file)
        data = {}
        for name, (shape, kind, begin, _) in variables.items():
            file.seek(begin)
            count = int(np.prod(shape))
            data[name] = np.frombuffer(file.read(count * np.dtype(kind).itemsize), kind).reshape(shape)
        assert not file.read()
    return dims, about, data


def test_files_equal_their_rows(spark, odd_dir, scratch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)  # many blocks a platform
    try:
        report = {r.platform_id: r for r in J.sink_platform_netcdf(spark, odd_dir, f"{scratch}/files").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = platform_profiles_job(spark, odd_dir).toPandas()
    summary = platform_summary(spark, odd_dir).toPandas().set_index("platform_id")
    assert set(report) == set(rows.platform_id) == {n[:-3] for n in os.listdir(f"{scratch}/files") if n.endswith(".nc")}
    for platform, part in rows.groupby("platform_id"):
        part = part.sort_values(["time", "depth_level"])
        dims, about, data = read_file(f"{scratch}/files/{platform}.nc")
        times, levels = part.time.nunique(), part.depth_level.max() + 1
        assert dims == {"time": times, "depth_level": levels}
        seconds = part.time.drop_duplicates().astype("datetime64[us]").astype("int64") / 1e6
        assert data["time"].tolist() == seconds.tolist()
        kept = sorted(c for c in part.columns[3:] if part[c].notna().any())
        assert sorted(data) == sorted([*kept, "time", "depth_level"])
        for c in kept:
            fill = INT_FILL if c.endswith("_QC") else DOUBLE_FILL
            assert data[c].ravel().tolist() == part[c].astype(float).fillna(fill).tolist()
        filled = int(part[["TEMP", "PSAL", "DOX1", "CPHL"]].notna().sum().sum())
        assert tuple(report[platform]) == (platform, f"{platform}.nc", times, levels, kept, filled)
        assert about["doi"] == summary.doi[platform] and about["depth_max"][0] == summary.depth_max[platform]


def test_existing_folders_and_dry_runs(spark, small_dir, scratch):
    profiles, summary = platform_profiles_job(spark, small_dir), platform_summary(spark, small_dir)
    target = f"{scratch}/out"
    planned = write_platform_netcdf(profiles, summary, target, dry_run=True).collect()
    assert not os.path.exists(target)
    done = write_platform_netcdf(profiles, summary, target).collect()
    assert sorted(map(tuple, planned)) == sorted(map(tuple, done)) and done
    assert write_platform_netcdf(profiles, summary, target, skip_existing=True).count() == 0
    write_platform_netcdf(profiles, summary, target, overwrite=True)
    assert not os.path.exists(f"{target}_(1)")
    write_platform_netcdf(profiles, summary, target)
    assert sorted(os.listdir(target)) == sorted(os.listdir(f"{target}_(1)"))


def test_rows_are_written_once_as_blocks(spark, small_dir, scratch):
    """Encoded values go to the scratch folder, not the dense rows before them; a dry run leaves it alone."""
    root = spark.conf.get("spark.checkpoint.dir")

    def tables():
        return {folder for folder, _, names in os.walk(root) if "_SUCCESS" in names}

    before = tables()
    planned = J.sink_platform_netcdf(spark, small_dir, f"{scratch}/files", dry_run=True).count()
    assert planned and tables() == before
    assert J.sink_platform_netcdf(spark, small_dir, f"{scratch}/files").count() == planned
    written = tables() - before
    assert written and not [t for t in written if "TEMP" in spark.read.parquet(t).columns]
