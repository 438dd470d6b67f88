"""Copying planned files in parallel, keeping their modification times.

Each Spark task copies the files of its partition with `pyarrow.fs`, which
reads and writes local paths, HDFS and object stores alike. A file is copied
to a temporary name beside its target and renamed into place, so a task
that is lost and rerun never leaves a half-written file under the final name.
Local targets get the modification time of their source. A local target that already has
the size and time of its source is left as it is, so a run that was stopped halfway goes on where it
ended; other stores can't keep the time and copy again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COPY_RESULT = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def rewrite_prefix(column, mapping: dict[str, str]):
    """Replace a leading prefix (e.g. 's3://bucket/') by another root."""
    out = column
    for old, new in mapping.items():
        out = F.when(out.startswith(old), F.concat(F.lit(new), out.substr(len(old) + 1, 1 << 30))).otherwise(out)
    return out


def copy_files(plan: DataFrame, dry_run: bool = False) -> DataFrame:
    """Copy `source` to `target` for each row of `plan`.

    `plan` has columns source, target, status (the planned status, copied
    unless it is IGNORED or DELETED) and last_modified_datetime. Returns one
    row per input row with the final status and any error text.
    """

    def copy_batches(batches):
        import os
        import uuid

        import pandas as pd
        from pyarrow import fs as pafs

        def open_fs(uri):
            if "://" in uri:
                return pafs.FileSystem.from_uri(uri)
            return pafs.LocalFileSystem(), os.path.abspath(uri)

        for pdf in batches:
            out = []
            for src, dst, status, mtime in zip(
                pdf["source"], pdf["target"], pdf["status"], pdf["last_modified_datetime"]
            ):
                if status in ("IGNORED", "DELETED") or dry_run or src is None:
                    out.append((src, dst, status, None))
                    continue
                try:
                    sfs, spath = open_fs(src)
                    dfs, dpath = open_fs(dst)
                    local = isinstance(dfs, pafs.LocalFileSystem) and mtime is not None and not pd.isna(mtime)
                    t = pd.Timestamp(mtime).timestamp() if local else None
                    there = dfs.get_file_info(dpath)
                    if local and there.is_file and abs(os.stat(dpath).st_mtime - t) < 0.001 and there.size == sfs.get_file_info(spath).size:
                        out.append((src, dst, status, None))
                        continue
                    parent = dpath.rsplit("/", 1)[0]
                    dfs.create_dir(parent, recursive=True)
                    tmp = f"{parent}/.{uuid.uuid4().hex}.part"
                    with sfs.open_input_stream(spath) as r, dfs.open_output_stream(tmp) as w:
                        while True:
                            chunk = r.read(8 << 20)
                            if not chunk:
                                break
                            w.write(chunk)
                    if local:
                        os.utime(tmp, (t, t))
                    dfs.move(tmp, dpath)
                    out.append((src, dst, status, None))
                except Exception as exc:  # the status reports it; other files go on
                    out.append((src, dst, "ERROR", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["source", "target", "status", "error"])

    return plan.select("source", "target", "status", "last_modified_datetime").mapInPandas(
        copy_batches, COPY_RESULT
    )


def delete_files(paths: DataFrame, dry_run: bool = False) -> DataFrame:
    """Delete the files in column `target`; returns a status per file."""

    def delete_batches(batches):
        import os

        import pandas as pd
        from pyarrow import fs as pafs

        for pdf in batches:
            out = []
            for dst in pdf["target"]:
                if dry_run:
                    out.append((None, dst, "DELETED", None))
                    continue
                try:
                    if "://" in dst:
                        fs, p = pafs.FileSystem.from_uri(dst)
                    else:
                        fs, p = pafs.LocalFileSystem(), os.path.abspath(dst)
                    fs.delete_file(p)
                    out.append((None, dst, "DELETED", None))
                except Exception as exc:  # reported per file
                    out.append((None, dst, "ERROR", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["source", "target", "status", "error"])

    return paths.select("target").mapInPandas(delete_batches, COPY_RESULT)
