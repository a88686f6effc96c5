"""Versioned folders on any Hadoop-compatible file system.

Jobs write a complete new version into a fresh folder and publish it by
creating a small marker file last; readers only follow published markers.
Nothing is ever deleted or overwritten, so a run that stops half way leaves
an unpublished folder that no reader sees, and a rerun simply builds a new
version.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import SparkSession

from woodshop.session import ensure_checkpoint_dir


class Storage:
    """The few Hadoop file system calls the jobs need."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p):
        return p.getFileSystem(self.conf)

    def exists(self, path: str) -> bool:
        p = self._path(path)
        return self._fs(p).exists(p)

    def names(self, folder: str) -> list[str]:
        p = self._path(folder)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p))

    def read_text(self, path: str) -> str:
        p = self._path(path)
        stream = self._fs(p).open(p)
        reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        reader.close()
        return line or ""

    def delete_own(self, path: str) -> None:
        """Remove a folder this job wrote earlier in the same run (never a
        path that came from an argument, a setting or the data)."""
        p = self._path(path)
        self._fs(p).delete(p, True)

    def create_text(self, path: str, text: str) -> bool:
        """Create a small file; False when it already exists."""
        p = self._path(path)
        fs = self._fs(p)
        if fs.exists(p):
            return False
        out = fs.create(p, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        return True


def work_root(spark: SparkSession, name: str) -> str:
    """A job's folder inside the shared checkpoint folder of the session."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}"


def lasting_root(spark: SparkSession, name: str, source: str) -> str:
    """The folder that every run of a job over the same source shares, so that
    a later run continues where the last one ended."""
    return work_root(spark, f"{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}")


def new_version(root: str) -> str:
    """Name of a fresh version: sortable by time, unique by a random tail."""
    return f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    Storage(spark).create_text(f"{root.rstrip('/')}/_published/{version}", version)


def latest(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version, or None."""
    names = Storage(spark).names(f"{root.rstrip('/')}/_published")
    return f"{root.rstrip('/')}/versions/{names[-1]}" if names else None


def materialize(df, name: str = "step"):
    """Write `df` once into a fresh folder under the session's checkpoint
    folder and read it back: the result has no lineage to recompute, and the
    plan runs once (an eager checkpoint would run it twice)."""
    return materialize_at(df, name)[0]


def materialize_at(df, name: str = "step"):
    """As `materialize`, also returning the folder written."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/materialized/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path), path
