"""Where jobs keep what they write: tables, stream checkpoints and models.

Everything goes below the shared folder the cluster names in
``spark.checkpoint.dir``.  When a session has none, the folder falls back to a
``_tabstudy`` folder in the session's warehouse directory.  On a cluster a
warehouse on a local disk is refused, as each executor would write to its own.
Each run takes a fresh sub-folder, so a job never overwrites or removes what
another run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, written tables and checkpoints."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and (warehouse.startswith("file:") or ":" not in warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = warehouse.rstrip("/") + "/_tabstudy"
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a per-application sub-folder; use what it chose.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def sub_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    fs, p = _file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def table_state(spark: SparkSession, path: str) -> tuple:
    """Paths, sizes and times of a table's files, in sub-folders too: equal only while the table is unchanged."""
    fs, p = _file_system(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))
