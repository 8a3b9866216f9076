"""Writers: partitioned tables, built-at stamps and versioned tables.

Parquet has no MERGE, so every table that is updated in place is kept as a
sequence of versions under one folder: a job reads the current version and
writes the next one, and a version becomes current only once its write has
completed (its `_SUCCESS` marker exists). Nothing ever overwrites the version
being read, and a failed job leaves the previous version current.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version="


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's `spark.checkpoint.dir`.

    The folder must be visible to every executor (HDFS, object store, shared mount);
    the session that starts the job is responsible for setting it.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def files_state(spark: SparkSession, path: str) -> int:
    """A number that changes when files under a folder are added, removed or written again."""
    fs, p, _ = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(found)))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write Parquet partitioned by the given columns and sorted within files.

    Rows are clustered by the partition columns first so each task writes few files; Spark
    splits a large partition value among tasks and joins small ones. They are then sorted so
    Parquet min/max statistics prune reads on the sort columns.
    """
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_by or partition_by:
        out = out.sortWithinPartitions(*((partition_by or []) + (sort_by or [])))
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def with_built_at(df: DataFrame, built_at=None) -> DataFrame:
    """Stamp every row with the build time (a fixed value if given, else now)."""
    ts = F.lit(built_at).cast("timestamp") if built_at is not None else F.current_timestamp()
    return df.withColumn("built_at", ts)


def list_versions(spark: SparkSession, base: str) -> list[int]:
    """Completed versions of a versioned table, ascending."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def current_version_path(spark: SparkSession, base: str) -> str | None:
    versions = list_versions(spark, base)
    if not versions:
        return None
    return f"{base.rstrip('/')}/{VERSION_PREFIX}{versions[-1]:08d}"


def read_current(spark: SparkSession, base: str, empty: DataFrame | None = None) -> DataFrame | None:
    """Read the current version of a versioned table, or `empty` when none exists yet."""
    path = current_version_path(spark, base)
    if path is None:
        return empty
    return spark.read.parquet(path)


def write_next_version(
    df: DataFrame,
    base: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> str:
    """Write `df` as the next version of a versioned table and return its path.

    The new version only becomes current when its write completes, so readers of
    the previous version are never disturbed and a failed write changes nothing.
    """
    spark = df.sparkSession
    versions = list_versions(spark, base)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{base.rstrip('/')}/{VERSION_PREFIX}{nxt:08d}"
    write_table(df, path, partition_by=partition_by, sort_by=sort_by, mode="errorifexists")
    return path


def published(spark: SparkSession, base: str) -> dict[str, str]:
    """The current path of each table that was published together with others under `base`."""
    manifest = read_current(spark, f"{base.rstrip('/')}/manifest")
    return {} if manifest is None else {row["table_name"]: row["path"] for row in manifest.collect()}


def publish(spark: SparkSession, base: str, tables: dict[str, DataFrame], layouts: dict[str, dict] | None = None) -> dict[str, str]:
    """Write several tables and make them all current in one step; returns the paths of all published tables.

    Readers find tables through the manifest, which is written last. If any write fails, or
    another job has published meanwhile, every table stays as it was. `layouts` holds options of
    `write_table` by table name.
    """
    base = base.rstrip("/")
    version = max(list_versions(spark, f"{base}/manifest"), default=0) + 1
    paths = published(spark, base)
    for name, df in tables.items():
        paths[name] = f"{base}/{name}/build={uuid.uuid4().hex[:12]}"
        write_table(df, paths[name], mode="errorifexists", **(layouts or {}).get(name, {}))
    manifest = spark.createDataFrame(sorted(paths.items()), "table_name string, path string").coalesce(1)
    write_table(manifest, f"{base}/manifest/{VERSION_PREFIX}{version:08d}", mode="errorifexists")
    return paths


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that runs inside, as soon as it ends.

    Otherwise they stay on the executors' disks until the session happens to collect garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def cut_lineage(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    Used between stages of long jobs so a lost executor re-reads a written table
    instead of recomputing the whole chain. What was shuffled to make it is removed.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with shuffles_removed(spark):
        df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.parquet(path)
