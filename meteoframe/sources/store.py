"""Table writes that are safe to rerun and to restart after a stop.

* ``write_partitioned_by_month`` overwrites only the (year, month) partitions
  present in its input, so a rerun over the same input leaves the same table.
* ``append_new_lines`` appends only rows whose key is not yet stored.  Each
  run writes into a staging folder and publishes it with one directory
  rename, so a stopped run leaves nothing visible and a restart neither loses
  nor doubles rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; fails when nothing is there."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(path)
    return fs.getFileStatus(p).isDirectory()


def _published_batches(spark: SparkSession, table: str) -> bool:
    fs, p, _ = _fs(spark, table)
    if not fs.exists(p):
        return False
    return any(s.getPath().getName().startswith("batch=") for s in fs.listStatus(p))


def read_batches(spark: SparkSession, table: str, schema, with_partitions: bool = False) -> DataFrame:
    """The published rows of an append-only table, or an empty frame before the first run.

    Folders of batches that never finished publishing are not read.
    """
    if not _published_batches(spark, table):
        return spark.createDataFrame([], schema)
    if with_partitions:
        return spark.read.option("basePath", table).parquet(f"{table}/batch=*")
    return spark.read.schema(schema).parquet(f"{table}/batch=*")


def append_new_rows(df: DataFrame, table: str, key, schema, batch_name: str | None = None,
                    null_safe: bool = False, prune_col: str | None = None, tasks: int | None = None) -> bool:
    """Append rows of ``df`` whose ``key`` is not stored yet (all rows when ``key`` is None),
    as one published batch folder.

    The rows are written to a staging folder that this call creates under the
    table's folder and renamed to ``batch=<name>`` once complete, so readers
    never see a partial batch.  With ``batch_name`` (a stream's batch id) a
    batch that was already published is skipped, which makes replays after a
    restart harmless.  ``null_safe`` matches NULL key values to NULL;
    ``prune_col`` names a column the stored rows are partitioned by, so only
    the partitions holding the new rows' values are read for the comparison,
    and ``tasks`` says how many tasks write them (by default Spark decides by their size).
    Returns whether a batch was published.
    """
    spark = df.sparkSession
    batch = batch_name or uuid.uuid4().hex
    fs, _, jvm = _fs(spark, table)
    dst = jvm.org.apache.hadoop.fs.Path(f"{table}/batch={batch}")
    if fs.exists(dst):
        return False
    if key is None:
        new = df
    else:
        new = _unseen(df, table, list(key), schema, null_safe, prune_col)
    staging = f"{table}/_staging/{batch}-{uuid.uuid4().hex[:8]}"
    if prune_col is not None:
        # Few files for each value, and several tasks for one with many rows.  Range limits need a first pass over the rows, sizes don't.
        new = new.repartitionByRange(tasks, prune_col, F.xxhash64(*new.columns)) if tasks else new.hint("rebalance", prune_col)
    writer = new.write.mode("errorifexists")
    if prune_col is not None:
        writer = writer.partitionBy(prune_col)
    writer.parquet(staging)
    fs, src, jvm = _fs(spark, staging)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging}")
    return True


def _unseen(df: DataFrame, table: str, key, schema, null_safe: bool, prune_col) -> DataFrame:
    spark = df.sparkSession
    rows = df.dropDuplicates(key)
    if not _published_batches(spark, table):
        return rows
    stored = read_batches(spark, table, schema, with_partitions=prune_col is not None)
    if prune_col is not None:
        values = [r[0] for r in rows.select(prune_col).distinct().collect()]
        stored = stored.where(F.col(prune_col).isin(values))
    stored = stored.select(*key)
    if null_safe:
        a, b = rows.alias("a"), stored.alias("b")
        cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in key]
        new = a.join(b, cond, "left_anti")
    else:
        new = rows.join(stored, key, "left_anti")
    return new


def publish_snapshot(df: DataFrame, table: str, version: int) -> bool:
    """Publish the full content of a small result as version ``version`` (skipped if already published)."""
    return append_new_rows(df, table, None, df.schema, batch_name=f"{version:012d}")


def read_latest_snapshot(spark: SparkSession, table: str, schema=None, before: int | None = None) -> DataFrame:
    """The newest published version of a snapshot table, or the newest one below version ``before``.

    Without such a version the result is empty with ``schema``.
    """
    fs, p, _ = _fs(spark, table)
    names = []
    if fs.exists(p):
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("batch="))
        if before is not None:
            names = [n for n in names if n < f"batch={before:012d}"]
    if not names:
        if schema is None:
            raise FileNotFoundError(f"no published snapshot in {table}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table}/{names[-1]}")


def _published_versions(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, f"{path}/published")
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def publish_tables(tables: dict[str, DataFrame], path: str) -> None:
    """Replace several tables under ``path`` together.

    The tables are written to a new folder, and one small file that names it then makes them the current ones, so readers
    always find tables of the same run.  When two runs publish at once, one of them fails.
    """
    spark = next(iter(tables.values())).sparkSession
    version = f"{int((_published_versions(spark, path) or ['0'])[-1]) + 1:012d}"
    folder = f"{version}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{path}/versions/{folder}/{name}")
    fs, marker, jvm = _fs(spark, f"{path}/published/{version}")
    out = fs.create(marker, False)
    out.write(bytearray(folder.encode()))
    out.close()


def published_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table that ``publish_tables`` wrote last."""
    versions = _published_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no published tables in {path}")
    folder = spark.read.text(f"{path}/published/{versions[-1]}").first()[0]
    return spark.read.parquet(f"{path}/versions/{folder}/{name}")


def write_partitioned_by_month(df: DataFrame, path: str, date_col: str = "obs_date") -> None:
    """Write ``df`` partitioned by year and month, replacing only the partitions it contains.

    Rows are range-partitioned by date and station first, so each task writes
    a contiguous stretch of dates - few files per partition - and a large
    month, also a large day, is split over several tasks.
    """
    spark = df.sparkSession
    out = df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (out.repartitionByRange(n, date_col, "station_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))
