"""Publishing results: temporary views for SQL users and full-refresh mart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL under ``name`` for the life of the session."""
    df.createOrReplaceTempView(name)
    return df


def mart_path(target: str, subject: str, name: str) -> str:
    return f"{target.rstrip('/')}/{subject}/{name}"


def write_mart(
    df: DataFrame,
    target: str,
    subject: str,
    name: str,
    *,
    partition_by: list[str] | None = None,
) -> str:
    """Replace a mart with ``df`` (full overwrite) under ``target/subject/name``; return the path.

    The overwrite replaces every file of the mart, so a rerun after a stop can never leave
    rows of an earlier run or rows twice. Parquet keeps column pruning and filter pushdown for
    readers; ``partition_by`` (for example the business month) adds partition pruning.
    """
    path = mart_path(target, subject, name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (never an input path)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def read_or_create_marker(spark: SparkSession, path: str, value: str) -> str:
    """Text of the marker file at ``path``, writing ``value`` there first if it is absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        out = fs.create(p, False)
        out.write(bytearray(value.encode()))
        out.close()
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
    text = reader.readLine()
    reader.close()
    return text.strip()
