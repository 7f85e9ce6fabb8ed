"""Writing and re-reading tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Used where a job both writes a product and returns it: the result is
    computed once, the lineage is cut at a durable table, and a lost executor
    costs a re-read instead of a recomputation of the whole job.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_lines(lines: Column | str, df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write one text line per row to a new folder; an existing folder is an error.

    ``single_file`` keeps a small ordered report in one file (the rows of a
    top-k result); large outputs keep the partitioning they have.
    """
    out = df.select(F.col(lines) if isinstance(lines, str) else lines.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def write_ordered_lines(line: Column, df: DataFrame, order: list, path: str) -> None:
    """Write lines in a global order: a range sort, one file per range, part names in order."""
    df.orderBy(*order).select(line.alias("value")).write.mode("errorifexists").text(path)


def timestamped(path: str) -> str:
    """``path`` with a UTC time stamp appended, for outputs that must never overwrite each other."""
    import datetime as dt

    return f"{path.rstrip('/')}-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d-%H%M%S-%f')}"


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files under ``path`` (hidden and marker files skipped)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    iterator = fs.listFiles(hpath, True)
    while iterator.hasNext():
        name = iterator.next().getPath().getName()
        if not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_table(spark: SparkSession, base: str, name: str, partitions: int | None = None) -> DataFrame:
    """One table of a folder of Parquet tables, ``<base>/<name>.parquet``.

    ``partitions`` deals the rows to so many tasks, for a table stored as a few
    row groups whose parsing would otherwise use as few cores.
    """
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return df.repartition(partitions) if partitions else df


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``, hidden ones left out; none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    names = [entry.getPath().getName() for entry in found if entry.isDirectory()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


_TEXT = "org.apache.hadoop.io.Text"
#: Bytes of keys and values that one sequence file takes, roughly.
PAIR_FILE_BYTES = 128_000_000


def write_pairs(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write two string columns as Hadoop sequence files of text pairs, few and of similar size; NULL becomes empty.

    Only the RDD API has this format, so the rows pass through Python.
    """
    pairs = df.select(*(F.coalesce(c, F.lit("")) for c in (key, value)))
    size = pairs.agg(F.sum(sum(F.octet_length(c) for c in pairs.columns))).first()[0] or 0
    pairs.repartition(1 + size // PAIR_FILE_BYTES).rdd.map(tuple).saveAsSequenceFile(path)


def read_pairs(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """The text pairs of a folder of sequence files."""
    rows = spark.sparkContext.sequenceFile(path, _TEXT, _TEXT)
    return spark.createDataFrame(rows, f"`{key}` string, `{value}` string", verifySchema=False)
