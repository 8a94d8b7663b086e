"""The text archive as written by Spark: one payload per line, in topic/day folders.

Folders are Spark partitions, `<root>/topic=<topic>/day=<yy-mm-dd>/`, so a
reader that filters on topic or day prunes whole folders.

A payload may hold line breaks. Each is written as the record separator (U+001E)
and an 'n', and a record separator of the payload's own as itself and an 'e', so a
payload is always one line and reads back unchanged. Others are written as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.sinks.keyed import KeyedTable

# Lines end in '\n' only, so a payload's own '\r' survives a round trip.
LINE_SEPARATOR = "\n"
_MARK = "\x1e"


def one_line(payload: Column) -> Column:
    """A payload as one line of text."""
    marked = F.replace(payload, F.lit(_MARK), F.lit(f"{_MARK}e"))
    return F.replace(marked, F.lit(LINE_SEPARATOR), F.lit(f"{_MARK}n"))


def original_payload(line: Column) -> Column:
    """The payload that `one_line` wrote as this line."""
    broken = F.replace(line, F.lit(f"{_MARK}n"), F.lit(LINE_SEPARATOR))
    return F.replace(broken, F.lit(f"{_MARK}e"), F.lit(_MARK))

ARCHIVE_FOLDER_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)


def write_archive(lines: DataFrame, root: str, mode: str = "append") -> None:
    """Write (topic, day, line) rows as text files below root, one folder per topic and day."""
    lines.select(one_line(F.col("line")).alias("value"), "topic", "day").write.mode(mode).option(
        "lineSep", LINE_SEPARATOR
    ).partitionBy("topic", "day").text(root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Lines of an archive written by `write_archive`, with topic, day and file path."""
    rows = (
        spark.read.schema(ARCHIVE_FOLDER_SCHEMA)
        .option("lineSep", LINE_SEPARATOR)
        .option("basePath", root)
        .text(root)
    )
    return rows.select(
        "topic", "day", original_payload(F.col("value")).alias("line"), F.col("_metadata.file_path").alias("file")
    )


def compact_archive(spark: SparkSession, root: str, out_root: str) -> None:
    """Rewrite every topic/day folder of an archive as one file below out_root.

    All lines of a folder go to one task, so each folder gets exactly one file;
    lines are not changed, dropped or added.
    """
    rows = read_archive(spark, root)
    rows = rows.repartition("topic", "day").select("topic", "day", one_line(F.col("line")))
    rows.write.mode("overwrite").option("lineSep", LINE_SEPARATOR).option("maxRecordsPerFile", 0).partitionBy("topic", "day").text(out_root)


def replace_archive(lines: DataFrame, root: str, version: int) -> None:
    """Write a whole new archive (topic, day, line, added) next to the older ones below root.

    Readers change over to it once all its files are complete.
    """
    table = KeyedTable(root, key=[])
    marked = lines.select(one_line(F.col("line")).alias("value"), "topic", "day", "added")
    marked.write.mode("overwrite").option("lineSep", LINE_SEPARATOR).partitionBy("topic", "day", "added").text(table.version_path(version))


def read_replaced_archive(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the newest complete archive written by `replace_archive`."""
    table = KeyedTable(root, key=[])
    path = table.version_path(table.committed_versions(spark)[-1])
    rows = spark.read.schema("value string, topic string, day string, added boolean").option("lineSep", LINE_SEPARATOR).text(path)
    return rows.select("topic", "day", original_payload(F.col("value")).alias("line"), "added")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def data_files(spark: SparkSession, root: str) -> list[str]:
    """Paths of the data files below root (Spark's markers and hidden files excluded)."""
    hpath, fs = _fs(spark, root)
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            found.append(status.getPath().toString())
    return found


def swap_in_compacted(spark: SparkSession, root: str, compacted_root: str, replaced: list[str]) -> None:
    """Move each compacted file into its folder below root, then remove the replaced files.

    The replaced files are removed only after every compacted file is in place,
    so a reader never sees a folder with neither.
    """
    _, fs = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    base = compacted_root.rstrip("/")
    for path in data_files(spark, compacted_root):
        rel = path[path.index(base.split(":")[-1]) + len(base.split(":")[-1]) :].lstrip("/")
        target = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{rel}")
        fs.mkdirs(target.getParent())
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(path), target):
            raise RuntimeError(f"could not move compacted file {path}")
    for path in replaced:
        fs.delete(jvm.org.apache.hadoop.fs.Path(path), False)
