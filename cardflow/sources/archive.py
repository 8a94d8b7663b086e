"""The raw text archive of a topic: one payload per line, in topic/day folders.

Archive lines are handled as rows (file_path, line_no, line), file_path being
the path below the archive root ('card-auth/26-03-05/landed.n000.1772...').
They come either from a folder of text files (`read_archive_tree`) or from a
table that already holds them in that shape (`read_archive_lines`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.session import run_dir
from cardflow.sinks.files import write_table

UNFINISHED_SUFFIX = ".tmp"

ARCHIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Archive lines stored as a table (file_path, line_no, line)."""
    return spark.read.parquet(path).select("file_path", "line_no", "line")


def path_segment(file_path: Column, index: int) -> Column:
    """The index-th folder of a relative path (1-based)."""
    return F.split_part(file_path, F.lit("/"), F.lit(index))


def folder_value(segment: Column) -> Column:
    """What a folder stands for: its name, or the value of a folder named `column=value`."""
    return F.regexp_replace(segment, "^[A-Za-z_]+=", "")


def folder_of(file_path: Column) -> Column:
    """The path up to, not including, its last '/'."""
    return F.regexp_extract(file_path, r"^(.*)/[^/]*$", 1)


def is_finished(file_path: Column) -> Column:
    """Files still open, or left behind by a crashed agent, end in .tmp."""
    return ~file_path.endswith(UNFINISHED_SUFFIX)


def is_blank(line: Column) -> Column:
    """Empty or white space only."""
    return F.trim(line, F.lit(" \t\n\x0b\f\r")) == F.lit("")


def select_archive_files(
    lines: DataFrame,
    topic: str | None = None,
    days: list[str] | None = None,
    before_day: str | None = None,
    from_day: str | None = None,
    finished_only: bool = True,
) -> DataFrame:
    """Keep lines of files chosen by topic, day folder and finished state.

    Topic and day choices are also stated as path prefixes, which Spark pushes
    down to a Parquet scan of the lines, so row groups of other folders are
    skipped rather than read and filtered.
    """
    fp = F.col("file_path")
    cond = F.lit(True)
    if topic is not None:
        cond = cond & (path_segment(fp, 1) == F.lit(topic))
        prefixes = [f"{topic}/{day}/" for day in days] if days is not None else [f"{topic}/"]
        pushed = F.lit(False)
        for prefix in prefixes:
            pushed = pushed | fp.startswith(prefix)
        cond = cond & pushed
    if days is not None:
        cond = cond & path_segment(fp, 2).isin(days)
    if before_day is not None:
        cond = cond & (path_segment(fp, 2) < F.lit(before_day))
    if from_day is not None:
        cond = cond & (path_segment(fp, 2) >= F.lit(from_day))
    if finished_only:
        cond = cond & is_finished(fp)
    return lines.where(cond)


def day_range(first: str, last: str) -> list[str]:
    """Day folder names (yy-mm-dd) from first to last inclusive."""
    import datetime as dt

    start = dt.datetime.strptime(first, "%y-%m-%d").date()
    end = dt.datetime.strptime(last, "%y-%m-%d").date()
    return [
        (start + dt.timedelta(days=i)).strftime("%y-%m-%d") for i in range((end - start).days + 1)
    ]


def read_archive_tree(spark: SparkSession, root: str, path_glob: str | None = None) -> DataFrame:
    """Read every text file below root, recursively, as archive lines.

    A line ends at '\\n'; the text after the last '\\n' is a line only when it is
    not empty (a file cut off mid-line keeps its partial last line). A missing
    root gives an empty result rather than an error.

    Large files are read in blocks by several tasks. A line's number is its place
    in its block plus the lines of the file's blocks before, which a table with
    one row per block tells. That table is written first: knowing its size, Spark
    sends it to all tasks unless it is very large, and leaves the lines where they are.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], ARCHIVE_LINE_SCHEMA)
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    lines = reader.text(root).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).drop("size")
    blocks = write_table(blocks, f"{run_dir(spark, 'archive-blocks')}/blocks")
    # Spark gives paths as encoded URIs; what follows the root's own path is the file's.
    start = len(fs.makeQualified(path).toUri().getRawPath().rstrip("/")) + 2
    encoded = F.substring(F.regexp_replace("file", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), start, 1 << 30)
    return lines.join(blocks, ["file", "block"]).select(
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))).alias("file_path"),
        (F.col("place") - F.col("first") + F.col("lines_before") + 1).cast("int").alias("line_no"),
        "line",
    )
