"""Reading folders of real ``.csv`` files: weekly exports and the department list.

Large files are read by many tasks at once. A task only knows where its part of
a file starts, so lines are counted per part first; a line's number is its place
in the part plus the lines of all earlier parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse import schemas

DEPARTMENTS_FILE = "departments.csv"


def _root(spark: SparkSession, folder: str) -> str:
    """The full path of ``folder``, without scheme and percent codes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    return qualified.toUri().getPath().rstrip("/")


def _relative_name(root: str):
    """A file's path below ``root``. Spark gives the path with percent codes and a scheme."""
    path = F.regexp_replace("_path", r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    # A plus sign is no space in a path.
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.lit(len(root) + 2), F.length(path))


def read_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """``file_name, line_no, line, received_at`` of every line below ``folder``.

    Files end their lines with a line feed and are UTF-8; a carriage return
    stays on its line. ``file_name`` is the path below ``folder`` and
    ``received_at`` the file's modification time in UTC. The department list is
    left out. Empty files have no lines.
    """
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(folder)
            .select("value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
                    F.col("_metadata.file_modification_time").alias("_time"), F.monotonically_increasing_id().alias("_at"))
            .where(~F.endswith("_path", F.lit(f"/{DEPARTMENTS_FILE}"))))
    parts = text.groupBy("_path", "_start").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    place = F.col("_at") - F.col("_first")
    # Files that change between the two readings would shift the numbers.
    checked = F.when((place >= 0) & (place < F.col("_lines")), place).otherwise(F.raise_error(F.concat(F.lit("changed while it was read: "), "_path")))
    received = F.to_timestamp_ntz(F.date_format("_time", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return text.join(parts, ["_path", "_start"]).select(
        _relative_name(_root(spark, folder)).alias("file_name"), (F.col("_before") + checked + 1).cast("int").alias("line_no"),
        F.col("value").alias("line"), received.alias("received_at"))


def read_departments(spark: SparkSession, path: str) -> DataFrame:
    """The department list, a CSV file with the header ``id,name``.

    A bare empty field is NULL, a quoted one the empty text. Names may hold
    commas, quotes and line breaks. A malformed record fails the job.
    """
    # No field can equal this text, so quoted empty fields are kept apart from bare ones.
    absent = "\x00"
    return (spark.read.schema(schemas.DEPARTMENTS).option("header", "true").option("multiLine", "true").option("quote", '"').option("escape", '"')
            .option("nullValue", absent).option("emptyValue", "").option("mode", "FAILFAST").csv(path))
