"""Readers for landed raw data, always with a declared schema.

The landed tables hold one row per raw record with its landing metadata
(``file_name``, ``landed_at``). Raw JSON files written by the landing jobs can be
read back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from stridewise import schemas


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table read with a declared schema; absent fields read as NULL."""
    return spark.read.schema(schema).parquet(path)


def activity_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, f"{source_dir}/activity_records.parquet", schemas.RAW_ACTIVITY)


def gear_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, f"{source_dir}/gear_readings.parquet", schemas.RAW_GEAR)


def athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, f"{source_dir}/athletes.parquet", schemas.ATHLETES)


@contextmanager
def many_small_folders(spark: SparkSession) -> Iterator[None]:
    """While a reader is made: each task lists many folders, where Spark would start a task for every one."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def whole_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Files below ``root`` whose name matches ``pattern``: ``file_name`` and ``content``, each file in one row.

    ``file_name`` is the folder and name of the file (``athlete=<id>/<name>``). Spark passes
    over files of zero bytes, so these give no row.
    """
    with many_small_folders(spark):
        files = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
                      .text(root, wholetext=True))
    # paths come percent-encoded; a plus sign stands for itself
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return files.select(F.substring_index(path, "/", -2).alias("file_name"), F.col("value").alias("content"))


def scan_json_arrays(spark: SparkSession, root: str, pattern: str, schema: T.StructType) -> DataFrame:
    """JSON array files, over as many lines as they like: one row per element.

    Adds ``file_name``, ``records`` (length of the array) and ``damaged`` (the whole
    content of a file that isn't a complete array). A damaged or empty file gives one
    row without an element, whose ``position`` is NULL. Fields absent from a file are NULL.
    """
    length = F.json_array_length("content")
    parsed = F.from_json("content", T.ArrayType(schema))
    # all that needs the content comes before the elements, or it would be worked out again for each of them
    files = whole_files(spark, root, pattern).select(
        "file_name", length.cast("long").alias("records"), F.when(length.isNull(), F.col("content")).alias("damaged"),
        F.when(length > 0, parsed).alias("_elements"))
    rows = files.select("file_name", "records", "damaged", F.posexplode_outer("_elements").alias("position", "_element"))
    return rows.select("file_name", "records", "damaged", "position", "_element.*")


def scan_json_objects(spark: SparkSession, root: str, pattern: str, schema: T.StructType) -> DataFrame:
    """Files that hold one JSON object each, with the same added columns as ``scan_json_arrays``."""
    whole = F.json_array_length(F.concat(F.lit("["), "content", F.lit("]"))) == 1
    rows = whole_files(spark, root, pattern).select(
        "file_name", F.when(whole, F.lit(1)).cast("long").alias("records"),
        F.when(~F.coalesce(whole, F.lit(False)), F.col("content")).alias("damaged"),
        F.when(whole, F.lit(0)).alias("position"), F.when(whole, F.from_json("content", schema)).alias("_element"))
    return rows.select("file_name", "records", "damaged", "position", "_element.*")


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines files (as written by the landing jobs) in all folders under ``path``."""
    with many_small_folders(spark):
        return spark.read.schema(schema).option("recursiveFileLookup", True).json(path)


def scan_optional(spark: SparkSession, reader, schema: T.StructType) -> DataFrame:
    """Run ``reader()``; a source that does not exist yet reads as an empty typed frame.

    Only a missing path is tolerated; every other error propagates.
    """
    try:
        df = reader()
        df.schema  # resolve now so a missing path surfaces here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(getattr(err, "getCondition", lambda: "")()) or "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
