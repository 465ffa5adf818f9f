"""Response files as they land: one whole JSON body a file, under ``<feed>/season=<year>/<number>.json``.

The season comes from the folder, so a season range only opens its own folders, and the number gives the order of arrival.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_NUMBER = r"([0-9]+)\.json$"
FILE_SEASON = r"/season=([0-9]+)/"


def _files(spark: SparkSession, folder: str, feed: str) -> DataFrame | None:
    """The feed's files as whole texts; None if the feed never landed."""
    try:
        return spark.read.option("pathGlobFilter", "*.json").text(f"{folder.rstrip('/')}/{feed}", wholetext=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return None


def read_responses(spark: SparkSession, folder: str, feed: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """``body_id, feed, season, body`` of the feed's files of seasons ``first`` to ``last``, by default all.

    A feed that never landed gives an empty table. Files without a single byte have no row here; ``list_responses`` has them.
    """
    files = _files(spark, folder, feed)
    if files is None or "season" not in files.columns:
        return spark.createDataFrame([], "body_id long, feed string, season int, body string")
    if first is not None:
        files = files.where(F.col("season") >= first)
    if last is not None:
        files = files.where(F.col("season") <= last)
    return files.select(F.regexp_extract("_metadata.file_name", FILE_NUMBER, 1).cast("long").alias("body_id"),
                        F.lit(feed).alias("feed"), F.col("season").cast("int"), F.col("value").alias("body"))


def list_responses(spark: SparkSession, folder: str, feed: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """``season, files``: how many files of the feed each season of the range has, empty ones included."""
    files = _files(spark, folder, feed)
    paths = [(path,) for path in files.inputFiles()] if files is not None else []
    found = spark.createDataFrame(paths, "path string").select(F.regexp_extract("path", FILE_SEASON, 1).try_cast("int").alias("season"))
    inside = F.col("season").isNotNull()
    if first is not None:
        inside &= F.col("season") >= first
    if last is not None:
        inside &= F.col("season") <= last
    return found.where(inside).groupBy("season").agg(F.count(F.lit(1)).alias("files"))
