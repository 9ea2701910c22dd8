"""Read delivered text files as lines with ordered IDs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.parsing import MOVIE_FILE, RATING_FILE, TAG_FILE, LineFormat

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def read_lines(spark: SparkSession, path: str, line_format: LineFormat) -> DataFrame:
    """Read one text file in parallel into ``(line_id, file_name, line)`` rows.

    ``line_id`` is twice the file split's byte offset plus the line's position within the split. A split's
    line count can barely exceed its size in bytes, so the IDs increase in file order without a shuffle.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    lines = spark.read.schema("line string").text(path, lineSep="\n")
    return lines.select(
        (F.col("_metadata.file_block_start") * 2 + position).alias("line_id"),
        F.lit(line_format.name).alias("file_name"),
        "line",
    )


def read_delivery(
    spark: SparkSession, movies_path: str, ratings_path: str, tags_path: str
) -> DataFrame:
    """Read a delivery's movie, rating and tag files and union their lines."""
    files = [
        (movies_path, MOVIE_FILE),
        (ratings_path, RATING_FILE),
        (tags_path, TAG_FILE),
    ]
    return reduce(
        DataFrame.unionByName,
        [read_lines(spark, path, line_format) for path, line_format in files],
    )
