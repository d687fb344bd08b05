"""Read and write headerless text files, one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from carequorum.sources.filesystem import require_empty_folder

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# monotonically_increasing_id() stores the row's position within its partition in these bits.
_POSITION_MASK = (1 << 33) - 1


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of text files, into the column ``line``.

    The CSV reader is avoided on purpose: in these files quotes are literal characters and an empty
    field is an empty string, not a null.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_lines(lines: DataFrame, path: str) -> str:
    """Write the column ``line`` to a new directory of text files and return its path."""
    require_empty_folder(lines.sparkSession, path)
    line = col("line")
    # Readers strip one BOM at the start of a file, so add an extra one to preserve a line's own.
    is_first_line = monotonically_increasing_id().bitwiseAND(_POSITION_MASK) == 0
    needs_extra_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    text = when(needs_extra_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    lines.select(text.alias("line")).write.mode("append").text(path)
    return path
