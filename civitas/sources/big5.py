"""Legacy Big5-encoded text files.

Files are read with Spark's ``binaryFile`` source (one row per file, distributed by
file), decoded from Big5-HKSCS in an Arrow-batched pandas UDF (the JVM's default
charset list rejects Big5), and split into lines natively. Undecodable bytes become
U+FFFD and are counted per file, so a damaged file is reported instead of dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import big5_decode


def read_big5_files(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """One row per file: path, decoded text, replaced-character count, byte length."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    d = files.select("path", "length", big5_decode("content").alias("d"))
    return d.select("path", F.col("d.text").alias("text"),
                    F.col("d.replaced").alias("replaced_chars"),
                    F.col("length").alias("bytes"))


def big5_lines(files: DataFrame) -> DataFrame:
    """One row per line of every decoded file, numbered from 1."""
    return files.select("path", F.posexplode(F.split("text", "\r?\n")).alias("pos", "line")) \
        .select("path", (F.col("pos") + 1).alias("line_no"), "line")
