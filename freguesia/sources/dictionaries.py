"""Read dictionaries of standard names, listed one per line in order of preference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.sources.tables import Table


def read_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line_text`` from a UTF-8 text file, or from a table with these columns."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line_no", "line_text")
    if (table := Table(spark, path)).exists():
        return table.read().select("line_no", "line_text")
    lines = F.split(F.regexp_replace("value", r"^\x{FEFF}", ""), r"\R")
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(lines).alias("position", "line_text"))
        .select((F.col("position") + 1).cast("bigint").alias("line_no"), "line_text")
    )
