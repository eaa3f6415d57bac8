"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
