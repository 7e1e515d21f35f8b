"""Corpus table readers and SQL expressions shared by the reports and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

# Selects the third of the documents whose labels are held out to evaluate the quality classifier.
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 <=> 1"
# Size of a document in a shard: its UTF-8 text plus one separator byte.
STORED_BYTES = "coalesce(octet_length(text), 0) + 1L"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_corpus_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
