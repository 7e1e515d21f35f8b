"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is
written to Parquet before the next stage starts, so a failure never recomputes an earlier stage.

Every stage preserves all columns and returns an empty table for empty input. Null or blank text is
rejected by the quality stage; the other stages never treat it as a duplicate or as contaminated.
A null id or source is treated as a regular value. Deduplication keeps one copy of repeated rows;
mixing then intentionally upsamples documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chainframe.llm.decontamination import decontaminate
from chainframe.llm.frames import settle
from chainframe.llm.jaccard import JaccardJoin
from chainframe.llm.mixing import (
    assign_cyclic_weights,
    build_mixed_documents,
    prose_ratio,
)
from chainframe.llm.quality import QualityClassifier
from chainframe.llm.sharding import assign_shards, write_shards
from chainframe.llm.tables import STORED_BYTES, read_corpus_table, read_training_labels
from chainframe.scratch import scratch_scope
from chainframe.session import get_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return QualityClassifier.fit(docs, read_training_labels(spark, sf_dir)).accepted(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).representatives()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match source weights that cycle through 1, 2 and 3."""
    return build_mixed_documents(
        docs, assign_cyclic_weights(docs), quality=prose_ratio("text")
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` (of eight) and ``slot``; label propagation groups equal texts."""
    text_hash = expr("unhex(md5(coalesce(text, '')))")
    return assign_shards(docs, 8, size=expr(STORED_BYTES), group=text_hash)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args, spark = parser.parse_args(), get_session()
    with scratch_scope(spark):
        write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
