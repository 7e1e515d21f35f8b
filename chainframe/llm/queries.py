"""Report queries that run the corpus operators and return one row per document or page.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chainframe.llm import warc
from chainframe.llm.decontamination import flag_contamination
from chainframe.llm.jaccard import JaccardJoin
from chainframe.llm.licenses import LicenseScanner
from chainframe.llm.line_dedup import dedup_lines
from chainframe.llm.mixing import assign_cyclic_weights, mix_sources, prose_ratio
from chainframe.llm.quality import QualityClassifier
from chainframe.llm.sharding import assign_shards
from chainframe.llm.substrings import remove_repeated_spans
from chainframe.llm.tables import (
    IS_HELD_OUT,
    STORED_BYTES,
    read_corpus_table,
    read_training_labels,
)
from chainframe.scratch import new_scratch_path

_KEPT_DIGEST = "sha2(text, 256) AS kept_sha256"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a mix with round-robin source weights 1-3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mix = mix_sources(
        documents, assign_cyclic_weights(documents), quality=prose_ratio("text")
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken", "repeats")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out third's labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = QualityClassifier.fit(
        documents, read_training_labels(spark, data_dir)
    ).score(documents)
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads and list the stored records."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.build_page_captures(read_corpus_table(spark, data_dir, "pages")),
        archive_dir,
    )
    records = warc.resolve_revisits(
        warc.read_records(spark, archive_dir, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating long lines found in three or more documents."""
    cleaned = dedup_lines(
        read_corpus_table(spark, data_dir, "documents"), min_chars=20, min_documents=3
    )
    return cleaned.selectExpr("doc_id", "n_lines", "n_dropped", _KEPT_DIGEST)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by three-word shingle Jaccard similarity >= 0.9."""
    jaccard_join = JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return jaccard_join.components().select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match a 13-word span of a benchmark item with up to two substitutions.

    Items of 8 to 12 words allow one substitution, and shorter items must match whole lines.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged = flag_contamination(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    )
    return flagged.select("doc_id", "contaminated", "n_items", "longest_overlap")


def deduplicated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word spans that occur in an earlier document."""
    cleaned = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    return cleaned.selectExpr("doc_id", "n_words", "n_removed", _KEPT_DIGEST)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, colocating identical texts."""
    document_stats = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"{STORED_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "unhex(md5(coalesce(text, ''))) AS digest",
    )
    return assign_shards(
        document_stats, 8, size=col("size"), group=col("digest")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document and their word positions."""
    labelled = LicenseScanner(
        read_corpus_table(spark, data_dir, "documents")
    ).labelled()
    return labelled.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
