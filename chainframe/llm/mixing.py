"""Mix data sources to target weights using full epochs plus a quality-weighted sample."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, least, lit, struct

from chainframe.llm.frames import (
    DOCUMENT_KEY,
    attach,
    key_columns,
    settle,
    materialize_with_metrics,
)
from chainframe.llm.words import TokenizedTexts, iter_batch_slices
from chainframe.operators.ordered import by_range, running_sums

# Null-safe join key for the source, so documents with a null source form their own group.
_SOURCE_KEY_EXPR = "coalesce(concat('=', CAST(source AS STRING)), '')"
_MIX_KEY = {**DOCUMENT_KEY, "pool": _SOURCE_KEY_EXPR}

_NON_PROSE_BYTES = (
    string.punctuation + string.digits + string.ascii_uppercase
).encode()
_IS_PROSE = bytes(byte not in _NON_PROSE_BYTES for byte in range(256))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    total_words: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repeat count in a mix of ``total_words`` (default: the corpus size).

    ``weights`` maps each ``source`` to a ``weight``; unlisted sources get a target of zero. The
    word budget is allocated by weight, capped at ``max_epochs`` times each source's word count,
    and any excess is redistributed. Each source fills its target with full epochs, then with whole
    documents sampled without replacement, weighted by ``quality`` (Efraimidis-Spirakis): documents
    are sorted by an exponential variate divided by their quality and selected as long as doing so
    brings the cumulative word count closer to the target.

    Adds ``size`` (word count), ``source_size``, ``target``, ``repeats`` and ``taken`` (words
    contributed to the mix). Null is treated as its own source, null text has zero words, and
    documents with null or non-positive quality are sampled last. Duplicate rows all count and are
    sampled together. The result depends on ``seed`` but not on the input partitioning.
    """
    document_stats = documents.select(
        *map(expr, key_columns(_MIX_KEY)),
        word_count("text").alias("size"),
        (lit(1.0) if quality is None else quality).cast("double").alias("quality"),
    )
    candidates, (corpus_words,) = materialize_with_metrics(
        document_stats.groupBy(*_MIX_KEY, "size").agg(
            expr("sum(size) AS words"), expr("max(nanvl(quality, 0)) AS quality")
        ),
        "sum(words)",
    )
    word_budget = corpus_words if total_words is None else total_words
    targets = settle(
        _compute_source_targets(candidates, weights, float(word_budget), max_epochs)
    )

    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}, doc_id, variant), 12) + 0.5D) / {2**52}"
    )
    keyed = candidates.join(targets, "pool").selectExpr(
        "*",
        f"if(quality > 0, -ln({uniform_expr}) / quality, double('inf')) AS key",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
    )
    order = ["key", "variant", "doc_id"]
    cumulative = running_sums(
        by_range(keyed, "pool", *order), ["words"], ", ".join(order), ["pool"]
    )
    is_sampled = "words_before + words / 2 < target - epochs * source_size"
    repeat_counts = cumulative.selectExpr(
        *_MIX_KEY,
        "size",
        "source_size",
        "target",
        f"epochs + if({is_sampled}, 1, 0) AS repeats",
    ).withColumn("taken", expr("repeats * size"))
    return attach(documents, repeat_counts, _MIX_KEY, extra_bytes="2 * length(pool)")


def build_mixed_documents(
    documents: DataFrame, weights: DataFrame, **options
) -> DataFrame:
    """Return each input row, unchanged, repeated the number of times ``mix_sources`` assigns."""
    quality = options.pop("quality", lit(1.0)).alias("quality")
    wrapped = documents.select(
        "doc_id", "text", "source", quality, struct("*").alias("row")
    )
    with_repeats = mix_sources(wrapped, weights, col("quality"), **options)
    return with_repeats.selectExpr("inline(array_repeat(row, CAST(repeats AS INT)))")


def assign_cyclic_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = documents.selectExpr(
        "source", "source IS NULL AS last", "1 AS n"
    ).distinct()
    ordered = by_range(sources, "last", "source")
    weights = array(*(lit(float(weight)) for weight in cycle))
    return running_sums(ordered, ["n"], "last, source").select(
        "source", weights[(col("n_before") % len(cycle)).cast("int")].alias("weight")
    )


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    TokenizedTexts(texts[batch]).counts
                    for batch in iter_batch_slices(texts)
                ]
            )
        )

    return arrow_udf(count_words, "long")(text)


def prose_ratio(text: Column | str) -> Column:
    """Return the fraction of bytes that are not ASCII punctuation, digits or uppercase letters.

    The result is in (0, 1] and can be used as a quality weight.
    """

    def compute_ratios(texts: pa.Array) -> pa.Array:
        ratios = []
        for batch in iter_batch_slices(texts):
            tokens = TokenizedTexts(texts[batch])
            is_prose = np.frombuffer(
                tokens.data[:-8].tobytes().translate(_IS_PROSE), np.uint8
            )
            prose_counts = np.add.reduceat(
                is_prose, tokens.byte_bounds[:-1], dtype=np.int64
            )
            ratios.append(prose_counts / np.diff(tokens.byte_bounds))
        return pa.array(np.concatenate(ratios))

    return arrow_udf(compute_ratios, "double")(text)


def _compute_source_targets(
    candidates: DataFrame, weights: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by non-iterative water-filling.

    Sources reach their cap in ascending order of cap / weight. If exactly the first i are capped,
    the rest get (word_budget - capped words) / (remaining weight) words per unit of weight. An
    incorrect i never gives a higher rate than the correct one, so the true rate is the maximum.
    """
    source_weights = weights.groupBy(expr(f"{_SOURCE_KEY_EXPR} AS pool")).agg(
        expr("max(weight) AS weight")
    )
    sources = (
        candidates.groupBy("pool")
        .agg(expr("sum(words) AS source_size"))
        .join(source_weights, "pool", "left")
        .selectExpr(
            "pool",
            "source_size",
            "greatest(double(weight), 0) AS weight",
            f"{max_epochs} * source_size AS cap",
        )
        .selectExpr("*", "try_divide(cap, weight) AS fills_at")
    )
    ordered = by_range(sources, "fills_at", "pool")
    cumulative = running_sums(
        ordered.filter("weight > 0"), ["cap", "weight"], "fills_at, pool"
    )
    max_rate = cumulative.selectExpr(
        f"max(({word_budget}D - cap_before) / (weight_overall - weight_before))"
    )
    target = least("cap", col("weight") * (max_rate.first()[0] or 0.0))
    return ordered.select("pool", "source_size", target.alias("target"))
