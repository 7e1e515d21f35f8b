"""Weighted MinHash fingerprints (Ioffe's consistent weighted sampling) in pure Spark SQL.

Each text is a bag of lowercased words, weighted by term frequency w. For each sample and word, r
and c are drawn from Gamma(2, 1) and b from Uniform(0, 1), seeded by the word independently of the
text. The word's score is

    ln c - r * (floor(ln w / r + b) - b + 1).

Each sample keeps the minimum score. The probability that two texts have the same minimum equals
their generalised Jaccard similarity, sum(min(w, w')) / sum(max(w, w')).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, expr, length, lit, sequence

# Each sample is stored as four hex digits, giving a collision probability of 1 in 65,536.
_HEX_DIGITS = 4
_GAMMA_TABLE_SIZE = 1 << 16
# Number of columns in a term row in addition to the keys and samples.
_EXTRA_FIELDS = 4


def compute_fingerprints(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` for each distinct combination of keys and ``text``.

    Fingerprints do not depend on word order. All null and blank texts share one fingerprint, which
    is dissimilar to all others. Null keys are preserved and other columns are ignored. Only the
    samples are shuffled, and no shuffle is needed if the input is already partitioned by a key.

    Spark's codegen field limit allows about 90 samples. For more, concatenate fingerprints computed
    with different seeds.
    """
    spark = documents.sparkSession
    max_samples = (
        int(spark.conf.get("spark.sql.codegen.maxFields")) - len(keys) - _EXTRA_FIELDS
    )
    if not 0 < samples <= max_samples:
        raise ValueError(f"samples must lie between 1 and {max_samples}")
    key_aliases = [f"key{i}" for i in range(len(keys))]
    tokens_expr = r"array_remove(split(lower(coalesce(text, '')), '\\s+'), '')"
    # Run-length encode each text's sorted word hashes to avoid a groupBy on text and word.
    terms_df = (
        documents.select(*keys, "text")
        .toDF(*key_aliases, "text")
        .selectExpr(
            *key_aliases,
            "xxhash64(text) AS variant",
            f"sort_array(transform({tokens_expr}, word -> xxhash64(word))) AS words",
        )
        .selectExpr(
            *key_aliases, "variant", "if(size(words) = 0, array(0L), words) AS words"
        )
        .selectExpr(
            "*",
            "filter(sequence(1, size(words)), i -> NOT words[i - 1] <=> get(words, i)) AS ends",
        )
        .selectExpr(
            *key_aliases,
            "variant",
            "transform(ends, (e, i) -> struct(words[e - 1] AS term,"
            " e - coalesce(get(ends, i - 1), 0) AS weight)) AS terms",
        )
        .selectExpr(*key_aliases, "variant", "inline_outer(terms)")
    )
    hashed_df = terms_df.select(
        *key_aliases,
        "variant",
        expr("if(weight = 1, 0D, ln(weight)) AS log_weight"),
        _build_gamma_table(spark, "{}").alias("gammas"),
        _build_gamma_table(spark, "ln({})").alias("log_gammas"),
        *(
            expr(f"xxhash64(term ^ xxhash64({seed}, {k})) AS bits{k}")
            for k in range(samples)
        ),
    )
    min_scores = ", ".join(
        f"min({_weighted_minhash_score(f'bits{k}')})" for k in range(samples)
    )
    hex_expr = f"right(hex(xxhash64(bid) | {16**_HEX_DIGITS}), {_HEX_DIGITS})"
    return (
        hashed_df.groupBy(*key_aliases, "variant")
        .agg(expr(f"array({min_scores}) AS bids"))
        .selectExpr(*key_aliases, f"array_join(transform(bids, bid -> {hex_expr}), '')")
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate similarity as the fraction of matching samples in two fingerprints."""
    left, right = left.cast("binary"), right.cast("binary")
    starts = sequence(lit(1), length(left), lit(_HEX_DIGITS))
    width = lit(_HEX_DIGITS)
    matches = F.filter(
        starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
    )
    return array_size(matches) / array_size(starts)


def _weighted_minhash_score(hash_col: str) -> str:
    r = f"gammas[int({hash_col} & {_GAMMA_TABLE_SIZE - 1})]"
    log_c = f"log_gammas[int(shiftright({hash_col}, 16) & {_GAMMA_TABLE_SIZE - 1})]"
    b = f"(shiftrightunsigned({hash_col}, 32) * {2.0**-32}D)"
    step = f"if(log_weight > 0, floor(log_weight / {r} + {b}), 0)"
    return f"{log_c} - {r} * ({step} - {b} + 1)"


def _build_gamma_table(spark: SparkSession, expr_template: str) -> Column:
    """Build a lookup table of ``expr_template`` applied to quasi-random Gamma(2, 1) variates.

    The variates are -ln(u * v) on a golden-ratio lattice. A lookup is over ten times cheaper than
    computing the three logarithms for each draw.
    """
    u = f"(i + 0.5D) / {_GAMMA_TABLE_SIZE}"
    v = f"(i + 1) * {(math.sqrt(5) - 1) / 2}D % 1"
    variate = expr_template.format(f"-ln({u} * ({v}))")
    table_expr = f"transform(sequence(0, {_GAMMA_TABLE_SIZE - 1}), i -> coalesce(float({variate}), 0F))"
    return spark.range(1, numPartitions=1).selectExpr(table_expr).scalar()
