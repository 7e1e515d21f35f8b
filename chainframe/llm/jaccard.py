"""Exact Jaccard similarity join on word shingle sets, using rarest-first prefix filtering.

Identical sets are deduplicated before the join. Two sets form a candidate pair if their prefixes
share a shingle and they pass the length, positional and suffix filters. Each pair is verified once.

Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
yields a single shingle of all its words. Null and blank texts have empty sets and match nothing.
"""

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr

from chainframe.llm.arrays import unpack_arrays
from chainframe.llm.census import run_hash_aggregation
from chainframe.llm.frames import (
    DOCUMENT_KEY,
    attach,
    distinct_documents,
    key_columns,
    settle,
    materialize_with_metrics,
)
from chainframe.llm.shingles import SUFFIX_PARTS, PrefixFilter
from chainframe.operators.components import connected_components
from chainframe.operators.joins import lookup_join

# Try more hubs while the number of cross-component pairs per posting exceeds this limit.
_PAIRS_PER_POSTING = 16
# Target salt bucket size: in the exhaustive join, a row joins at most about this many others.
_LANE = 1_000

_POSTING = "struct(set_id, component, size, position, suffix)"


class JaccardJoin:
    """Self-join of documents whose shingle sets have Jaccard similarity >= ``threshold``."""

    def __init__(
        self, documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold must lie in (0, 1]"
            )
        self._documents = documents
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._distinct, size_bytes = distinct_documents(documents)
        texts_df = self._distinct.selectExpr(*key_columns(), "text")
        prefix_filter = PrefixFilter(shingle_words, self._threshold)
        self._profiles = settle(
            run_hash_aggregation(prefix_filter, texts_df, size_bytes)
        )
        self._sets = settle(
            self._profiles.filter("size(prefix) > 0")
            .drop(*DOCUMENT_KEY)
            .dropDuplicates(["set_id"])
        )

    def members(self) -> DataFrame:
        """Add ``n_shingles`` and ``set_id``. Documents with identical sets share a ``set_id``."""
        membership_df = self._profiles.selectExpr(
            *DOCUMENT_KEY, "size AS n_shingles", "set_id"
        )
        return attach(self._documents, membership_df, extra_bytes="16")

    def links(self) -> DataFrame:
        """Return every matching pair of distinct sets ``a`` < ``b``, with its ``similarity``."""
        postings_df, _, _ = _find_cross_component_postings(self._postings())
        return (
            self._verify(self._remaining_pairs(postings_df))
            .filter("linked")
            .drop("linked")
        )

    def components(self) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the connected component's smallest ``doc_id``.

        Rows with a null ID are matched like any other; ``component_id`` is null only if every ID
        in the component is null.
        """
        components_df = self._leaders().selectExpr(
            *DOCUMENT_KEY, "size AS n_shingles", "leader.doc_id AS component_id"
        )
        return attach(self._documents, components_df)

    def representatives(self) -> DataFrame:
        """Return exactly one input row per component: the one with the smallest ``doc_id``."""
        duplicates_df = self._leaders().filter(
            "NOT (doc_id <=> leader.doc_id AND variant = leader.variant)"
        )
        return attach(
            self._distinct, duplicates_df.select(*DOCUMENT_KEY), how="left_anti"
        )

    def _leaders(self) -> DataFrame:
        """Return each document's key, set size and ``leader`` (its component's smallest key)."""
        sort_key = "struct(doc_id IS NULL AS last, doc_id, variant)"
        profiles_df = self._profiles.select(*DOCUMENT_KEY, "set_id", "size")
        labelled_df = _relabel_components(
            profiles_df.filter("size > 0").withColumnRenamed("set_id", "component"),
            self._set_labels(),
        )
        leaders_df = labelled_df.groupBy("component").agg(
            expr(f"min({sort_key}) AS leader")
        )
        blank_df = profiles_df.filter("size = 0").selectExpr(
            *DOCUMENT_KEY, "size", f"{sort_key} AS leader"
        )
        return (
            lookup_join(labelled_df, leaders_df, ["component"])
            .drop("component")
            .unionByName(blank_df)
        )

    def _set_labels(self) -> DataFrame:
        """Return the ``component`` of each set (``node``) that has at least one match.

        Pairs within a component need no verification. The sets sharing a prefix shingle are
        therefore first compared with one hub set, which merges a cluster of near-duplicates with
        one comparison per set. An exhaustive join then covers the remaining cross-component pairs.
        """
        postings_df, _, n_previous = _find_cross_component_postings(self._postings())
        compared_df = settle(self._verify(self._hub_pairs(postings_df, attempt=0)))
        for attempt in itertools.count(1):
            postings_df, n_postings, n_pairs = _find_cross_component_postings(
                _relabel_components(postings_df, _label_components(compared_df))
            )
            if n_pairs <= _PAIRS_PER_POSTING * n_postings or (
                attempt > 1 and n_pairs > 0.9 * n_previous
            ):
                return _label_components(
                    self._with_verified(compared_df, self._remaining_pairs(postings_df))
                )
            compared_df = self._with_verified(
                compared_df, self._hub_pairs(postings_df, attempt)
            )
            n_previous = n_pairs

    def _with_verified(
        self, compared_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        new_pairs_df = candidates_df.join(compared_df, ["a", "b"], "left_anti")
        return compared_df.union(settle(self._verify(new_pairs_df)))

    def _postings(self) -> DataFrame:
        return self._sets.selectExpr(
            "set_id", "set_id AS component", "size", "inline(prefix)"
        )

    def _hub_pairs(self, postings_df: DataFrame, attempt: int) -> DataFrame:
        """Pair each set with at most one of the hub sets of its prefix shingles.

        The first attempt picks the most typical set (lowest prefix position) as a shingle's hub.
        Later attempts pick one pseudorandomly.
        """
        sort_key = (
            f"xxhash64(y.set_id, {attempt})"
            if attempt
            else "struct(y.position, y.set_id)"
        )
        hubs_df = (
            postings_df.selectExpr("shingle", f"{_POSTING} AS y")
            .groupBy("shingle")
            .agg(expr(f"min_by(y, {sort_key}) AS y"))
        )
        members_df = postings_df.selectExpr("shingle", f"{_POSTING} AS x")
        return _distinct_pairs(
            self._promising(lookup_join(members_df, hubs_df, ["shingle"], "inner"))
            .groupBy("x.set_id")
            .agg(expr(f"min_by(y.set_id, {sort_key})"))
        )

    def _remaining_pairs(self, postings_df: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different components.

        At least one set in each pair is outside the shingle's largest component. That set probes
        only the buckets (postings with the same shingle, size and position) that pass the length
        and positional filters. Large buckets are salted to limit skew.
        """
        bucket_cols = ["shingle", "size", "position"]
        buckets_df = postings_df.groupBy(*bucket_cols).agg(
            expr(f"ceil(count(*) / {_LANE}) AS lanes")
        )
        non_largest_df = postings_df.filter("component <> largest").selectExpr(
            "shingle", f"{_POSTING} AS x"
        )
        probes_df = (
            lookup_join(non_largest_df, buckets_df, ["shingle"], "inner")
            .filter(self._may_overlap("size", "position"))
            .selectExpr(*bucket_cols, "explode(sequence(0, lanes - 1)) AS lane", "x")
        )
        salted_df = lookup_join(
            postings_df, buckets_df.filter("lanes > 1"), bucket_cols
        ).selectExpr(
            *bucket_cols,
            "pmod(xxhash64(set_id), nvl(lanes, 1)) AS lane",
            f"{_POSTING} AS y",
            "largest",
        )
        joined_df = probes_df.join(salted_df, [*bucket_cols, "lane"])
        pairs_df = joined_df.filter("y.component = largest OR x.set_id < y.set_id")
        return _distinct_pairs(self._promising(pairs_df).select("x.set_id", "y.set_id"))

    def _promising(self, pairs_df: DataFrame) -> DataFrame:
        """Keep cross-component posting pairs (``x``, ``y``) that could reach the threshold.

        The bounds assume that the joined shingle is the first one the sets share. No match is lost,
        because a matching pair also joins on its actual first shared shingle and passes there.
        """
        suffix_bounds = (
            f"least(x.suffix[{i}], y.suffix[{i}])" for i in range(SUFFIX_PARTS)
        )
        return (
            pairs_df.filter("x.component <> y.component")
            .filter(self._may_overlap("y.size", "y.position"))
            .filter(self._enough(" + ".join(["1L", *suffix_bounds]), "x.size + y.size"))
        )

    def _may_overlap(self, size: str, position: str) -> str:
        """Build the SQL length and positional filters between posting ``x`` and another posting."""
        numerator, denominator = self._threshold.as_integer_ratio()
        length_filter = f"{denominator} * least(x.size, {size}) >= {numerator} * greatest(x.size, {size})"
        max_overlap = f"least(x.size - x.position, {size} - {position})"
        return f"{length_filter} AND {self._enough(max_overlap, f'x.size + {size}')}"

    def _verify(self, pairs_df: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            sets_df = self._sets.selectExpr(
                f"set_id AS {side}",
                f"size AS size_{side}",
                f"shingles AS shingles_{side}",
            )
            pairs_df = pairs_df.join(sets_df, side)
        overlap = arrow_udf(_intersection_sizes, "long")("shingles_a", "shingles_b")
        return pairs_df.withColumn("overlap", overlap).selectExpr(
            "a",
            "b",
            "overlap / (size_a + size_b - overlap) AS similarity",
            f"{self._enough('overlap', 'size_a + size_b')} AS linked",
        )

    def _enough(self, overlap: str, size_sum: str) -> str:
        """Build a SQL predicate that checks ``overlap`` against the threshold in integer math."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"{numerator + denominator} * ({overlap}) >= {numerator} * ({size_sum})"


def _find_cross_component_postings(
    postings_df: DataFrame,
) -> tuple[DataFrame, int, float]:
    """Return postings of shingles that span components, their count and the remaining pair count.

    Each posting gets its shingle's ``largest`` component and the number of postings outside that
    component (``outsiders``).
    """
    postings_df = postings_df.drop("largest", "outsiders")
    shingle_stats_df = (
        postings_df.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            expr("max(struct(count, component)).component AS largest"),
            expr("sum(count) - max(count) AS outsiders"),
        )
        .filter("outsiders > 0")
    )
    materialized_df, (n_postings, n_pairs) = materialize_with_metrics(
        lookup_join(postings_df, shingle_stats_df, ["shingle"], "inner"),
        "count(*)",
        "sum(double(outsiders))",
    )
    return materialized_df, n_postings, n_pairs


def _label_components(compared_df: DataFrame) -> DataFrame:
    return connected_components(compared_df.filter("linked").select("a", "b"))


def _distinct_pairs(pairs_df: DataFrame) -> DataFrame:
    return (
        pairs_df.toDF("x", "y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )


def _relabel_components(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into, if any."""
    mapping_df = labels.selectExpr("node AS component", "component AS merged")
    joined_df = lookup_join(rows, mapping_df, ["component"])
    return joined_df.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of packed, sorted sets."""
    sides = []
    for packed in (left, right):
        values, counts = unpack_arrays(packed, np.uint64)
        sides.append(np.split(values, np.cumsum(counts)[:-1]))
    sizes = [
        np.count_nonzero(x[np.searchsorted(x[:-1], y)] == y) for x, y in zip(*sides)
    ]
    return pa.array(sizes, pa.int64())
