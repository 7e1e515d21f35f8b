"""Text quality classifier using averaged embeddings of hashed words and character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from chainframe.llm.arrays import GOLDEN_GAMMA, mix
from chainframe.llm.words import TokenizedTexts, iter_batch_slices

BUCKET_BITS = 18
# Lengths of character n-grams, in UTF-8 bytes.
_NGRAM_SIZES = (2, 3, 4)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_documents`` and ``max_bytes`` cap the in-memory sample."""

    max_documents: int = 6_000
    max_bytes: int = 32 << 20
    dimensions: int = 8
    epochs: int = 5
    # Small samples are trained for extra epochs to reach at least this many steps.
    min_steps: int = 10_000
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier that applies a softmax layer to a text's mean feature embedding."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train on ``labels`` (``doc_id``, ``quality`` of 0 or 1) with stochastic gradient descent.

        Whole documents are sampled in a seeded order, up to the limits in ``config``. Other label
        values are ignored, and conflicting labels resolve to the lower one. Without any labels,
        every non-blank text scores 0.5.
        """
        sample = _collect_training_sample(documents, labels, config)
        return cls(
            *_run_gradient_descent(
                _build_feature_bags(sample["text"]),
                sample["quality"].to_numpy(),
                config,
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

        Only ``text`` is used. Null or blank text is useless as training data and scores 0.
        """
        scored = documents.withColumn("score", self._probability("text"))
        return scored.withColumn("predicted", expr("if(score >= 0.5, 1, 0)"))

    def accepted(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows with a predicted label of 1, without adding columns."""
        return documents.filter(self._probability("text") >= 0.5)

    def _probability(self, text_column: str) -> Column:
        # Averaging and the output layer are both linear, so they reduce to one weight per bucket.
        log_odds = self.embeddings @ (self.output[1] - self.output[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            scores = []
            for batch in iter_batch_slices(texts):
                tokens = TokenizedTexts(texts[batch])
                logits = _mean_over_features(log_odds, tokens)
                scores.append(
                    np.where(tokens.counts > 0, (1 + np.tanh(logits / 2)) / 2, 0)
                )
            return pa.array(np.concatenate(scores))

        return arrow_udf(predict_proba, "double")(text_column)


def _collect_training_sample(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect sampled texts and labels, fetching sizes first to stay within ``max_bytes``."""
    order_expr = f"xxhash64({config.seed}, doc_id)"
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("CAST(min(quality) AS INT) AS quality"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(expr(order_expr))
        .limit(config.max_documents)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    labelled = labelled.selectExpr(
        "text", "quality", f"xxhash64({order_expr}, text) AS draw"
    )
    sizes = labelled.selectExpr(
        "draw", "coalesce(octet_length(text), 0) AS size"
    ).distinct()
    sample_keys = []
    remaining_bytes = config.max_bytes
    for sample_key, size in sizes.orderBy("draw").take(config.max_documents):
        if size <= remaining_bytes:
            sample_keys.append(sample_key)
            remaining_bytes -= size
    in_sample = (
        f"draw IN ({', '.join(map(str, sample_keys))})" if sample_keys else "false"
    )
    return labelled.filter(in_sample).distinct().toArrow().sort_by("draw")


def _extract_features(
    tokens: TokenizedTexts,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return (hash buckets, per-text offsets, per-text counts) for each feature type."""
    hashes = tokens.hashes()
    # Bigrams use the difference of adjacent hashes, so all immediate repeats share one embedding.
    bigram_hashes = mix(np.diff(hashes, append=np.uint64(0)) + GOLDEN_GAMMA)
    shift = np.uint64(64 - BUCKET_BITS)
    features = [
        (hashes >> shift, tokens.bounds[:-1], tokens.counts),
        (bigram_hashes >> shift, tokens.bounds[:-1], np.maximum(tokens.counts - 1, 0)),
    ]
    byte_windows = np.ndarray(
        tokens.byte_bounds[-1], "<u4", tokens.data, strides=(1,)
    ).copy()
    for size in _NGRAM_SIZES:
        ngrams = byte_windows & np.uint32((1 << 8 * size) - 1)
        ngrams *= np.uint32(GOLDEN_GAMMA >> np.uint64(32))
        ngrams >>= np.uint32(32 - BUCKET_BITS)
        counts = np.maximum(np.diff(tokens.byte_bounds) - size + 1, 0)
        features.append((ngrams, tokens.byte_bounds[:-1], counts))
    return features


def _mean_over_features(
    bucket_values: np.ndarray, tokens: TokenizedTexts
) -> np.ndarray:
    sums, feature_counts = np.zeros((2, len(tokens.counts)))
    for buckets, starts, counts in _extract_features(tokens):
        segment_bounds = np.column_stack([starts, starts + counts]).ravel()
        feature_values = np.append(bucket_values.take(buckets), np.float32(0))
        sums += np.add.reduceat(feature_values, segment_bounds)[::2] * (counts > 0)
        feature_counts += counts
    return sums / np.maximum(feature_counts, 1)


def _build_feature_bags(
    texts: pa.Array | pa.ChunkedArray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    # Preallocate two large buffers: unlike thousands of small arrays, they are released to the OS
    # after training. Their unused tails are never touched, so they use no physical memory.
    max_features = (len(_NGRAM_SIZES) + 1) * (texts.nbytes + len(texts))
    bucket_buffer = np.empty(max_features, np.int32)
    freq_buffer = np.empty(max_features, np.float32)
    bags = []
    for batch in iter_batch_slices(texts, 1 << 16):
        features = _extract_features(TokenizedTexts(texts[batch]))
        for i in range(batch.stop - batch.start):
            text_buckets = [
                buckets[starts[i] :][: counts[i]]
                for buckets, starts, counts in features
            ]
            distinct, counts = np.unique(
                np.concatenate(text_buckets).astype(np.int32), return_counts=True
            )
            buckets, bucket_buffer = np.split(bucket_buffer, [len(distinct)])
            freqs, freq_buffer = np.split(freq_buffer, [len(distinct)])
            buckets[:], freqs[:] = distinct, counts / max(counts.sum(), 1)
            bags.append((buckets, freqs))
    return bags


def _run_gradient_descent(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << BUCKET_BITS, config.dimensions), np.float32)
    output_weights = rng.normal(size=(2, config.dimensions)).astype(np.float32)
    if not bags:
        return embeddings, output_weights
    epochs = max(config.epochs, -(-config.min_steps // len(bags)))
    example_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_index in enumerate(example_order):
        buckets, freqs = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ vectors
        logits = output_weights @ mean_embedding
        gradient = np.exp(logits - logits.max())
        gradient /= gradient.sum()
        gradient[labels[example_index]] -= 1
        gradient *= config.learning_rate * (1 - step / len(example_order))
        embeddings[buckets] = vectors - np.outer(freqs, gradient @ output_weights)
        output_weights -= np.outer(gradient, mean_embedding)
    return embeddings, output_weights
