"""Structured Streaming jobs that incrementally update a store's tables.

Block timestamps are not monotonic, retries arrive hours late and an output may be spent years
later, so no watermark is safe. Job state is therefore kept in Parquet tables alongside the results
rather than in executor memory, and both are updated in one commit per micro-batch. Retries are
idempotent: a batch that Spark reruns after a failure finds its keys in the state and is a no-op.

Fetches are expected to arrive in ``fetch_id`` order; deduplication keeps the first row per key.
"""
