"""DuckDB reference queries that compute each streaming job's final result from the full feeds."""

from chainframe.plans.ingest.sql import NEXT_HEIGHT, SYNC_CTES, block_stats_sql
from chainframe.plans.sql_terms import (
    FETCH_CTES,
    inputs_subquery,
    outputs_subquery,
    format_utc_timestamp,
)

_QUALIFY_FIRST_PER_TXID = (
    "QUALIFY row_number() OVER (PARTITION BY txid ORDER BY fetch_id, position) = 1"
)

STREAM_SYNC_BLOCKS = f"""
WITH {FETCH_CTES},
pending AS (SELECT unnest(generate_series({NEXT_HEIGHT}, max(height))) AS height FROM checked),
{SYNC_CTES} {block_stats_sql('synced_blocks', 'synced')}
"""

STREAM_HOURLY_VOLUME = f"""
WITH {FETCH_CTES}
SELECT {format_utc_timestamp('hour')} AS hour_start, count(DISTINCT fetch_id) AS block_count,
    count(txid) AS tx_count, coalesce(sum(fee), 0)::BIGINT AS fee_sum,
    coalesce(sum(total), 0)::BIGINT AS value_sum
FROM (SELECT fetch_id, floor((doc ->> 'time')::BIGINT / 3600)::BIGINT * 3600 AS hour FROM chosen)
LEFT JOIN sent USING (fetch_id) GROUP BY hour
"""

STREAM_FETCH_HEALTH = """
SELECT strftime(time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back), '%Y-%m-%d %H:%M:%S')
        AS window_start,
    count(*) AS attempts, count(*) FILTER (is_pruned) AS pruned,
    count(error) - count(*) FILTER (is_pruned) AS failed,
    max(height) FILTER (error IS NULL) AS highest_height
FROM (SELECT DISTINCT fetch_id, fetched_at, height, error, unnest([0, 15, 30, 45]) AS back,
             contains(error, 'Block not available (pruned data)') AS is_pruned
      FROM block_fetches)
GROUP BY window_start
"""

STREAM_LARGE_TRANSFER_ALERTS = f"""
WITH {FETCH_CTES}
SELECT txid, fetch_id, height, len(vin) AS input_count, len(vout) AS output_count,
    total AS total_output
FROM sent WHERE len(vin) >= 3 AND len(vout) >= 3 AND total > 10000000000 {_QUALIFY_FIRST_PER_TXID}
"""

STREAM_ADDRESS_REUSE = f"""
WITH {FETCH_CTES}
SELECT address, count(DISTINCT height) AS height_count, min(height) AS first_height,
    max(height) AS last_height, count(*) AS output_count, sum(value)::BIGINT AS received
FROM {outputs_subquery('in_chosen')} WHERE address IS NOT NULL GROUP BY address HAVING height_count > 1
"""

STREAM_LABELLED_PAYMENTS = f"""
WITH {FETCH_CTES}, arrived AS (FROM sent {_QUALIFY_FIRST_PER_TXID})
SELECT txid, position, height, address, owner_kind, value
FROM {outputs_subquery('arrived')}
JOIN (SELECT address, arg_max(owner_kind, (labelled_at, label_id)) AS owner_kind
      FROM address_labels WHERE owner_kind IS NOT NULL GROUP BY address) USING (address)
"""

STREAM_SPEND_MATCHES = f"""
WITH {FETCH_CTES}, arrived AS (FROM sent {_QUALIFY_FIRST_PER_TXID})
SELECT i.txid, i.position, previous_txid, previous_vout, value, i.height - o.height AS blocks_held
FROM {inputs_subquery('arrived')} i
JOIN {outputs_subquery('arrived')} o ON o.txid = previous_txid AND o.vout = previous_vout
WHERE previous_txid <> ''
QUALIFY o.position = min(o.position) OVER (PARTITION BY i.txid, i.position)
"""

STREAM_QUESTION_REPLIES = """
SELECT q.question_id, CASE WHEN reply_id IS NULL THEN 'timeout'
                           WHEN error IS NOT NULL OR reply IS NULL THEN 'error'
                           ELSE 'replied' END AS outcome,
    reply_id, epoch_us(replied_at) - epoch_us(asked_at) AS latency_us
FROM chat_questions q
LEFT JOIN model_replies r ON r.question_id = q.question_id
    AND replied_at BETWEEN asked_at AND asked_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY q.question_id ORDER BY replied_at, reply_id) = 1
"""
