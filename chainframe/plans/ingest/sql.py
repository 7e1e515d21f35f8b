"""Expected results of the ingest jobs, expressed in DuckDB SQL."""

from chainframe.plans.analytics.sql import VOLUME_REPORT
from chainframe.plans.sql_terms import (
    FETCH_CTES,
    LEDGER_CTES,
    NEW_BLOCK_CTES,
    inputs_subquery,
    outputs_subquery,
)
from chainframe.schema import FOREIGN_KEYS

FLATTEN_BLOCK_HEADERS = f"""
WITH {FETCH_CTES}
SELECT hash, height, (doc ->> 'version')::BIGINT AS version, (doc ->> 'time')::BIGINT AS timestamp,
    (doc ->> 'size')::BIGINT AS size, (doc ->> 'weight')::BIGINT AS weight,
    doc ->> 'merkleroot' AS merkle_root, (doc ->> 'nonce')::BIGINT AS nonce,
    doc ->> 'bits' AS bits, (doc ->> 'difficulty')::DOUBLE AS difficulty,
    doc ->> 'previousblockhash' AS previous_hash, doc ->> 'nextblockhash' AS next_hash
FROM chosen
"""

FLATTEN_TRANSACTIONS = f"""
WITH {FETCH_CTES}
SELECT txid, height, hash AS block_hash, position, (tx ->> 'version')::BIGINT AS version,
    (tx ->> 'size')::BIGINT AS size, (tx ->> 'weight')::BIGINT AS weight, fee
FROM kept
"""

FLATTEN_INPUTS = f"""
WITH {FETCH_CTES} SELECT *, script_sig ->> 'hex' AS script_hex FROM {inputs_subquery('kept')}
"""

FLATTEN_OUTPUTS = f"""
WITH {FETCH_CTES} SELECT *, script_pubkey ->> 'type' AS script_type FROM {outputs_subquery('kept')}
"""


def _next_ids(table: str, order_by: str) -> str:
    child_keys = [
        (column, child)
        for child, (column, parent) in FOREIGN_KEYS.items()
        if parent == table
    ]
    id_queries = (
        f"SELECT {column} AS id FROM chain_{name}"
        for column, name in [("id", table), *child_keys]
    )
    max_id = f"(SELECT coalesce(max(id), 0) FROM ({' UNION ALL '.join(id_queries)}))"
    return f"{max_id} + row_number() OVER (ORDER BY {order_by})"


ASSIGN_ROW_IDS = f"""
WITH {FETCH_CTES}, {NEW_BLOCK_CTES},
b AS (SELECT height, {_next_ids('blocks', 'height')} AS id FROM new_blocks),
t AS (SELECT *, {_next_ids('transactions', 'height, position')} AS id FROM new_transactions)
SELECT 'blocks' AS table_name, id, NULL::BIGINT AS parent_id, height,
    NULL::BIGINT AS tx_position, NULL::BIGINT AS item_position FROM b
UNION ALL SELECT 'transactions', t.id, b.id, height, position, NULL FROM t JOIN b USING (height)
UNION ALL SELECT 'inputs', {_next_ids('inputs', 'id, item')}, id, height, position, item
    FROM (SELECT id, height, position, generate_subscripts(vin, 1) - 1 AS item FROM t)
UNION ALL SELECT 'outputs', {_next_ids('outputs', 'id, item')}, id, height, position, item
    FROM (SELECT id, height, position, generate_subscripts(vout, 1) - 1 AS item FROM t)
"""

REJECT_INVALID_FETCHES = f"""
WITH {FETCH_CTES} SELECT fetch_id, height, reason FROM checked WHERE reason <> 'valid'
"""

REPEATED_AND_RIVAL_BLOCKS = f"""
WITH {FETCH_CTES}
SELECT v.fetch_id, height, v.hash, CASE
    WHEN v.hash IN (SELECT hash FROM chain_blocks) THEN 'stored'
    WHEN height IN (SELECT height FROM chain_blocks) THEN 'rival_of_stored'
    WHEN v.fetch_id = c.fetch_id THEN 'new'
    WHEN v.hash = c.hash THEN 'repeat' ELSE 'rival' END AS verdict
FROM valid v JOIN chosen c USING (height)
"""

REPEATED_TRANSACTIONS = f"""
WITH {FETCH_CTES}, {NEW_BLOCK_CTES}
SELECT s.height, s.position, s.txid, IF(t.id IS NULL, 'earlier', 'stored') AS reason,
    coalesce(n.height, b.height) AS first_height,
    len(s.vin) AS dropped_inputs, len(s.vout) AS dropped_outputs
FROM in_new_blocks s
LEFT JOIN new_transactions n ON n.txid = s.txid
LEFT JOIN chain_transactions t ON t.txid = s.txid
LEFT JOIN chain_blocks b ON b.id = t.block_id
WHERE n.height IS DISTINCT FROM s.height OR n.position <> s.position
"""

RECONCILE_FETCHED_BLOCKS = f"""
WITH {FETCH_CTES}, {LEDGER_CTES},
compared AS (
    SELECT c.height, c.hash, b.id IS NOT NULL AS is_stored,
        (SELECT [count(*), sum(input_count), sum(output_count), sum(total)]
         FROM totals WHERE block_id = b.id) AS stored,
        (SELECT [count(*), sum(len(vin)), sum(len(vout)), sum(total)]
         FROM sent WHERE fetch_id = c.fetch_id) AS fetched
    FROM chosen c LEFT JOIN chain_blocks b USING (hash)
    WHERE c.height <= (SELECT max(height) FROM chain_blocks)),
differences AS (
    SELECT *, IF(is_stored, [(coalesce(stored[k], 0) - coalesce(fetched[k], 0))::BIGINT
                             FOR k IN [1, 2, 3, 4]], NULL) AS d
    FROM compared)
SELECT height, hash, CASE
    WHEN d = [0, 0, 0, 0] THEN 'same' WHEN is_stored THEN 'differs'
    WHEN height IN (SELECT height FROM chain_blocks) THEN 'replaced'
    ELSE 'not_stored' END AS status,
    d[1] AS tx_diff, d[2] AS input_diff, d[3] AS output_diff, d[4] AS value_diff
FROM differences
"""

NEXT_HEIGHT = "(SELECT coalesce(max(height) + 1, 0) FROM chain_blocks)"

_PENDING_CTE = f"""
pending AS (
    SELECT unnest(generate_series(
        greatest({NEXT_HEIGHT}, coalesce(min(prune_height), 0)), max(tip_height))) AS height
    FROM node_polls)
"""

# CTEs for the blocks and transactions appended by syncing the heights in ``pending``.
SYNC_CTES = """
unsettled AS (FROM pending ANTI JOIN settled USING (height)),
offered AS (FROM settled SEMI JOIN pending USING (height) WHERE reason = 'valid'),
repeated AS (
    FROM offered o WHERE hash IN (SELECT hash FROM chain_blocks)
        OR EXISTS (FROM offered WHERE hash = o.hash AND height < o.height)),
synced_blocks AS (
    FROM offered WHERE height < ALL (SELECT height FROM unsettled)
        AND height < ALL (SELECT height FROM repeated)),
synced AS (
    FROM sent SEMI JOIN synced_blocks USING (fetch_id)
    WHERE txid NOT IN (SELECT txid FROM chain_transactions)
    QUALIFY row_number() OVER (PARTITION BY txid ORDER BY height, position) = 1)
"""


def block_stats_sql(blocks: str, transactions: str) -> str:
    """Build a query that aggregates row counts, fees and output value per fetched block."""
    return f"""
    SELECT b.height, b.hash, count(txid) AS tx_count,
        coalesce(sum(len(vin)), 0)::BIGINT AS input_count,
        coalesce(sum(len(vout)), 0)::BIGINT AS output_count,
        coalesce(sum(fee), 0)::BIGINT AS fee_sum, coalesce(sum(total), 0)::BIGINT AS value_sum
    FROM {blocks} b LEFT JOIN {transactions} USING (fetch_id) GROUP BY ALL
    """


SYNC_HEIGHT_STATUS = f"""
WITH {FETCH_CTES}, {_PENDING_CTE}, {SYNC_CTES}
SELECT p.height, (SELECT count(*) FROM checked WHERE height = p.height) AS attempts,
    coalesce(reason, IF(p.height IN (SELECT height FROM checked), 'failed', 'missing')) AS state,
    CASE WHEN p.height > (SELECT min(height) FROM unsettled) THEN 'wait'
         WHEN reason = 'valid' THEN 'store' WHEN reason = 'pruned' THEN 'skip'
         ELSE 'stop' END AS action
FROM pending p LEFT JOIN settled s ON s.height = p.height
"""

SYNC_LAG_BY_POLL = f"""
WITH {FETCH_CTES},
done AS (
    SELECT DISTINCT poll_id, height FROM node_polls JOIN checked ON fetched_at <= polled_at
    WHERE reason IN ('valid', 'pruned') AND height >= {NEXT_HEIGHT}),
runs AS (
    SELECT poll_id, height - row_number() OVER (PARTITION BY poll_id ORDER BY height)
                    = {NEXT_HEIGHT} - 1 AS unbroken
    FROM done)
SELECT poll_id, synced_height, waiting,
    IF(tip_height < synced_height, 0, tip_height - synced_height) AS lag_blocks
FROM (SELECT poll_id, tip_height, count(*) FILTER (NOT unbroken) AS waiting,
             {NEXT_HEIGHT} - 1 + count(*) FILTER (unbroken) AS synced_height
      FROM node_polls LEFT JOIN runs USING (poll_id) GROUP BY poll_id, tip_height)
"""

SYNC_NEW_BLOCKS = f"""
WITH {FETCH_CTES}, {_PENDING_CTE}, {SYNC_CTES} {block_stats_sql('synced_blocks', 'synced')}
"""

SYNC_THEN_REPORT = f"""
WITH {FETCH_CTES}, {LEDGER_CTES}, {_PENDING_CTE}, {SYNC_CTES},
paid AS (
    SELECT height, timestamp, value, address FROM placed_outputs
    UNION ALL
    SELECT height, timestamp, value, address FROM {outputs_subquery('synced')}
    JOIN (SELECT height, (doc ->> 'time')::BIGINT AS timestamp FROM synced_blocks) USING (height))
{VOLUME_REPORT}
"""

MAINTAIN_KEY_INDEXES = f"""
WITH {FETCH_CTES}, {LEDGER_CTES}, {NEW_BLOCK_CTES},
all_blocks AS (SELECT hash, height FROM chain_blocks UNION ALL SELECT hash, height FROM new_blocks),
keyed AS (
    SELECT 'block_hash' AS kind, hash AS key, height FROM all_blocks
    UNION ALL SELECT 'height', height::VARCHAR, height FROM all_blocks
    UNION ALL SELECT 'txid', t.txid, height FROM chain_transactions t LEFT JOIN placed USING (id)
    UNION ALL SELECT 'txid', txid, height FROM new_transactions
    UNION ALL SELECT 'address', address, height
        FROM chain_outputs LEFT JOIN placed p ON p.id = transaction_id
    UNION ALL SELECT 'address', address, height FROM {outputs_subquery('new_transactions')}),
asked AS (
    SELECT request_id, key_kind AS kind, CASE WHEN key_kind <> 'height' THEN lookup_key
        WHEN regexp_full_match(lookup_key, '[0-9]{{1,18}}') THEN lookup_key::BIGINT::VARCHAR
        END AS key
    FROM lookup_requests)
SELECT request_id, count(keyed.key) AS matches, min(height) AS first_height,
    max(height) AS last_height
FROM asked LEFT JOIN keyed USING (kind, key) GROUP BY request_id
"""

_REWIND_CTES = f"""
{FETCH_CTES.replace('block_fetches', 'reorg_fetches')}, {LEDGER_CTES},
latest AS MATERIALIZED (FROM valid QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY height)),
fork AS (
    SELECT max(height) FILTER (b.hash = l.hash) AS fork_height, max(height) AS answered
    FROM chain_blocks b JOIN latest l USING (height)),
gone_blocks AS MATERIALIZED (
    FROM chain_blocks, fork WHERE height > fork_height AND answered > fork_height),
gone AS MATERIALIZED (SELECT t.*, height FROM totals t JOIN gone_blocks b ON b.id = t.block_id)
"""

REWIND_TO_FORK = f"""
WITH {_REWIND_CTES}
SELECT b.hash, b.height, fork_height, l.hash AS node_hash, count(txid) AS deleted_transactions,
    coalesce(sum(input_count), 0)::BIGINT AS deleted_inputs,
    coalesce(sum(output_count), 0)::BIGINT AS deleted_outputs
FROM gone_blocks b LEFT JOIN latest l ON l.height = b.height LEFT JOIN gone ON block_id = b.id
GROUP BY ALL
"""

RECOVER_FROM_REORG = f"""
WITH {_REWIND_CTES},
remaining AS (FROM chain_blocks ANTI JOIN gone_blocks USING (id)),
start AS (SELECT coalesce(max(height) + 1, 0) AS height FROM remaining),
offered AS (FROM latest WHERE height >= (FROM start)),
ends AS (
    FROM (FROM start UNION SELECT height + 1 FROM settled WHERE height >= (FROM start))
    WHERE height NOT IN (SELECT height FROM settled)
    UNION SELECT height FROM offered o WHERE hash IN (SELECT hash FROM remaining)
        OR EXISTS (FROM offered WHERE hash = o.hash AND height < o.height)),
added AS MATERIALIZED (
    FROM sent SEMI JOIN offered USING (fetch_id)
    WHERE height < (SELECT min(height) FROM ends)
        AND txid NOT IN (SELECT txid FROM chain_transactions EXCEPT SELECT txid FROM gone)
    QUALIFY row_number() OVER (PARTITION BY txid ORDER BY height, position) = 1),
conflicts AS (
    SELECT transaction_id FROM chain_inputs
    SEMI JOIN {inputs_subquery('added')} USING (previous_txid, previous_vout) WHERE previous_txid <> '')
SELECT txid, CASE WHEN a.height IS NOT NULL THEN IF(g.height IS NULL, 'new', 'reconfirmed')
        WHEN g.id IN (FROM conflicts) THEN 'conflicted' ELSE 'dropped' END AS fate,
    g.height AS old_height, a.height AS new_height, coalesce(a.total, g.total)::BIGINT AS value_sum
FROM gone g FULL JOIN added a USING (txid)
"""
