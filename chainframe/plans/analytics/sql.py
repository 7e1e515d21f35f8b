"""DuckDB SQL equivalents of the report, statistics and lookup queries."""

from chainframe.plans.sql_terms import (
    LEDGER_CTES,
    extract_script_field,
    format_utc_timestamp,
)

HIGH_FEE_BLOCKS = f"""
WITH {LEDGER_CTES}
SELECT height, {format_utc_timestamp('timestamp')} AS block_time, count(*) AS tx_count,
    round(avg(fee)) / 1e8 AS avg_fee_per_block
FROM placed GROUP BY height, timestamp
HAVING count(*) > 1000 AND avg(fee) > (SELECT avg(fee) FROM chain_transactions)
ORDER BY height DESC, timestamp DESC LIMIT 3
"""


def _largest_transactions_sql(total_expr: str) -> str:
    return f"""
    WITH {LEDGER_CTES},
    summed AS (
        SELECT t.txid, height, timestamp, {total_expr} AS moved FROM totals t JOIN placed USING (id)
        WHERE input_count >= 3 AND output_count >= 3)
    SELECT txid, moved / 1e8 AS total_output_btc, height, {format_utc_timestamp('timestamp')} AS block_time
    FROM summed WHERE moved > 10000000000
    QUALIFY percent_rank() OVER (ORDER BY moved) >= 0.9
    ORDER BY moved DESC, txid LIMIT 3
    """


HIGH_VALUE_TRANSACTIONS = _largest_transactions_sql(
    """(SELECT sum(value) FROM chain_inputs JOIN chain_outputs USING (transaction_id)
        WHERE transaction_id = t.id)"""
)

HIGH_VALUE_TRANSACTIONS_EXACT = _largest_transactions_sql("total")

# High-volume block report. Callers must define a ``paid`` relation with the outputs to aggregate.
VOLUME_REPORT = f"""
SELECT height, {format_utc_timestamp('timestamp')} AS block_time, volume / 1e8 AS total_volume_btc,
    unique_addresses, avg_output_per_address_btc, percent_repeated_addresses
FROM (SELECT height, timestamp, sum(value) AS volume FROM paid GROUP BY ALL)
JOIN (SELECT height, count(DISTINCT address) AS unique_addresses,
          round(avg(value)) / 1e8 AS avg_output_per_address_btc,
          round(10000 * count(*) FILTER (uses > 1) / count(*)) / 100 AS percent_repeated_addresses
      FROM (SELECT *, count(*) OVER (PARTITION BY height, address) AS uses
            FROM paid WHERE address IS NOT NULL)
      GROUP BY height) USING (height)
WHERE volume > 100000000000
ORDER BY height DESC, timestamp DESC
"""

HIGH_VOLUME_BLOCKS = (
    f"WITH {LEDGER_CTES}, paid AS (FROM placed_outputs) {VOLUME_REPORT} LIMIT 3"
)

_HIGH_VOLUME_HEIGHTS = """
SELECT height FROM placed_outputs GROUP BY height, timestamp HAVING sum(value) > 100000000000
"""

REUSED_ADDRESSES_IN_LARGE_BLOCKS = f"""
WITH {LEDGER_CTES}
SELECT height, address, count(*) AS address_count, count(DISTINCT transaction_id) AS tx_count,
    sum(value)::BIGINT AS value_sum
FROM placed_outputs WHERE address IS NOT NULL AND height IN ({_HIGH_VOLUME_HEIGHTS})
GROUP BY ALL HAVING count(*) > 1
"""

OUTPUTS_IN_LARGE_BLOCKS = f"""
WITH {LEDGER_CTES}
SELECT id AS output_id, height, address, value,
    count(*) OVER (PARTITION BY height, address) AS address_count
FROM placed_outputs WHERE address IS NOT NULL AND height IN ({_HIGH_VOLUME_HEIGHTS})
"""

BLOCK_TRANSACTIONS = f"""
WITH {LEDGER_CTES}
SELECT txid, height, {format_utc_timestamp('timestamp')} AS block_time, size, weight, fee / 1e8 AS fee_btc
FROM placed
"""

BLOCK_OUTPUTS = f"""
WITH {LEDGER_CTES}
SELECT o.id AS output_id, txid, vout, height, {format_utc_timestamp('timestamp')} AS block_time, address,
    value / 1e8 AS value_btc
FROM placed_outputs o JOIN chain_transactions t ON t.id = o.transaction_id
"""

ADDRESS_COUNTS = f"""
WITH {LEDGER_CTES}
SELECT height, address, count(*) AS address_count FROM placed_outputs GROUP BY ALL
"""

GLOBAL_AVERAGE_FEE = (
    "SELECT count(fee) AS fee_count, avg(fee) AS mean_fee FROM chain_transactions"
)

BLOCK_FEE_STATS = """
SELECT b.id AS block_id, height, count(t.id) AS tx_count, coalesce(sum(fee), 0)::BIGINT AS fee_sum,
    avg(fee) AS mean_fee,
    coalesce(avg(fee) > (SELECT avg(fee) FROM chain_transactions), false) AS above_global_mean
FROM chain_blocks b LEFT JOIN chain_transactions t ON t.block_id = b.id GROUP BY b.id, height
"""

BLOCK_FEE_RATE_PERCENTILES = f"""
WITH {LEDGER_CTES}
SELECT block_id, height, n AS paying_count, rates[(n * 10 + 99) // 100] AS p10,
    rates[(n * 50 + 99) // 100] AS p50, rates[(n * 90 + 99) // 100] AS p90
FROM (SELECT block_id, height, count(*) AS n, list_sort(list(4 * fee / weight)) AS rates
      FROM placed WHERE fee > 0 AND weight > 0 GROUP BY ALL)
"""

BLOCK_VOLUME_AND_REUSE = f"""
WITH {LEDGER_CTES}
SELECT height, count(*) AS output_count, sum(value)::BIGINT AS volume,
    count(DISTINCT address) AS unique_addresses,
    avg(value) FILTER (address IS NOT NULL) AS mean_addressed_value,
    avg(IF(uses > 1, 100, 0)) FILTER (address IS NOT NULL) AS percent_repeated
FROM (SELECT *, count(*) OVER (PARTITION BY height, address) AS uses FROM placed_outputs)
GROUP BY height
"""

BLOCK_INTERVALS = """
WITH times AS (SELECT height, arg_min(timestamp, id) AS timestamp FROM chain_blocks GROUP BY height)
SELECT height,
    timestamp - (SELECT timestamp FROM times WHERE height = t.height - 1) AS interval_seconds,
    (SELECT list_sort(list(timestamp))[count(*) // 2 + 1] FROM times
     WHERE height BETWEEN t.height - 11 AND t.height - 1) AS median_time_past
FROM times t
"""

TRANSACTION_IO_TOTALS = f"""
WITH {LEDGER_CTES}
SELECT txid, input_count, output_count, total::BIGINT AS total_output,
    (SELECT max(value) FROM chain_outputs WHERE transaction_id = t.id) AS largest_output
FROM totals t
"""

VALUE_PERCENT_RANK = f"""
WITH {LEDGER_CTES}
SELECT txid, total::BIGINT AS total_output, percent_rank() OVER (ORDER BY total) AS value_percentile
FROM totals WHERE output_count > 0
"""

TRANSACTION_SHAPES = f"""
WITH {LEDGER_CTES},
equal AS (
    SELECT transaction_id AS id, max(n) AS n
    FROM (SELECT transaction_id, count(*) AS n FROM chain_outputs WHERE value > 0
          GROUP BY transaction_id, value)
    GROUP BY ALL)
SELECT txid, coalesce(n, 0) AS equal_outputs, CASE
    WHEN is_coinbase THEN 'coinbase'
    WHEN input_count = 0 OR output_count = 0 THEN 'incomplete'
    WHEN input_count >= 3 AND n >= 3 THEN 'mix'
    WHEN input_count >= 3 AND output_count >= 3 THEN 'many_to_many'
    WHEN input_count >= 3 THEN 'consolidation'
    WHEN output_count >= 3 THEN 'batch' ELSE 'simple' END AS shape
FROM totals LEFT JOIN equal USING (id)
"""

RESOLVE_INPUTS = f"""
WITH {LEDGER_CTES}
SELECT i.id AS input_id, i.transaction_id, CASE
    WHEN previous_txid = '' THEN 'coinbase'
    WHEN output_id IS NULL THEN 'unknown' ELSE 'resolved' END AS status,
    output_id, value, address
FROM chain_inputs i LEFT JOIN sources s ON s.input_id = i.id
"""

ADDRESS_BALANCES = f"""
WITH {LEDGER_CTES}
SELECT address, count(*) AS output_count, sum(value)::BIGINT AS received,
    coalesce(sum(value) FILTER (gone), 0)::BIGINT AS spent,
    count(*) FILTER (NOT gone) AS unspent_count,
    coalesce(sum(value) FILTER (NOT gone), 0)::BIGINT AS balance
FROM (SELECT *, id IN (SELECT output_id FROM named) AS gone FROM chain_outputs)
WHERE address IS NOT NULL GROUP BY address
"""

RICHEST_ADDRESSES = f"""
SELECT row_number() OVER by_wealth AS place, address, balance,
    balance / sum(balance) OVER () AS share,
    sum(balance) OVER by_wealth / sum(balance) OVER () AS cumulative_share
FROM ({ADDRESS_BALANCES}) WHERE balance > 0
WINDOW by_wealth AS (ORDER BY balance DESC, address)
ORDER BY place LIMIT 100
"""

_LIFETIMES_CTE = """
lifetimes AS (
    SELECT o.*, spent_height, spent_day FROM placed_outputs o
    LEFT JOIN (SELECT output_id AS id, min(height) AS spent_height, min(day) AS spent_day
               FROM named JOIN placed p ON p.id = transaction_id GROUP BY output_id) USING (id))
"""

ADDRESS_LEDGER = f"""
WITH {LEDGER_CTES}, {_LIFETIMES_CTE}
SELECT address, height, sum(credit)::BIGINT AS credited, sum(debit)::BIGINT AS debited,
    (sum(sum(credit - debit)) OVER (PARTITION BY address ORDER BY height))::BIGINT AS balance
FROM (SELECT address, height, value AS credit, 0 AS debit FROM lifetimes
      UNION ALL
      SELECT address, spent_height, 0, value FROM lifetimes WHERE spent_height IS NOT NULL)
WHERE address IS NOT NULL GROUP BY address, height
"""

ADDRESS_FLOWS = f"""
WITH {LEDGER_CTES}
SELECT s.address AS from_address, o.address AS to_address,
    count(DISTINCT transaction_id) AS tx_count, sum(o.value::DOUBLE * s.value / funds) AS flow
FROM (SELECT *, sum(value) OVER (PARTITION BY transaction_id) AS funds FROM sources) s
JOIN chain_outputs o USING (transaction_id)
WHERE transaction_id IN (SELECT id FROM chain_transactions) AND funds > 0
    AND s.address IS NOT NULL AND o.address IS NOT NULL
GROUP BY ALL
"""

ADDRESS_COHORT_RETENTION = f"""
WITH {LEDGER_CTES},
weeks AS (
    SELECT *, min(week) OVER (PARTITION BY address) AS cohort_week
    FROM (SELECT DISTINCT address, date_trunc('week', day)::DATE AS week
          FROM placed_outputs WHERE address IS NOT NULL))
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS addresses,
    count(*) / (SELECT count(DISTINCT address) FROM weeks WHERE cohort_week = w.cohort_week)
        AS retention
FROM weeks w GROUP BY cohort_week, week
"""

MINER_REWARDS = f"""
WITH {LEDGER_CTES}
SELECT address, count(DISTINCT block_id) AS block_count, sum(value)::BIGINT AS reward,
    min(height) AS first_height, max(height) AS last_height,
    count(DISTINCT block_id) / (SELECT count(*) FROM chain_blocks) AS block_share
FROM placed_outputs
WHERE address IS NOT NULL AND transaction_id IN (SELECT id FROM totals WHERE is_coinbase)
GROUP BY address
"""

DAILY_ACTIVITY = f"""
WITH {LEDGER_CTES}
SELECT d.*, t.*, o.*
FROM (SELECT make_timestamp(timestamp * 1000000)::DATE AS day, count(*) AS block_count,
             avg(difficulty) AS mean_difficulty FROM chain_blocks GROUP BY ALL) d,
LATERAL (SELECT count(*) AS tx_count, coalesce(sum(fee), 0)::BIGINT AS fee_sum
         FROM placed WHERE day = d.day) t,
LATERAL (SELECT count(*) AS output_count, coalesce(sum(value), 0)::BIGINT AS volume,
                count(DISTINCT address) AS paid_addresses
         FROM placed_outputs WHERE day = d.day) o
"""

COIN_DAYS_DESTROYED = f"""
WITH {LEDGER_CTES}
SELECT spender.day, count(*) AS input_count, sum(value)::BIGINT AS value_spent,
    sum(value::HUGEINT * greatest(spender.timestamp - maker.timestamp, 0)) / 1e8 / 86400
        AS coin_days
FROM sources
JOIN placed spender ON spender.id = transaction_id
JOIN placed maker ON maker.id = source_transaction_id
GROUP BY ALL
"""

UNSPENT_AGE_BANDS = f"""
WITH {LEDGER_CTES}, {_LIFETIMES_CTE}
SELECT d.day, (CASE WHEN d.day - o.day >= 30 THEN 30 WHEN d.day - o.day >= 7 THEN 7
                    WHEN d.day - o.day >= 1 THEN 1 ELSE 0 END)::BIGINT AS band_from,
    count(*) AS output_count, sum(value)::BIGINT AS value_held
FROM (SELECT DISTINCT make_timestamp(timestamp * 1000000)::DATE AS day FROM chain_blocks) d
JOIN lifetimes o ON o.day <= d.day AND (spent_day IS NULL OR spent_day > d.day)
GROUP BY ALL
"""

SCRIPT_TYPE_MIX = f"""
WITH {LEDGER_CTES}
SELECT day, coalesce({extract_script_field('script_pubkey', 'type')}, 'unknown') AS script_type,
    count(*) AS output_count, sum(value)::BIGINT AS value_sum,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM placed_outputs GROUP BY day, script_type
"""

DATA_CARRIER_TAGS = f"""
SELECT lower(payload[1:8]) AS tag, count(*) AS output_count,
    count(DISTINCT transaction_id) AS tx_count, sum(length(payload) // 2)::BIGINT AS payload_bytes
FROM (SELECT transaction_id, {extract_script_field('script_pubkey', 'asm')} AS asm,
             IF(starts_with(asm, 'OP_RETURN '), split_part(asm, ' ', 2), '') AS payload
      FROM chain_outputs WHERE {extract_script_field('script_pubkey', 'type')} = 'nulldata')
GROUP BY tag
"""

INPUT_FEATURE_ADOPTION = f"""
WITH {LEDGER_CTES}
SELECT day, count(*) AS tx_count,
    count(*) FILTER (id IN (SELECT transaction_id FROM chain_inputs WHERE sequence < 4294967294))
        AS replaceable_count,
    count(*) FILTER (id NOT IN (SELECT transaction_id FROM chain_inputs
                                WHERE {extract_script_field('script_sig', 'hex')} IS DISTINCT FROM ''))
        AS witness_only_count
FROM totals JOIN placed USING (id) WHERE input_count > 0 AND NOT is_coinbase GROUP BY day
"""

LOOKUP_BLOCKS = f"""
SELECT request_id, hash, height, {format_utc_timestamp('timestamp')} AS block_time
FROM lookup_requests JOIN chain_blocks ON (key_kind = 'block_hash' AND lookup_key = hash)
    OR (key_kind = 'height' AND regexp_full_match(lookup_key, '[0-9]{{1,18}}')
        AND try_cast(lookup_key AS BIGINT) = height)
"""

LOOKUP_TRANSACTIONS = """
SELECT request_id, t.id IS NOT NULL AS found, height, fee,
    IF(t.id IS NULL, NULL, ARRAY(SELECT previous_txid || ':' || previous_vout FROM chain_inputs i
                                 WHERE transaction_id = t.id ORDER BY i.id)) AS spends,
    IF(t.id IS NULL, NULL, ARRAY(SELECT value FROM chain_outputs o
                                 WHERE transaction_id = t.id ORDER BY vout, o.id)) AS output_values
FROM lookup_requests
LEFT JOIN chain_transactions t ON t.txid = lookup_key
LEFT JOIN chain_blocks b ON b.id = t.block_id
WHERE key_kind = 'txid'
"""

LOOKUP_ADDRESS_OUTPUTS = """
SELECT o.id AS output_id, address, txid, vout, value, height
FROM chain_outputs o
LEFT JOIN chain_transactions t ON t.id = o.transaction_id
LEFT JOIN chain_blocks b ON b.id = t.block_id
WHERE address IN (SELECT lookup_key FROM lookup_requests WHERE key_kind = 'address')
"""
