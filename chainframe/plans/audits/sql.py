"""DuckDB SQL equivalents of the audit queries."""

from chainframe.plans.sql_terms import LEDGER_CTES

ORPHAN_ROWS = """
SELECT 'transactions' AS table_name, id, block_id AS parent_id FROM chain_transactions
WHERE block_id NOT IN (SELECT id FROM chain_blocks)
UNION ALL SELECT 'inputs', id, transaction_id FROM chain_inputs
WHERE transaction_id NOT IN (SELECT id FROM chain_transactions)
UNION ALL SELECT 'outputs', id, transaction_id FROM chain_outputs
WHERE transaction_id NOT IN (SELECT id FROM chain_transactions)
"""

INCOMPLETE_TRANSACTIONS = f"""
WITH {LEDGER_CTES}
FROM (
    SELECT txid, input_count, output_count,
        input_count - (SELECT count(DISTINCT (previous_txid, previous_vout)) FROM chain_inputs
                       WHERE transaction_id = t.id) AS repeated_inputs,
        output_count - (SELECT count(DISTINCT vout) FROM chain_outputs
                        WHERE transaction_id = t.id) AS repeated_outputs,
        (SELECT coalesce(max(vout) + 1 - count(DISTINCT vout), 0) FROM chain_outputs
         WHERE transaction_id = t.id AND vout >= 0) AS missing_outputs
    FROM totals t)
WHERE input_count * output_count = 0 OR repeated_inputs + repeated_outputs + missing_outputs > 0
"""

FEE_AUDIT = f"""
WITH {LEDGER_CTES}
SELECT *, CASE WHEN computed_fee IS NULL THEN 'unknown' WHEN stored_fee IS NULL THEN 'no_fee'
               WHEN stored_fee = computed_fee THEN 'match' ELSE 'mismatch' END AS verdict
FROM (
    SELECT txid, fee AS stored_fee,
        IF(output_count > 0 AND found = input_count, funds - total, NULL)::BIGINT AS computed_fee
    FROM totals
    LEFT JOIN (SELECT transaction_id AS id, count(*) AS found, sum(value) AS funds
               FROM sources GROUP BY ALL) USING (id)
    WHERE NOT is_coinbase)
"""

DOUBLE_SPENDS = """
SELECT previous_txid, previous_vout, count(*) AS input_count,
    count(DISTINCT transaction_id) AS spender_count,
    min(transaction_id) AS first_spender_id, max(transaction_id) AS last_spender_id
FROM chain_inputs WHERE previous_txid <> '' GROUP BY ALL HAVING first_spender_id < last_spender_id
"""

CHAIN_LINK_AUDIT = """
SELECT hash, height, CASE
    WHEN previous_hash IS NULL THEN 'none'
    WHEN previous_hash IN (SELECT hash FROM chain_blocks WHERE height = b.height - 1) THEN 'linked'
    WHEN height - 1 IN (SELECT height FROM chain_blocks) THEN 'broken' ELSE 'gap' END AS link,
    height - 1 - (SELECT max(height) FROM chain_blocks WHERE height < b.height) AS missing_below,
    count(*) OVER (PARTITION BY height) - 1 AS rivals
FROM chain_blocks b
"""
