"""DuckDB SQL equivalents of the graph queries."""

from chainframe.plans.sql_terms import LEDGER_CTES

ADDRESS_CLUSTERS = f"""
WITH RECURSIVE {LEDGER_CTES},
links AS MATERIALIZED (
    SELECT DISTINCT a.address, b.address AS other
    FROM sources a JOIN sources b USING (transaction_id) WHERE a.address <> b.address),
reach AS (
    SELECT DISTINCT address, address AS label FROM chain_outputs WHERE address IS NOT NULL
    UNION
    SELECT other, label FROM reach JOIN links USING (address) WHERE label < other)
SELECT address, min(label) AS cluster, count(*) OVER (PARTITION BY min(label)) AS cluster_size
FROM reach GROUP BY address
"""

_FUNDING_CTE = """
funding AS MATERIALIZED (
    SELECT *,
        address IN (SELECT address FROM address_labels WHERE owner_kind = 'betting') AS watched
    FROM sources WHERE transaction_id IN (SELECT id FROM chain_transactions))
"""

TRACE_FUNDS = f"""
WITH RECURSIVE {LEDGER_CTES}, {_FUNDING_CTE},
reached (id, hops) USING KEY (id) AS (
    SELECT DISTINCT transaction_id, 1::BIGINT FROM funding WHERE watched
    UNION ALL
    SELECT DISTINCT transaction_id, hops + 1 FROM reached JOIN funding ON source_transaction_id = id
    WHERE transaction_id NOT IN (SELECT id FROM recurring.reached))
SELECT txid, hops FROM reached JOIN chain_transactions USING (id)
"""


def _build_iteration_ctes(prefix: str, iterations: int, step_template: str) -> str:
    return ", ".join(
        f"{prefix}{k + 1} AS MATERIALIZED ({step_template.format(previous=f'{prefix}{k}')})"
        for k in range(iterations)
    )


_TAINT_STEP = """
    SELECT transaction_id AS id,
        sum(value * IF(watched, 1, coalesce(share, 0))) / sum(value) AS share
    FROM funding LEFT JOIN {previous} p ON p.id = source_transaction_id
    GROUP BY transaction_id HAVING sum(value) > 0
"""

TAINT_SHARES = f"""
WITH {LEDGER_CTES}, {_FUNDING_CTE},
shares0 AS (SELECT id, 0::DOUBLE AS share FROM chain_transactions),
{_build_iteration_ctes('shares', 10, _TAINT_STEP)}
SELECT txid, share AS tainted_share FROM shares10 JOIN chain_transactions USING (id) WHERE share > 0
"""

_PAGERANK_STEP = """
    SELECT address, degree, n, 0.15 / n + 0.85 * (
        (SELECT coalesce(sum(score), 0) FROM {previous} WHERE degree = 0) / n
        + coalesce(received, 0)) AS score
    FROM {previous}
    LEFT JOIN (SELECT receiver, sum(score / degree) AS received
               FROM edges JOIN {previous} ON address = sender GROUP BY ALL) ON receiver = address
"""

ADDRESS_PAGERANK = f"""
WITH {LEDGER_CTES},
edges AS MATERIALIZED (
    SELECT DISTINCT s.address AS sender, o.address AS receiver
    FROM sources s JOIN chain_outputs o USING (transaction_id)
    WHERE s.address <> o.address AND transaction_id IN (SELECT id FROM chain_transactions)),
scores0 AS MATERIALIZED (
    SELECT address, sum(sends) AS degree, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM (SELECT sender AS address, 1 AS sends FROM edges UNION ALL SELECT receiver, 0 FROM edges)
    GROUP BY address),
{_build_iteration_ctes('scores', 20, _PAGERANK_STEP)}
SELECT address, score FROM scores20
"""

CHAIN_BRANCHES = """
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT b.id, b.hash, b.height, p.id AS parent FROM chain_blocks b
    LEFT JOIN chain_blocks p ON p.hash = b.previous_hash AND p.height = b.height - 1),
tree AS (
    SELECT *, hash AS root_hash, 0::BIGINT AS depth FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT c.*, root_hash, depth + 1 FROM tree JOIN linked c ON c.parent = tree.id),
longest AS (
    SELECT arg_min(id, (-depth, id)) AS id FROM tree GROUP BY root_hash
    UNION ALL
    SELECT parent FROM longest JOIN linked USING (id) WHERE parent IS NOT NULL)
SELECT hash, height, root_hash, depth, id IN (FROM longest) AS on_longest_branch FROM tree
"""

IN_BLOCK_SPEND_DEPTH = f"""
WITH RECURSIVE {LEDGER_CTES},
depends AS MATERIALIZED (
    SELECT DISTINCT t.id AS child, p.id FROM chain_inputs i
    JOIN chain_transactions t ON t.id = i.transaction_id
    JOIN chain_transactions p ON p.txid = i.previous_txid AND i.previous_txid <> ''
    WHERE p.block_id = t.block_id AND p.id < t.id),
paths AS (
    SELECT id, 0::BIGINT AS length FROM chain_transactions
    UNION
    SELECT child, length + 1 FROM paths JOIN depends USING (id))
SELECT block_id, height, count(*) AS tx_count, count(*) FILTER (depth > 0) AS dependent_count,
    max(depth) AS max_depth, sum(depth)::BIGINT AS depth_sum
FROM placed JOIN (SELECT id, max(length) AS depth FROM paths GROUP BY id) USING (id) GROUP BY ALL
"""

PEEL_CHAINS = f"""
WITH RECURSIVE {LEDGER_CTES},
peels AS MATERIALIZED (
    SELECT t.id, txid, output_id AS spent, arg_min(o.id, (-o.value, o.id)) AS rest,
        min(o.value) AS peeled
    FROM totals t
    JOIN chain_outputs o ON o.transaction_id = t.id
    LEFT JOIN sources s ON s.transaction_id = t.id
    WHERE input_count = 1 AND output_count = 2 AND NOT is_coinbase GROUP BY ALL),
chains AS (
    SELECT *, txid AS start_txid, 1::BIGINT AS step FROM peels p
    WHERE NOT EXISTS (FROM peels e WHERE e.rest = p.spent AND e.id < p.id)
    UNION ALL
    SELECT p.*, start_txid, step + 1 FROM chains c JOIN peels p ON p.spent = c.rest AND p.id > c.id)
SELECT start_txid, max(step) AS longest_run, count(*) AS tx_count,
    sum(peeled)::BIGINT AS peeled_value
FROM chains GROUP BY ALL HAVING longest_run >= 5
"""
