"""DuckDB reference SQL for the maintenance jobs."""

from chainframe.plans.sql_terms import LEDGER_CTES, extract_script_field


def _union_all_tables(query_template: str) -> str:
    tables = ("blocks", "transactions", "inputs", "outputs")
    return " UNION ALL ".join(query_template.format(table=table) for table in tables)


_DATA_TYPE = "replace(lower(column_type), 'varchar', 'string') AS data_type"

CREATE_STORE = _union_all_tables(f"""
    SELECT '{{table}}' AS table_name, column_name, row_number() OVER () AS position, {_DATA_TYPE},
        0::BIGINT AS row_count
    FROM (DESCRIBE chain_{{table}})
    """)

STORE_STATUS = """
SELECT count(*) AS block_count, (SELECT count(*) FROM chain_transactions) AS transaction_count,
    count(*) > 0 OR EXISTS (FROM chain_transactions) AS has_data, max(height) AS last_synced_height
FROM chain_blocks
"""

PROFILE_COLUMNS = _union_all_tables(f"""
    SELECT '{{table}}' AS table_name, column_name, {_DATA_TYPE},
        column_name IN ('previous_hash', 'next_hash', 'fee', 'address', 'created_at') AS nullable,
        IF(column_name = 'created_at', 'CURRENT_TIMESTAMP', NULL) AS default_value,
        column_name = 'id' AS primary_key,
        (SELECT count(*) FROM chain_{{table}}) AS row_count, null_count
    FROM (DESCRIBE chain_{{table}})
    JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM chain_{{table}})
          ON COLUMNS(*) INTO NAME column_name VALUE null_count) USING (column_name)
    """)

DUMP_TABLE = """
SELECT * REPLACE (strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at) FROM chain_outputs
"""

FILL_NEXT_HASH = """
SELECT id, hash, coalesce(next_hash, successor) AS next_hash,
    b.next_hash IS NULL AND successor IS NOT NULL AS changed
FROM (SELECT *, (SELECT arg_min(s.hash, s.id) FROM chain_blocks s
                 WHERE s.previous_hash = b.hash AND s.height = b.height + 1) AS successor
      FROM chain_blocks b) b
"""

REPAIR_ADDRESSES = f"""
SELECT id, coalesce(address, scripted) AS address,
    o.address IS NULL AND scripted IS NOT NULL AS repaired
FROM (SELECT *, coalesce({extract_script_field('script_pubkey', 'addresses[0]')},
                         {extract_script_field('script_pubkey', 'address')}) AS scripted
      FROM chain_outputs) o
"""

REMOVE_RIVAL_BLOCKS = f"""
WITH {LEDGER_CTES},
losers AS (
    SELECT *, first(hash) OVER (PARTITION BY height ORDER BY built_on DESC, id) AS kept_hash
    FROM (SELECT *, EXISTS (FROM chain_blocks s
                            WHERE s.previous_hash = b.hash AND s.height = b.height + 1) AS built_on
          FROM chain_blocks b)
    QUALIFY hash <> kept_hash)
SELECT hash, height, kept_hash, count(t.id) AS deleted_transactions,
    coalesce(sum(input_count), 0)::BIGINT AS deleted_inputs,
    coalesce(sum(output_count), 0)::BIGINT AS deleted_outputs
FROM losers b LEFT JOIN totals t ON t.block_id = b.id GROUP BY ALL
"""
