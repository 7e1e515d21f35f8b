"""DuckDB reference SQL for the example query and for reply cleaning."""

SPENDING_BY_HEIGHT = """
SELECT height, count(DISTINCT txid) AS txs, count(*) AS paid, max(value) AS largest
FROM chain_blocks b
JOIN chain_transactions t ON t.block_id = b.id
JOIN chain_outputs o ON o.transaction_id = t.id
WHERE EXISTS (FROM chain_inputs i WHERE i.transaction_id = t.id AND previous_txid <> '')
GROUP BY height
"""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]"

CLEAN_GENERATED_SQL = f"""
SELECT DISTINCT reply_id, question_id, regexp_replace(
    replace(replace(reply, '```sql', ''), '```', ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS sql_query
FROM model_replies
"""
