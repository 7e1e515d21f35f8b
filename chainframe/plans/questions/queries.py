"""Entry points that run ad-hoc SQL and recorded questions against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chainframe.plans.questions import answers, generation
from chainframe.plans.questions.adhoc import LedgerSql
from chainframe.sources.store import Store
from chainframe.sources.tables import read_feed, read_ledger

# Example query: non-coinbase transaction count, output count and largest output per height.
SPENDING_BY_HEIGHT = """
SELECT height, COUNT(DISTINCT txid) AS txs, COUNT(*) AS paid, MAX(value) AS largest
FROM blocks b
JOIN transactions t ON t.block_id = b.id
JOIN outputs o ON o.transaction_id = t.id
WHERE t.id IN (SELECT transaction_id FROM inputs WHERE previous_txid <> '')
GROUP BY height;
"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, text: str = SPENDING_BY_HEIGHT
) -> DataFrame:
    """Run a single read-only query against the four ledger tables."""
    return LedgerSql(spark, read_ledger(spark, data_dir)).query(text)


def clean_generated_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip code fences and surrounding whitespace from each recorded model reply."""
    return generation.clean_replies(read_feed(spark, data_dir, "model_replies"))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute each question's recorded SQL against the ledger and return the outcomes."""
    questions = answers.with_recorded_sql(
        read_feed(spark, data_dir, "chat_questions"),
        read_feed(spark, data_dir, "model_replies"),
    )
    snapshot = answers.answer(
        questions, read_ledger(spark, data_dir), Store.scratch(spark)
    )
    return snapshot.table(answers.ANSWERS_TABLE).drop("question", "statement_id")
