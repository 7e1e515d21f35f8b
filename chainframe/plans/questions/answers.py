"""Execute the SQL for a table of questions and persist each result or error.

Many questions map to the same statement, so statements are deduplicated before execution. Only
the SQL text is collected to the driver, one page at a time; executors write all result rows.
"""

import logging
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from chainframe.functions.text import strip_code_fences
from chainframe.ledger import Ledger
from chainframe.operators.joins import lookup_join
from chainframe.plans.questions.adhoc import LedgerSql, RefusedStatement
from chainframe.plans.upkeep.inspection import status
from chainframe.scratch import materialize, scratch_scope
from chainframe.session import map_concurrently
from chainframe.sources.store import PendingCommit, Snapshot, Store

log = logging.getLogger(__name__)

ANSWERS_TABLE = "answers"
RESULT_ROWS_TABLE = "result_rows"
_FAILED_STATEMENTS_TABLE = "failed_statements"

_STATEMENTS_PER_PAGE = 256

# SQLSTATE classes for errors caused by the statement itself: unsupported feature, cardinality
# violation, data exception, syntax or type error, program limit exceeded, and user-raised error.
# The two path-related states are excluded because they indicate storage failures.
_STATEMENT_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "54", "P0")
_PATH_ERROR_SQLSTATES = ("42K03", "42K04")


def with_sql(questions_df: DataFrame, statements_df: DataFrame) -> DataFrame:
    """Deduplicate questions and left join ``sql_query`` from a table unique on ``question_id``."""
    deduped_df = questions_df.select("question_id", "question").distinct()
    return deduped_df.join(
        statements_df.select("question_id", "sql_query"), "question_id", "left"
    )


def with_recorded_sql(questions_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Deduplicate questions and add ``sql_query`` from the first successful reply, or null."""
    first_replies_df = (
        replies_df.filter("reply IS NOT NULL AND error IS NULL")
        .groupBy("question_id")
        .agg(expr(f"{strip_code_fences('min_by(reply, reply_id)')} AS sql_query"))
    )
    return with_sql(questions_df, first_replies_df)


def answer(questions_df: DataFrame, ledger: Ledger, store: Store) -> Snapshot:
    """Answer questions given as ``question_id``, ``question`` and ``sql_query`` columns.

    Upserts one row per question into ``answers``, with the status (``answered``, ``failed`` or
    ``no_reply``), the ``row_count``, the ``answer`` if the result is a single integer, and the
    ``error``. Full results are written to ``result_rows`` as JSON, keyed by ``statement_id``.

    Questions already stored as answered or failed are left unchanged. Storage and cluster failures
    are raised instead of recorded, and nothing is committed.
    """
    pending_commit = store.begin()
    pending_commit.progress["ledger"] = status(ledger).first().asDict()
    if not pending_commit.progress["ledger"]["has_data"]:
        log.warning(
            "the ledger has no blocks or transactions, so the answers will say little"
        )
    with scratch_scope(store.spark):
        # Hash in the version so earlier results are not reused; the ledger may have grown since.
        statement_id_expr = (
            f"sha2(concat('{pending_commit.version}:', sql_query), 256) AS statement_id"
        )
        pending_df = materialize(
            _filter_pending_questions(questions_df, pending_commit).selectExpr(
                "*", statement_id_expr
            )
        )
        statements_df = (
            pending_df.select("statement_id", "sql_query").dropna().distinct()
        )
        ledger_sql = LedgerSql(store.spark, ledger, helpers=False)
        _run_statements(statements_df.toLocalIterator(), ledger_sql, pending_commit)
        answers_df = _build_answers(pending_df, pending_commit)
        if ANSWERS_TABLE in pending_commit:
            answers_df = answers_df.union(
                pending_commit.table(ANSWERS_TABLE).join(
                    pending_df, "question_id", "left_anti"
                )
            )
        pending_commit.replace(ANSWERS_TABLE, answers_df)
    pending_commit.drop(_FAILED_STATEMENTS_TABLE)
    return pending_commit.commit()


def _filter_pending_questions(questions_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    if ANSWERS_TABLE not in snapshot:
        return questions_df
    completed_df = snapshot.table(ANSWERS_TABLE).filter("status <> 'no_reply'")
    return questions_df.join(completed_df, "question_id", "left_anti")


def _get_statement_error(error: Exception) -> str | None:
    """Return the message of the first cause attributable to the statement itself, or None."""
    if isinstance(error, RefusedStatement):
        return str(error)
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error._origin
    while cause is not None:
        sqlstate = cause.getSqlState() if "getSqlState" in dir(cause) else None
        if (
            sqlstate
            and sqlstate.startswith(_STATEMENT_ERROR_SQLSTATE_CLASSES)
            and sqlstate not in _PATH_ERROR_SQLSTATES
        ):
            return cause.getMessage()
        cause = cause.getCause()
    return None


def _run_statements(
    statements: Iterator[Row], ledger_sql: LedgerSql, pending_commit: PendingCommit
) -> None:
    def run_statement(statement: Row) -> dict[str, str] | None:
        try:
            rows_df = _normalize_result_rows(
                ledger_sql.query(statement.sql_query), statement.statement_id
            )
            pending_commit.append(RESULT_ROWS_TABLE, rows_df)
        except (RefusedStatement, CapturedException, Py4JJavaError) as error:
            if not (statement_error := _get_statement_error(error)):
                raise
            message = statement_error.strip().partition("\n")[0]
            return {"statement_id": statement.statement_id, "error": message}
        return None

    spark = pending_commit.store.spark
    if RESULT_ROWS_TABLE not in pending_commit:
        pending_commit.create(
            RESULT_ROWS_TABLE,
            "statement_id string, place bigint, row string, number bigint",
        )
    pending_commit.create(_FAILED_STATEMENTS_TABLE, "statement_id string, error string")
    while page := list(islice(statements, _STATEMENTS_PER_PAGE)):
        if failures := list(filter(None, map_concurrently(spark, run_statement, page))):
            pending_commit.append(
                _FAILED_STATEMENTS_TABLE,
                spark.createDataFrame(pa.Table.from_pylist(failures)),
            )


def _normalize_result_rows(result_df: DataFrame, statement_id: str) -> DataFrame:
    """Convert any query result to the ``result_rows`` schema.

    ``place`` preserves row order. ``number`` is set only if the result is a single integer column.
    """
    fields = result_df.schema.fields
    is_single_int_column = len(fields) == 1 and isinstance(
        fields[0].dataType, IntegralType
    )
    return result_df.selectExpr(
        f"'{statement_id}' AS statement_id",
        "monotonically_increasing_id() AS place",
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS row",
        f"CAST({'coalesce(*)' if is_single_int_column else 'NULL'} AS BIGINT) AS number",
    )


def _build_answers(questions_df: DataFrame, pending_commit: PendingCommit) -> DataFrame:
    outcomes_df = (
        pending_commit.table(RESULT_ROWS_TABLE)
        .groupBy("statement_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("IF(count(*) = 1, max(number), NULL) AS answer"),
        )
        .unionByName(
            pending_commit.table(_FAILED_STATEMENTS_TABLE), allowMissingColumns=True
        )
    )
    return lookup_join(questions_df, outcomes_df, ["statement_id"]).selectExpr(
        "question_id",
        "question",
        """CASE WHEN sql_query IS NULL THEN 'no_reply'
                WHEN error IS NULL THEN 'answered'
                ELSE 'failed' END AS status""",
        "sql_query",
        "statement_id",
        "IF(status = 'answered', coalesce(row_count, 0), NULL) AS row_count",
        "answer",
        "error",
    )
