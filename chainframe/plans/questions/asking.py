"""End-to-end text-to-SQL: from natural-language questions to result rows, safe to rerun."""

from pyspark.sql import DataFrame

from chainframe.ledger import Ledger
from chainframe.plans.questions.answers import ANSWERS_TABLE, answer, with_sql
from chainframe.plans.questions.generation import Model, generate_sql, count_model_calls
from chainframe.plans.upkeep.inspection import status
from chainframe.sources.store import Store


class EmptyLedger(ValueError):
    """Raised before any model call when the ledger has no data to query."""


def ask(
    questions: DataFrame,
    model: Model,
    ledger: Ledger,
    store: Store,
    allow_empty: bool = False,
) -> DataFrame:
    """Generate SQL for the questions, execute it, and persist the SQL and results in ``store``.

    Returns the store's ``answers`` table with the number of model ``calls`` per question. If a
    question has no reply, ``error`` holds the error of its last call. A rerun retries only failed
    calls: a reply is never regenerated, even if its SQL fails to execute.
    """
    if not status(ledger).first().has_data and not allow_empty:
        raise EmptyLedger("the ledger is empty; sync it before asking about it")
    generated_sql = generate_sql(questions, model, store)
    snapshot = answer(with_sql(questions, generated_sql), ledger, store)
    return (
        count_model_calls(snapshot)
        .join(snapshot.table(ANSWERS_TABLE), "question_id")
        .join(
            generated_sql.selectExpr("question_id", "error AS call_error"),
            "question_id",
        )
        .selectExpr(
            "* EXCEPT (error, call_error)", "coalesce(error, call_error) AS error"
        )
    )
