"""Generate SQL from a table of natural-language questions using a caller-supplied model."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from chainframe.functions.text import strip_code_fences
from chainframe.operators.dedupe import first_per_key
from chainframe.schema import LEDGER_TABLES, Field
from chainframe.sources.store import Snapshot, Store

GENERATED_SQL_TABLE = "generated_sql"

_MODEL_CALL_SCHEMA = "question_id bigint, attempt bigint, prompt string"


class Prompt(str):
    """Prompt text tagged with its question id and attempt, for logging or idempotency keys."""

    question_id: int
    attempt: int


# Takes the system prompt and the user prompt, returns the reply, and raises on failure.
Model = Callable[[str, Prompt], str]

SYSTEM_PROMPT = (
    "You translate questions about a Bitcoin ledger into Spark SQL. Write one read-only query"
    " over the tables described. Amounts are in satoshis. Aggregate inputs and outputs"
    " separately before joining them, or their rows multiply."
)
_REPLY_INSTRUCTION = (
    "Reply with a single SQL statement that answers the question, and nothing else."
)


def describe_schema() -> str:
    """Format the schemas of the four ledger tables for the prompt."""

    def format_column(field: Field) -> str:
        declaration = (
            f"  {field.name} {field.data_type}{'' if field.nullable else ' not null'}"
        )
        return f"{declaration} ({field.note})" if field.note else declaration

    return "\n".join(
        "\n".join([f"Table {table}", *map(format_column, fields)])
        for table, fields in LEDGER_TABLES.items()
    )


def with_prompts(questions: DataFrame) -> DataFrame:
    """Replace ``question`` with a ``prompt`` built from the schema, question and instruction."""
    prompt = concat(
        lit(f"Database Schema:\n{describe_schema()}\n\nQuestion: "),
        expr("coalesce(question, '')"),
        lit(f"\n\n{_REPLY_INSTRUCTION}"),
    )
    return questions.withColumn("prompt", prompt).drop("question")


def generate_sql(
    questions: DataFrame,
    model: Model,
    store: Store,
    num_tasks: int | None = None,
    calls_per_task: int = 4,
) -> DataFrame:
    """Call the model for each question that has no stored reply, and persist the results.

    Questions whose previous calls all failed are retried. Returns the latest call for every stored
    question: ``question_id``, ``prompt``, and ``sql_query`` or ``error``. Calls cost money and are
    non-deterministic, so the result is read from the store and never triggers another call. At
    most ``num_tasks * calls_per_task`` calls run concurrently.
    """

    def call_model(row: dict) -> dict[str, str | None]:
        prompt = Prompt(row["prompt"])
        prompt.question_id, prompt.attempt = row["question_id"], row["attempt"]
        try:
            reply = model(SYSTEM_PROMPT, prompt)
            return {
                "reply": reply,
                "error": "the model sent no reply" if reply is None else None,
            }
        except Exception as exc:
            return {"reply": None, "error": str(exc) or type(exc).__name__}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                results = list(pool.map(call_model, batch.to_pylist()))
                for name in ("reply", "error"):
                    values = pa.array([result[name] for result in results], pa.string())
                    batch = batch.append_column(name, values)
                yield batch

    pending_commit = store.begin()
    unanswered = questions.select("question_id", "question").distinct()
    if GENERATED_SQL_TABLE not in pending_commit:
        pending_commit.create(
            GENERATED_SQL_TABLE, f"{_MODEL_CALL_SCHEMA}, sql_query string, error string"
        )
    successful_calls = pending_commit.table(GENERATED_SQL_TABLE).filter("error IS NULL")
    unanswered = (
        unanswered.join(successful_calls, "question_id", "left_anti")
        .join(count_model_calls(pending_commit), "question_id", "left")
        .selectExpr("question_id", "coalesce(calls, 0) + 1 AS attempt", "question")
    )
    # Questions are small but slow to process, so parallelism must not depend on data size.
    num_tasks = num_tasks or store.spark.sparkContext.defaultParallelism
    partitioned = unanswered.repartitionByRange(
        num_tasks, "question_id"
    ).sortWithinPartitions("question_id")
    replies = with_prompts(partitioned).mapInArrow(
        process_batches, f"{_MODEL_CALL_SCHEMA}, reply string, error string"
    )
    sql_query_expr = f"{strip_code_fences('reply')} AS sql_query"
    pending_commit.append(
        GENERATED_SQL_TABLE,
        replies.selectExpr("* EXCEPT (reply, error)", sql_query_expr, "error"),
    )
    calls = pending_commit.commit().table(GENERATED_SQL_TABLE)
    return first_per_key(calls, ["question_id"], "attempt DESC").drop("attempt")


def count_model_calls(snapshot: Snapshot) -> DataFrame:
    """Count the model ``calls`` recorded in the snapshot for each ``question_id``."""
    return (
        snapshot.table(GENERATED_SQL_TABLE)
        .groupBy("question_id")
        .agg(expr("count(*) AS calls"))
    )


def clean_replies(replies: DataFrame) -> DataFrame:
    """Strip code fences and surrounding whitespace from recorded replies, then deduplicate."""
    sql_query_expr = f"{strip_code_fences('reply')} AS sql_query"
    return replies.selectExpr("reply_id", "question_id", sql_query_expr).distinct()
