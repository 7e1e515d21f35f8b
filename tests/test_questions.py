"""Test ad-hoc SQL and text-to-SQL. All questions, replies and malicious statements are synthetic."""

import json

import duckdb
import pytest

from chainframe.plans.questions import answers, generation
from chainframe.plans.questions.adhoc import LedgerSql, RefusedStatement
from chainframe.plans.questions.asking import EmptyLedger, ask
from chainframe.plans.questions.queries import answer_questions
from chainframe.schema import LEDGER_TABLES, ledger_columns
from chainframe.sources.tables import read_ledger
from tests.builders import make_df, write_data_folder
from tests.comparison import connect_duckdb, collect_sorted_rows


@pytest.fixture
def sql(spark, messy_dir):
    return LedgerSql(spark, read_ledger(spark, messy_dir))


def test_accepts_comments_semicolons_and_sql_keywords_in_literals(sql):
    accepted = [
        "SELECT 1;",
        "-- drop the rest\nSELECT 1; /* done */",
        "WITH one AS (SELECT 1) (SELECT * FROM one)",
        "SELECT count(*) + 1 FROM outputs WHERE address = 'drop table; -- reflect('",
        "SELECT transform(array(0), x -> x + 1)[0]",
        "SELECT length('{')",
        "SELECT 1 -- costs ${x}",
        "SELECT count(*) + 1 FROM outputs WHERE address = '${a}'",
    ]
    assert [collect_sorted_rows(sql.query(sql_text)) for sql_text in accepted] == [
        [(1,)]
    ] * len(accepted)


def test_rejects_invalid_and_unsafe_statements_before_execution(
    spark, sql, messy_dir, tmp_path
):
    spark.range(1).createOrReplaceTempView("private_view")
    rejected = [
        "",
        "Here is the query: SELECT 1",
        "SELECT missing FROM blocks",
        "SELECT 1; SELECT 2",
        "SELECT 1; DROP VIEW blocks",
        "DROP VIEW blocks",
        "INSERT INTO blocks SELECT * FROM blocks",
        "WITH b AS (SELECT * FROM blocks) INSERT INTO blocks SELECT * FROM b",
        "FROM blocks INSERT INTO blocks SELECT *",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT 1",
        "EXECUTE IMMEDIATE 'DROP VIEW blocks'",
        "BEGIN DROP VIEW blocks; END",
        "SET spark.sql.ansi.enabled = false",
        "RESET",
        "SELECT ${spark.sql.shuffle.partitions}",
        "SELECT * FROM private_view",
        f"SELECT * FROM parquet.`{messy_dir}/node_polls.parquet`",
        "SELECT reflect('java.lang.System', 'nanoTime')",
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'nanoTime')",
        f"SELECT TRANSFORM(id) USING 'touch {tmp_path}/out' FROM blocks",
        f"SELECT 1 WHERE EXISTS (SELECT TRANSFORM(id) USING 'touch {tmp_path}/out' FROM blocks)",
        f"FROM blocks MAP id USING 'touch {tmp_path}/out'",
    ]
    for sql_text in rejected:
        with pytest.raises(RefusedStatement):
            sql.query(sql_text).collect()
            pytest.fail(f"ran {sql_text!r}")
    assert not (tmp_path / "out").exists()
    assert sql.query("SELECT * FROM blocks").columns == ledger_columns("blocks")


def test_variable_substitution_is_disabled(sql):
    assert collect_sorted_rows(sql.query("SELECT '${env:HOME}'")) == [("${env:HOME}",)]


def test_ledgers_are_queried_in_isolated_sessions(spark, sql, empty_dir):
    empty_ledger_sql = LedgerSql(spark, read_ledger(spark, empty_dir))
    count_query = "SELECT count(*) FROM blocks"
    assert (
        collect_sorted_rows(sql.query(count_query))
        > collect_sorted_rows(empty_ledger_sql.query(count_query))
        == [(0,)]
    )
    assert not spark.catalog.tableExists("blocks")
    assert collect_sorted_rows(sql.query("SELECT current_timezone()")) == [
        ("America/New_York",)
    ]


def test_sql_helper_functions(sql):
    result_df = sql.query("SELECT datetime(1710037800, 'unixepoch'), btc(29000000)")
    assert collect_sorted_rows(result_df) == [("2024-03-10 02:30:00", 0.29)]


def create_questions_df(spark, *questions):
    rows = [
        {"question_id": question_id, "question": text}
        for question_id, text in enumerate(questions)
    ]
    return make_df(spark, "chat_questions", rows * 2)


def test_generate_sql_calls_model_only_for_unanswered_questions(spark, store, tmp_path):
    call_log_path = tmp_path / "calls"

    def stub_model(system_prompt, prompt):
        with call_log_path.open("a") as log:
            log.write(".")
        if "Question: \n" in prompt:
            raise TimeoutError("empty question")
        return f"```sql\nSELECT {'Spark SQL' in system_prompt}\n```"

    generation.generate_sql(
        create_questions_df(spark, "Fees?", None), stub_model, store
    )
    generated_df = generation.generate_sql(
        create_questions_df(spark, "Fees?", None, "手数料"), stub_model, store
    )
    assert collect_sorted_rows(generated_df.drop("prompt")) == [
        (0, "SELECT True", None),
        (1, None, "empty question"),
        (2, "SELECT True", None),
    ]
    schema_text, _, question_text = (
        generated_df.filter("question_id = 2").first().prompt.partition("Question: ")
    )
    assert schema_text.startswith("Database Schema:") and question_text.startswith(
        "手数料\n"
    )
    for table in LEDGER_TABLES:
        assert all(name in schema_text for name in [table, *ledger_columns(table)])
    assert call_log_path.read_text() == "...."


def test_answers_record_results_and_errors_separately(spark, store, messy_dir):
    expected = {
        "SELECT 7": ("answered", 1, 7),
        "SELECT 7.0": ("answered", 1, None),
        "SELECT max(id) FROM blocks WHERE false": ("answered", 1, None),
        "SELECT id FROM blocks WHERE false": ("answered", 0, None),
        "SELECT id, NULL AS n FROM range(3) ORDER BY id DESC": ("answered", 3, None),
        "SELECT 1 AS twice, 2 AS twice": ("answered", 1, None),
        "SELECT 1 / (id - id) FROM blocks": ("failed", None, None),
        "DELETE FROM outputs": ("failed", None, None),
        None: ("no_reply", None, None),
    }
    replies = [
        {"reply_id": 10 * question_id + attempt, "question_id": question_id, **reply}
        for question_id, sql_text in enumerate(expected)
        for attempt, reply in enumerate(
            [
                {"reply": "SELECT 0", "error": "cut off"},
                {"reply": sql_text and f"```sql\n{sql_text}```"},
            ]
        )
    ]
    questions_df = answers.with_recorded_sql(
        create_questions_df(spark, *["Why?"] * len(expected)),
        make_df(spark, "model_replies", replies),
    )
    snapshot = answers.answer(questions_df, read_ledger(spark, messy_dir), store)

    rows = snapshot.table(answers.ANSWERS_TABLE).orderBy("question_id").collect()
    actual = [(row.sql_query, (row.status, row.row_count, row.answer)) for row in rows]
    assert actual == list(expected.items())
    assert all(bool(row.error) == (row.status == "failed") for row in rows)
    result_rows_df = snapshot.table(answers.RESULT_ROWS_TABLE).filter(
        f"statement_id = '{rows[4].statement_id}'"
    )
    ordered_rows = [
        json.loads(row)
        for _, row in collect_sorted_rows(result_rows_df, "place", "row")
    ]
    assert ordered_rows == [{"id": number, "n": None} for number in (2, 1, 0)]


def test_ask_retries_only_failed_model_calls(spark, store, messy_dir, empty_dir):
    def stub_model(_system_prompt, prompt):
        replies_by_question = {
            0: ["SELECT 5"],
            1: [None, "SELECT 5"],
            2: ["SELECT nonsense"],
            3: [],
        }
        return replies_by_question[prompt.question_id][prompt.attempt - 1]

    questions_df = create_questions_df(spark, "a", "b", "c", None)
    with pytest.raises(EmptyLedger):
        ask(questions_df, stub_model, read_ledger(spark, empty_dir), store)
    for _ in range(2):
        result_df = ask(questions_df, stub_model, read_ledger(spark, messy_dir), store)
    assert collect_sorted_rows(
        result_df, "question_id", "calls", "status", "answer", "error IS NULL"
    ) == [
        (0, 1, "answered", 5, True),
        (1, 2, "answered", 5, True),
        (2, 1, "failed", None, False),
        (3, 2, "no_reply", None, False),
    ]


def test_storage_error_fails_job_without_writing_answers(spark, store, tmp_path):
    ledger = read_ledger(spark, write_data_folder(tmp_path / "data"))
    # Deliberately corrupt the test file to simulate a storage failure.
    (tmp_path / "data" / "chain_outputs.parquet").write_text("not a Parquet file")
    questions_df = spark.sql(
        "SELECT 1L question_id, 'Sum?' question, 'SELECT id FROM outputs' sql_query"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        answers.answer(questions_df, ledger, store)
    assert answers.ANSWERS_TABLE not in store.latest()


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_answers_from_recorded_replies_match_duckdb(spark, request, data):
    data_dir = request.getfixturevalue(data)
    connection = connect_duckdb(data_dir)
    for table in LEDGER_TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM chain_{table}")
    answers_df = answer_questions(spark, data_dir)
    question_ids = connection.sql(
        "SELECT DISTINCT question_id FROM chat_questions ORDER BY ALL"
    )
    assert collect_sorted_rows(answers_df, "question_id") == question_ids.fetchall()

    def run_in_duckdb(sql_text):
        try:
            (statement,) = connection.extract_statements(sql_text)
            if statement.type != duckdb.StatementType.SELECT:
                return "failed", None, None
            rows = connection.sql(sql_text).fetchall()
        except (ValueError, duckdb.Error):
            return "failed", None, None
        return (
            "answered",
            len(rows),
            rows[0][0] if [len(row) for row in rows] == [1] else None,
        )

    replied_df = answers_df.filter("status <> 'no_reply'")
    for sql_text, *actual in set(
        collect_sorted_rows(replied_df, "sql_query", "status", "row_count", "answer")
    ):
        assert (sql_text, *actual) == (sql_text, *run_in_duckdb(sql_text))
