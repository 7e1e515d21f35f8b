"""Join the stream of questions to the stream of model replies."""

from pyspark.sql import DataFrame

from chainframe.functions.times import microseconds_between
from chainframe.scratch import materialize_with_count
from chainframe.sources.keyed_table import KeyedTable
from chainframe.sources.merged_table import MergedTable
from chainframe.sources.store import PendingCommit, Snapshot
from chainframe.streaming.job import StreamJob, deduplicate_across_batches


class QuestionReplies(StreamJob):
    """Match each question to its earliest reply within a time limit.

    The outcome is ``replied``, ``error`` or ``timeout`` and depends only on event time, not
    arrival order. A question is reported as ``timeout`` until a matching reply arrives, and a
    late-arriving reply with an earlier timestamp corrects the outcome.
    """

    name = "question_replies"
    feeds = ("chat_questions", "model_replies")
    questions = KeyedTable(
        "question_replies_questions",
        "question_id",
        "question_id bigint, asked_at timestamp_ntz",
    )
    # Buffered replies whose question has not arrived yet.
    waiting = KeyedTable(
        "question_replies_waiting",
        "question_id",
        "question_id bigint, reply_id bigint, replied_at timestamp_ntz, outcome string",
    )
    outcomes = MergedTable.of_aggregates(name, "question_id", earliest="min")

    def __init__(self, timeout_minutes: int = 10):
        self.within_us = timeout_minutes * 60 * 1_000_000

    def prepare(self, questions_df: DataFrame, replies_df: DataFrame) -> DataFrame:
        outcome_expr = (
            "IF(error IS NULL AND reply IS NOT NULL, 'replied', 'error') AS outcome"
        )
        return replies_df.selectExpr(
            "question_id", "reply_id", "replied_at", outcome_expr
        ).unionByName(
            questions_df.select("question_id", "asked_at"), allowMissingColumns=True
        )

    def update(self, pending: PendingCommit, batch_df: DataFrame) -> None:
        questions_df = batch_df.filter("reply_id IS NULL").select(
            "question_id", "asked_at"
        )
        questions_df = deduplicate_across_batches(
            pending, self.questions, questions_df, "asked_at"
        )
        replies_df = batch_df.filter("reply_id IS NOT NULL").drop("asked_at")
        known_questions_df = self.questions.matching(pending, replies_df).selectExpr(
            "*", "true AS is_asked"
        )
        replies_df, unmatched_count = materialize_with_count(
            replies_df.distinct().join(known_questions_df, "question_id", "left"),
            "is_asked IS NULL",
        )
        buffered_df, buffered_count = materialize_with_count(
            self.waiting.matching(pending, questions_df)
        )
        self.waiting.remove(pending, buffered_df, buffered_count)
        self.waiting.add(
            pending, replies_df.filter("is_asked IS NULL"), unmatched_count
        )

        matched_df = buffered_df.join(questions_df, "question_id").union(
            replies_df.filter("is_asked").drop("is_asked")
        )
        on_time_df = (
            matched_df.selectExpr(
                "*", f"{microseconds_between('asked_at', 'replied_at')} AS latency_us"
            )
            .filter(f"latency_us BETWEEN 0 AND {self.within_us}")
            .selectExpr(
                "question_id", "struct(latency_us, reply_id, outcome) AS earliest"
            )
        )
        default_outcomes_df = questions_df.selectExpr("question_id", "NULL")
        self.outcomes.merge(pending, on_time_df.union(default_outcomes_df))

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.outcomes.read(snapshot).selectExpr(
            "question_id",
            "coalesce(earliest.outcome, 'timeout') AS outcome",
            "earliest.reply_id",
            "earliest.latency_us",
        )
