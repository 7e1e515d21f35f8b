"""Read-only sync monitoring: dry-run status per height and sync lag per poll."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.ledger import Ledger
from chainframe.operators.ordered import (
    by_range,
    by_value,
    find_first_missing,
    running_maxima,
    running_sums,
)
from chainframe.plans.ingest.documents import IS_VALID_OR_PRUNED, parse_fetches
from chainframe.plans.ingest.sync import get_node_height_bounds
from chainframe.scratch import materialize


def compute_height_status(
    fetches: DataFrame, polls: DataFrame, ledger: Ledger
) -> DataFrame:
    """Dry-run the sync, returning one row per height between the ledger and the node's tip.

    A height's ``state`` is ``valid``, ``pruned``, ``failed`` or ``missing``. Its ``action`` is
    ``store`` or ``skip`` below the first failed or missing height, ``stop`` at that height and
    ``wait`` above it.
    """
    tip_height, prune_height = get_node_height_bounds(polls)
    start_height = max(ledger.next_height(), prune_height)
    end_height = start_height - 1 if tip_height is None else tip_height
    terminal_state_expr = f"min_by(coalesce(reason, 'valid'), fetch_id) FILTER (WHERE {IS_VALID_OR_PRUNED})"
    states = materialize(
        parse_fetches(fetches.filter(f"height BETWEEN {start_height} AND {end_height}"))
        .selectExpr("fetch_id", "height", "reason")
        .distinct()
        .groupBy("height")
        .agg(
            expr("count(*) AS attempts"),
            expr(f"coalesce({terminal_state_expr}, 'failed') AS state"),
        )
    )
    stop_height = find_first_missing(
        states.filter("state <> 'failed'"), "height", start_height
    )
    heights = fetches.sparkSession.range(start_height, end_height + 1).toDF("height")
    return heights.join(states, "height", "left").selectExpr(
        "height",
        "coalesce(attempts, 0) AS attempts",
        "coalesce(state, 'missing') AS state",
        f"""CASE WHEN height > {stop_height} THEN 'wait'
                 WHEN height = {stop_height} THEN 'stop'
                 WHEN state = 'valid' THEN 'store'
                 ELSE 'skip' END AS action""",
    )


def compute_lag_by_poll(
    fetches: DataFrame, polls: DataFrame, ledger: Ledger
) -> DataFrame:
    """Compute the synced height, the number of waiting heights and the block lag at each poll.

    A height is *done* at its first valid or pruned fetch, and *synced* once all heights up to
    it are done. Both events are unioned with the polls into one timeline, so running counts
    give the result for every poll without a range join between polls and heights.
    """
    start_height = ledger.next_height()
    done_df = materialize(
        parse_fetches(fetches.filter(f"height >= {start_height}"))
        .filter(IS_VALID_OR_PRUNED)
        .groupBy("height")
        .agg(expr("min(fetched_at) AS done_at"))
    )
    contiguous_df = done_df.filter(
        f"height < {find_first_missing(done_df, 'height', start_height)}"
    )
    synced_df = running_maxima(by_value(contiguous_df, "height"), ["done_at"], "height")
    timeline = (
        done_df.selectExpr("done_at AS moment", "1 AS done", "0 AS synced")
        .union(synced_df.selectExpr("greatest(done_at, done_at_before)", "0", "1"))
        .unionByName(
            polls.selectExpr("polled_at AS moment", "poll_id", "tip_height"),
            allowMissingColumns=True,
        )
        .groupBy("moment", "poll_id", "tip_height")
        .agg(expr("sum(done) AS done"), expr("sum(synced) AS synced"))
    )
    # Nulls sort first, so a poll's counts include heights done at the same timestamp.
    running_counts = running_sums(
        by_range(timeline, "moment", "poll_id"), ["done", "synced"], "moment, poll_id"
    )
    synced_height_expr = f"({start_height - 1} + synced_before)"
    return running_counts.filter("poll_id IS NOT NULL").selectExpr(
        "poll_id",
        f"{synced_height_expr} AS synced_height",
        "done_before - synced_before AS waiting",
        f"tip_height - least(tip_height, {synced_height_expr}) AS lag_blocks",
    )
