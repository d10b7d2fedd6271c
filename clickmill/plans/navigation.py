"""Session path analysis: transitions between actions and between pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from clickmill.functions.clock import seconds_between
from clickmill.functions.events import is_action, strip_query_and_fragment
from clickmill.operators.joins import null_safe_join
from clickmill.operators.ordering import has_large_groups, top_per_group, with_next
from clickmill.operators.propagation import propagate_scores, page_rank
from clickmill.plans.gold import with_session_start
from clickmill.session import stage
from clickmill.tables import SESSION_KEY

# Several events may share a second, so the timestamp needs tie-breakers.
EVENT_ORDER = ("event_timestamp", "event_id", "event_type", "uri")

ITERATIONS = 20
DAMPING = 0.85


def has_skewed_sessions(events: DataFrame) -> bool:
    """Return whether any user's 30-minute window in bronze or silver is too large for one task."""
    return has_large_groups(with_session_start(events), ["user_id", "session_start"])


class SessionPaths:
    """Silver events sequenced within each session, with `session_start` and `page` columns.

    A shared user id or a stuck clock can cause severe skew, so a session is only processed in a
    single task when `skewed` is False.
    """

    def __init__(self, silver: DataFrame, skewed: bool = True) -> None:
        self.events = with_session_start(silver).withColumn(
            "page", strip_query_and_fragment("uri")
        )
        self.crowded = skewed

    def steps(self, *columns: str) -> DataFrame:
        """Return `columns` for each event, with the following event's values in a `next` struct."""
        return with_next(self.events, SESSION_KEY, EVENT_ORDER, columns, self.crowded)

    def up_to_first_purchase(self) -> SessionPaths:
        """Return the sessions truncated after their first purchase."""
        is_purchase = is_action("purchase")
        if self.crowded:
            sort_key = struct(*EVENT_ORDER)
            cutoffs = (
                self.events.filter(is_purchase)
                .groupBy(*SESSION_KEY)
                .agg(F.min(sort_key).alias("cut"))
            )
            events = null_safe_join(self.events, cutoffs, SESSION_KEY, "left")
            within_cutoff = col("cut").isNull() | (sort_key <= col("cut"))
        else:
            window = Window.partitionBy(*SESSION_KEY).orderBy(*EVENT_ORDER)
            events = self.events
            within_cutoff = count_if(is_purchase).over(window) == is_purchase.cast(
                "int"
            )
        return SessionPaths(
            events.withColumn("is_kept", within_cutoff).filter("is_kept"), self.crowded
        )


def action_transitions(paths: SessionPaths) -> DataFrame:
    """Aggregate transitions between actions, using `start` and `end` for session entry and exit."""

    def make_transition(source: Column, target: Column, seconds: Column) -> Column:
        return struct(
            source.alias("from_action"),
            target.alias("to_action"),
            seconds.alias("seconds"),
        )

    action = col("event_type")
    entry = make_transition(lit("start"), action, lit(None).cast("bigint"))
    outgoing = make_transition(
        action,
        coalesce("next.event_type", lit("end")),
        seconds_between("event_timestamp", "next.event_timestamp"),
    )
    transitions = when(col("is_first"), array(entry, outgoing)).otherwise(
        array(outgoing)
    )
    counts = (
        paths.steps("event_type", "event_timestamp")
        .select(inline(transitions))
        .groupBy("from_action", "to_action")
        .agg(F.count("*").alias("transitions"), avg("seconds").alias("avg_seconds"))
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_action"))
    probability = (col("transitions") / total_outgoing).alias("probability")
    return counts.select(
        "from_action", "to_action", "transitions", probability, "avg_seconds"
    )


def top_pages_per_day(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's most viewed pages, breaking ties by most distinct users, then by page."""
    views = (
        silver.filter(is_action("pageview"))
        .groupBy("event_date", strip_query_and_fragment("uri").alias("page"))
        .agg(
            F.count("*").alias("pageviews"),
            count_distinct("user_id").alias("unique_users"),
        )
    )
    order = [desc("pageviews"), desc("unique_users"), "page"]
    return top_per_group(views, ["event_date"], order, count).select(
        "event_date", "position", "page", "pageviews", "unique_users"
    )


def page_importance(
    paths: SessionPaths, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank over the graph of in-session page transitions, excluding self-loops."""
    transitions = stage(
        paths.steps("page")
        .groupBy(
            col("page").alias("source"), nullif("next.page", "page").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    edges = transitions.filter(col("target").isNotNull())
    nodes = (
        transitions.select(col("source").alias("node"), lit(0).alias("weight"))
        .union(edges.select("target", "weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("moves_in"))
    )
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "page"
    )


def purchase_probability_by_page(
    paths: SessionPaths, iterations: int = ITERATIONS
) -> DataFrame:
    """Estimate each page's purchase probability within `iterations` steps, using a Markov chain.

    Transition probabilities come from sessions truncated after their first purchase. Each step is
    a purchase, an exit or a transition to a page.
    """
    next_is_purchase = col("next.event_type") == "purchase"
    outcomes = stage(
        paths.up_to_first_purchase()
        .steps("page", "event_type")
        .filter(~is_action("purchase"))
        .groupBy("page", when(~next_is_purchase, col("next.page")).alias("next_page"))
        .agg(F.count("*").alias("steps"), count_if(next_is_purchase).alias("purchases"))
    )
    pages = outcomes.groupBy("page").agg(
        F.sum("steps").alias("event_count"),
        (F.sum("purchases") / F.sum("steps")).alias("base"),
    )
    # Reverse the edges so that probability propagates from each page to its predecessors.
    edges = null_safe_join(
        outcomes.dropna(subset=["next_page"]), pages, ["page"]
    ).select(
        col("next_page").alias("source"),
        col("page").alias("target"),
        (col("steps") / col("event_count")).alias("weight"),
    )
    probabilities = propagate_scores(
        pages.withColumnRenamed("page", "node"), edges, iterations
    )
    return probabilities.select(
        col("node").alias("page"),
        "event_count",
        col("score").alias("purchase_probability"),
    )
