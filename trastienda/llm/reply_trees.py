"""Depth-first ordering of reply trees of any height and width.

A small tree is collected into one row and ordered by sorting its root-to-node paths. A larger one
is ranked by its Euler tour, which gives the same order while keeping the tree distributed. The tour
enters and exits each message once, and each such *event* points to its predecessor. Pointer jumping
then computes prefix sums along the tour in O(log n) joins for a tree of n messages. No two events
share a predecessor, so no join has a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import materialise, release, union_all
from trastienda.operators.ordered import with_trailing_aggregates

MAX_MESSAGES_PER_ROW = 512


def order_depth_first(
    messages: DataFrame, messages_per_row: int = MAX_MESSAGES_PER_ROW
) -> DataFrame:
    """Return `conv_id`, `message_no`, depth-first `position` and `depth` for each message.

    `messages` should be materialised and have `conv_id`, the conversation's `n_messages`, a 1-based
    `message_no`, and `reply_to`: the number of an earlier message, or null for the first message
    of a conversation. Siblings are ordered by `message_no`. `messages_per_row` is the size
    threshold between the two algorithms and does not affect the result.
    """
    is_small = F.col("n_messages") <= messages_per_row
    small = _order_by_paths(messages.filter(is_small))
    large = messages.filter(~is_small)
    return small if large.isEmpty() else small.unionByName(_order_by_euler_tour(large))


def _order_by_paths(messages: DataFrame) -> DataFrame:
    def append_path(paths: Column, link: Column) -> Column:
        parent_path = F.coalesce(
            F.get(paths, (link["reply_to"] - 1).cast("int")), F.array()
        )
        return F.concat(
            paths, F.array(F.concat(parent_path, F.array(link["message_no"])))
        )

    links = F.sort_array(F.collect_list(F.struct("message_no", "reply_to"))).alias(
        "links"
    )
    paths = F.aggregate("links", F.array().cast("array<array<long>>"), append_path)
    return (
        messages.groupBy("conv_id")
        .agg(links)
        .select("conv_id", F.posexplode(F.sort_array(paths)).alias("position", "path"))
        .select(
            "conv_id",
            F.element_at("path", -1).alias("message_no"),
            F.col("position").cast("long"),
            (F.size("path") - 1).cast("long").alias("depth"),
        )
    )


def _order_by_euler_tour(messages: DataFrame) -> DataFrame:
    stages = [materialise(_build_tour_events(messages))]
    finished = []
    jump_size = 1
    max_events = stages[0].select(F.max("n_events")).first()[0] or 0
    while jump_size < max_events:
        finished.append(stages[-1].filter(F.col("n_events") <= jump_size))
        stages.append(
            materialise(_pointer_jump(stages[-1].filter(F.col("n_events") > jump_size)))
        )
        jump_size *= 2
    entry_events = union_all([*finished, stages[-1]]).filter("event > 0")
    output_exprs = (
        "event AS message_no",
        "entered - 1 AS position",
        "height - 1 AS depth",
    )
    result = materialise(entry_events.selectExpr("conv_id", *output_exprs))
    release(*stages)
    return result


def _build_tour_events(messages: DataFrame) -> DataFrame:
    """Build each message's entry event (id `message_no`) and exit event (id `-message_no`)."""

    def build_event(
        event_id: Column, predecessor: Column, entry_count: int, depth_delta: int
    ) -> Column:
        fields = F.struct(event_id, predecessor, F.lit(entry_count), F.lit(depth_delta))
        return fields.cast("struct<event:long,before:long,entered:long,height:long>")

    message_no = F.col("message_no")
    links = messages.select("conv_id", "n_messages", "message_no", "reply_to")
    last_replies = links.groupBy("conv_id", F.col("reply_to").alias("message_no"))
    last_replies = last_replies.agg(F.max(message_no).alias("last_reply"))
    entry_event = build_event(
        message_no, F.coalesce(-F.col("sibling"), "reply_to"), 1, 1
    )
    exit_event = build_event(
        -message_no, F.coalesce(-F.col("last_reply"), message_no), 0, -1
    )
    return (
        with_trailing_aggregates(
            links, ["conv_id", "reply_to"], ["message_no"], 1, sibling=F.max(message_no)
        )
        .join(last_replies, ["conv_id", "message_no"], "left")
        .withColumn("n_events", 2 * F.col("n_messages"))
        .select("conv_id", "n_events", F.inline(F.array(entry_event, exit_event)))
    )


def _pointer_jump(events: DataFrame) -> DataFrame:
    """Add to each event the sums of the event it points to, and double its pointer distance."""
    join_condition = F.expr("own.conv_id = far.conv_id AND own.before = far.event")
    joined = events.alias("own").join(events.alias("far"), join_condition, "left")
    sums = (
        f"own.{name} + coalesce(far.{name}, 0) AS {name}"
        for name in ("entered", "height")
    )
    return joined.selectExpr(
        "own.conv_id", "own.n_events", "own.event", "far.before", *sums
    )
