"""Queue health metrics computed from publisher and receiver logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    trunc,
    unix_micros,
    when,
)

from actiontally.functions import clock
from actiontally.functions.messages import payload_size
from actiontally.operators.counting import sum_by
from actiontally.operators.joins import lookup_join
from actiontally.operators.ordered import BalancedWindow, BlockedWindow
from actiontally.operators.parsing import (
    select_valid,
    parse_deliveries,
    parse_messages,
    with_message,
)
from actiontally.settings import DEFAULT_WINDOW_SECS, MAX_PULL_SIZE

# HTTP status codes for successful and throttled pulls.
STATUS_OK = 200
STATUS_THROTTLED = 429

_LAG_PERCENTILES = (50, 95, 99)
# The relative rank error of percentile_approx is at most 1 / _LAG_ACCURACY.
_LAG_ACCURACY = 10_000


def plan_pulls(deliveries: DataFrame, pull_size: int = MAX_PULL_SIZE) -> DataFrame:
    """Batch deliveries into bounded pulls per topic, ordered by ``received_at`` and ``ack_id``."""
    order_cols = ["received_at", "ack_id"]
    sized = deliveries.select(
        "topic", *order_cols, payload_size(col("payload")).alias("size")
    )
    return (
        BalancedWindow(sized, ["topic"], order_cols)
        .with_position("position")
        .groupBy("topic", clock.floor_div(col("position"), pull_size).alias("pull_no"))
        .agg(
            count("*").alias("num_deliveries"),
            min_by("ack_id", "position").alias("first_ack_id"),
            max_by("ack_id", "position").alias("last_ack_id"),
            F.sum("size").alias("payload_bytes"),
        )
    )


def find_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Return messages delivered more than once, with the ``pull_id`` of the first delivery."""
    return (
        deliveries.filter(col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(
            count("*").alias("num_deliveries"),
            count_distinct("receiver").alias("num_receivers"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            min_by("pull_id", struct("received_at", "ack_id")).alias("pull_id"),
        )
        .filter(col("num_deliveries") > 1)
    )


def explain_redeliveries(redeliveries: DataFrame, pulls: DataFrame) -> DataFrame:
    """Replace ``pull_id`` with a ``cause`` based on that pull's acknowledgement status."""
    ack_status = pulls.groupBy("pull_id").agg((count("acked_at") > 0).alias("acked"))
    cause = (
        when(col("acked").isNull(), "unlogged")
        .when(col("acked"), "acknowledged")
        .otherwise("not_acknowledged")
    )
    joined = lookup_join(redeliveries, ack_status, ["pull_id"], "left")
    return joined.withColumn("cause", cause).drop("pull_id", "acked")


def republished_events(deliveries: DataFrame) -> DataFrame:
    """Count events with multiple message ids, and the resulting overcount, per topic and user.

    A publisher retry gets a new message id, so deduplicating by id misses these. Events are
    identified by type and timestamp instead. Valid deliveries with an unset timestamp or no id
    can't be checked and are reported as ``unjudged_deliveries``.
    """
    checkable = (col("event_ms") > 0) & col("message_id").isNotNull()
    surplus = greatest(count_distinct(when(checkable, col("message_id"))) - 1, lit(0))
    return (
        select_valid(parse_deliveries(deliveries, "topic", "message_id"))
        .groupBy("topic", "user_id", "event_type", "event_ms")
        .agg(
            surplus.alias("surplus"),
            count_if(~checkable.eqNullSafe(True)).alias("unjudged"),
        )
        .filter("surplus > 0 OR unjudged > 0")
        .groupBy("topic", "user_id")
        .agg(
            count_if(col("surplus") > 0).alias("num_events"),
            F.sum("surplus").alias("surplus_actions"),
            F.sum("unjudged").alias("unjudged_deliveries"),
        )
    )


def reconcile_message_counts(
    receipts: DataFrame,
    deliveries: DataFrame,
    totals: DataFrame,
    quarantined: DataFrame,
) -> DataFrame:
    """Reconcile message counts per topic, reporting any unexplained difference as ``imbalance``.

    Publisher and receiver logs give the expected number of deliveries. A counter's stored
    ``totals`` and ``quarantined`` messages must account for every delivery with a payload.
    """
    has_id = col("message_id").isNotNull()
    receipted = col("receipted")
    delivered = col("n")
    metrics = {
        "num_published": count_if(has_id & receipted),
        "num_undelivered": count_if(has_id & (delivered == 0)),
        "num_unreceipted": count_if(has_id & ~receipted),
        "num_repeats": F.sum(when(has_id & (delivered > 1), delivered - 1)),
        "num_without_id": F.sum(when(~has_id, delivered)),
        "num_dropped": F.sum("dropped"),
    }
    log_counts = (
        deliveries.select(
            "topic", "message_id", col("payload").isNull().alias("is_empty")
        )
        .unionByName(receipts.select("topic", "message_id"), allowMissingColumns=True)
        .groupBy("topic", "message_id")
        .agg(
            bool_or(col("is_empty").isNull()).alias("receipted"),
            count("is_empty").alias("n"),
            count_if("is_empty").alias("dropped"),
        )
        .groupBy("topic")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    all_counts = log_counts.unionByName(
        totals.select("topic", col("num_actions").alias("num_counted")),
        allowMissingColumns=True,
    ).unionByName(
        quarantined.select("topic", lit(1).alias("num_quarantined")),
        allowMissingColumns=True,
    )
    imbalance = expr(
        "num_published - num_undelivered + num_unreceipted + num_repeats + num_without_id"
        " - num_dropped - num_counted - num_quarantined"
    )
    return sum_by("topic")(all_counts).fillna(0).withColumn("imbalance", imbalance)


def message_delivery_status(receipts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per published message, with ``first_received`` (null if undelivered)."""
    received = deliveries.groupBy("message_id").agg(
        F.min("received_at").alias("first_received")
    )
    return receipts.dropDuplicates(["message_id"]).join(received, "message_id", "left")


def losses_by_minute(delivery_status: DataFrame) -> DataFrame:
    """Return lost message counts and id ranges for each topic and publish minute with losses."""
    lost_id = when(col("first_received").isNull(), col("message_id"))
    minute_start = clock.window_start("published_at", clock.MINUTE).alias(
        "minute_start"
    )
    return (
        delivery_status.groupBy("topic", minute_start)
        .agg(
            count("*").alias("num_published"),
            count(lost_id).alias("num_lost"),
            F.min(lost_id).alias("first_lost_id"),
            F.max(lost_id).alias("last_lost_id"),
        )
        .filter(col("num_lost") > 0)
    )


def backlog(
    delivery_status: DataFrame, window_secs: int = DEFAULT_WINDOW_SECS
) -> DataFrame:
    """Count enqueued, dequeued and pending messages for each topic and window with traffic."""
    dequeued_at = when(
        col("first_received").isNotNull(), greatest("first_received", "published_at")
    )
    queue_events = create_map(lit("in"), "published_at", lit("out"), dequeued_at)
    windows = (
        delivery_status.select("topic", explode(queue_events).alias("way", "moved_at"))
        .filter(col("moved_at").isNotNull())
        .groupBy(
            "topic", clock.window_start("moved_at", window_secs).alias("window_start")
        )
        .agg(
            count_if(col("way") == "in").alias("num_entered"),
            count_if(col("way") == "out").alias("num_left"),
        )
    )
    timeline = BlockedWindow(
        windows, ["topic"], ["window_start"], clock.utc_day("window_start")
    )
    return timeline.with_running_sum("backlog", col("num_entered") - col("num_left"))


def detect_outages(pulls: DataFrame) -> DataFrame:
    """Return each run of consecutive failed pulls per receiver, with its recovery time.

    Failures are grouped into runs by their next successful pull.
    """
    receiver_cols = ["topic", "receiver"]
    order_cols = ["pulled_at", "pull_id"]
    pull_key = struct(*order_cols)
    succeeded = col("status_code").eqNullSafe(STATUS_OK)
    distinct_pulls = pulls.select(*receiver_cols, *order_cols, "status_code").distinct()
    return (
        BalancedWindow(distinct_pulls, receiver_cols, order_cols, unmerged=pulls)
        .with_min_after("recovery", when(succeeded, pull_key))
        .filter(~succeeded)
        .groupBy(*receiver_cols, "recovery")
        .agg(
            F.min(pull_key).alias("first"),
            F.max("pulled_at").alias("last_failed_at"),
            count("*").alias("num_failed"),
            count_if(col("status_code") == STATUS_THROTTLED).alias("num_throttled"),
        )
        .select(
            col("first.pull_id").alias("first_pull_id"),
            *receiver_cols,
            col("first.pulled_at").alias("started_at"),
            "last_failed_at",
            "num_failed",
            "num_throttled",
            col("recovery.pulled_at").alias("recovered_at"),
        )
    )


def usage_by_month(
    deliveries: DataFrame, window_secs: int = DEFAULT_WINDOW_SECS
) -> DataFrame:
    """Compute message volume and the counter's store writes per topic and UTC month.

    Invalid deliveries are grouped under a null ``user_id`` so messages are parsed only once.
    """
    month_start = trunc(clock.utc_day("received_at"), "month").alias("month_start")
    user_usage = (
        parse_messages(with_message(deliveries))
        .groupBy("topic", month_start, "user_id")
        .agg(
            count("*").alias("num_deliveries"),
            F.sum(payload_size(col("payload"))).alias("payload_bytes"),
            count_distinct(clock.window_index("received_at", window_secs)).alias(
                "num_windows"
            ),
        )
    )
    writes = when(col("user_id").isNotNull(), col("num_windows")).otherwise(0)
    return user_usage.groupBy("topic", "month_start").agg(
        F.sum("num_deliveries").alias("num_deliveries"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.sum(writes).alias("entity_writes"),
        count("user_id").alias("entities_touched"),
    )


def delivery_lag(deliveries: DataFrame) -> DataFrame:
    """Compute maximum and approximate percentile publish-to-receive lag per topic and hour."""
    lag = unix_micros("received_at") - unix_micros("published_at")
    quantiles = [percentile / 100 for percentile in _LAG_PERCENTILES]
    return (
        deliveries.filter(col("published_at").isNotNull())
        .groupBy(
            "topic", clock.window_start("received_at", clock.HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("num_deliveries"),
            F.max(lag).alias("max_lag_us"),
            percentile_approx(lag, quantiles, _LAG_ACCURACY).alias("lags"),
        )
        .withColumns(
            {f"p{p}_lag_us": col("lags")[i] for i, p in enumerate(_LAG_PERCENTILES)}
        )
        .drop("lags")
    )
