"""Shipping addresses and shipping status events.

Addresses arrive on the shipping topic keyed by cart id; a cart may get a
later message with a changed address.  Status events carry free-form
status text and a change time that is sometimes in milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.json_codec import decodable_addresses

ADDRESS_FIELDS = ["address", "city", "zipCode", "state"]

# Shipping statuses in lifecycle order; CANCELLED may follow CREATED or PACKED.
STATUSES = ["CREATED", "PACKED", "SHIPPED", "IN_TRANSIT", "DELIVERED", "RETURNED", "CANCELLED"]

# A changeDate above this is taken to be in milliseconds.
MILLIS_THRESHOLD = 100_000_000_000


def decoded_addresses(messages: DataFrame) -> DataFrame:
    """Decodable shipping records, copies once, with their message fields."""
    d = decodable_addresses(messages, keep=["topic", "partition", "offset", "timestamp"])
    return d.distinct()


def latest_addresses(addresses: DataFrame) -> DataFrame:
    """Latest address per non-null cartId by (timestamp, partition, offset).

    Columns cartId, address, city, zipCode, state, updated_at.  A max over a
    struct whose leading fields are the ordering keys: one aggregation with
    map-side combine, and the result is the same whatever order or batches
    the records come in.
    """
    a = addresses.where("cartId IS NOT NULL")
    best = a.groupBy("cartId").agg(
        F.max(F.struct("timestamp", "partition", "offset", *ADDRESS_FIELDS)).alias("r")
    )
    return best.select("cartId", *[f"r.{c}" for c in ADDRESS_FIELDS], F.col("r.timestamp").alias("updated_at"))


def address_history(addresses: DataFrame) -> DataFrame:
    """Validity intervals of each cart's address (a type 2 history).

    Per cart, records in (timestamp, partition, offset) order; a run of equal
    addresses (nulls equal) is one version.  The window is per cart, and a
    cart has only a handful of address messages.
    """
    a = addresses.where("cartId IS NOT NULL")
    order = Window.partitionBy("cartId").orderBy("timestamp", "partition", "offset")
    same = F.lit(True)
    for c in ADDRESS_FIELDS:
        same = same & F.lag(c).over(order).eqNullSafe(F.col(c))
    starts = a.withColumn("_rn", F.row_number().over(order)).withColumn("_new", (F.col("_rn") == 1) | ~same)
    versions = starts.where("_new").withColumn("version", F.row_number().over(order).cast("int"))
    vorder = Window.partitionBy("cartId").orderBy("version")
    return versions.select(
        "cartId",
        "version",
        *ADDRESS_FIELDS,
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(vorder).alias("valid_to"),
        F.lead("version").over(vorder).isNull().alias("is_current"),
    )


def merge_history(history: DataFrame, addresses: DataFrame) -> DataFrame:
    """An address history with later shipping records merged in, without the records it was made of.

    A version counts as its address at the time it began, and a record as its address at
    its broker time.  At one time, a record replaces a version, and of several records
    the last one counts.  Versions are then formed anew, so a late record takes its place
    in time, and merging the same records again changes nothing.
    """
    columns = ["cartId", "timestamp", "_new", "partition", "offset", *ADDRESS_FIELDS]
    old = history.withColumnsRenamed({"valid_from": "timestamp"}).withColumns(
        {"_new": F.lit(False), "partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("bigint")}
    )
    states = old.select(*columns).unionByName(addresses.where("cartId IS NOT NULL").withColumn("_new", F.lit(True)).select(*columns))
    last = states.groupBy("cartId", "timestamp").agg(F.max(F.struct(*columns[2:])).alias("s"))
    return address_history(last.select("cartId", "timestamp", "s.*"))


def normalise_status(status: Column) -> Column:
    """Trim, upper-case and turn each inner space into an underscore."""
    return F.regexp_replace(F.upper(F.trim(status)), " ", "_")


def normalise_change_date(change: Column) -> Column:
    """Epoch seconds; values above the threshold are milliseconds."""
    return F.when(change > MILLIS_THRESHOLD, F.floor(change / 1000).cast("bigint")).otherwise(change)


def usable_events(status_events: DataFrame) -> DataFrame:
    """Normalised (orderId, status, changeDate) with nulls dropped, once each."""
    return (
        status_events.select(
            "orderId",
            normalise_status(F.col("status")).alias("status"),
            normalise_change_date(F.col("changeDate")).alias("changeDate"),
        )
        .where("status IS NOT NULL AND changeDate IS NOT NULL")
        .dropDuplicates(["orderId", "status", "changeDate"])
    )


def status_rank(status: Column) -> Column:
    """Tie-break rank: unknown statuses 0, then lifecycle order 1..7."""
    return F.coalesce(F.array_position(F.array(*[F.lit(s) for s in STATUSES]), status).cast("int"), F.lit(0))


def current_status(events: DataFrame) -> DataFrame:
    """Current status of every order line: the latest usable event.

    Ties on changeDate go to the later lifecycle status, unknown statuses
    first and then by text.  A max over (changeDate, rank, status) gives the
    same answer in any event order, so out-of-order arrival never moves a
    line back.
    """
    e = usable_events(events)
    best = e.groupBy("orderId").agg(
        F.max(F.struct("changeDate", status_rank(F.col("status")).alias("rank"), "status")).alias("r")
    )
    return best.select("orderId", "r.status", "r.changeDate")


def status_timeline(events: DataFrame) -> DataFrame:
    """First time each order line reached each lifecycle status."""
    e = usable_events(events)
    firsts = [
        F.min(F.when(F.col("status") == s, F.col("changeDate"))).alias(f"{s.lower()}_at") for s in STATUSES
    ]
    return e.groupBy("orderId").agg(*firsts, F.count(F.lit(1)).alias("n_events"))
