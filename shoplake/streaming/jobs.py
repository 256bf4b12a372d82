"""Streaming jobs over the event and property feeds, and readers of their sinks."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from shoplake import schemas
from shoplake.functions import epoch_ms_to_hour
from shoplake.operators import conversions, funnel, history, sessions

EVENT_COLUMNS = ["timestamp", "visitorid", "event", "itemid", "transactionid"]
# Number of micro-batches after which their partial results are folded into the keyed table.
FOLD_EVERY = 50
VERSION_COLUMNS = "upto long, previous long, number long"


def feed_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the files arriving in ``folder`` as a stream with a fixed schema.

    ``fmt`` is ``parquet`` or ``csv`` (headered, columns bound by position);
    ``glob`` limits the files taken from the folder.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(folder)
    return reader.format(fmt).load(folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_events_stream(events: DataFrame, lake_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Convert each arriving event row as the batch ingest does and append it to the lake table."""
    out = conversions.lake_events(events)
    return _run(out.writeStream.format("parquet").outputMode("append").option("path", lake_path), checkpoint, available_now)


def dedup_events_stream(events: DataFrame, lake_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append only the first copy of every exactly repeated event row (NULL equal to NULL)."""
    firsts = events.select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)
    return _run(firsts.writeStream.format("parquet").outputMode("append").option("path", lake_path), checkpoint, available_now)


def _keyed_sink(sink: str, reduce_batch: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]):
    """foreachBatch function that keeps a keyed table from mergeable partial results.

    Each batch's partial goes to ``<sink>/after=<version>/batch_id=<id>``, beside the others written
    since that version of the table; a replayed batch overwrites its own. From time to time the
    partials are folded into the table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        version = newest_version(batch.sparkSession, sink)
        reduce_batch(batch).write.mode("overwrite").parquet(f"{sink}/after={version.upto}/batch_id={batch_id}")
        if (batch_id + 1) % FOLD_EVERY == 0:
            fold_partials(batch.sparkSession, sink, merge)

    return write


class Version(NamedTuple):
    """A complete version of a keyed table: the last batch it covers, the one its predecessor covers, its number."""

    upto: int = -1
    previous: int = -1
    number: int = 0


def newest_version(spark: SparkSession, sink: str) -> Version:
    """The newest complete version, or the empty one before the first.

    Versions are noted in two places by turns. A stop while one is replaced leaves the other.
    """
    notes = [Version()]
    for turn in (0, 1):
        try:
            reader = spark.read.schema(VERSION_COLUMNS).option("ignoreMissingFiles", True)
            notes += [Version(*row) for row in reader.parquet(f"{sink}_complete/turn={turn}").collect()]
        except AnalysisException:
            pass  # nothing noted there yet
    return max(notes)


def open_partials(spark: SparkSession, sink: str, newest: Version) -> DataFrame | None:
    """Partial results that version ``newest`` does not cover yet, with their batch_id.

    A batch that was being written during the last fold lies beside those from before it, so two
    folders are listed, however many folds there were.
    """
    found = None
    for upto in sorted({newest.upto, newest.previous}):
        try:
            parts = spark.read.parquet(f"{sink}/after={upto}")
        except AnalysisException:
            continue  # no batch since that version
        found = parts if found is None else found.unionByName(parts)
    return None if found is None else found.where(F.col("batch_id") > newest.upto)


def read_partials(spark: SparkSession, sink: str) -> DataFrame:
    """The newest version of a keyed table plus every partial result written after it."""
    newest = newest_version(spark, sink)
    return _with_table(spark, sink, newest, open_partials(spark, sink, newest))


def _with_table(spark: SparkSession, sink: str, version: Version, parts: DataFrame | None) -> DataFrame:
    tables = [] if parts is None else [parts.drop("batch_id")]
    if version.number or not tables:
        tables.append(spark.read.parquet(f"{sink}_table/upto={version.upto}"))
    return reduce(DataFrame.unionByName, tables)


def fold_partials(spark: SparkSession, sink: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge all partial results into a new version of the keyed table and return it.

    ``merge`` maps partial rows to one row per key, in the same columns. A version counts only once
    it is noted as complete, so a stop while writing leaves the version before it in force. Nothing
    reads folders of ``<sink>`` and ``<sink>_table`` older than the last two versions; whoever owns
    the storage may expire them.
    """
    newest = newest_version(spark, sink)
    parts = open_partials(spark, sink, newest)
    # File names tell the batches, those without rows included.
    names = [] if parts is None else parts.inputFiles()
    upto = max([newest.upto, *(int(re.search(r"/batch_id=(\d+)/", name).group(1)) for name in names)])
    if upto > newest.upto:
        merge(_with_table(spark, sink, newest, parts)).write.mode("overwrite").parquet(f"{sink}_table/upto={upto}")
        note = spark.createDataFrame([Version(upto, newest.upto, newest.number + 1)], VERSION_COLUMNS)
        note.coalesce(1).write.mode("overwrite").parquet(f"{sink}_complete/turn={(newest.number + 1) % 2}")
    return spark.read.parquet(f"{sink}_table/upto={upto}")


def _funnel_partials(batch: DataFrame) -> DataFrame:
    return funnel.pivot_counts(batch.where(F.col("itemid").isNotNull()))


def item_funnel_stream(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-item view, cart and purchase counts as per-batch partial counts."""
    return _run(events.writeStream.foreachBatch(_keyed_sink(sink, _funnel_partials, merge_funnel_partials)), checkpoint, available_now)


def merge_funnel_partials(parts: DataFrame) -> DataFrame:
    """Per-item sums of partial counts."""
    return parts.groupBy("itemid").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("views", "added_to_cart", "purchased")]
    )


def read_item_funnel(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-item counts: the sum of all partial counts written so far."""
    return merge_funnel_partials(read_partials(spark, sink))


def _hourly_partials(batch: DataFrame) -> DataFrame:
    views = batch.where((F.col("event") == "view") & F.col("itemid").isNotNull() & F.col("timestamp").isNotNull())
    return views.groupBy("itemid", epoch_ms_to_hour("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("views")
    )


def hourly_item_views_stream(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Views per item and UTC clock hour of event time, as per-batch partial counts.

    A late row counts in the hour of its own timestamp, however late it is.
    """
    return _run(events.writeStream.foreachBatch(_keyed_sink(sink, _hourly_partials, merge_hourly_partials)), checkpoint, available_now)


def merge_hourly_partials(parts: DataFrame) -> DataFrame:
    """Per (itemid, window_start) sums of partial view counts."""
    return parts.groupBy("itemid", "window_start").agg(F.sum("views").cast("long").alias("views"))


def read_hourly_item_views(spark: SparkSession, sink: str) -> DataFrame:
    """Current views per (itemid, window_start): the sum of all partial counts."""
    return merge_hourly_partials(read_partials(spark, sink))


def merge_activity(parts: DataFrame) -> DataFrame:
    """One row per (visitorid, bucket) from partial activity buckets."""
    return parts.groupBy("visitorid", "bucket").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("events").alias("events")
    )


def session_windows_stream(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each visitor's activity per half hour, from which :func:`visits_of` reads the visits.

    A late row only widens its own bucket, however late it is, so nothing is
    dropped and no batch rewrites what other visitors did.
    """
    return _run(events.writeStream.foreachBatch(_keyed_sink(sink, sessions.activity_buckets, merge_activity)), checkpoint, available_now)


def visits_of(activity: DataFrame) -> DataFrame:
    """Visits with a gap of at most 30 minutes between rows: visitorid, start_ms, end_ms, events."""
    visits = sessions.number_visits(activity).groupBy("visitorid", "session_no").agg(
        F.min("first_ms").alias("start_ms"), F.max("last_ms").alias("end_ms"), F.sum("events").alias("events")
    )
    return visits.drop("session_no")


def _property_partials(batch: DataFrame) -> DataFrame:
    return history.newest_values(conversions.lake_properties(batch))


def current_properties_stream(props: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each (itemid, property)'s newest-date values as per-batch partial results.

    A newer date replaces, an equal date adds and an older date changes
    nothing, so the partials merge to the same table in any arrival order.
    """
    return _run(props.writeStream.foreachBatch(_keyed_sink(sink, _property_partials, merge_property_partials)), checkpoint, available_now)


def merge_property_partials(parts: DataFrame) -> DataFrame:
    """The newest date per (itemid, property), row counts summed per value on it."""
    newest = parts.groupBy("itemid", "property").agg(F.max("value_date").alias("value_date"))
    on_newest = parts.join(newest, ["itemid", "property", "value_date"], "left_semi")
    return on_newest.groupBy("itemid", "property", "value", "value_date").agg(F.sum("rows").cast("long").alias("rows"))


def read_current_properties(spark: SparkSession, sink: str) -> DataFrame:
    """Merge the partial results: the newest date per pair, row counts summed per value."""
    return merge_property_partials(read_partials(spark, sink))



DAY_MS = 24 * 60 * 60 * 1000


def _cart_partials(batch: DataFrame) -> DataFrame:
    """Cart additions, first and last purchase of each pair and day, and the newest time of all rows.

    All share the columns visitorid, itemid, day, carted_at, first_ms and last_ms. An addition has
    only its own time; the newest time stands in a row without a visitor.
    """
    ts = F.col("timestamp")
    rows = batch.where(F.col("visitorid").isNotNull() & F.col("itemid").isNotNull() & ts.isNotNull())
    carted = F.when(F.col("event") == "addtocart", ts)
    kept = rows.where(F.col("event").isin("addtocart", "transaction")).select(
        "visitorid", "itemid", F.call_function("div", ts - F.pmod(ts, F.lit(DAY_MS)), F.lit(DAY_MS)).alias("day"), carted.alias("carted_at"), ts.alias("first_ms"), ts.alias("last_ms")
    )
    newest = rows.agg(F.max("timestamp").alias("last_ms")).select(
        *[F.lit(None).cast(kept.schema[c].dataType).alias(c) for c in ("visitorid", "itemid", "day", "carted_at", "first_ms")], "last_ms"
    )
    return merge_cart_partials(kept.unionByName(newest))


def merge_cart_partials(parts: DataFrame) -> DataFrame:
    """One row per cart addition, per pair and day with purchases, and for the newest time."""
    return parts.groupBy("visitorid", "itemid", "day", "carted_at").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))


def abandoned_carts_stream(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep what :func:`abandoned_carts` needs while events stream in.

    Late rows join the state like any other, so a late purchase still clears its cart addition.
    """
    return _run(events.writeStream.foreachBatch(_keyed_sink(sink, _cart_partials, merge_cart_partials)), checkpoint, available_now)


def abandoned_carts(state: DataFrame) -> DataFrame:
    """Cart additions whose day has passed without a purchase: visitorid, itemid, carted_at.

    The purchases within a day of an addition lie on its own calendar day or the next. On its own day
    the last purchase tells whether one followed, on the next day the first one does.
    """
    newest = state.where(F.col("visitorid").isNull()).agg(F.max("last_ms")).first()[0]
    carts = state.where(F.col("carted_at") + DAY_MS < F.lit(newest).cast("long")).select("visitorid", "itemid", "day", "carted_at")
    bought = state.where(F.col("carted_at").isNull() & F.col("visitorid").isNotNull())
    same = bought.select("visitorid", "itemid", "day", F.col("last_ms").alias("last_today"))
    after = bought.select("visitorid", "itemid", (F.col("day") - 1).alias("day"), F.col("first_ms").alias("first_tomorrow"))
    cleared = (F.col("last_today") >= F.col("carted_at")) | (F.col("first_tomorrow") <= F.col("carted_at") + DAY_MS)
    key = ["visitorid", "itemid", "day"]
    return carts.join(same, key, "left").join(after, key, "left").where(~F.coalesce(cleared, F.lit(False))).select("visitorid", "itemid", "carted_at")


RAW_EVENTS = schemas.RAW_EVENTS
RAW_PROPERTIES = schemas.RAW_PROPERTIES
