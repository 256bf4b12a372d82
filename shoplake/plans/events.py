"""Queries over the visitor event log: visits, funnels, baskets, cohorts and reports.

Labels are matched exactly ('view', 'addtocart', 'transaction'); other
spellings count nowhere. Event times stay in epoch milliseconds unless a
query returns instants or UTC dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import epoch_ms_to_date, epoch_ms_to_hour, epoch_ms_to_timestamp, week_start
from shoplake.operators import funnel, history, sessions
from shoplake.operators.conversions import lake_properties
from shoplake.operators.ranking import top_k_with_ties
from shoplake.plans.sqltext import ITEM_VALUE_CTE, PROPS_CTE, date_of_ms, instant_of_ms
from shoplake.sources import item_properties, shop_events

VIEW, CART, PURCHASE = "view", "addtocart", "transaction"


def _is(label: str):
    return F.col("event") == F.lit(label)


def sessionize_events(spark: SparkSession, data_dir: str, gap_ms: int = sessions.DEFAULT_GAP_MS) -> DataFrame:
    """Every event with a visitor and a time, numbered by visit (new visit after a gap over 30 minutes)."""
    rows = shop_events(spark, data_dir).select("visitorid", "timestamp", "event", "itemid")
    return sessions.sessionize(rows, gap_ms).select("visitorid", "timestamp", "event", "itemid", "session_no")


_SESSIONS_CTE = """
r AS (SELECT visitorid, timestamp, event, itemid FROM shop_events WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL),
l AS (SELECT *, lag(timestamp) OVER (PARTITION BY visitorid ORDER BY timestamp) AS p FROM r),
st AS (SELECT *, CASE WHEN p IS NULL OR timestamp - p > 1800000 THEN 1 ELSE 0 END AS s FROM l),
sess AS (SELECT visitorid, timestamp, event, itemid,
  CAST(sum(s) OVER (PARTITION BY visitorid ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)
  AS session_no FROM st)"""

SESSIONIZE_EVENTS_SQL = f"WITH {_SESSIONS_CTE} SELECT * FROM sess"


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit: span, counts by label and distinct items."""
    rows = shop_events(spark, data_dir).select("visitorid", "timestamp", "event", "itemid")
    return sessions.session_summary(sessions.sessionize(rows))


SESSION_SUMMARY_SQL = f"""WITH {_SESSIONS_CTE}
SELECT visitorid, session_no, min(timestamp) AS start_ms, max(timestamp) AS end_ms,
  max(timestamp) - min(timestamp) AS duration_ms, count(*) AS events,
  count(*) FILTER (WHERE event = 'view') AS views,
  count(*) FILTER (WHERE event = 'addtocart') AS added_to_cart,
  count(*) FILTER (WHERE event = 'transaction') AS purchased,
  count(DISTINCT itemid) AS items
FROM sess GROUP BY visitorid, session_no"""


def daily_visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many visits viewed an item, then carted it, then bought it.

    A visit counts on the UTC date of its first row and at most once per column.
    """
    rows = shop_events(spark, data_dir).select("visitorid", "timestamp", "event", "itemid")
    visits = sessions.conversion_steps(sessions.sessionize(rows))
    # The date drops milliseconds toward zero, so it never decreases with the time itself.
    return visits.groupBy(epoch_ms_to_date("start_ms").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("viewed").alias("viewed"),
        F.count_if("carted").alias("carted"),
        F.count_if("purchased").alias("purchased"),
    )


DAILY_VISIT_CONVERSION_SQL = f"""WITH {_SESSIONS_CTE},
v AS (SELECT visitorid, session_no, {date_of_ms('min(timestamp)')} AS visit_date,
  bool_or(event = 'view' AND itemid IS NOT NULL) AS viewed FROM sess GROUP BY 1, 2),
c AS (SELECT DISTINCT a.visitorid, a.session_no, a.itemid, b.timestamp FROM sess a JOIN sess b
  ON a.visitorid = b.visitorid AND a.session_no = b.session_no AND a.itemid = b.itemid AND a.timestamp <= b.timestamp
  WHERE a.event = 'view' AND b.event = 'addtocart'),
b AS (SELECT DISTINCT c.visitorid, c.session_no FROM c JOIN sess t
  ON c.visitorid = t.visitorid AND c.session_no = t.session_no AND c.itemid = t.itemid AND c.timestamp <= t.timestamp
  WHERE t.event = 'transaction')
SELECT visit_date, count(*) AS visits, count(*) FILTER (WHERE coalesce(viewed, false)) AS viewed,
  count(*) FILTER (WHERE (visitorid, session_no) IN (SELECT (visitorid, session_no) FROM c)) AS carted,
  count(*) FILTER (WHERE (visitorid, session_no) IN (SELECT (visitorid, session_no) FROM b)) AS purchased
FROM v GROUP BY 1"""


def _purchases(events: DataFrame) -> DataFrame:
    return events.where(
        _is(PURCHASE) & F.col("visitorid").isNotNull() & F.col("itemid").isNotNull() & F.col("timestamp").isNotNull()
    )


def _first_time_per_pair(events: DataFrame, label: str, alias: str) -> DataFrame:
    """Smallest timestamp of ``label`` rows per (visitor, item): one row per pair, combined map-side."""
    return (
        events.where(_is(label) & F.col("visitorid").isNotNull() & F.col("itemid").isNotNull())
        .groupBy("visitorid", "itemid")
        .agg(F.min("timestamp").alias(alias))
    )


def view_to_purchase_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase row, the time since the buyer first viewed that item (NULL when never before).

    The earliest view of a pair is at or before a purchase exactly when the
    pair's overall earliest view is, so one grouped minimum per pair replaces
    a per-purchase search.
    """
    events = shop_events(spark, data_dir)
    first_view = _first_time_per_pair(events, VIEW, "first_view_any")
    joined = _purchases(events).join(first_view, ["visitorid", "itemid"], "left")
    fv = F.when(F.col("first_view_any") <= F.col("timestamp"), F.col("first_view_any"))
    return joined.select(
        "transactionid", "visitorid", "itemid", "timestamp", fv.alias("first_view"), (F.col("timestamp") - fv).alias("latency_ms")
    )


VIEW_TO_PURCHASE_LATENCY_SQL = """
WITH p AS (SELECT * FROM shop_events WHERE event = 'transaction' AND visitorid IS NOT NULL AND itemid IS NOT NULL
  AND timestamp IS NOT NULL)
SELECT p.transactionid, p.visitorid, p.itemid, p.timestamp,
  (SELECT min(v.timestamp) FROM shop_events v WHERE v.event = 'view' AND v.visitorid = p.visitorid
     AND v.itemid = p.itemid AND v.timestamp <= p.timestamp) AS first_view,
  p.timestamp - (SELECT min(v.timestamp) FROM shop_events v WHERE v.event = 'view' AND v.visitorid = p.visitorid
     AND v.itemid = p.itemid AND v.timestamp <= p.timestamp) AS latency_ms
FROM p
"""


def purchases_without_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows with no cart addition of the same item by the same visitor at or before them."""
    events = shop_events(spark, data_dir)
    first_cart = _first_time_per_pair(events.where(F.col("timestamp").isNotNull()), CART, "first_cart")
    joined = _purchases(events).join(first_cart, ["visitorid", "itemid"], "left")
    return joined.where(F.col("first_cart").isNull() | (F.col("first_cart") > F.col("timestamp"))).select(
        "transactionid", "visitorid", "itemid", "timestamp"
    )


PURCHASES_WITHOUT_CART_SQL = """
SELECT p.transactionid, p.visitorid, p.itemid, p.timestamp FROM shop_events p
WHERE p.event = 'transaction' AND p.visitorid IS NOT NULL AND p.itemid IS NOT NULL AND p.timestamp IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_events c WHERE c.event = 'addtocart' AND c.visitorid = p.visitorid
    AND c.itemid = p.itemid AND c.timestamp <= p.timestamp)
"""


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor-item pairs with cart additions, flagged when no purchase followed the last one."""
    events = shop_events(spark, data_dir).where(
        F.col("visitorid").isNotNull() & F.col("itemid").isNotNull() & F.col("timestamp").isNotNull()
    )
    per_pair = events.groupBy("visitorid", "itemid").agg(
        F.count_if(_is(CART)).alias("carts"),
        F.max(F.when(_is(CART), F.col("timestamp"))).alias("last_cart"),
        F.max(F.when(_is(PURCHASE), F.col("timestamp"))).alias("last_purchase"),
    )
    return per_pair.where(F.col("carts") > 0).select(
        "visitorid",
        "itemid",
        "carts",
        "last_cart",
        F.coalesce(F.col("last_purchase") < F.col("last_cart"), F.lit(True)).alias("abandoned"),
    )


CART_ABANDONMENT_SQL = """
WITH r AS (SELECT * FROM shop_events WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT visitorid, itemid, count(*) AS carts, max(timestamp) AS last_cart FROM r WHERE event = 'addtocart' GROUP BY 1, 2)
SELECT c.visitorid, c.itemid, c.carts, c.last_cart,
  NOT EXISTS (SELECT 1 FROM r WHERE r.visitorid = c.visitorid AND r.itemid = c.itemid AND r.event = 'transaction'
    AND r.timestamp >= c.last_cart) AS abandoned
FROM c
"""


def visitor_weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention: visitors of each first-week cohort active in each later week."""
    events = shop_events(spark, data_dir).where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull())
    weeks = events.select("visitorid", week_start(epoch_ms_to_date("timestamp")).alias("week")).distinct()
    # One row per active (visitor, week): a visitor has at most one row per week, so this window is small.
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("visitorid")))
    return with_cohort.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("visitors"))


VISITOR_WEEKLY_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT visitorid, CAST(date_trunc('week', {date_of_ms('timestamp')}) AS DATE) AS week
  FROM shop_events WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT visitorid, min(week) AS cohort_week FROM w GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS visitors
FROM w JOIN c USING (visitorid) GROUP BY 1, 2
"""


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who bought in at least two baskets, with first and last purchase times."""
    rows = shop_events(spark, data_dir).where(
        _is(PURCHASE) & F.col("visitorid").isNotNull() & F.col("transactionid").isNotNull()
    )
    per_visitor = rows.groupBy("visitorid").agg(
        F.count_distinct("transactionid").alias("baskets"),
        F.min("timestamp").alias("first_purchase"),
        F.max("timestamp").alias("last_purchase"),
    )
    return per_visitor.where(F.col("baskets") >= 2)


REPEAT_BUYERS_SQL = """
SELECT visitorid, count(DISTINCT transactionid) AS baskets, min(timestamp) AS first_purchase,
  max(timestamp) AS last_purchase
FROM shop_events WHERE event = 'transaction' AND visitorid IS NOT NULL AND transactionid IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT transactionid) >= 2
"""

# Rows in one clock hour above which a visitor is treated as a crawler.
CRAWLER_HOURLY_LIMIT = 100


def crawler_visitors(spark: SparkSession, data_dir: str, limit: int = CRAWLER_HOURLY_LIMIT) -> DataFrame:
    """Visitors with at least ``limit`` rows in some UTC clock hour, with their peak hour."""
    rows = shop_events(spark, data_dir).where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull())
    hourly = rows.groupBy("visitorid", epoch_ms_to_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    # The smallest (-rows, hour) pair is the busiest hour, the earliest one on ties.
    per_visitor = hourly.groupBy("visitorid").agg(
        F.min(F.struct(F.negative("n").alias("neg"), F.col("hour").alias("hour"))).alias("peak"),
        F.sum("n").alias("total_rows"),
    )
    return per_visitor.where(-F.col("peak.neg") >= limit).select(
        "visitorid",
        F.col("peak.hour").alias("peak_hour"),
        (-F.col("peak.neg")).alias("peak_rows"),
        "total_rows",
    )


CRAWLER_VISITORS_SQL = f"""
WITH h AS (SELECT visitorid, {instant_of_ms('timestamp - timestamp % 3600000')} AS hour, count(*) AS n
  FROM shop_events WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY visitorid ORDER BY n DESC, hour) AS rn,
  sum(n) OVER (PARTITION BY visitorid) AS total_rows FROM h)
SELECT visitorid, hour AS peak_hour, n AS peak_rows, CAST(total_rows AS BIGINT) AS total_rows FROM r
WHERE rn = 1 AND n >= {CRAWLER_HOURLY_LIMIT}
"""


def rolling_item_views_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and day with views: views that day and over the trailing seven days.

    Views are first reduced to one row per (item, day), so the window per
    item covers at most one row per day however popular the item is.
    """
    rows = shop_events(spark, data_dir).where(_is(VIEW) & F.col("itemid").isNotNull() & F.col("timestamp").isNotNull())
    daily = rows.groupBy("itemid", epoch_ms_to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("views_day")
    )
    w = Window.partitionBy("itemid").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0)
    return daily.withColumn("views_7d", F.sum("views_day").over(w))


ROLLING_ITEM_VIEWS_7D_SQL = f"""
WITH d AS (SELECT itemid, {date_of_ms('timestamp')} AS event_date, count(*) AS views_day FROM shop_events
  WHERE event = 'view' AND itemid IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2)
SELECT a.itemid, a.event_date, a.views_day, CAST(sum(b.views_day) AS BIGINT) AS views_7d
FROM d a JOIN d b ON a.itemid = b.itemid AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
GROUP BY 1, 2, 3
"""


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct visitors per UTC day and exact label (NULL day and label are groups)."""
    rows = shop_events(spark, data_dir)
    return rows.groupBy(epoch_ms_to_date("timestamp").alias("event_date"), "event").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("visitorid").alias("visitors")
    )


DAILY_EVENT_COUNTS_SQL = f"""
SELECT {date_of_ms('timestamp')} AS event_date, event, count(*) AS events, count(DISTINCT visitorid) AS visitors
FROM shop_events GROUP BY 1, 2
"""


def visitor_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: counts by label, distinct items viewed, baskets, first and last activity.

    Rows are first grouped by what is counted once: purchases by their basket,
    all others by their item. Both distinct counts are then plain counts.
    """
    rows = shop_events(spark, data_dir).where(F.col("visitorid").isNotNull())
    bought = F.coalesce(_is(PURCHASE), F.lit(False))
    groups = rows.groupBy(
        "visitorid", F.when(~bought, F.col("itemid")).alias("item"), F.when(bought, F.col("transactionid")).alias("basket")
    ).agg(*funnel.label_counts(), F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms"))
    return groups.groupBy("visitorid").agg(
        *[F.sum(c).alias(c) for c in ("views", "added_to_cart", "purchased")],
        F.count_if((F.col("views") > 0) & F.col("item").isNotNull()).alias("items_viewed"),
        F.count("basket").alias("baskets"),
        epoch_ms_to_timestamp(F.min("first_ms")).alias("first_seen"),
        epoch_ms_to_timestamp(F.max("last_ms")).alias("last_seen"),
    )


VISITOR_FUNNEL_SQL = f"""
SELECT visitorid,
  count(*) FILTER (WHERE event = 'view') AS views,
  count(*) FILTER (WHERE event = 'addtocart') AS added_to_cart,
  count(*) FILTER (WHERE event = 'transaction') AS purchased,
  count(DISTINCT itemid) FILTER (WHERE event = 'view') AS items_viewed,
  count(DISTINCT transactionid) FILTER (WHERE event = 'transaction') AS baskets,
  {instant_of_ms('min(timestamp)')} AS first_seen, {instant_of_ms('max(timestamp)')} AS last_seen
FROM shop_events WHERE visitorid IS NOT NULL GROUP BY 1
"""


def item_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewed item: cart and purchase rows relative to view rows."""
    return funnel.conversion_rates(shop_events(spark, data_dir))


ITEM_CONVERSION_RATES_SQL = """
WITH c AS (SELECT itemid,
  count(*) FILTER (WHERE event = 'view') AS views,
  count(*) FILTER (WHERE event = 'addtocart') AS added_to_cart,
  count(*) FILTER (WHERE event = 'transaction') AS purchased
  FROM shop_events WHERE itemid IS NOT NULL GROUP BY 1)
SELECT itemid, views, added_to_cart, purchased, added_to_cart / views AS cart_rate, purchased / views AS purchase_rate
FROM c WHERE views > 0
"""


def distinct_visitors_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewers and buyers of each item."""
    return funnel.distinct_visitors(shop_events(spark, data_dir))


DISTINCT_VISITORS_PER_ITEM_SQL = """
SELECT itemid, count(DISTINCT visitorid) FILTER (WHERE event = 'view') AS viewers,
  count(DISTINCT visitorid) FILTER (WHERE event = 'transaction') AS buyers
FROM shop_events WHERE itemid IS NOT NULL AND visitorid IS NOT NULL GROUP BY 1
"""


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per basket: purchase rows, distinct items and visitors, time range."""
    rows = shop_events(spark, data_dir).where(_is(PURCHASE) & F.col("transactionid").isNotNull())
    return rows.groupBy("transactionid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("itemid").alias("items"),
        F.count_distinct("visitorid").alias("visitors"),
        epoch_ms_to_timestamp(F.min("timestamp")).alias("first_time"),
        epoch_ms_to_timestamp(F.max("timestamp")).alias("last_time"),
    )


TRANSACTION_SUMMARY_SQL = f"""
SELECT transactionid, count(*) AS lines, count(DISTINCT itemid) AS items, count(DISTINCT visitorid) AS visitors,
  {instant_of_ms('min(timestamp)')} AS first_time, {instant_of_ms('max(timestamp)')} AS last_time
FROM shop_events WHERE event = 'transaction' AND transactionid IS NOT NULL GROUP BY 1
"""

TOP_PURCHASED_K = 100


def top_items_by_purchases(spark: SparkSession, data_dir: str, k: int = TOP_PURCHASED_K) -> DataFrame:
    """The most purchased items; every item tied at the cut is kept."""
    rows = shop_events(spark, data_dir).where(_is(PURCHASE) & F.col("itemid").isNotNull())
    counts = rows.groupBy("itemid").agg(F.count(F.lit(1)).alias("purchases"))
    return top_k_with_ties(counts, "purchases", k).select("itemid", "purchases", "rank")


TOP_ITEMS_BY_PURCHASES_SQL = f"""
WITH c AS (SELECT itemid, count(*) AS purchases FROM shop_events WHERE event = 'transaction' AND itemid IS NOT NULL
  GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY purchases DESC) AS INTEGER) AS rank FROM c)
SELECT itemid, purchases, rank FROM r WHERE rank <= {TOP_PURCHASED_K}
"""

TOP_PER_CATEGORY_K = 10


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item: the smallest lenient integer among its newest categoryid rows."""
    props = lake_properties(item_properties(spark, data_dir))
    return history.current_property_value(props, "categoryid", "categoryid")


def _item_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item funnel counts over rows with an item, pre-aggregated before any join."""
    rows = shop_events(spark, data_dir).where(F.col("itemid").isNotNull()).select("itemid", "event")
    return funnel.pivot_counts(rows)


def top_items_per_category(spark: SparkSession, data_dir: str, k: int = TOP_PER_CATEGORY_K) -> DataFrame:
    """The most viewed items within each current category; ties at the cut kept."""
    views = (
        shop_events(spark, data_dir)
        .where(_is(VIEW) & F.col("itemid").isNotNull())
        .groupBy("itemid")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    placed = views.join(item_categories(spark, data_dir).where(F.col("categoryid").isNotNull()), "itemid")
    return top_k_with_ties(placed, "views", k, ["categoryid"]).select("categoryid", "itemid", "views", "rank")


TOP_ITEMS_PER_CATEGORY_SQL = f"""
WITH {PROPS_CTE}, {ITEM_VALUE_CTE.format(name="ic", alias="categoryid", prop="categoryid")},
v AS (SELECT itemid, count(*) AS views FROM shop_events WHERE event = 'view' AND itemid IS NOT NULL GROUP BY 1),
r AS (SELECT ic.categoryid, v.itemid, v.views,
  CAST(rank() OVER (PARTITION BY ic.categoryid ORDER BY v.views DESC) AS INTEGER) AS rank
  FROM v JOIN ic ON v.itemid = ic.itemid WHERE ic.categoryid IS NOT NULL)
SELECT * FROM r WHERE rank <= {TOP_PER_CATEGORY_K}
"""


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, cart additions and purchases per current category (NULL for items without one)."""
    counts = _item_event_counts(spark, data_dir)
    placed = counts.join(item_categories(spark, data_dir), "itemid", "left")
    return placed.groupBy("categoryid").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("views").alias("views"),
        F.sum("added_to_cart").alias("added_to_cart"),
        F.sum("purchased").alias("purchased"),
    )


CATEGORY_FUNNEL_SQL = f"""
WITH {PROPS_CTE}, {ITEM_VALUE_CTE.format(name="ic", alias="categoryid", prop="categoryid")}
SELECT ic.categoryid, count(DISTINCT e.itemid) AS items,
  count(*) FILTER (WHERE e.event = 'view') AS views,
  count(*) FILTER (WHERE e.event = 'addtocart') AS added_to_cart,
  count(*) FILTER (WHERE e.event = 'transaction') AS purchased
FROM shop_events e LEFT JOIN ic ON e.itemid = ic.itemid WHERE e.itemid IS NOT NULL GROUP BY 1
"""


def events_unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that receive events but never appear in the property history."""
    per_item = (
        shop_events(spark, data_dir)
        .where(F.col("itemid").isNotNull())
        .groupBy("itemid")
        .agg(F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms"))
    )
    known = item_properties(spark, data_dir).where(F.col("itemid").isNotNull()).select("itemid").distinct()
    return per_item.join(known, "itemid", "left_anti")


EVENTS_UNKNOWN_ITEMS_SQL = """
SELECT itemid, count(*) AS events, min(timestamp) AS first_ms, max(timestamp) AS last_ms FROM shop_events
WHERE itemid IS NOT NULL AND itemid NOT IN (SELECT itemid FROM item_properties WHERE itemid IS NOT NULL) GROUP BY 1
"""


def items_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the property history that nobody viewed, carted or bought."""
    per_item = (
        item_properties(spark, data_dir)
        .where(F.col("itemid").isNotNull())
        .groupBy("itemid")
        .agg(F.count(F.lit(1)).alias("property_rows"), F.max("timestamp").alias("last_ms"))
    )
    active = (
        shop_events(spark, data_dir)
        .where(F.col("event").isin(VIEW, CART, PURCHASE) & F.col("itemid").isNotNull())
        .select("itemid")
        .distinct()
    )
    return per_item.join(active, "itemid", "left_anti")


ITEMS_WITHOUT_EVENTS_SQL = """
SELECT itemid, count(*) AS property_rows, max(timestamp) AS last_ms FROM item_properties
WHERE itemid IS NOT NULL AND itemid NOT IN (SELECT itemid FROM shop_events
  WHERE event IN ('view', 'addtocart', 'transaction') AND itemid IS NOT NULL) GROUP BY 1
"""


def events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated event rows collapsed into one, with the number of copies.

    Grouping treats NULL as equal to NULL; partial aggregation collapses a
    large group of copies on the map side before the shuffle.
    """
    rows = shop_events(spark, data_dir)
    cols = ["timestamp", "visitorid", "event", "itemid", "transactionid"]
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


EVENTS_DEDUP_SQL = """
SELECT timestamp, visitorid, event, itemid, transactionid, count(*) AS copies FROM shop_events GROUP BY ALL
"""


def time_to_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of viewers who have not bought yet, by whole days since their first view.

    Viewers whose log ends without a purchase count as at risk up to their last day, not as lost.
    """
    rows = shop_events(spark, data_dir).where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull())
    newest = rows.agg(F.max("timestamp")).first()[0]
    starts = rows.where(F.col("event") == "view").groupBy("visitorid").agg(F.min("timestamp").alias("start"))
    buys = rows.where(F.col("event") == "transaction").select("visitorid", "timestamp").join(starts, "visitorid")
    first_buy = buys.where(F.col("timestamp") >= F.col("start")).groupBy("visitorid").agg(F.min("timestamp").alias("buy"))
    stop = F.coalesce("buy", F.lit(newest).cast("long"))
    day = F.call_function("div", stop - F.col("start"), F.lit(24 * 60 * 60 * 1000))
    days = starts.join(first_buy, "visitorid", "left").groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("_stopped"), F.count("buy").alias("bought")
    )
    # These windows run over one row per day of the log.
    at_risk = F.sum("_stopped").over(Window.orderBy(F.desc("day")))
    left = F.product(1 - F.col("bought") / F.col("at_risk")).over(Window.orderBy("day"))
    return days.withColumn("at_risk", at_risk).select("day", "at_risk", "bought", left.alias("not_bought_share"))


TIME_TO_PURCHASE_CURVE_SQL = """
WITH r AS (SELECT * FROM shop_events WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL),
s AS (SELECT visitorid, min(timestamp) AS t0 FROM r WHERE event = 'view' GROUP BY 1),
b AS (SELECT s.visitorid, t0, (SELECT min(timestamp) FROM r WHERE r.visitorid = s.visitorid AND event = 'transaction' AND timestamp >= t0) AS buy FROM s),
d AS (SELECT (coalesce(buy, (SELECT max(timestamp) FROM r)) - t0) // 86400000 AS day, count(*) AS n, count(buy) AS bought FROM b GROUP BY 1),
k AS (SELECT day, CAST((SELECT sum(n) FROM d e WHERE e.day >= d.day) AS BIGINT) AS at_risk, bought FROM d)
SELECT day, at_risk, bought, (SELECT product(1 - e.bought / e.at_risk) FROM k e WHERE e.day <= k.day) AS not_bought_share FROM k
"""
