"""Fixed schemas of the raw feeds and of the lake tables.

Raw feeds arrive as headered CSV whose columns bind by position; the lake
holds typed Parquet. Every field is nullable because no feed is validated on
the way in.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CATEGORIES = T.StructType(
    [
        T.StructField("categoryid", T.IntegerType()),
        T.StructField("parentid", T.IntegerType()),
    ]
)

RAW_EVENTS = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("visitorid", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("itemid", T.IntegerType()),
        T.StructField("transactionid", T.IntegerType()),
    ]
)

RAW_PROPERTIES = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("itemid", T.IntegerType()),
        T.StructField("property", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

LAKE_CATEGORIES = RAW_CATEGORIES

LAKE_EVENTS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("visitorid", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("itemid", T.IntegerType()),
        T.StructField("transactionid", T.IntegerType()),
    ]
)

LAKE_PROPERTIES = T.StructType(
    [
        T.StructField("itemid", T.IntegerType()),
        T.StructField("property", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

LAKE_ITEMS = T.StructType(
    [
        T.StructField("itemid", T.IntegerType()),
        T.StructField("categoryid", T.IntegerType()),
        T.StructField("parentid", T.IntegerType()),
        T.StructField("views", T.IntegerType()),
        T.StructField("added_to_cart", T.IntegerType()),
        T.StructField("purchased", T.IntegerType()),
        T.StructField("available", T.IntegerType()),
    ]
)

# Event labels that carry meaning, and the count column each one feeds.
FUNNEL_EVENTS = {"view": "views", "addtocart": "added_to_cart", "transaction": "purchased"}

# Property names that the fact table reads.
CATEGORY_PROPERTY = "categoryid"
AVAILABILITY_PROPERTY = "available"

# Headered list of visitors whose events are to be erased.
VISITOR_LIST = T.StructType([T.StructField("visitorid", T.IntegerType())])
