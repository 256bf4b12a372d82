"""Open the input tables of a data folder.

A data folder holds one Parquet table per feed, named ``<table>.parquet``.
The feeds keep their raw typing: epoch milliseconds in BIGINT ``timestamp``
columns and untyped property values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open table ``name`` of ``data_dir`` with the schema from its Parquet footers."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor event log: timestamp, visitorid, event, itemid, transactionid."""
    return read_table(spark, data_dir, "shop_events")


def item_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated item property history: timestamp, itemid, property, value."""
    return read_table(spark, data_dir, "item_properties")


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category hierarchy as child to parent links: categoryid, parentid."""
    return read_table(spark, data_dir, "category_tree")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV text lines of the feed files: file, line_no, line."""
    return read_table(spark, data_dir, "feed_lines")
