"""Typing of raw feed rows into the lake layout.

Each conversion is a single projection: columns bind by position to the fixed
raw schema, epoch milliseconds become a timestamp (events) or a trailing UTC
date (properties), and nothing is validated, trimmed or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake import schemas
from shoplake.functions import epoch_ms_to_date, epoch_ms_to_timestamp


def bind_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the first columns of ``df`` to ``schema``, position by position."""
    cols = df.columns
    if len(cols) < len(schema.fields):
        raise ValueError(f"expected at least {len(schema.fields)} columns, got {cols}")
    return df.select(
        *[F.col(f"`{cols[i]}`").cast(field.dataType).alias(field.name) for i, field in enumerate(schema.fields)]
    )


def lake_categories(raw: DataFrame) -> DataFrame:
    """Category rows as stored in the lake: categoryid, parentid, unchanged."""
    return bind_by_position(raw, schemas.RAW_CATEGORIES)


def lake_events(raw: DataFrame) -> DataFrame:
    """Event rows as stored in the lake, epoch milliseconds turned into a timestamp in place."""
    typed = bind_by_position(raw, schemas.RAW_EVENTS)
    return typed.select(
        epoch_ms_to_timestamp("timestamp").alias("timestamp"),
        "visitorid",
        "event",
        "itemid",
        "transactionid",
    )


def lake_properties(raw: DataFrame) -> DataFrame:
    """Property rows as stored in the lake: the time becomes a trailing UTC date."""
    typed = bind_by_position(raw, schemas.RAW_PROPERTIES)
    return typed.select("itemid", "property", "value", epoch_ms_to_date("timestamp").alias("date"))
