"""Data-quality operators: row validation, column profiles and raw line audits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import STRICT_INT_PATTERN

EVENT_LABELS = ("view", "addtocart", "transaction")


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, NULL when none does."""
    expr = None
    for name, cond in reversed(list(rules)):
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def event_reason() -> Column:
    """Why an event row is quarantined, checked in order; NULL for a clean row."""
    ev = F.col("event")
    return first_reason(
        [
            ("null_timestamp", F.col("timestamp").isNull()),
            ("null_visitor", F.col("visitorid").isNull()),
            ("null_item", F.col("itemid").isNull()),
            ("unknown_event", ev.isNull() | ~ev.isin(*EVENT_LABELS)),
            ("missing_transaction", (ev == "transaction") & F.col("transactionid").isNull()),
            ("stray_transaction", (ev != "transaction") & F.col("transactionid").isNotNull()),
        ]
    )


def property_reason() -> Column:
    """Why a property row is quarantined, checked in order; NULL for a clean row."""
    prop, value = F.col("property"), F.col("value")
    folded = F.lower(F.trim(prop))
    return first_reason(
        [
            ("null_timestamp", F.col("timestamp").isNull()),
            ("null_item", F.col("itemid").isNull()),
            ("null_property", prop.isNull()),
            ("misspelled_property", folded.isin("categoryid", "available") & ~prop.isin("categoryid", "available")),
            (
                "bad_value",
                ((prop == "categoryid") & F.coalesce(~value.rlike(r"^[0-9]+\z"), F.lit(True)))
                | ((prop == "available") & F.coalesce(~value.isin("0", "1"), F.lit(True))),
            ),
        ]
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Row, NULL and distinct counts and the extreme values of every column of ``df``.

    Each column is read and grouped on its own, so only its distinct values
    are shuffled, not one row for every column of every row. Integer extremes
    are ordered numerically and rendered as decimal text, text extremes are
    ordered by code point.
    """

    def profile(name: str) -> DataFrame:
        values = df.groupBy(F.col(f"`{name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, [profile(name) for name in df.columns])


def _quote_count(c: Column) -> Column:
    return F.length(c) - F.length(F.regexp_replace(c, '"', ""))


def split_csv_fields(line: Column) -> Column:
    """Fields of a CSV line split at commas outside double quotes, quotes kept as written.

    The line is cut at every comma and the pieces are glued back while a
    double quote is open, which follows the quote state exactly (a doubled
    quote closes and reopens).
    """
    pieces = F.split(line, ",", -1)
    init = F.struct(
        F.array().cast(T.ArrayType(T.StringType())).alias("fields"), F.lit(False).alias("open")
    )

    def step(acc, piece):
        odd = (_quote_count(piece) % 2) == 1
        fields = acc["fields"]
        glued = F.concat(
            F.slice(fields, 1, F.size(fields) - 1),
            F.array(F.concat(F.element_at(fields, -1), F.lit(","), piece)),
        )
        return F.when(
            acc["open"], F.struct(glued.alias("fields"), (acc["open"] != odd).alias("open"))
        ).otherwise(F.struct(F.concat(fields, F.array(piece)).alias("fields"), odd.alias("open")))

    return F.aggregate(pieces, init, step)["fields"]


def unquote(field: Column) -> Column:
    """A field without its enclosing double quotes, if it has them."""
    return F.when(field.rlike(r'^".*"$'), F.regexp_extract(field, r'^"(.*)"$', 1)).otherwise(field)


def bad_integer(field: Column, type_name: str) -> Column:
    """TRUE for a present, non-empty field (quotes removed) that is not a sign and digits in range."""
    text = unquote(field)
    valid = text.rlike(STRICT_INT_PATTERN) & text.try_cast(type_name).isNotNull()
    return F.coalesce((F.length(text) > 0) & ~valid, F.lit(False))
