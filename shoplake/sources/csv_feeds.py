"""Raw CSV feeds.

Feeds are headered, comma-separated files whose columns bind by position to a
fixed schema; names in the header are never checked. Spark's permissive CSV
reader gives exactly the typing the jobs rely on: a field that does not parse
becomes NULL while the other fields of the line keep their values, missing
fields are NULL, extra fields and blank lines are dropped, and a field with
doubled inner quotes is kept as written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MIN_PARTS = "spark.sql.files.minPartitionNum"


def read_csv_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read every CSV file under ``path`` (a folder or glob) with a fixed positional schema.

    A missing folder is an error, as Spark raises when the path does not exist.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


@contextmanager
def finely_split(spark: SparkSession, files: int | None) -> Iterator[None]:
    """Jobs that run meanwhile read CSV feeds in enough parts to store them as ``files`` files without a shuffle.

    Spark packs the parts by size, so twice as many are asked for. A feed of a
    few megabytes, or of fewer compressed files, still has fewer parts.
    """
    before = spark.conf.get(MIN_PARTS, None)
    if files:
        spark.conf.set(MIN_PARTS, 2 * files)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(MIN_PARTS)
        else:
            spark.conf.set(MIN_PARTS, before)
