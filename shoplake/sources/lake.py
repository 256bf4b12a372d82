"""Lake (Parquet) and warehouse (catalog table) storage.

Every lake write replaces its target, so rerunning a job is idempotent. The
file count of a table is a parameter: with one, rows are spread round-robin
into that many files; without one, Spark's adaptive rebalance sizes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Smaller files than with Spark's default, as a table is stored in the lake and again in the warehouse.
COMPRESSION = "zstd"
#: Number of files that leaves every row in the task that has it.
AS_THEY_LIE = 0


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Open a lake table; its schema comes from the Parquet footers."""
    return spark.read.parquet(path)


def spread(df: DataFrame, files: int | None, scanned: bool = False) -> DataFrame:
    """Round-robin rows into ``files`` partitions, or let the optimizer rebalance them.

    ``scanned`` rows come straight from files. Where these are read in as many parts or more, the parts are only put together.
    """
    if files is None:
        return df.hint("rebalance")
    if files == AS_THEY_LIE:
        return df
    if scanned and df.rdd.getNumPartitions() >= files:
        return df.coalesce(files)
    return df.repartition(files)


def write_lake(df: DataFrame, path: str, files: int | None = None, scanned: bool = False) -> None:
    """Replace the lake table at ``path`` with the rows of ``df`` as Parquet."""
    spread(df, files, scanned).write.mode("overwrite").parquet(path, compression=COMPRESSION)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions of ``path`` whose ``partition_col`` values occur in ``df``.

    Rows are clustered by the partition column first, so each partition
    directory is written by few tasks; Spark splits a partition that is too large for one.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def publish_table(df: DataFrame, name: str, database: str, location: str | None = None, fmt: str = "parquet") -> None:
    """Replace the catalog table ``database.name`` with the rows of ``df``.

    With ``location`` the table's files live there, which lets a rerun replace
    a table whose folder survived an earlier session.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", COMPRESSION)
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(f"{database}.{name}")


def publish_external(df: DataFrame, connector: str, options: dict[str, str]) -> None:
    """Replace a table outside the catalog with the rows of ``df``.

    ``connector`` names an installed Spark data source. ``options`` reach it as
    given and say which table to write and how.
    """
    df.write.format(connector).options(**options).mode("overwrite").save()


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose each DataFrame as a session view under its name, for queries written in Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
