"""Reading source tables over JDBC in parallel, with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, schema: str | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, properties: dict | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` (or a parenthesised subquery with an alias) over JDBC.

    With ``partition_column`` and bounds, ``num_partitions`` tasks each read one
    range, so the extract is parallel; filters and selected columns are pushed into
    the SQL sent to the database.  ``schema`` (Spark DDL for some or all columns)
    pins the column types instead of trusting the driver's mapping.  A connection lost while
    reading rows is cured by Spark's task retry.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", str(fetch_size))
    if schema:
        reader = reader.option("customSchema", schema)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
