"""Loading the result of a query run in the operational relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_database_query(spark: SparkSession, url: str, query: str,
                        properties: Mapping[str, str] | None = None,
                        partition_column: str | None = None, lower_bound: int | None = None,
                        upper_bound: int | None = None, num_partitions: int | None = None,
                        fetch_size: int = 10_000) -> DataFrame:
    """The query's result as a DataFrame, read in parallel ranges when asked.

    Without ``partition_column`` one task reads the whole result.  With it, the
    query becomes a derived table and ``num_partitions`` tasks each read one
    stride of [lower_bound, upper_bound) of that numeric, date or timestamp
    column (rows outside the bounds go to the first and last stride, so none
    are lost).  A call ID or a call date makes a good column: both are spread
    evenly over the history.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
              .options(**dict(properties or {})))
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (reader.option("dbtable", f"({query}) source_query")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions)).load())
