"""Reading and writing the model's tables in a relational database over JDBC.

Reads are split on the numeric ``id`` column into ``num_partitions`` ranges, so
executors fetch in parallel; writes batch inserts per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               num_partitions: int = 16, id_column: str = "id") -> DataFrame:
    """A database table read in parallel ranges of ``id_column``."""
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT min({id_column}) AS lo, max({id_column}) AS hi FROM {table}")
              .options(**props).load().first())
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is not None and bounds["lo"] is not None:
        reader = (reader.option("partitionColumn", id_column)
                  .option("lowerBound", int(bounds["lo"])).option("upperBound", int(bounds["hi"]) + 1)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                mode: str = "append", batch_size: int = 10_000) -> None:
    """Write ``df`` to a database table with batched inserts."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**dict(properties or {})).mode(mode).save())
