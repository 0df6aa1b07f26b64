"""Relational database export and read-back over JDBC.

The star tables are written with Spark's JDBC writer, in parallel per
partition and in batches, and staged rows are read back with a partitioned
read on the numeric source id so that no single connection pulls the whole
table. The caller supplies the URL, credentials and driver; the JDBC driver
jar must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                 mode: str = "append", batch_size: int = 10_000, partitions: int = 8) -> None:
    """Write each DataFrame to the database table of the same name."""
    for name, df in tables.items():
        (df.repartition(partitions).write.mode(mode)
         .option("batchsize", batch_size)
         .jdbc(url, name, properties=properties))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               id_column: str, partitions: int = 8) -> DataFrame:
    """Read a table back, split into ``partitions`` ranges of ``id_column``."""
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({id_column}) lo, MAX({id_column}) hi FROM {table}) b",
                              properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=id_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=properties)


def staged_lineage(df: DataFrame) -> DataFrame:
    """Staged rows as written to a database: lineage columns kept as text."""
    return df.withColumn("file_modified", F.col("file_modified").cast("string"))
