"""Writers for plain Parquet tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from patloom.session import shuffle_partitions


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it.

    With ``partition_by``, the output is partitioned by that column. The rows are rebalanced first, which coalesces
    small partitions into few files and splits a skewed partition across many tasks.
    """
    writer = (
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else rows.write
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        str(path), mode="overwrite"
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(str(path))
    return written_df.select(*rows.columns) if partition_by else written_df


def write_bucketed(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Write a new bucketed, sorted table and return it as a DataFrame that joins on ``keys`` without a shuffle.

    Bucketing metadata exists only in the catalog, so the table is registered just long enough to plan the scan.
    """
    spark = rows.sparkSession
    table_name = f"patloom_{uuid.uuid4().hex}"
    num_buckets = shuffle_partitions(spark)
    writer = (
        rows.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=path)
    bucketed_df = spark.table(table_name).select(*rows.columns)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
