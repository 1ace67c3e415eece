"""Global row numbering without shuffling the whole table into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from surgecast.sources.scratch import materialize


def with_row_index(
    df: DataFrame, output_column: str, *order: str | Column
) -> DataFrame:
    """Add a zero-based row index. Only the per-partition counts are shuffled to a single task."""
    sorted_df = df.orderBy(*order).withColumn("_range", spark_partition_id())
    partitioned_df = materialize(sorted_df, "numbering")
    start_offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", start_offset.alias("_start"))
    )
    local_index = row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    indexed_df = partitioned_df.join(offsets_df, "_range").withColumn(
        output_column, col("_start") + local_index
    )
    return indexed_df.drop("_range", "_start")
