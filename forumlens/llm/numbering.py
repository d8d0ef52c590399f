"""Number the rows of a stored table without a window over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The number of the task that wrote a file, in the name that Spark gives it.
TASK = r"part-(\d+)[^/]*$"


def number_stored_rows(table: DataFrame, group: str, name: str, columns: list) -> DataFrame:
    """``columns`` of a table read from Parquet, with ``name``: 0, 1, 2, ... within ``group``, in stored order.

    Rows of a group must lie next to each other in each file. A row's number is its place in its file plus the
    group's rows in earlier files, so only one row per group and file is ever sorted, however large a group is.
    """
    located = table.select(*columns, F.col(group).alias("_group"), F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    per_file = located.groupBy("_group", "_file").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    earlier = (Window.partitionBy("_group").orderBy(F.regexp_extract("_file", TASK, 1).cast("long"), "_file")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = per_file.select(F.col("_group").alias("_in"), F.col("_file").alias("_of"),
                             (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    same = F.col("_group").eqNullSafe(F.col("_in")) & (F.col("_file") == F.col("_of"))
    return (located.join(starts, same).withColumn(name, F.col("_row") + F.col("_start"))
            .drop("_group", "_file", "_row", "_in", "_of", "_start"))
