"""Position reports stored so that one area and time span can be read without reading the rest.

Reports are sorted along a curve that keeps neighbours in space and time together: latitude, longitude and hour are
written as whole numbers and their bits are interleaved. Each file then covers a small box. An index with one row
per file notes this box, and a reader opens only files whose boxes meet the area.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.columns import ntz_literal
from forumlens.schemas import POSITION_REPORTS
from forumlens.sources import storage

AXES = ("latitude", "longitude", "recorded_at")
BITS = 20


@dataclass(frozen=True)
class Area:
    """Bounds of latitude and longitude (included) and of recording time (``until`` excluded)."""

    latitude: tuple[float, float]
    longitude: tuple[float, float]
    since: dt.datetime
    until: dt.datetime


def curve_position() -> Column:
    """Where a report lies on the curve. A step is about 20 metres in space or an hour in time, the top bits the largest boxes."""
    cells = [F.floor((F.col("latitude") + 90) * 5000), F.floor((F.col("longitude") + 180) * 2900),
             F.floor(F.unix_seconds(F.col("recorded_at").cast("timestamp")) / 3600) * 4]
    position = F.lit(0).cast("bigint")
    for bit in range(BITS):
        for axis, cell in enumerate(cells):
            moved = F.shiftleft(F.shiftright(cell.cast("bigint"), bit).bitwiseAND(F.lit(1).cast("bigint")), 3 * bit + axis)
            position = position.bitwiseOR(moved)
    return position


def write_area_store(reports: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Store all reports, which must have coordinates, replacing what the store held for readers."""
    spark = reports.sparkSession
    # Equal positions are told apart, so that one standing vehicle does not fill one task.
    order = ["_curve", "report_id"]
    ordered = reports.withColumn("_curve", curve_position()).repartitionByRange(*order).sortWithinPartitions(*order).drop("_curve")
    folder = storage.write_table(ordered, f"{path}/reports", mode="overwrite", options={"maxRecordsPerFile": rows_per_file})
    boxes = (spark.read.schema(POSITION_REPORTS).parquet(folder).groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(*[how(a).alias(f"{name}_{a}") for a in AXES for name, how in (("least", F.min), ("most", F.max))]))
    storage.write_table(boxes, f"{path}/index", mode="overwrite")


def files_of_area(spark: SparkSession, path: str, area: Area) -> list[str]:
    """The store's files that may hold reports of the area."""
    index = storage.read_table(spark, f"{path}/index")
    meets = F.lit(True)
    for axis, (low, high) in (("latitude", area.latitude), ("longitude", area.longitude)):
        meets &= (F.col(f"most_{axis}") >= low) & (F.col(f"least_{axis}") <= high)
    # A file without any recording time has no bounds and is left out, as its reports match no time span.
    meets &= (F.col("most_recorded_at") >= ntz_literal(area.since)) & (F.col("least_recorded_at") < ntz_literal(area.until))
    return [r.file for r in index.where(meets).select("file").collect()]


def read_area(spark: SparkSession, path: str, area: Area) -> DataFrame:
    """All stored reports of the area, repeats as often as they were stored."""
    files = files_of_area(spark, path, area)
    rows = spark.read.schema(POSITION_REPORTS).parquet(*files) if files else spark.createDataFrame([], POSITION_REPORTS)
    return rows.where(F.col("latitude").between(*area.latitude) & F.col("longitude").between(*area.longitude)
                      & (F.col("recorded_at") >= ntz_literal(area.since)) & (F.col("recorded_at") < ntz_literal(area.until)))
