"""The cell table cut into contiguous regions of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brightwell import workspace
from brightwell.operators import cells as c

REGION = "region"


def version_size() -> Column:
    """Bytes that one version of a cell takes: 8 for its time, and its texts."""
    texts = [F.coalesce(F.octet_length(t), F.lit(0)) for t in ("row_key", "family", "qualifier", "value")]
    return sum(texts, F.lit(8)).cast("bigint")


def row_regions(rows: DataFrame, regions: int) -> DataFrame:
    """Each row key with its region; ``rows`` has one row per key, with its ``size``.

    Region ``i`` holds the keys that begin in the ``i``-th equal share of the total
    size. Keys are placed by range, in order, and written with their place. Sizes are
    then added up over the places first and the keys of one place second, so no
    task adds up all keys.
    """
    workspace.shared_root(rows.sparkSession)
    placed = rows.repartitionByRange("row_key").withColumn("place", F.spark_partition_id()).checkpoint()
    in_order = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    places = placed.groupBy("place").agg(F.sum("size").alias("size"))
    places = places.select("place", F.coalesce(F.sum("size").over(in_order), F.lit(0)).alias("before_place"))
    total = placed.agg(F.sum("size")).first()[0] or 1
    in_place = Window.partitionBy("place").orderBy("row_key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_place") + F.coalesce(F.sum("size").over(in_place), F.lit(0))
    # One row for each partition of the sorted keys.
    summed = placed.join(F.broadcast(places), "place").withColumn("before", before.cast("decimal(38,0)"))
    return summed.withColumn(REGION, F.expr(f"cast(before * {regions} div {total} as int)")).drop("place", "before_place", "before")


def rebalance(table: DataFrame, folder: str, regions: int = 16) -> DataFrame:
    """Write the cell table in regions to the new ``folder``; return the list of regions.

    Files of a region hold ranges of row keys in order, so a scan of a few keys and a
    scan of everything both find evenly spread work. The list has ``region,
    first_key, last_key, row_keys, versions, size``.
    """
    rows = table.groupBy("row_key").agg(F.count("*").alias("versions"), F.sum(version_size()).alias("size"))
    found = row_regions(rows, regions).groupBy(REGION).agg(
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
        F.count("*").alias("row_keys"),
        F.sum("versions").alias("versions"),
        F.sum("size").alias("size"),
    )
    listed = sorted(found.collect(), key=lambda r: r[REGION])
    region = F.lit(listed[0][REGION] if listed else 0)
    for r in listed[1:]:
        region = F.when(F.col("row_key") >= r["first_key"], r[REGION]).otherwise(region)
    cells = table.select(*c.CELL_COLUMNS, region.alias(REGION))
    ordered = cells.repartitionByRange(REGION, *c.CELL, "ts").sortWithinPartitions(REGION, *c.CELL, "ts")
    ordered.write.partitionBy(REGION).parquet(folder)
    return table.sparkSession.createDataFrame(listed, found.schema)
