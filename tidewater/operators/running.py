"""Running aggregates over a global order without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def prior_max(df: DataFrame, value: str, order: list[str], group: list[str] | None = None,
              name: str = "prior_max", slices: int | None = None) -> DataFrame:
    """Adds ``name``: the largest ``value`` among rows strictly earlier in ``order``.

    Rows sharing a position (equal ``group`` and ``order`` values) are not
    earlier than each other. NULL when nothing comes before.

    A plain ordered window would put a whole group (or the whole table) into
    one task. Instead the distinct positions are range-partitioned into
    ``slices`` balanced, ordered slices; each slice computes its own running
    maximum, and a small prefix over per-slice maxima (at most one row per
    slice and group) supplies what earlier slices saw.
    """
    group = list(group or [])
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group + order
    positions = df.groupBy(*keys).agg(F.max(value).alias("__pos_max"))
    # Stored, because both branches below must see the same slices.
    sliced = cut_lineage(positions.repartitionByRange(slices, *keys).withColumn("__slice", F.spark_partition_id()))
    within = (Window.partitionBy("__slice", *group).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = sliced.withColumn("__local", F.max("__pos_max").over(within))
    slice_max = sliced.groupBy("__slice", *group).agg(F.max("__pos_max").alias("__slice_max"))
    earlier = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = slice_max.select("__slice", *group, F.max("__slice_max").over(earlier).alias("__before"))
    prior = (local.join(prefix, ["__slice", *group])
             .select(*keys, F.greatest("__local", "__before").alias(name)))
    return df.join(prior, keys)
