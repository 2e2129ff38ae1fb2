"""Groups of rows that share a bucket, cut where one holds too many for a task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_groups(rows: DataFrame, keys: Sequence[str], most: int) -> DataFrame:
    """One row per group of ``keys`` with ``first`` and ``second``, lists of its members.

    Members are structs of the other columns. Comparing all of ``first`` with
    each other (where ``second`` is null), or each of ``first`` with each of
    ``second``, over all rows meets every pair of a group exactly once. A group of up to
    ``most`` rows has one row with ``second`` null. A larger one is dealt into
    blocks of about ``most`` rows, with a row for each block and each pair of
    blocks, so no row grows with its group. Groups of one are left out.
    """
    others = [c for c in rows.columns if c not in keys]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    large = counts.select(*keys, F.ceil(F.col("_n") / most).cast("int").alias("_blocks"))
    blocks = F.coalesce("_blocks", F.lit(1))
    own, other = F.col("_own"), F.col("_other")
    dealt = (rows.join(large, list(keys), "left")
             .select(*keys, F.struct(*others).alias("_member"), blocks.alias("_blocks"),
                     F.pmod(F.xxhash64(*others), blocks).cast("int").alias("_own"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("_low", F.least(own, other)).withColumn("_high", F.greatest(own, other)))
    members = lambda side: F.collect_list(F.when(side, F.col("_member")))
    return (dealt.groupBy(*keys, "_low", "_high")
            .agg(members(own == F.col("_low")).alias("first"), members(own != F.col("_low")).alias("second"))
            .withColumn("second", F.when(F.col("_low") != F.col("_high"), F.col("second")))
            .where(F.when(F.col("second").isNull(), F.size("first") > 1)
                   .otherwise((F.size("first") > 0) & (F.size("second") > 0)))
            .select(*keys, "first", "second"))
