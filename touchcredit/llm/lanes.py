"""Route probes to their index shards, salting hot shards to handle skew."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from touchcredit.operators.skew import MAX_SLICES


def cogroup_salted_shards(
    index_rows: DataFrame,
    probes: DataFrame,
    load_per_probe: Column | None,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup index rows and probes by ``shard`` and apply ``func`` to each group.

    ``load_per_probe`` is the fraction of one call's capacity that a probe uses. Probes of an
    overloaded shard are spread over several salt buckets (the ``lane`` column), and its index rows
    are replicated to each. Bucket counts are broadcast for the ``MAX_SLICES`` hottest shards; any
    other shard has less than ``1 / MAX_SLICES`` of the load. If ``load_per_probe`` is None, salting
    is skipped and the caller must ensure that no shard has too many probes.
    """
    if load_per_probe is None:
        cogrouped = index_rows.groupBy("shard").cogroup(probes.groupBy("shard"))
        return cogrouped.applyInArrow(func, schema)
    hot_shards = broadcast(
        probes.groupBy("shard")
        .agg(ceil(F.sum(load_per_probe)).alias("lanes"))
        .filter("lanes > 1")
        .orderBy(desc("lanes"), "shard")
        .limit(MAX_SLICES)
    )
    num_salts = coalesce("lanes", lit(1))

    def group_by_salted_key(df: DataFrame, salt: Column):
        salted = (
            df.join(hot_shards, "shard", "left").withColumn("lane", salt).drop("lanes")
        )
        # Re-alias the columns to avoid ambiguous references when both sides share a source.
        return salted.toDF(*salted.columns).groupBy("shard", "lane")

    all_salts = explode(sequence(lit(0), num_salts - 1))
    probe_salt = pmod(xxhash64(*probes.columns), num_salts)
    cogrouped = group_by_salted_key(index_rows, all_salts).cogroup(
        group_by_salted_key(probes, probe_salt)
    )
    return cogrouped.applyInArrow(func, schema)
