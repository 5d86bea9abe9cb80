"""Exact Shapley values of channel groups for the conversion rate.

The exact computation enumerates every coalition, so the work doubles with each group that occurs in
a path. Coalitions are encoded as bitmasks. Spark computes subset sums over the high bits, which
identify a block, and each block then computes them over the low bits in a single NumPy array.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from touchcredit.functions.measures import totals
from touchcredit.functions.moments import to_epoch_seconds
from touchcredit.operators.catalog import with_channel_group
from touchcredit.operators.history import place_conversions, place_sessions
from touchcredit.sources.workspace import materialize, create_small_dataframe


def compute_shapley_values(
    sessions: DataFrame,
    conversions: DataFrame,
    catalog: DataFrame,
    block_bits: int = 18,
) -> DataFrame:
    """Return each channel group's user count and mean marginal contribution to the conversion rate.

    A user's path is their sessions up to their first order, and the players are the groups in any
    path. A coalition's value is the conversion rate among users whose path has only its groups.
    """
    paths = materialize(_aggregate_coalitions(sessions, conversions, catalog))
    members = paths.select(explode("groups").alias("channel_group"), "users")
    players = sorted(members.groupBy("channel_group").sum("users").collect())
    num_players = len(players)
    low_bits = min(len(players), block_bits)

    names = lit([name for name, _ in players]).cast("array<string>")
    group_masks = map_from_arrays(
        names, lit([1 << bit for bit in range(num_players)]).cast("array<long>")
    )
    mask = aggregate(
        "groups", lit(0).cast("long"), lambda acc, name: acc + group_masks[name]
    )
    coalitions = paths.select(mask.alias("mask"), "users", "buyers")
    for bit in range(low_bits, num_players):
        supersets = array_distinct(array("mask", col("mask").bitwiseOR(1 << bit)))
        exploded_df = coalitions.withColumn("mask", explode(supersets))
        coalitions = exploded_df.groupBy("mask").agg(*totals("users", "buyers"))

    shapley_df = (
        coalitions.withColumn("block", shiftright("mask", low_bits))
        .groupBy("block")
        .applyInArrow(
            lambda block: _block_contributions(block, num_players, low_bits),
            "bit long, part double",
        )
        .groupBy("bit")
        .agg(F.sum("part").alias("shapley_value"))
    )
    player_rows = [(bit, *player) for bit, player in enumerate(players)]
    players_df = create_small_dataframe(
        paths.sparkSession, player_rows, "bit long, channel_group string, users long"
    )
    return players_df.join(shapley_df, "bit").drop("bit")


def _aggregate_coalitions(
    sessions: DataFrame, conversions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count users and buyers by the exact set of ``groups`` in their path.

    A group is in a path if the user's first session in it is no later than their first order, so
    only the minimum timestamps are needed.
    """
    seconds = to_epoch_seconds("position").alias("seconds")
    visits = with_channel_group(place_sessions(sessions), catalog)
    orders = place_conversions(conversions).select("user_id", seconds)
    first_order_time = F.min(when(col("channel_group").isNull(), col("seconds")))
    path_events = F.filter(
        "met", lambda event: event.seconds <= coalesce("ordered", event.seconds)
    )
    return (
        visits.select("user_id", seconds, "channel_group")
        .unionByName(orders, allowMissingColumns=True)
        .groupBy("user_id", "channel_group")
        .agg(F.min("seconds").alias("seconds"))
        .groupBy("user_id")
        .agg(
            collect_list(struct("channel_group", "seconds")).alias("met"),
            first_order_time.alias("ordered"),
        )
        .groupBy(
            sort_array(array_compact(path_events["channel_group"])).alias("groups")
        )
        .agg(count("*").alias("users"), count("ordered").alias("buyers"))
        .filter(size("groups") > 0)
    )


def _block_contributions(block: pa.Table, num_players: int, low_bits: int) -> pa.Table:
    """Compute the contribution of one block of coalitions to each player's Shapley value.

    A coalition's value is added for each member, weighted by the probability that the member
    completes the coalition, and subtracted for each non-member, weighted by the probability that
    the non-member joins next.
    """
    masks = block["mask"].to_numpy()
    base_mask = masks[0] >> low_bits << low_bits
    subset_sums = np.zeros((2, 2**low_bits))
    subset_sums[:, masks - base_mask] = (
        block["users"].to_numpy(),
        block["buyers"].to_numpy(),
    )
    for bit in range(low_bits):
        halves = subset_sums.reshape(2, -1, 2, 2**bit)
        halves[:, :, 1] += halves[:, :, 0]
    conversion_rates = subset_sums[1] / np.maximum(subset_sums[0], 1)

    coalitions = base_mask + np.arange(2**low_bits)
    sizes = np.bitwise_count(coalitions).astype(int)
    weights = np.array(
        [
            *(
                1 / (num_players * math.comb(num_players - 1, n))
                for n in range(num_players)
            ),
            0,
        ]
    )
    gain = conversion_rates * weights[sizes - 1]
    loss = -conversion_rates * weights[sizes]
    contributions = [
        np.where(coalitions >> bit & 1, gain, loss).sum() for bit in range(num_players)
    ]
    return pa.table({"bit": range(num_players), "part": contributions})
