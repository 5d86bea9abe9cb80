"""K-means segmentation of journeys by channel group mix."""

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    concat,
    count,
    lit,
    posexplode,
    sqrt,
    transform,
    zip_with,
)

from touchcredit.operators.catalog import UNMAPPED, with_channel_group
from touchcredit.operators.history import EventHistory, when_session
from touchcredit.operators.timeline import running_count
from touchcredit.schemas import DOUBLE, INT, LONG, TEXT, TableSpec
from touchcredit.sources.workspace import materialize, create_small_dataframe

SEGMENT_PROFILES = TableSpec(
    "segment_profiles",
    {"segment": INT, "journeys": LONG, "channel_group": TEXT, "mean_share": DOUBLE},
    key=("segment", "channel_group"),
)

# Maximum number of channel groups whose running counts are computed in one timeline scan.
_GROUPS_PER_SCAN = 64
# K-means converges once no centroid moves further than this, measured in session shares.
_CENTRE_TOLERANCE = 2e-3


@dataclass(frozen=True)
class Segmentation:
    """Each journey's segment and distance to its centroid, and each segment's size and mean mix."""

    journeys: DataFrame
    profiles: DataFrame


def segment_journeys(
    history: EventHistory, catalog: DataFrame, segments: int = 5, seed: int = 0
) -> Segmentation:
    """Cluster journeys of any length by k-means on their session share per channel group."""
    channel_names = history.visits.select("channel_name").distinct()
    group_rows = (
        with_channel_group(channel_names, catalog)
        .select("channel_group")
        .distinct()
        .collect()
    )
    groups = sorted(group for (group,) in group_rows) or [UNMAPPED]
    journeys = materialize(_compute_channel_mixes(history, catalog, groups))

    centroids = _fit_centroids(journeys.groupBy("mix").count(), segments, seed) or [
        [0.0]
    ]
    distances = transform(lit(centroids), _squared_distance)
    nearest_index = array_position(distances, array_min(distances)) - 1
    journeys = journeys.withColumn("segment", nearest_index.cast("int"))

    shares = journeys.select("segment", posexplode("mix").alias("place", "share"))
    means = shares.groupBy("segment", "place").agg(count("*"), avg("share")).collect()
    for segment, index, _, share in means:
        centroids[segment][index] = share
    distance = sqrt(_squared_distance(lit(centroids)[col("segment")])).alias("distance")
    profiles = [
        (segment, size, groups[index], share) for segment, index, size, share in means
    ]
    return Segmentation(
        journeys.select("conv_id", "session_count", "segment", distance),
        create_small_dataframe(catalog.sparkSession, profiles, SEGMENT_PROFILES.schema),
    )


def _compute_channel_mixes(
    history: EventHistory, catalog: DataFrame, groups: list[str]
) -> DataFrame:
    """Return each journey's ``session_count`` and a ``mix`` array of session shares per group."""
    timeline = history.timeline().transform(lambda df: with_channel_group(df, catalog))
    join_keys = ["conv_id", "session_count"]

    def compute_chunk_shares(offset: int) -> DataFrame:
        chunk = enumerate(groups[offset : offset + _GROUPS_PER_SCAN])
        counts = {
            f"in_{i}": running_count(when_session("channel_group") == g)
            for i, g in chunk
        }
        shares = array(*(col(name) / col("session_count") for name in counts))
        journeys = history.summarize(timeline, **counts).filter("session_count > 0")
        return journeys.select(*join_keys, shares.alias(f"from_{offset}"))

    chunk_dfs = map(compute_chunk_shares, range(0, len(groups), _GROUPS_PER_SCAN))
    joined = reduce(lambda left, right: left.join(right, join_keys), chunk_dfs)
    return joined.select(
        *join_keys, concat(*joined.drop(*join_keys).columns).alias("mix")
    )


def _squared_distance(point: Column) -> Column:
    squared_diffs = zip_with(
        "mix", point, lambda share, value: (share - value) * (share - value)
    )
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _fit_centroids(mixes: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit centroids to the distinct mixes, weighted by journey count."""
    # Sort so that the seed picks the same initial centroids however the mixes were computed.
    mixes = materialize(mixes.orderBy("mix"))
    head_rows = mixes.take(k + 1)
    if len(head_rows) <= k:
        return sorted(row.mix for row in head_rows)
    features_df = mixes.select(array_to_vector(col("mix")).alias("features"), "count")
    k_means = KMeans(
        k=k,
        seed=seed,
        weightCol="count",
        tol=_CENTRE_TOLERANCE,
        maxIter=60,
        solver="row",
    )
    return [centroid.tolist() for centroid in k_means.fit(features_df).clusterCenters()]
