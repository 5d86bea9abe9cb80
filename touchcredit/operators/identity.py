"""Identity resolution: group linked user ids into persons using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, struct

from touchcredit.operators.components import find_connected_components
from touchcredit.operators.history import EventHistory
from touchcredit.operators.paths import summarize_journeys
from touchcredit.operators.skew import lookup
from touchcredit.schemas import LONG, TEXT, TableSpec
from touchcredit.sources.workspace import materialize

PERSONS = TableSpec(
    "persons", {"user_id": TEXT, "person_id": TEXT, "id_count": LONG}, key=("user_id",)
)


def stitch_identities(links: DataFrame, finish_below: int = 200_000) -> DataFrame:
    """Map each user id to its component's smallest id (``person_id``) and size (``id_count``).

    Once graph contraction leaves at most ``finish_below`` edges, a single task resolves them.
    """
    roots = find_connected_components(
        links.select("user_id", "linked_user_id"), finish_below
    )
    persons = roots.groupBy("root").agg(
        F.min("node").alias("person_id"), count("*").alias("id_count")
    )
    id_mapping = lookup(roots, persons, "root", "inner").withColumnRenamed(
        "node", "user_id"
    )
    user_ids = links.select(
        explode(array("user_id", "linked_user_id")).alias("user_id")
    )
    return (
        user_ids.dropna()
        .distinct()
        .join(id_mapping, "user_id", "left")
        .select(
            "user_id",
            coalesce("person_id", "user_id").alias("person_id"),
            coalesce("id_count", lit(1)).alias("id_count"),
        )
    )


def compare_stitched_journeys(
    sessions: DataFrame, conversions: DataFrame, persons: DataFrame
) -> DataFrame:
    """Compare each conversion's journey length and first channel before and after stitching.

    Journeys are recomputed only for persons with multiple ids, since all others are unchanged.
    """
    id_mapping = persons.filter("id_count > 1").select("user_id", "person_id")

    def rekey_by_person(df: DataFrame) -> DataFrame:
        rekeyed = lookup(df, id_mapping, "user_id", "inner").withColumn(
            "user_id", col("person_id")
        )
        return materialize(rekeyed.select(*df.columns))

    def build_journey_summary(history: EventHistory, alias: str) -> DataFrame:
        journey = struct("user_id", "session_count", "first_label").alias(alias)
        return summarize_journeys(history).select("conv_id", journey)

    stitched_history = EventHistory(
        rekey_by_person(sessions), rekey_by_person(conversions)
    )
    original = col("own")
    stitched = coalesce("stitched", "own")
    return (
        build_journey_summary(EventHistory(sessions, conversions), "own")
        .join(build_journey_summary(stitched_history, "stitched"), "conv_id", "left")
        .select(
            "conv_id",
            stitched["user_id"].alias("person_id"),
            original["session_count"].alias("own_sessions"),
            stitched["session_count"].alias("stitched_sessions"),
            original["first_label"].alias("own_first_label"),
            stitched["first_label"].alias("stitched_first_label"),
        )
    )
