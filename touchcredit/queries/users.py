"""User-level queries: identity stitching, suspicious traffic and channel reach."""

from pyspark.sql import DataFrame, SparkSession

from touchcredit.operators import identity, traffic
from touchcredit.sources.inputs import DataDir, FolderInputs
from touchcredit.sources.stored import StoredTable
from touchcredit.sources.workspace import materialize, resolve_output_folder


def identity_stitching(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Store the mapping from linked user IDs to persons."""
    persons = StoredTable(
        spark, resolve_output_folder(spark, output_dir), identity.PERSONS
    )
    persons.replace(
        identity.stitch_identities(FolderInputs(spark, data_dir).user_links)
    )
    return persons.read()


def stitched_journey_gain(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each conversion's journey and first channel before and after identity stitching."""
    inputs = FolderInputs(spark, data_dir)
    persons = materialize(identity.stitch_identities(inputs.user_links))
    return identity.compare_stitched_journeys(
        inputs.sessions, inputs.conversions, persons
    )


def suspect_traffic_users(
    spark: SparkSession, data_dir: DataDir, min_peak: int = 10
) -> DataFrame:
    """Find likely shared IDs and bots whose session bursts inflate journey length and spend."""
    inputs = FolderInputs(spark, data_dir)
    return traffic.find_suspicious_users(
        inputs.sessions, inputs.costs, inputs.conversions, min_peak
    )


def approx_channel_reach(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Store sketches of each channel's daily users, and merge them into monthly and total reach."""
    sketches = StoredTable(
        spark, resolve_output_folder(spark, output_dir), traffic.REACH_SKETCHES
    )
    sketches.replace(
        traffic.build_reach_sketches(FolderInputs(spark, data_dir).sessions)
    )
    return traffic.reach_by_period(sketches.read())
