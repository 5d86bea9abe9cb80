"""Streaming jobs that build the credit report and health metrics from scoring service responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, max_by, struct, when
from pyspark.sql.types import ArrayType, DecimalType

from touchcredit.functions.measures import zero_if_null, totals
from touchcredit.operators.revisions import RevisionSpec
from touchcredit.operators.scoring import hourly_health, parse_responses
from touchcredit.operators.skew import (
    find_hot_keys,
    lookup,
    prefilter_by_keys,
    semi_join,
)
from touchcredit.schemas import (
    CONVERSIONS,
    DOUBLE,
    INT,
    LONG,
    SESSIONS,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from touchcredit.sources.inputs import Inputs
from touchcredit.streaming.job import StreamJob

_MEASURES = {"credit_rows": LONG, "ihc": DOUBLE, "ihc_revenue": DOUBLE}

CREDIT_REPORT = TableSpec(
    "credit_report",
    {"channel_name": TEXT, "date": TEXT, **_MEASURES},
    ("channel_name", "date"),
)
# Totals are stored as decimals so that superseded amounts can be subtracted without rounding error.
# Amounts too large for that are summed separately in the ``huge_*`` double columns.
_EXACT_DECIMAL = DecimalType(38, 14)
_MAX_DECIMAL_VALUE = 1e18
CREDIT_TOTALS = TableSpec(
    "credit_totals",
    dict.fromkeys(CREDIT_REPORT.key, TEXT)
    | dict.fromkeys(_MEASURES, _EXACT_DECIMAL)
    | {f"huge_{name}": DOUBLE for name in _MEASURES},
    CREDIT_REPORT.key,
)
LATEST_REPLIES = RevisionSpec(
    TableSpec(
        "latest_replies",
        {
            "batch_id": LONG,
            "response_id": LONG,
            "sent_at": TIMESTAMP,
            "lines": ArrayType(CREDIT_REPORT.schema),
        },
        key=("batch_id",),
    ),
    order=("sent_at", "response_id"),
)
SCORING_HEALTH = TableSpec(
    "scoring_health",
    {
        "hour_start": TIMESTAMP,
        "calls": LONG,
        "failures": LONG,
        "throttled": LONG,
        "failure_rate": DOUBLE,
        "mean_elapsed_ms": DOUBLE,
        "max_elapsed_ms": INT,
    },
    key=("hour_start",),
)


class CreditReport(StreamJob):
    """Maintains credit per channel and day from each scoring batch's latest successful response.

    Each response is joined to sessions and conversions once and stored as aggregated report lines.
    A micro-batch adds its responses' lines to the totals and subtracts those they supersede, so
    only the affected rows are written.
    """

    def __init__(self, responses_df: DataFrame, inputs: Inputs, output_dir: str):
        super().__init__(
            parse_responses(responses_df).filter(col("failure").isNull()), output_dir
        )
        self.stored = inputs
        self.replies = self.table(LATEST_REPLIES.spec, LATEST_REPLIES.newest)
        self.totals = self.table(CREDIT_TOTALS, _summed)

    def write(self, rows: DataFrame, tag: str) -> None:
        response = struct(*LATEST_REPLIES.order, "records")
        latest_df = rows.groupBy("batch_id").agg(
            max_by(response, response.dropFields("records"))
        )
        responses_df = self.settle(
            latest_df.toDF("batch_id", "reply").select("batch_id", "reply.*")
        )
        existing_df = LATEST_REPLIES.newest(
            semi_join(self.replies.unfolded(), responses_df, "batch_id")
        )
        sort_key = struct(*LATEST_REPLIES.order)
        existing_df = existing_df.select(
            "batch_id", sort_key.alias("held"), col("lines").alias("held_lines")
        )
        updates_df = self.settle(
            responses_df.drop("records")
            .join(self._lines(responses_df), "response_id", "left")
            .join(existing_df, "batch_id", "left")
            .filter(col("held").isNull() | (col("held") < sort_key))
        )
        # Write the totals first: once the responses are stored, a replay finds no updates to apply.
        deltas_df = _to_signed_totals(updates_df, "lines", 1).union(
            _to_signed_totals(updates_df, "held_lines", -1)
        )
        self.totals.upsert(deltas_df, tag=tag)
        self.replies.append(updates_df, tag=tag)

    def result(self) -> DataFrame:
        combined_totals = {
            name: col(name).cast("double") + col(f"huge_{name}") for name in _MEASURES
        }
        measures = [
            combined_totals[name].cast(dtype).alias(name)
            for name, dtype in _MEASURES.items()
        ]
        return (
            self.totals.read()
            .filter("credit_rows > 0")
            .select(*CREDIT_REPORT.key, *measures)
        )

    def _lines(self, responses_df: DataFrame) -> DataFrame:
        """Sum each response's credit by channel and day, as an array no longer than ``records``."""
        records_df = responses_df.select("response_id", inline("records"))
        record_count = records_df.count()
        sessions_df = prefilter_by_keys(
            self.stored.read(SESSIONS), records_df, "session_id", record_count
        ).select("session_id", "channel_name", col("event_date").alias("date"))
        revenue_df = self.stored.read(CONVERSIONS).select("conv_id", "revenue")
        revenue_df = prefilter_by_keys(revenue_df, records_df, "conv_id", record_count)
        enriched_df = records_df
        for join_key, lookup_df, how in (
            ("conv_id", revenue_df, "left"),
            ("session_id", sessions_df, "inner"),
        ):
            hot_keys = find_hot_keys(records_df, join_key, record_count)
            enriched_df = lookup(
                enriched_df,
                lookup_df.dropDuplicates([join_key]),
                join_key,
                how,
                hot_keys,
            )
        attributed_revenue = col("ihc") * col("revenue")
        return (
            enriched_df.withColumns(
                {"credit_rows": lit(1), "ihc_revenue": attributed_revenue}
            )
            .groupBy("response_id", *CREDIT_REPORT.key)
            .agg(*totals(*_MEASURES))
            .groupBy("response_id")
            .agg(collect_list(struct(*CREDIT_REPORT.columns)).alias("lines"))
        )


def _to_signed_totals(responses_df: DataFrame, lines_col: str, sign: int) -> DataFrame:
    """Explode report lines into ``CREDIT_TOTALS`` rows, multiplying each measure by ``sign``."""

    def split_measure(name: str) -> list[Column]:
        amount = sign * col(name)
        is_overflow = F.abs(amount) >= _MAX_DECIMAL_VALUE
        exact, overflow = (
            zero_if_null(when(condition, amount))
            for condition in (~is_overflow, is_overflow)
        )
        return [exact.cast(_EXACT_DECIMAL).alias(name), overflow.alias(f"huge_{name}")]

    amount_cols = [column for name in _MEASURES for column in split_measure(name)]
    return responses_df.select(inline(lines_col)).select(
        *CREDIT_REPORT.key, *amount_cols
    )


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CREDIT_REPORT.key).agg(
        *totals(*rows.drop(*CREDIT_REPORT.key).columns)
    )


class ScoringHealth(StreamJob):
    """Maintains the scoring service's hourly failure rate and response times."""

    output_mode = "complete"

    def __init__(self, responses_df: DataFrame, output_dir: str):
        super().__init__(hourly_health(responses_df), output_dir)
        self.hours = self.table(SCORING_HEALTH)

    def write(self, rows: DataFrame, tag: str) -> None:
        self.hours.replace(rows)

    def result(self) -> DataFrame:
        return self.hours.read()
