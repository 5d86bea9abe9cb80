"""Names, schemas and keys of the input and output tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Source types that can be cast to each declared type without changing their meaning.
_CONVERTIBLE_TYPES = {
    TEXT: (StringType, VarcharType, DateType, IntegralType),
    INT: (NumericType, BooleanType),
    LONG: (IntegralType,),
    DOUBLE: (NumericType,),
    TIMESTAMP: (TimestampType,),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and key. Rows with the same ``unit`` values are replaced together."""

    name: str
    columns: dict[str, DataType]
    key: tuple[str, ...] = ()
    unit: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def extended(self, **columns: DataType) -> TableSpec:
        """Return a copy of this spec with additional columns."""
        return TableSpec(self.name, self.columns | columns, self.key, self.unit)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the declared schema, or raise ``SchemaError``."""
        source_types = {field.name.lower(): field.dataType for field in rows.schema}
        columns, errors = [], []
        for name, target_type in self.columns.items():
            source_type = source_types.get(name.lower())
            target_ddl = target_type.simpleString()
            if source_type is None:
                errors.append(f"{name} is missing")
            elif source_type.simpleString() == target_ddl:
                columns.append(name)
            elif isinstance(
                source_type, (NullType, *_CONVERTIBLE_TYPES.get(target_type, ()))
            ):
                columns.append(col(name).cast(target_type).alias(name))
            else:
                errors.append(
                    f"{name} is {source_type.simpleString()}, not {target_ddl}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return rows.select(*columns)


FLAGS = ("holder_engagement", "closer_engagement", "impression_interaction")

SESSIONS = TableSpec(
    "session_sources",
    {
        "session_id": TEXT,
        "user_id": TEXT,
        "event_date": TEXT,
        "event_time": TEXT,
        "channel_name": TEXT,
        **dict.fromkeys(FLAGS, INT),
    },
    key=("session_id",),
)
CONVERSIONS = TableSpec(
    "conversions",
    {
        "conv_id": TEXT,
        "user_id": TEXT,
        "conv_date": TEXT,
        "conv_time": TEXT,
        "revenue": DOUBLE,
    },
    key=("conv_id",),
)
COSTS = TableSpec(
    "session_costs", {"session_id": TEXT, "cost": DOUBLE}, key=("session_id",)
)
RUN_INPUTS = (SESSIONS, CONVERSIONS, COSTS)

CREDITS = TableSpec(
    "attribution_customer_journey",
    {"conv_id": TEXT, "session_id": TEXT, "ihc": DOUBLE},
    key=("conv_id", "session_id"),
    unit=("conv_id",),
)
REPORT = TableSpec(
    "channel_reporting",
    {
        "channel_name": TEXT,
        "date": TEXT,
        "cost": DOUBLE,
        "ihc": DOUBLE,
        "ihc_revenue": DOUBLE,
    },
    key=("channel_name", "date"),
)
TOUCHPOINTS = TableSpec(
    "customer_journeys",
    {
        "conversion_id": TEXT,
        "session_id": TEXT,
        "timestamp": TEXT,
        "channel_label": TEXT,
        **dict.fromkeys(FLAGS, INT),
        "conversion": INT,
        "revenue": DOUBLE,
    },
    key=("conversion_id", "session_id"),
)
RESPONSES = TableSpec(
    "scoring_responses",
    {
        "response_id": LONG,
        "batch_id": LONG,
        "sent_at": TIMESTAMP,
        "elapsed_ms": INT,
        "status_code": INT,
        "body": TEXT,
    },
    key=("response_id",),
)
ARCHIVES = TableSpec(
    "source_archives",
    {"archive_id": LONG, "file_name": TEXT, "content": BINARY},
    key=("archive_id",),
)
FEED = TableSpec(
    "session_feed",
    {"line_id": LONG, "received_at": TIMESTAMP, "raw_line": TEXT},
    key=("line_id",),
)
CONVERSION_CHANGES = TableSpec(
    "conversion_changes",
    {
        "change_id": LONG,
        "changed_at": TIMESTAMP,
        "change_kind": TEXT,
        **CONVERSIONS.columns,
    },
    key=("change_id",),
)
COST_CORRECTIONS = TableSpec(
    "cost_corrections",
    {"correction_id": LONG, "issued_at": TIMESTAMP, **COSTS.columns},
    key=("correction_id",),
)
USER_LINKS = TableSpec(
    "user_links", {"user_id": TEXT, "linked_user_id": TEXT, "linked_at": TIMESTAMP}
)
CATALOG = TableSpec(
    "channel_catalog",
    {"channel_name": TEXT, "channel_group": TEXT, "is_paid": BOOLEAN},
    key=("channel_name",),
)
REGION_SPEND = TableSpec(
    "region_spend",
    {
        "spend_id": LONG,
        "region_id": LONG,
        "spend_date": DATE,
        "channel_name": TEXT,
        "cost": DOUBLE,
    },
    key=("spend_id",),
)
REGION_REVENUE = TableSpec(
    "region_revenue",
    {"booking_id": LONG, "region_id": LONG, "revenue_date": DATE, "revenue": DOUBLE},
    key=("booking_id",),
)
