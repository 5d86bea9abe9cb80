"""Parse scoring service JSON responses: ``{"value": [{conv_id, session_id, ihc}, ...]}``.

Responses are parsed one nesting level at a time, with every value read as a string. This accepts
any valid JSON and keeps the last value for duplicate keys. To distinguish the string ``"0.5"`` from
the number, every string in the body, including keys, is first prefixed with a ``~`` marker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

STATUS_OK = 200
STATUS_THROTTLED = 429

_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RECORD_SCHEMA = (
    "`~conv_id` string, `~conversion_id` string, `~session_id` string, `~ihc` string"
)


def parse_body(body_col: str) -> Column:
    """Parse a response body for ``extract_response_object``.

    Spark's parser stops after the first JSON value and ignores trailing content. The body is
    therefore wrapped in an array, followed by a sentinel object with the only unmarked key. The
    sentinel is parsed as the second element only if the entire body is exactly one JSON value.
    """
    marked = regexp_replace(body_col, f'"{_STRING_TAIL_PATTERN}', '"~$1')
    wrapped = concat(lit("["), marked, lit(',{"seal":true}]'))
    parsed = from_json(
        wrapped, "array<struct<`~value`: string, seal: boolean>>", _STRICT_JSON_OPTIONS
    )
    return when(col(body_col).rlike(r"\A\s*\{"), parsed)


def extract_response_object(parsed_col: str) -> Column:
    """Return the response as a struct, or null unless the entire body is a JSON object."""
    return when(get(parsed_col, 1)["seal"], get(parsed_col, 0))


def extract_credit_records(response: Column) -> Column:
    """Parse the objects in the ``value`` array as credit records; empty if there is no array."""

    def to_credit_struct(record: Column) -> Column:
        return struct(
            _strip_marker(coalesce(record["~conv_id"], record["~conversion_id"])).alias(
                "conv_id"
            ),
            _strip_marker(record["~session_id"]).alias("session_id"),
            record["~ihc"].try_cast("double").alias("ihc"),
        )

    value = response["~value"]
    items = from_json(when(value.startswith("["), value), "array<string>")
    objects = F.filter(items, lambda item: item.startswith("{"))
    records_json = concat(lit("["), concat_ws(",", objects), lit("]"))
    return transform(
        from_json(records_json, f"array<struct<{_RECORD_SCHEMA}>>"), to_credit_struct
    )


def _strip_marker(value: Column) -> Column:
    """Remove markers, returning strings as plain text and other values as JSON."""
    as_json = regexp_replace(value, f'"~{_STRING_TAIL_PATTERN}', '"$1')
    return when(value.startswith("~"), substr(value, lit(2))).otherwise(as_json)
