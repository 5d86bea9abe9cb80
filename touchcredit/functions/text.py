"""Expressions for normalising channel names and parsing raw CSV lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    upper,
    when,
)

# All Unicode whitespace; the ideographic space is the highest code point. ``trim`` only strips " ".
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

# One RFC 4180 field. Possessive quantifiers keep matching linear and stack-safe on long lines.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Fast path: most names start and end with visible ASCII, and checking is cheaper than trimming.
    starts_ascii, ends_ascii = (
        substring(text, pos, 1).between("!", "~") for pos in (1, -1)
    )
    trimmed = when(~(starts_ascii & ends_ascii), btrim(text, lit(WHITE_SPACE)))
    return coalesce(trimmed, text)


def normalise_name(text: Column | str) -> Column:
    """Normalise a name to a key that ignores case and surrounding whitespace."""
    return lower(upper(strip(text)))


def parse_csv_line(line_col: str, num_fields: int) -> Column:
    """Parse a CSV line into an array, or null unless it has exactly ``num_fields`` valid fields.

    Empty fields become null. ``from_csv`` silently repairs stray and unclosed quotes, so it cannot
    identify the lines to quarantine. Most lines have no quotes and are simply split on commas.
    """
    text = col(line_col)
    is_plain = ~(text.contains('"') | text.contains("\n") | text.contains("\r"))
    num_commas = octet_length(text) - octet_length(replace(text, lit(",")))
    is_valid = text.rlike(
        rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN})){{{num_fields - 1}}}\z"
    )
    matches = regexp_extract_all(
        concat(text, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
    )
    fields = when(is_plain & (num_commas == num_fields - 1), split(text, ",")).when(
        is_valid, matches
    )
    return transform(fields, _parse_csv_field)


def _parse_csv_field(field: Column) -> Column:
    unquoted = field.substr(lit(2), length(field) - 2)
    text = when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
    return when(~field.isin("", '""'), text)
