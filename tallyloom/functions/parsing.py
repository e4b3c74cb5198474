"""Strict parsing of strings into typed values. Invalid input returns null instead of raising.

Spark's casts and JSON reader are lenient: they accept a bare date as a timestamp and ignore
trailing content after a JSON document. Loads that quarantine bad records need strict validation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def evaluate_once(expr: Column) -> Column:
    """Wrap a top-level column so it is evaluated once per row, even if a later filter uses it.

    Predicate pushdown inlines a regular column's expression into every filter that references it,
    but does not inline generator expressions.
    """
    return F.explode_outer(F.array(expr))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_bigint(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS[.ffffff]`` string as ``timestamp_ntz``.

    The date and time may be separated by a space or ``T``.
    """
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_json_object(text: Column, schema_ddl: str) -> Column:
    """Parse text containing exactly one well-formed JSON object with the fields in ``schema_ddl``.

    ``from_json`` ignores anything after the object's closing brace. Wrapping the text in an
    envelope makes trailing content invalidate the envelope, so a single pass both validates and
    parses it. The envelope ends with the text's SHA-256 checksum. The text cannot contain its own
    checksum, so it cannot forge the end of the envelope.
    """
    checksum = F.sha2(text, 256)
    envelope = F.from_json(
        F.concat(
            F.lit('{"content":['), text, F.lit(',null],"seal":"'), checksum, F.lit('"}')
        ),
        f"content array<struct<{schema_ddl}>>, seal string, malformed string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(parsed: Column) -> Column:
        return (
            parsed["malformed"].isNull()
            & (parsed["seal"] == checksum)
            & (F.size(parsed["content"]) == 2)
        )

    return F.get(F.get(F.filter(F.array(envelope), is_valid), 0)["content"], 0)
