"""Strict parsers for numbers, timestamps and JSON. Malformed input never raises."""

import math
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.clock import MINUTE

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
"""Options that turn off ``from_json``'s extensions to the JSON grammar."""

JSON_SENTINEL = f"seal_{uuid4().hex}"
"""Sentinel for strict JSON parsing, randomly generated so that input cannot spoof it."""

_DECIMAL = r"[-+]?(?:\d+\.?\d*|\.\d+)"
_ISO_TIME = (
    r"^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)"
    r"(?:Z|([-+](?:[01]\d|2[0-3])(?::?[0-5]\d)?))?\z"
)
_DAY_FIRST_TIME = r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)\z"


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double; return null for anything else."""
    return F.when(text.rlike(rf"^{_DECIMAL}\z"), text.try_cast("double"))


def measure(text: Column) -> Column:
    """Parse a provider's number as a double: null if it is missing or ``NaN``, and NaN if it is malformed.

    The distinction lets callers accept missing values but reject ``n/a`` or ``1,5``.
    """
    return F.when(
        text.rlike(rf"^\s*{_DECIMAL}(?:[eE][-+]?\d+)?\s*\z"), text.try_cast("double")
    ).when(text != "NaN", F.lit(math.nan))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input gives null."""
    return F.abs(value) < math.inf


def wall_clock(text: Column) -> Column:
    """Parse an extended ISO 8601 date or timestamp, ignoring its offset; return null if it is malformed."""
    return F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC. Values without an offset are assumed to be in UTC."""
    has_offset = text.contains("+") | F.substr(text, F.lit(11)).contains("-")
    offset_hhmm = F.rpad(
        F.replace(F.regexp_extract(text, _ISO_TIME, 2), F.lit(":")), 5, "0"
    ).try_cast("int")
    offset_minutes = (offset_hhmm / 100).cast("int") * 60 + offset_hhmm % 100
    return wall_clock(text) - F.lit(MINUTE) * F.when(
        has_offset, offset_minutes
    ).otherwise(0)


def day_first_time(text: Column) -> Column:
    """Parse a ``dd/MM/yyyy HH:mm:ss`` timestamp; return null if it is malformed."""
    iso_text = F.regexp_replace(text, _DAY_FIRST_TIME, "$3-$2-$1 $4")
    return F.when(text.rlike(_DAY_FIRST_TIME), iso_text.try_cast("timestamp_ntz"))


def extract_path_sql(expr: str, path: str) -> str:
    """Build SQL that extracts a dotted path from ``expr``. The segment ``0`` selects an array's first element."""
    for segment in filter(None, path.split(".")):
        expr = f"get({expr}, 0)" if segment == "0" else f"{expr}.{segment}"
    return expr


def from_json_sql(text: str, data_type: str, **options: str) -> str:
    """Build SQL that parses the expression ``text`` without extensions to the JSON grammar."""
    option_list = ", ".join(
        f"'{name}', '{value}'" for name, value in (STRICT_JSON | options).items()
    )
    return f"from_json({text}, '{data_type}', map({option_list}))"


def strict_json_sql(
    text: str,
    data_type: str,
    sentinel_json: str,
    sentinel_path: str,
    projection: Callable[[str], str],
) -> str:
    """Build SQL applying ``projection`` to parsed ``text``; null unless it is exactly one JSON value of ``data_type``.

    Spark's parser stops after the first value and conflates arrays with objects at the top level, so the text is
    parsed as the first element of a two-element array. The second, ``sentinel_json``, is a value of the same type with
    ``JSON_SENTINEL`` at ``sentinel_path``. It stays second only if the text neither adds elements nor closes the array.
    """
    envelope = f"""concat('{{"{JSON_SENTINEL}":[', {text}, ',{sentinel_json}]}}')"""
    parsed = from_json_sql(
        envelope,
        f"{JSON_SENTINEL} array<{data_type}>, damage string",
        columnNameOfCorruptRecord="damage",
    )
    payload_sql, sentinel_sql = (
        f"get(parsed.{JSON_SENTINEL}, {index})" for index in (0, 1)
    )
    is_valid = f"parsed.damage is null and {extract_path_sql(sentinel_sql, sentinel_path)} = '{JSON_SENTINEL}'"
    return f"transform(array({parsed}), parsed -> if({is_valid}, {projection(payload_sql)}, null))[0]"


def quote_json_numbers(text: Column, field: str) -> Column:
    """Quote the numeric values of one JSON field so that the parsers do not reformat them."""
    number_pattern = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?"
    return F.regexp_replace(text, rf'("{field}"\s*:\s*)({number_pattern})', '$1"$2"')


def is_json(col_name: str) -> Column:
    """Check whether a column holds exactly one well-formed JSON value. Duplicate keys are allowed."""
    return F.expr(
        strict_json_sql(
            col_name, "string", f'"{JSON_SENTINEL}"', "", lambda value: "true"
        )
    ).isNotNull()


def parse_json_object(col_name: str, data_type: str) -> Column:
    """Parse a column as the given struct or map type; return null unless it holds a JSON object."""
    return F.when(
        F.col(col_name).rlike(r"^\s*\{") & is_json(col_name),
        F.from_json(col_name, data_type, STRICT_JSON),
    )
