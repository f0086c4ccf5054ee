"""Profile provider payloads for schema drift and update frequency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import is_json
from skyledger.ingest.attempts import (
    first_successful_value,
    is_successful_attempt,
    is_forecast,
)
from skyledger.monitoring.providers import RUN_BUCKET_SIZE
from skyledger.operators.joins import join_lookup
from skyledger.operators.sequences import find_streaks
from skyledger.schemas import REQUEST
from skyledger.sources.scratch import materialise

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_PATTERN = rf'"{_STRING_CONTENT_PATTERN}"\s*:'
_SCALAR_TYPES = {
    '""': "string",
    "0": "number",
    "true": "boolean",
    "false": "boolean",
    "null": "null",
}


def _normalise_json(body: Column) -> Column:
    """Reduce valid JSON to its shape: empty string values, zero numbers and collapse runs of equal scalars."""
    emptied = F.regexp_replace(
        body, rf'({_KEY_PATTERN})|("){_STRING_CONTENT_PATTERN}(")|\s++', "$1$2$3"
    )
    # Each match consumes everything before a number, so digits inside keys are skipped.
    zeroed = F.regexp_replace(
        emptied,
        rf'\G((?:"{_STRING_CONTENT_PATTERN}"|[^-"\d]++)*+)[-\d][-+.\deE]*+',
        r"$1\0",
    )
    return F.regexp_replace(
        zeroed,
        rf'({_KEY_PATTERN})|({"|".join(_SCALAR_TYPES)})(?:,\2(?=[,\]]))*+',
        "$1$2",
    )


def _extract_scalar_fields(shape: Column) -> Column:
    """Extract the distinct ``<type> <path>`` of a shape's scalars at any depth, in a single pass over its tokens."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _SCALAR_TYPES.items() for item in pair)
    )

    def consume_token(state: Column, token: Column) -> Column:
        path = state["path"]
        stack = state["outer"]
        fields = state["fields"]
        parent_path = F.get(stack, 0)
        pushed_state = state.withField("outer", F.array_prepend(stack, path))
        popped_state = state.withField("outer", F.slice(stack, 2, F.size(stack)))
        key = F.get(F.json_object_keys(F.concat(F.lit("{"), token, F.lit("0}"))), 0)
        field = F.concat_ws(" ", type_map[token], path)
        return (
            F.when(token == "{", pushed_state)
            .when(
                token == "[",
                pushed_state.withField("path", F.concat(path, F.lit("[]"))),
            )
            .when(token.isin("}", "]"), popped_state.withField("path", parent_path))
            .when(
                token.endswith(":"),
                state.withField("path", F.concat_ws(".", parent_path, key)),
            )
            .when(F.array_contains(fields, field), state)
            .otherwise(state.withField("fields", F.array_append(fields, field)))
        )

    tokens = F.regexp_extract_all(
        shape, F.lit("|".join([_KEY_PATTERN, r"[\[\]{}]", *_SCALAR_TYPES])), 0
    )
    state_schema = "struct<path: string, outer: array<string>, fields: array<string>>"
    return F.aggregate(
        tokens,
        F.struct(F.lit("$"), F.array(), F.array()).cast(state_schema),
        consume_token,
    )["fields"]


def profile_payload_fields(responses: DataFrame) -> DataFrame:
    """List every field path and JSON type in HTTP 200 responses, with the share of bodies that contain it.

    A renamed, added or retyped field appears as a row with a small share or a late ``first_run``. Bodies are
    reduced to their shape before the shuffle. Identical shapes are counted, and each is parsed only once.
    """
    source_keys = ["feed", "provider"]
    run_range_aggs = [
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    ]
    shapes = materialise(
        responses.filter(
            (F.col("status") == 200)
            & F.col("body").rlike(r"^\s*[\[{]")
            & is_json("body")
        )
        .select(*REQUEST, "attempt", _normalise_json(F.col("body")).alias("shape"))
        .distinct()
        .withColumns({"first_run": F.col("run_ts"), "last_run": F.col("run_ts")})
        .groupBy(*source_keys, "shape")
        .agg(F.count("*").alias("bodies"), *run_range_aggs)
        .withColumn("fields", _extract_scalar_fields(F.col("shape")))
        .drop("shape")
    )
    totals = shapes.groupBy(*source_keys).agg(F.sum("bodies").alias("all_bodies"))
    field_stats = (
        shapes.withColumn("field", F.explode("fields"))
        .groupBy(*source_keys, "field")
        .agg(F.sum("bodies").alias("bodies"), *run_range_aggs)
    )
    parts = F.split("field", " ", 2)
    return join_lookup(field_stats, totals, source_keys).select(
        *source_keys,
        parts[1].alias("field_path"),
        parts[0].alias("json_type"),
        "bodies",
        (F.col("bodies") / F.col("all_bodies")).alias("share"),
        "first_run",
        "last_run",
    )


def count_unchanged_polls(responses: DataFrame) -> DataFrame:
    """Count polls that returned the same body as the previous poll, per city and forecast endpoint.

    Bodies are compared by a SHA-256 digest computed map-side, so they are never shuffled.
    """
    source_keys = ["city", "feed", "provider"]
    polls = (
        responses.filter(is_forecast() & is_successful_attempt())
        .withColumn("digest", F.unhex(F.sha2("body", 256)))
        .groupBy(*source_keys, "run_ts")
        .agg(first_successful_value("digest").alias("digest"))
        .filter(F.col("digest").isNotNull())
    )
    return (
        find_streaks(polls, source_keys, "run_ts", "digest", RUN_BUCKET_SIZE)
        .groupBy(*source_keys)
        .agg(
            F.sum("length").alias("polls"),
            F.sum(F.col("length") - 1).alias("unchanged"),
            F.count_distinct("digest").alias("distinct_bodies"),
            F.max("length").alias("longest_streak"),
        )
    )
