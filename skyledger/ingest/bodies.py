"""Decode response bodies of every layout into a common schema, and validate them for loading.

Decoding runs in the JVM as bodies are read, so they are never shuffled. The result is a ``content`` struct with

* ``times``: the timestamp string of each record;
* ``series``: for each of the feed's ``FEED_MEASURES``, the value in each record, null if it is
  missing and non-finite if it is malformed;
* ``labels``: the text field of each record, for layouts that have one.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import (
    JSON_SENTINEL,
    extract_path_sql,
    from_json_sql,
    is_finite,
    is_json,
    measure,
    strict_json_sql,
    wall_clock,
    quote_json_numbers,
)
from skyledger.ingest.attempts import is_successful_attempt
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.providers import (
    FEED_MEASURES,
    MAX_FORECAST_ATTEMPTS,
    LAYOUTS,
    OBSERVATION,
    RAINFALL,
    RECENT_READINGS,
    BodyLayout,
)
from skyledger.schemas import REQUEST

# Matches the start of a string array element that begins with "{" and could be mistaken for an object.
_OBJECT_LOOKALIKE = r'([\[,]\s*")(?=\{|\\u007[bB])'


def _struct_type(leaf_types: dict[str, str]) -> str:
    """Build a nested struct type from a mapping of dotted paths to data types."""
    fields: dict[str, dict[str, str]] = {}
    for path, data_type in leaf_types.items():
        name, _, subpath = path.partition(".")
        fields.setdefault(name, {})[subpath] = data_type
    field_defs = (
        f"{name}: {subfields.get('') or _struct_type(subfields)}"
        for name, subfields in fields.items()
    )
    return f"struct<{', '.join(field_defs)}>"


def _record_type(layout: BodyLayout, number_type: str, *extra_fields: str) -> str:
    """Build the schema of a record, or of the object of parallel arrays, pruned to the fields that the layout reads."""
    leaf_types = dict.fromkeys(
        filter(None, (layout.time, layout.label, *extra_fields)), "string"
    )
    leaf_types |= dict.fromkeys(layout.measures.values(), number_type)
    return _struct_type(
        {
            path: f"array<{dtype}>" if layout.parallel_arrays else dtype
            for path, dtype in leaf_types.items()
        }
    )


def _nested_type(path: str, data_type: str) -> str:
    for segment in filter(None, reversed(path.split("."))):
        data_type = (
            f"array<{data_type}>"
            if segment == "0"
            else f"struct<{segment}: {data_type}>"
        )
    return data_type


def _extract_content_sql(layout: BodyLayout, records: str) -> str:
    """Build SQL for ``content``. Field access maps over arrays of structs, so both record formats yield arrays."""

    def field_sql(path: str | None) -> str:
        return f"{records}.{path}" if path else "null"

    series = ", ".join(
        field_sql(layout.measures.get(name)) for name in FEED_MEASURES[layout.feed]
    )
    return f"struct({field_sql(layout.time)} as times, array({series}) as series, {field_sql(layout.label)} as labels)"


def _strict_content_sql(layout: BodyLayout) -> str:
    """Build SQL that parses a body in one pass, giving null unless it is well formed and matches the schema."""
    number_type = "string" if layout.quotes_numbers else "double"
    sentinel_json = f'{{"{JSON_SENTINEL}":"{JSON_SENTINEL}"}}'
    if layout.records:
        record_type = _record_type(layout, number_type)
        body_type = _nested_type(
            layout.records,
            record_type if layout.parallel_arrays else f"array<{record_type}>",
        )
        parser_args = (
            body_type.replace("<", f"<{JSON_SENTINEL}: string, ", 1),
            sentinel_json,
            JSON_SENTINEL,
        )
    else:
        parser_args = (
            f"array<{_record_type(layout, number_type, JSON_SENTINEL)}>",
            f"[{sentinel_json}]",
            f"0.{JSON_SENTINEL}",
        )
    return strict_json_sql(
        "body",
        *parser_args,
        lambda body: _extract_content_sql(
            layout, extract_path_sql(body, layout.records)
        ),
    )


def _lenient_extract_sql(text: str, path: str, data_type: str) -> str:
    """Build SQL that extracts a path of object keys from well-formed JSON, giving null on a schema mismatch."""
    root_type = _nested_type(path, data_type)
    opening_bracket = "[" if root_type.startswith("array") else "{"
    return extract_path_sql(
        from_json_sql(
            f"if(startswith({text}, '{opening_bracket}'), {text}, null)", root_type
        ),
        path,
    )


def _lenient_content_sql(layout: BodyLayout) -> str:
    """Build SQL that parses any well-formed body, reading numbers as strings and schema mismatches as null.

    Elements are parsed individually because one mismatched element would make the parser discard the whole array.
    """
    *array_paths, path = layout.records.split(".0.")
    text = "unusual"
    for array_path in array_paths:
        text = f"get({_lenient_extract_sql(text, array_path, 'array<string>')}, 0)"
    if layout.parallel_arrays:
        records = _lenient_extract_sql(text, path, _record_type(layout, "string"))
    else:
        record = _lenient_extract_sql("record", "", _record_type(layout, "string"))
        records = f"transform({_lenient_extract_sql(text, path, 'array<string>')}, record -> {record})"
    return f"transform(array({records}), records -> {_extract_content_sql(layout, 'records')})[0]"


def _dispatch_by_layout(
    build_sql: Callable[[BodyLayout], str], layouts: Iterable[BodyLayout] = LAYOUTS
) -> Column:
    cases = (
        f"when feed = '{layout.feed}' and provider in ({', '.join(map(repr, layout.providers))}) "
        f"then {build_sql(layout)}"
        for layout in layouts
    )
    return F.expr(f"case {' '.join(cases)} end")


def has_layout() -> Column:
    """Check whether a body layout is defined for a row's feed and provider."""
    return _dispatch_by_layout(lambda layout: "true").isNotNull()


def decode_bodies(rows: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed ``content``, which is null for malformed JSON and unknown layouts.

    Nearly all bodies match their provider's schema and need only one strict parse. The rest, flagged
    ``is_unusual``, fall back to the lenient parser, which is several times slower.
    """
    body = F.col("body")
    for layout in LAYOUTS:
        if layout.label:
            body = F.when(
                F.col("feed") == layout.feed, quote_json_numbers(body, layout.label)
            ).otherwise(body)
    numeric_content, quoted_content = (
        _dispatch_by_layout(
            _strict_content_sql,
            (layout for layout in LAYOUTS if layout.quotes_numbers == is_quoted),
        )
        for is_quoted in (False, True)
    )
    strict_content = F.struct(
        numeric_content.alias("numeric"), quoted_content.alias("quoted")
    )
    rows = with_column_no_pushdown(
        rows.withColumn("body", body), "usual", strict_content
    )
    needs_fallback = F.col("usual.numeric").isNull() & F.col("usual.quoted").isNull()
    # Array elements are read as text, so prefix strings that start with "{" with a space to tell them from objects.
    disambiguated_body = F.regexp_replace(
        F.btrim("body", F.lit(" \t\r\n")), _OBJECT_LOOKALIKE, "$1 "
    )
    rows = rows.withColumn(
        "unusual", F.when(needs_fallback & is_json("body"), disambiguated_body)
    )
    string_content = F.when(
        F.col("unusual").isNotNull(), _dispatch_by_layout(_lenient_content_sql)
    ).otherwise(F.col("usual.quoted"))
    rows = with_column_no_pushdown(rows, "texts", string_content)
    numeric_series = F.transform(
        "texts.series", lambda raw_values: F.transform(raw_values, measure)
    )
    rows = with_column_no_pushdown(
        rows,
        "content",
        F.coalesce("usual.numeric", F.col("texts").withField("series", numeric_series)),
    )
    return rows.withColumn("is_unusual", needs_fallback).drop(
        "body", "usual", "unusual", "texts"
    )


def _content_to_load() -> Column:
    """Slice ``content`` to the records to load: a full forecast, the last observation or the last few rain readings."""
    feed = F.col("feed")
    record_limit = F.when(feed == OBSERVATION, 1).when(
        feed == RAINFALL, RECENT_READINGS
    )

    def tail(values: Column) -> Column:
        return F.slice(
            values,
            F.greatest(F.array_size(values) - record_limit + 1, F.lit(1)),
            record_limit,
        )

    sliced_content = (
        F.col("content")
        .withField("times", tail(F.col("content.times")))
        .withField("series", F.transform("content.series", tail))
        .withField("labels", tail(F.col("content.labels")))
    )
    return F.when(record_limit.isNull(), F.col("content")).otherwise(sliced_content)


def _rejection_reason(is_known_feed: Column) -> Column:
    times = F.col("content.times")
    record_count = F.array_size("content.times")
    is_rainfall = F.col("feed") == RAINFALL

    def any_series_matches(predicate: Callable[[Column], Column]) -> Column:
        return F.exists("content.series", predicate)

    def has_bad_value(values: Column) -> Column:
        has_non_finite = ~is_finite(F.array_max(values)) | ~is_finite(
            F.array_min(values)
        )
        return has_non_finite | is_rainfall & F.exists(
            values, lambda value: value.isNull()
        )

    return (
        F.when(~is_known_feed, "unknown_feed")
        .when(~is_successful_attempt(), "no_success")
        .when(F.col("content").isNull(), "malformed_json")
        .when(F.zeroifnull(record_count) == 0, "no_records")
        .when(
            any_series_matches(lambda values: F.array_size(values) != record_count),
            "ragged_arrays",
        )
        .when(
            ~is_rainfall
            & (F.size(F.array_compact("moments")) < F.size(F.array_compact(times))),
            "bad_time",
        )
        .when(any_series_matches(has_bad_value), "bad_value")
    )


def validate_attempts(
    responses: DataFrame, is_listed: Column | bool = True
) -> DataFrame:
    """Decode successful attempts and set every attempt's ``reason`` to its first failed check, or null if it is valid.

    ``content`` is sliced to the records to load, and only those are validated; ``moments`` holds their
    timestamps with offsets ignored. Attempts for which ``is_listed`` is false are rejected as an unknown feed.
    """
    df = decode_bodies(
        responses.withColumn("body", F.when(is_successful_attempt(), F.col("body")))
    )
    df = with_column_no_pushdown(df, "content", _content_to_load())
    timestamps = F.when(
        F.col("feed") != RAINFALL, F.transform("content.times", wall_clock)
    )
    df = with_column_no_pushdown(df, "moments", timestamps)
    return with_column_no_pushdown(
        df, "reason", _rejection_reason(has_layout() & is_listed)
    )


def aggregate_attempts(validated_attempts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per request from its first successful attempt (any, if all failed), with an ``attempts`` count.

    ``extra_aggs`` are additional aggregate expressions over the request's rows.
    """
    precedence = F.when(is_successful_attempt(), F.col("attempt")).otherwise(
        MAX_FORECAST_ATTEMPTS + 1
    )
    # Aggregate the content fields separately so that unused ones are pruned before the shuffle.
    content_fields = validated_attempts.schema["content"].dataType.names
    field_aggs = (
        F.min_by(name, precedence).alias(name)
        for name in (*content_fields, "moments", "reason")
    )
    return (
        validated_attempts.select("*", "content.*")
        .groupBy(*REQUEST)
        .agg(
            *field_aggs,
            F.size(F.collect_set("attempt")).cast("bigint").alias("attempts"),
            *extra_aggs,
        )
        .withColumn("content", F.struct(*content_fields))
        .drop(*content_fields)
    )


def validate_requests(
    responses: DataFrame, is_listed: Column | bool = True
) -> DataFrame:
    """Validate responses and return one row per request, with its ``content`` or its rejection ``reason``."""
    return aggregate_attempts(validate_attempts(responses, is_listed))


def filter_valid_requests(validated_df: DataFrame, feed: str) -> DataFrame:
    """Return the requests of one feed that passed validation."""
    return validated_df.filter((F.col("feed") == feed) & F.col("reason").isNull())


def series(feed: str, measure_name: str) -> Column:
    """Return the array of values for one of the feed's measures in a decoded body."""
    return F.get("content.series", FEED_MEASURES[feed].index(measure_name))


def explode_records(rows: DataFrame, feed: str, **extra_arrays: str) -> DataFrame:
    """Explode each decoded body into one row per record, with its ``record_no`` and the feed's measures.

    ``extra_arrays`` maps additional output columns to arrays that have one element per record.
    """
    arrays = {name: series(feed, name) for name in FEED_MEASURES[feed]} | extra_arrays
    records = F.arrays_zip(
        *(F.coalesce(values, F.array()).alias(name) for name, values in arrays.items())
    )
    exploded_df = rows.select("*", F.posexplode(records).alias("record_no", "record"))
    return exploded_df.select(*rows.columns, "record_no", "record.*")
