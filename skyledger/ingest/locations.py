"""Parse and upsert city settings, including gauge lists and coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import parse_json_object, plain_decimal
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.operators.ranking import deduplicate_by_max
from skyledger.providers import NETWORK_BY_COUNTRY
from skyledger.schemas import CITY_SETTINGS, LOCATIONS, Table, to_ddl
from skyledger.sources.warehouse import Warehouse, conform_to_schema

CITIES = Table(
    "locations",
    LOCATIONS | {"file_id": "bigint", "saved_at": "timestamp_ntz", "outcome": "string"},
)
"""Current settings for each city, with their source file and the outcome of the latest merge."""


def route_stations(locations: DataFrame) -> DataFrame:
    """Explode each city's gauge list and look up the provider by exact match on country.

    ``entry_no`` is 1-based. Cities in unsupported countries produce no rows.
    """
    network_map = F.create_map(
        *(F.lit(item) for pair in NETWORK_BY_COUNTRY.items() for item in pair)
    )
    return (
        locations.select(
            "city",
            network_map[F.col("country")].alias("provider"),
            F.posexplode("rainfall_stations").alias("position", "station_id"),
        )
        .dropna(subset=["provider", "station_id"])
        .select(
            "city", (F.col("position") + 1).alias("entry_no"), "provider", "station_id"
        )
    )


def city_coordinates(locations: DataFrame) -> DataFrame:
    """Return ``city``, ``lat`` and ``lon`` for cities whose coordinates are plain decimals within the valid range."""
    return locations.select(
        "city",
        plain_decimal(F.col("latitude")).alias("lat"),
        plain_decimal(F.col("longitude")).alias("lon"),
    ).filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180))


def _explode_entries(location_files: DataFrame) -> DataFrame:
    """Explode each well-formed file into one row per city key, keeping duplicates and leaving settings unparsed."""
    cities = parse_json_object("file_json", "map<string, string>")
    return location_files.select(
        "file_id", "saved_at", F.posexplode(cities).alias("position", "city", "entry")
    )


def _parse_settings(entries: DataFrame) -> DataFrame:
    parsed = with_column_no_pushdown(
        entries, "settings", parse_json_object("entry", to_ddl(CITY_SETTINGS))
    )
    return parsed.select("file_id", "saved_at", "city", "settings.*")


def parse_location_files(location_files: DataFrame) -> DataFrame:
    """Return one row per file and city, keeping the last entry for duplicate keys and skipping malformed files."""
    return _parse_settings(
        deduplicate_by_max(
            _explode_entries(location_files), ["file_id", "city"], "position"
        )
    ).drop("saved_at")


def get_latest_settings(location_files: DataFrame) -> DataFrame:
    """Return each city's most recently saved settings, breaking ties by highest ``file_id``."""
    return _parse_settings(
        deduplicate_by_max(
            _explode_entries(location_files),
            ["city"],
            "saved_at",
            "file_id",
            "position",
        )
    )


def upsert_locations(cities: DataFrame, location_files: DataFrame) -> DataFrame:
    """Return the ``CITIES`` rows after upserting each city's latest entry, which fully replaces its settings.

    Cities are never deleted. Entries from files older than a city's current source file are ignored.
    """
    version = F.struct(
        F.struct("saved_at", "file_id").alias("origin"),
        F.struct(*CITY_SETTINGS).alias("settings"),
    )
    existing, incoming = F.col("old"), F.col("new")
    latest = F.when(
        existing.isNull() | (incoming["origin"] >= existing["origin"]), incoming
    ).otherwise(existing)
    outcome = (
        F.when(existing.isNull(), "inserted")
        .when(F.col("winner.settings").eqNullSafe(existing["settings"]), "unchanged")
        .otherwise("updated")
    )
    return (
        conform_to_schema(CITIES, cities)
        .select("city", version.alias("old"))
        .join(
            get_latest_settings(location_files).select("city", version.alias("new")),
            "city",
            "full",
        )
        .withColumn("winner", latest)
        .select(
            "city", "winner.settings.*", "winner.origin.*", outcome.alias("outcome")
        )
    )


def merge_location_files(
    warehouse: Warehouse, location_files: DataFrame, initial_cities: DataFrame
) -> None:
    """Upsert settings files into ``CITIES``, seeding the table from ``initial_cities`` if it does not exist."""
    with warehouse.transaction():
        cities = warehouse.read(CITIES) if warehouse.exists(CITIES) else initial_cities
        warehouse.replace(CITIES, upsert_locations(cities, location_files))
