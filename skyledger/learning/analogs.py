"""Find analog days: earlier days in any city with a similar hourly temperature profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import is_within_limits
from skyledger.operators.series import observation_series
from skyledger.operators.similarity import find_earlier_neighbours


def build_day_profiles(observations: DataFrame) -> DataFrame:
    """Build a ``temperatures`` array for each city and day with an in-range reading on the hour for all 24 hours."""
    return (
        observation_series(observations.filter(F.col("valid_time").endswith(":00:00")))
        .filter(is_within_limits("temperature"))
        .groupBy("city", F.col("valid_at").cast("date").alias("valid_date"))
        .agg(
            F.sort_array(F.collect_list(F.struct("valid_at", "temperature")))[
                "temperature"
            ].alias("temperatures")
        )
        .filter(F.size("temperatures") == 24)
    )


def find_analog_days(
    observations: DataFrame, k: int = 5, search_factor: float = 0.5
) -> DataFrame:
    """For each complete day, find the ``k`` nearest earlier complete days by Euclidean ``distance``.

    The search is approximate unless ``search_factor`` is 1; see ``find_earlier_neighbours``.
    """
    vectors = build_day_profiles(observations).select(
        "city", F.unix_date("valid_date"), "temperatures"
    )
    return find_earlier_neighbours(
        vectors.toDF("label", "day", "vector"), k, search_factor
    ).select(
        F.col("label").alias("city"),
        F.date_from_unix_date("day").alias("valid_date"),
        F.col("rank").alias("analog_rank"),
        F.col("match_label").alias("analog_city"),
        F.date_from_unix_date("match_day").alias("analog_date"),
        "distance",
    )
