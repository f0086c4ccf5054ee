"""Providers, their feeds and the layouts of their JSON responses.

To support another provider, add a ``BodyLayout`` to ``LAYOUTS``; no new parser is needed.
"""

from dataclasses import dataclass

from skyledger.schemas import DAILY_MEASURES, HOURLY_MEASURES

HOURLY = "hourly"
DAILY = "daily"
OBSERVATION = "observation"
RAINFALL = "rainfall"
FORECAST_FEEDS = (HOURLY, DAILY)

ACCUWEATHER = "AccuWeather"
ECMWF = "OpenMeteo-ECMWF"
GFS = "OpenMeteo-GFSHRRR"
MET_OFFICE = "MetOffice"
MODELS = (ACCUWEATHER, ECMWF, GFS, MET_OFFICE)

DEFRA = "DEFRA"
NRW = "NRW"
SEPA = "SEPA"
NETWORK_BY_COUNTRY = {"England": DEFRA, "Wales": NRW, "Scotland": SEPA}

MAX_FORECAST_ATTEMPTS = 5
"""Maximum number of attempts per forecast request. Collectors do not retry other requests."""

RECENT_READINGS = 4
"""Number of readings at the end of a gauge's list that represent the current rainfall."""

FEED_MEASURES = {
    HOURLY: HOURLY_MEASURES,
    DAILY: (*DAILY_MEASURES, "night_rain_probability"),
    OBSERVATION: ("temperature", "wind_speed"),
    RAINFALL: ("rainfall",),
}


@dataclass(frozen=True)
class BodyLayout:
    """The structure of one type of response body. Paths are dot-separated and case-sensitive."""

    feed: str
    providers: tuple[str, ...]
    records: str
    """Path from the JSON root to the records; the segment ``0`` selects an array's first element."""
    time: str
    measures: dict[str, str]
    """Maps each numeric measure that the provider supplies for the feed to its path within a record."""
    label: str | None = None
    """Path of a field that is kept as a string."""
    parallel_arrays: bool = False
    """Whether the records are stored as one array per field rather than one object per timestamp."""
    quotes_numbers: bool = False
    """Whether the provider usually sends its measures as strings."""


# The field names of the providers' public APIs.
LAYOUTS = (
    BodyLayout(
        HOURLY,
        (ACCUWEATHER,),
        records="",
        time="DateTime",
        measures={
            "temperature": "Temperature.Value",
            "wind_speed": "Wind.Speed.Value",
            "wind_direction": "Wind.Direction.Degrees",
            "rain_probability": "RainProbability",
            "rain_volume": "Rain.Value",
        },
    ),
    BodyLayout(
        DAILY,
        (ACCUWEATHER,),
        records="DailyForecasts",
        time="Date",
        measures={
            "min_temperature": "Temperature.Minimum.Value",
            "max_temperature": "Temperature.Maximum.Value",
            "wind_speed": "Day.Wind.Speed.Value",
            "wind_direction": "Day.Wind.Direction.Degrees",
            "rain_probability": "Day.RainProbability",
            "rain_volume": "Day.Rain.Value",
        },
    ),
    BodyLayout(
        HOURLY,
        (ECMWF, GFS),
        records="hourly",
        time="time",
        measures={
            "temperature": "temperature_2m",
            "wind_speed": "wind_speed_10m",
            "wind_direction": "wind_direction_10m",
            "rain_probability": "precipitation_probability",
            "rain_volume": "rain",
        },
        parallel_arrays=True,
    ),
    BodyLayout(
        DAILY,
        (ECMWF, GFS),
        records="daily",
        time="time",
        measures={
            "min_temperature": "temperature_2m_min",
            "max_temperature": "temperature_2m_max",
            "wind_speed": "wind_speed_10m_max",
            "wind_direction": "wind_direction_10m_dominant",
            "rain_probability": "precipitation_probability_max",
            "rain_volume": "rain_sum",
        },
        parallel_arrays=True,
    ),
    BodyLayout(
        HOURLY,
        (MET_OFFICE,),
        records="features.0.properties.timeSeries",
        time="time",
        measures={
            "temperature": "screenTemperature",
            "wind_speed": "windSpeed10m",
            "wind_direction": "windDirectionFrom10m",
            "rain_probability": "probOfPrecipitation",
            "rain_volume": "totalPrecipAmount",
        },
    ),
    BodyLayout(
        DAILY,
        (MET_OFFICE,),
        records="features.0.properties.timeSeries",
        time="time",
        measures={
            "min_temperature": "nightMinScreenTemperature",
            "max_temperature": "dayMaxScreenTemperature",
            "wind_speed": "midday10MWindSpeed",
            "wind_direction": "midday10MWindDirection",
            "rain_probability": "dayProbabilityOfPrecipitation",
            "night_rain_probability": "nightProbabilityOfPrecipitation",
        },
    ),
    BodyLayout(
        OBSERVATION,
        (MET_OFFICE,),
        records="",
        time="datetime",
        measures={"temperature": "temperature", "wind_speed": "wind_speed"},
        label="wind_direction",
    ),
    BodyLayout(
        RAINFALL,
        (DEFRA,),
        records="items",
        time="dateTime",
        measures={"rainfall": "value"},
    ),
    BodyLayout(
        RAINFALL,
        (NRW,),
        records="parameterReadings",
        time="time",
        measures={"rainfall": "value"},
    ),
    BodyLayout(
        RAINFALL,
        (SEPA,),
        records="",
        time="Timestamp",
        measures={"rainfall": "Value"},
        quotes_numbers=True,
    ),
)
