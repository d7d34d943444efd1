"""Column contracts shared by every job: the 23-column observation layout,
the city table and the text tokens the CSV loader treats as missing."""

from __future__ import annotations

from pyspark.sql import types as T

# Header names of the observation CSV, in the order the stored table keeps them.
HEADER_NAMES = [
    "Date", "Location", "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine",
    "WindGustDir", "WindGustSpeed", "WindDir9am", "WindDir3pm", "WindSpeed9am",
    "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am", "Pressure3pm",
    "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm", "RainToday", "RainTomorrow",
]

# Stored (lower-case) column names, same order.
OBSERVATION_COLUMNS = [name.lower() for name in HEADER_NAMES]

TEXT_COLUMNS = ["location", "windgustdir", "winddir9am", "winddir3pm", "raintoday", "raintomorrow"]
DATE_COLUMN = "date"
MEASURE_COLUMNS = [c for c in OBSERVATION_COLUMNS if c not in TEXT_COLUMNS and c != DATE_COLUMN]

# Categorical text columns whose value spread is worth profiling.
CATEGORICAL_COLUMNS = ["windgustdir", "winddir9am", "winddir3pm", "raintoday", "raintomorrow"]


def _field_type(name: str) -> T.DataType:
    if name == DATE_COLUMN:
        return T.DateType()
    if name in TEXT_COLUMNS:
        return T.StringType()
    return T.DoubleType()


OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(c, _field_type(c), True) for c in OBSERVATION_COLUMNS]
)

CITY_SCHEMA = T.StructType([
    T.StructField("city", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("temp", T.LongType(), True),
    T.StructField("humidity", T.LongType(), True),
])

# One line of a delivered CSV file, as the landing zone keeps it.
LANDING_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

# Text read as missing in a CSV field: the empty string plus the pandas
# default NA tokens the original loader relied on.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Filter choices the dashboard offers.
SEASONS = ["Summer", "Autumn", "Winter", "Spring"]
ALL = "All"
RAIN_FLAGS = ["Yes", "No"]
