"""Record layouts shared by every job.

All route fields are nullable strings, exactly as they arrive in the comma-separated feed: ids such
as ``007`` or ``331A`` and the unknown marker ``\\N`` must survive untouched, so nothing is typed.
"""

from pyspark.sql import types as T

# The nine route fields, in the order the feed carries them.
ROUTE_FIELDS = (
    "airline",
    "airlineId",
    "sourceAirport",
    "sourceAirportId",
    "destinationAirport",
    "destinationAirportId",
    "codeShare",
    "stops",
    "equipment",
)

ROUTE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in ROUTE_FIELDS])

# Routes that carry the time they were recorded at the source.
TIMED_ROUTE_SCHEMA = T.StructType(
    ROUTE_SCHEMA.fields + [T.StructField("eventTs", T.TimestampType(), True)]
)

# A source airport is identified by its code together with its id; two codes can share an id and
# one code can occur with two ids, so neither column alone is a key.
SOURCE_KEY = ("sourceAirport", "sourceAirportId")
DESTINATION_KEY = ("destinationAirport", "destinationAirportId")
AIRLINE_KEY = ("airline", "airlineId")

COUNT_COLUMN = "countRoutes"

AIRPORT_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("sourceAirport", T.StringType(), True),
        T.StructField("sourceAirportId", T.StringType(), True),
        T.StructField(COUNT_COLUMN, T.LongType(), True),
    ]
)

WINDOWED_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("sourceAirport", T.StringType(), True),
        T.StructField("sourceAirportId", T.StringType(), True),
        T.StructField("windowStart", T.TimestampType(), True),
        T.StructField("windowEnd", T.TimestampType(), True),
        T.StructField(COUNT_COLUMN, T.LongType(), True),
    ]
)

# One row of the sliding-window log: the id comes before the code, as in the shipped log line.
WINDOW_LOG_FIELDS = (
    "windowStart",
    "windowEnd",
    "sourceAirportId",
    "sourceAirport",
    COUNT_COLUMN,
)

# The two-character marker the feed uses for an unknown id.
UNKNOWN_MARKER = "\\N"
