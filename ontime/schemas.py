"""Schemas and key definitions of the flight data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 38 columns of the monthly on-time download, in download order, with
# the Spark type each one is read as.  cancellation_code is text (A-D).
FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("quarter", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day_of_month", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("fl_date", T.StringType()),
    ("op_unique_carrier", T.StringType()),
    ("tail_num", T.StringType()),
    ("op_carrier_fl_num", T.IntegerType()),
    ("origin_airport_id", T.IntegerType()),
    ("origin_airport_seq_id", T.IntegerType()),
    ("origin_city_market_id", T.IntegerType()),
    ("origin", T.StringType()),
    ("origin_city_name", T.StringType()),
    ("origin_state_nm", T.StringType()),
    ("dest_airport_id", T.IntegerType()),
    ("dest_airport_seq_id", T.IntegerType()),
    ("dest_city_market_id", T.IntegerType()),
    ("dest", T.StringType()),
    ("dest_city_name", T.StringType()),
    ("dest_state_nm", T.StringType()),
    ("dep_delay", T.FloatType()),
    ("dep_delay_new", T.FloatType()),
    ("dep_del15", T.FloatType()),
    ("arr_delay", T.FloatType()),
    ("arr_delay_new", T.FloatType()),
    ("arr_del15", T.FloatType()),
    ("cancelled", T.FloatType()),
    ("cancellation_code", T.StringType()),
    ("diverted", T.FloatType()),
    ("air_time", T.FloatType()),
    ("distance", T.FloatType()),
    ("distance_group", T.FloatType()),
    ("carrier_delay", T.FloatType()),
    ("weather_delay", T.FloatType()),
    ("nas_delay", T.FloatType()),
    ("security_delay", T.FloatType()),
    ("late_aircraft_delay", T.FloatType()),
]

FLIGHT_COLUMN_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]

# What the form on which monthly files are ordered calls the columns, in the
# same order.
DOWNLOAD_NAMES: dict[str, str] = dict(
    zip(
        """
        Year Quarter Month DayofMonth DayOfWeek FlightDate
        Reporting_Airline Tail_Number Flight_Number_Reporting_Airline
        OriginAirportID OriginAirportSeqID OriginCityMarketID Origin OriginCityName OriginStateName
        DestAirportID DestAirportSeqID DestCityMarketID Dest DestCityName DestStateName
        DepDelay DepDelayMinutes DepDel15 ArrDelay ArrDelayMinutes ArrDel15
        Cancelled CancellationCode Diverted AirTime Distance DistanceGroup
        CarrierDelay WeatherDelay NASDelay SecurityDelay LateAircraftDelay
        """.split(),
        FLIGHT_COLUMN_NAMES,
        strict=True,
    )
)

FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_COLUMNS])

# Key/value text names a column by its upper-case name; the last column
# closes a record.
KV_TERMINATOR = "LATE_AIRCRAFT_DELAY"

# Text form of the flight date in the download, e.g. 3/7/2021 12:00:00 AM.
FL_DATE_FORMAT = "M/d/yyyy h:mm:ss a"

# The grouping key of the route-month report.
REPORT_KEY: list[str] = [
    "year",
    "month",
    "op_unique_carrier",
    "origin_airport_id",
    "dest_airport_id",
]

# Rows missing any of these cannot be placed in the report.
REQUIRED_COLUMNS: list[str] = ["year", "origin_airport_id", "dest_airport_id", "fl_date"]

# The 11 columns the report is computed from.
CLEAN_COLUMNS: list[str] = [
    "year",
    "month",
    "fl_date",
    "op_unique_carrier",
    "origin_airport_id",
    "dest_airport_id",
    "dep_delay_new",
    "arr_delay_new",
    "cancelled",
    "diverted",
    "air_time",
]

# Columns of the route-month report, in report order.
REPORT_COLUMNS: list[str] = REPORT_KEY + [
    "max_arr_delay",
    "max_arr_delay_fl_date",
    "avg_arr_delay",
    "med_arr_delay",
    "avg_time_recovered",
    "nr_diverted",
    "avg_airtime",
    "flight_count",
    "nr_cancelled",
    "airline",
    "origin_airport",
    "dest_airport",
]

AIRPORT_LOOKUP_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType(), True), T.StructField("val", T.StringType(), True)]
)
CARRIER_LOOKUP_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType(), True), T.StructField("val", T.StringType(), True)]
)


def column_type(name: str) -> T.DataType:
    """Spark type of a flight column."""
    return dict(FLIGHT_COLUMNS)[name]


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("op_unique_carrier", T.StringType(), True),
        T.StructField("origin_airport_id", T.IntegerType(), True),
        T.StructField("dest_airport_id", T.IntegerType(), True),
        T.StructField("max_arr_delay", T.DoubleType(), True),
        T.StructField("max_arr_delay_fl_date", T.DateType(), True),
        T.StructField("avg_arr_delay", T.DoubleType(), True),
        T.StructField("med_arr_delay", T.DoubleType(), True),
        T.StructField("avg_time_recovered", T.DoubleType(), True),
        T.StructField("nr_diverted", T.DoubleType(), True),
        T.StructField("avg_airtime", T.DoubleType(), True),
        T.StructField("flight_count", T.LongType(), True),
        T.StructField("nr_cancelled", T.DoubleType(), True),
        T.StructField("airline", T.StringType(), True),
        T.StructField("origin_airport", T.StringType(), True),
        T.StructField("dest_airport", T.StringType(), True),
    ]
)
