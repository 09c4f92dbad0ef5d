"""Names and constants of the flight punctuality domain, defined once and shared by every job."""

from __future__ import annotations

# Business key of a scheduled flight leg (origin is the repaired code once codes are recovered).
BUSINESS_KEY = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE"]

# The raw carrier feed: 31 columns in feed order, with their declared types.
RAW_FLIGHT_COLUMNS = [
    ("YEAR", "int"), ("MONTH", "int"), ("DAY", "int"), ("DAY_OF_WEEK", "int"),
    ("AIRLINE", "string"), ("FLIGHT_NUMBER", "int"), ("TAIL_NUMBER", "string"),
    ("ORIGIN_AIRPORT", "string"), ("DESTINATION_AIRPORT", "string"),
    ("SCHEDULED_DEPARTURE", "int"), ("DEPARTURE_TIME", "int"), ("DEPARTURE_DELAY", "int"),
    ("TAXI_OUT", "int"), ("WHEELS_OFF", "int"), ("SCHEDULED_TIME", "int"), ("ELAPSED_TIME", "int"),
    ("AIR_TIME", "int"), ("DISTANCE", "int"), ("WHEELS_ON", "int"), ("TAXI_IN", "int"),
    ("SCHEDULED_ARRIVAL", "int"), ("ARRIVAL_TIME", "int"), ("ARRIVAL_DELAY", "int"),
    ("DIVERTED", "int"), ("CANCELLED", "int"), ("CANCELLATION_REASON", "string"),
    ("AIR_SYSTEM_DELAY", "int"), ("SECURITY_DELAY", "int"), ("AIRLINE_DELAY", "int"),
    ("LATE_AIRCRAFT_DELAY", "int"), ("WEATHER_DELAY", "int"),
]
RAW_FLIGHT_NAMES = [name for name, _ in RAW_FLIGHT_COLUMNS]

# HHMM local clock columns of the raw feed.
CLOCK_COLUMNS = ["SCHEDULED_DEPARTURE", "DEPARTURE_TIME", "WHEELS_OFF", "WHEELS_ON",
                 "SCHEDULED_ARRIVAL", "ARRIVAL_TIME"]

# Cancellation reason codes and their meaning.
CANCELLATION_REASONS = {"A": "Carrier", "B": "Weather", "C": "National Air System", "D": "Security"}

# Delay cause columns: curated name -> raw feed column, in reporting order.
CAUSE_COLUMNS = {
    "delay_carrier": "AIRLINE_DELAY",
    "delay_weather": "WEATHER_DELAY",
    "delay_nas": "AIR_SYSTEM_DELAY",
    "delay_security": "SECURITY_DELAY",
    "delay_late_aircraft": "LATE_AIRCRAFT_DELAY",
}

# A flight is late when it arrives this many minutes after schedule or more.
DELAY_THRESHOLD = 15

# Arrival delay bands, left-closed: (upper edge, label); the last band has no upper edge.
DELAY_BANDS = [(0, "early"), (15, "on_time"), (30, "15-30 min"), (60, "30-60 min"),
               (120, "1-2 hours"), (None, "2+ hours")]
DELAY_BAND_ORDER = [label for _, label in DELAY_BANDS]

# Weather readings attached to a flight: six continuous values and six 0/1 phenomenon flags.
WEATHER_VALUES = ["temp_c", "dewpoint_c", "wind_speed", "visibility_m", "ceiling_m", "precip_mm"]
WEATHER_FLAGS = ["wx_thunderstorm", "wx_snow", "wx_rain", "wx_fog", "wx_freezing", "wx_haze_smoke"]
WEATHER_COLUMNS = WEATHER_VALUES + WEATHER_FLAGS

# Minimum samples before an entity is ranked.
MIN_AIRPORT_FLIGHTS = 10000
MIN_ROUTE_FLIGHTS = 1000

# The mart tables the mart build writes, in build order.
MART_NAMES = ["overall_kpis", "airline_metrics", "airport_metrics", "route_metrics", "time_trends",
              "delay_distribution", "delay_causes", "airline_airport"]
