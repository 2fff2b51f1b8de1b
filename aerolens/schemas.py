"""Declared schemas of the input tables and the column order of typed rows."""

from __future__ import annotations

# A raw or aggregated topic as rows: arrival order, message key, JSON text,
# and the broker's record time.
ENVELOPE = "seq bigint, key string, value string, ingest_ts timestamp"

# City catalog; ``location_id`` is the join key the lookups carry.
LOCATIONS = "location_id bigint, name string, country_name string, latitude double, longitude double"
# The catalog as the CSV file has it: header row first, no id.
LOCATIONS_CSV = "name string, country_name string, latitude double, longitude double"

# One provider lookup per sweep and location.
RESPONSES = (
    "response_id bigint, sweep_id bigint, location_id bigint, "
    "requested_at timestamp, status int, body string"
)

# Recorded provider answers by endpoint and request coordinate.
RECORDINGS = (
    "recording_id bigint, endpoint string, latitude double, longitude double, "
    "recorded_at timestamp, status int, body string"
)

TABLE_SCHEMAS = {
    "provider_recordings": RECORDINGS,
    "locations": LOCATIONS,
    "weather_responses": RESPONSES,
    "air_responses": RESPONSES,
    "weather_messages": ENVELOPE,
    "air_messages": ENVELOPE,
    "weather_summaries": ENVELOPE,
    "air_summaries": ENVELOPE,
}

# The 14 fields of a weather row, in the order the aggregated topic writes them.
WEATHER_FIELDS = [
    "country", "state", "city", "neighbourhood",
    "temperature", "feels_like_temp", "wind_speed",
    "humidity", "pressure", "cloud_cover", "visibility",
    "lat", "lon", "created_at",
]

# The 14 fields of an air row, in the order the aggregated topic writes them.
AIR_FIELDS = [
    "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3", "aqi",
    "lat", "lon", "created_at", "city", "country",
]

# Pollutant means of an air row; ``aqi`` here is the provider's 1-5 category.
AIR_MEASURES = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3", "aqi"]
WEATHER_MEANS = ["temperature", "feels_like_temp", "wind_speed"]
WEATHER_INT_MEANS = ["humidity", "pressure", "cloud_cover", "visibility"]

WEATHER_TOPIC = "weather"
AIR_TOPIC = "air"
