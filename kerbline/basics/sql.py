"""DuckDB reference queries used to test the general-purpose operators."""

from kerbline.radar.sql import PASSES, READINGS

_COUNTRIES = "['Avrenia', 'Belmorra', 'Cazuvia']"
_CITIES = "list(city ORDER BY city NULLS FIRST)"

SCALED_VALUES = "SELECT event_id, value * 2 * 4 AS scaled FROM events"

DOUBLED_VALUES = "SELECT event_id, value * 2 AS value FROM events"

QUADRUPLED_VALUES = (
    "SELECT event_id, value * 4 AS scaled FROM events WHERE value IS NOT NULL"
)

COMPOSED_CITIES = "SELECT feed, country, nfc_normalize(city) AS city FROM city_records"

KEYED_SPEEDS = f"WITH {READINGS} SELECT vehicle_id AS key, speed AS value FROM readings"

USER_TOTALS = """
SELECT user_id, sum(value) AS total, count(value) AS value_count FROM events GROUP BY ALL
"""

GRAND_TOTAL = "SELECT sum(value) AS total FROM events HAVING count(*) > 0"

VEHICLE_MEANS = f"""
WITH {READINGS} SELECT vehicle_id, avg(speed) AS avg_speed FROM readings GROUP BY ALL
"""

LATEST_READINGS = f"""
WITH {READINGS}
SELECT vehicle_id, event_time, message_id, lat, lon FROM readings
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, message_id DESC) = 1
"""

VEHICLE_SESSIONS = f"""
WITH {PASSES} SELECT radar_id, vehicle_id, pass_start AS first_time, last_time, readings FROM passes
"""

CITIES_BY_COUNTRY = f"""
SELECT country, {_CITIES} AS cities, count(*) AS city_count FROM city_records GROUP BY ALL
"""

CITIES_BY_COUNTRY_AND_FEED = f"""
SELECT country, coalesce({_CITIES} FILTER (feed = 'atlas'), []) AS atlas_cities,
       coalesce({_CITIES} FILTER (feed = 'census'), []) AS census_cities
FROM city_records WHERE feed IN ('atlas', 'census') GROUP BY ALL
"""

MERGED_TOPICS = " UNION ALL ".join(
    f"SELECT '{topic}' AS topic, message_id, event_time, lower(hex(payload)) AS payload_hex "
    f"FROM {topic}"
    for topic in ("temperature_messages", "name_messages", "verdict_messages")
)

ROUTED_CITIES = f"""
SELECT list_position({_COUNTRIES}, country) - 1 AS output_index, country, city FROM city_records
"""

LISTED_COUNTRY_COUNTS = f"""
SELECT country, count(feed) AS records
FROM (SELECT unnest({_COUNTRIES}) AS country) LEFT JOIN city_records USING (country) GROUP BY ALL
"""
