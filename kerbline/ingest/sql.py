"""DuckDB reference queries used to test the sources, codecs and sinks."""

from kerbline.radar.sql import ISSUED_VERDICTS
from kerbline.sources.sql import json_objects, json_string

_DELIVERY_COLUMNS = "message_id, event_time, lower(hex(payload)) AS payload_hex"

NAMES = f"""
SELECT {json_string("nombre")} AS nombre FROM {json_objects("name_messages")}
WHERE nombre IS NOT NULL
"""

VERDICT_DELIVERIES = f"SELECT {_DELIVERY_COLUMNS} FROM verdict_messages"

SHARED_TOPIC = (
    f"{VERDICT_DELIVERIES} UNION ALL SELECT {_DELIVERY_COLUMNS} FROM name_messages"
)

APPENDED_CITIES = "SELECT feed, country, city FROM city_records"

VERDICT_RECORDS = f"WITH {ISSUED_VERDICTS} SELECT * FROM issued"

CITY_MESSAGES = """
SELECT json_object('feed', feed, 'country', country, 'city', city)::VARCHAR AS message
FROM city_records
"""

FEED_RECORD_COUNTS = "SELECT feed, count(*) AS records FROM city_records GROUP BY ALL"
