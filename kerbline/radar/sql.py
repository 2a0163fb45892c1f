"""DuckDB reference queries that compute the expected radar results for tests."""

from kerbline.functions.sql import extract_plate
from kerbline.sources.sql import json_boolean, json_number, json_objects, json_string
from kerbline.vision.sql import PHOTO_TEXTS


def _validated_telemetry_sql(messages_table: str) -> str:
    return f"""(
    SELECT *, {json_string("vehicle_id")} AS vehicle_id, {json_number("speed")} AS speed,
           {json_number("location[0]")} AS lat, {json_number("location[1]")} AS lon,
           CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                WHEN try(decode(payload)) IS NULL THEN 'bad_utf8'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN coalesce(vehicle_id, '') = '' THEN 'bad_vehicle_id'
                WHEN speed IS NULL THEN 'bad_speed'
                WHEN lat IS NULL OR lon IS NULL OR json_array_length(doc, '$.location') <> 2
                THEN 'bad_location' END AS reason
    FROM {json_objects(messages_table)})"""


READINGS = f"""
telemetry AS MATERIALIZED {_validated_telemetry_sql("telemetry_messages")},
readings AS (SELECT * EXCLUDE (payload, doc, reason) FROM telemetry WHERE reason IS NULL)"""

ISSUED_VERDICTS = f"""
issued AS MATERIALIZED (
    SELECT message_id, event_time, arrival_time, {json_string("radar_id")} AS radar_id,
           {json_string("vehicle_id")} AS vehicle_id, {json_number("avg_speed")} AS avg_speed,
           {json_boolean("is_Ticketed")} AS is_ticketed,
           {json_string("license_plate")} AS license_plate, {json_string("image_url")} AS image_url,
           {json_number("coordinates[0]")} AS lat, {json_number("coordinates[1]")} AS lon
    FROM {json_objects("verdict_messages")}
    WHERE radar_id <> '' AND vehicle_id <> '' AND avg_speed IS NOT NULL AND lat IS NOT NULL
      AND lon IS NOT NULL AND json_array_length(doc, '$.coordinates') = 2
      AND is_ticketed IS NOT NULL),
standing AS (
    SELECT * FROM issued
    QUALIFY row_number() OVER (PARTITION BY radar_id, vehicle_id, event_time
                               ORDER BY arrival_time DESC, message_id DESC) = 1)"""

TIMELY_READINGS = (
    "(SELECT * FROM readings WHERE arrival_time <= event_time + INTERVAL 15 SECOND)"
)


def passes_sql(readings_relation: str, gap_seconds: int = 15) -> str:
    return f"""(
    SELECT radar_id, vehicle_id, min(event_time) AS pass_start, max(event_time) AS last_time,
           max(event_time) + INTERVAL {gap_seconds} SECOND AS pass_end, count(*) AS readings,
           list(speed ORDER BY event_time, message_id) AS speeds, avg(speed) AS avg_speed,
           max(arrival_time) AS whole_at,
           first(lat ORDER BY event_time, message_id) AS first_lat,
           first(lon ORDER BY event_time, message_id) AS first_lon,
           last(lat ORDER BY event_time, message_id) AS lat,
           last(lon ORDER BY event_time, message_id) AS lon, avg(speed) > 40 AS is_ticketed
    FROM (SELECT *, sum(opens) OVER (PARTITION BY radar_id, vehicle_id
                                     ORDER BY event_time, message_id) AS number
          FROM (SELECT *, CASE WHEN epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
                              PARTITION BY radar_id, vehicle_id ORDER BY event_time, message_id)
                              < {gap_seconds} * 1000000 THEN 0 ELSE 1 END AS opens
                FROM {readings_relation}))
    GROUP BY radar_id, vehicle_id, number)"""


PASSES = f"{READINGS}, passes AS {passes_sql('readings')}"

PHOTO_JOIN_CONDITION = """f.radar_id = p.radar_id AND f.vehicle_id = p.vehicle_id
    AND f.captured_at >= p.pass_start AND f.captured_at < p.pass_end"""


def _tickets_with_photos_sql(photo_condition: str = "true") -> str:
    return f"""(
    SELECT p.*, f.photo_id, f.image_url, f.image_bytes
    FROM passes p LEFT JOIN vehicle_photos f ON {PHOTO_JOIN_CONDITION} AND {photo_condition}
    WHERE p.is_ticketed
    QUALIFY row_number() OVER (PARTITION BY p.radar_id, p.vehicle_id, p.pass_start
                               ORDER BY f.captured_at, f.photo_id) = 1)"""


def _ticket_plates_sql(photo_condition: str) -> str:
    return f"""{PHOTO_TEXTS},
judged AS (
    SELECT *, {extract_plate("texts")} AS license_plate
    FROM {_tickets_with_photos_sql(photo_condition)} LEFT JOIN photo_texts USING (photo_id)
    UNION ALL BY NAME
    SELECT * FROM passes WHERE NOT is_ticketed)"""


_TICKET_PLATES = _ticket_plates_sql("true")

_SELECT_PUBLISHED = """
SELECT radar_id, vehicle_id, pass_start, pass_end, avg_speed, lat, lon, is_ticketed,
       license_plate, image_url
FROM judged"""

PUBLISHED_VERDICTS = f"WITH {PASSES}, {_TICKET_PLATES} {_SELECT_PUBLISHED}"

TIMELY_VERDICTS = f"""
WITH {READINGS},
arrivals AS (
    SELECT *, epoch_us(arrival_time) AS came, greatest(came - epoch_us(event_time), 0) AS delay,
           delay < 15000000 AS timely, came + greatest(14999999 - delay, 1) AS held_until
    FROM readings),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY radar_id, vehicle_id ORDER BY came, message_id) AS burst
    FROM (SELECT *, if(came <= max(held_until) OVER (
                        PARTITION BY radar_id, vehicle_id ORDER BY came, message_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0, 1) AS opens
          FROM arrivals)),
counted AS (
    FROM numbered
    QUALIFY event_time + INTERVAL 15 SECOND
          > min(event_time) FILTER (timely) OVER (PARTITION BY radar_id, vehicle_id, burst)),
bursts AS (
    SELECT radar_id, vehicle_id, min(event_time) AS pass_start, max(event_time) AS last_time,
           last_time + INTERVAL 15 SECOND AS pass_end, avg(speed) AS avg_speed,
           last(lat ORDER BY event_time, message_id) AS lat,
           last(lon ORDER BY event_time, message_id) AS lon, avg_speed > 40 AS is_ticketed,
           max(held_until) FILTER (timely) AS closed_at
    FROM counted GROUP BY radar_id, vehicle_id, burst),
passes AS (
    FROM bursts WINDOW own AS (PARTITION BY radar_id, vehicle_id ORDER BY closed_at)
    QUALIFY (closed_at - lag(closed_at) OVER own <= 15000000
             AND last_time < lag(pass_end) OVER own) IS NOT TRUE),
{_ticket_plates_sql("f.uploaded_at <= p.pass_end")} {_SELECT_PUBLISHED}
"""

# Archive URLs are omitted because they depend on the archive location.
NOTIFIED_FINES = f"""
WITH {PASSES}, {_TICKET_PLATES}
SELECT radar_id, vehicle_id, pass_start, avg_speed, photo_id, license_plate,
       CASE WHEN octet_length(image_bytes) > 0 THEN sha256(image_bytes) END AS sha256
FROM judged WHERE is_ticketed
"""


def _fuzzy_field_sql(name: str) -> str:
    matching_keys = (
        f"[k FOR k IN json_keys(doc) IF lower(k) = '{name}' AND strlen(k) = length(k)]"
    )
    key = f"if(len({matching_keys}) = 1, {matching_keys}[1], '{name}')"
    return f"'{name}', json_extract(doc, '$.' || {key})"


REPAIRED_TELEMETRY = f"""
WITH {READINGS},
requoted AS (
    SELECT message_id, radar_id, event_time, arrival_time,
           encode(if(contains(raw, '"'), raw, replace(raw, '''', '"'))) AS payload
    FROM (SELECT *, try(decode(payload)) AS raw FROM telemetry WHERE reason IS NOT NULL)),
mended AS (
    SELECT message_id, radar_id, event_time, arrival_time,
           encode(json_object({_fuzzy_field_sql("vehicle_id")}, {_fuzzy_field_sql("speed")},
                              {_fuzzy_field_sql("location")})::VARCHAR) AS payload
    FROM {json_objects("requoted")}),
repaired AS (
    SELECT * EXCLUDE (payload, doc, reason) FROM {_validated_telemetry_sql("mended")} WHERE reason IS NULL),
passes AS {passes_sql("(FROM readings UNION ALL BY NAME FROM repaired)")}
SELECT message_id, q.radar_id, q.event_time, r.speed IS NOT NULL AS repaired, r.vehicle_id, r.speed,
       r.lat, r.lon, pass_start, avg_speed
FROM requoted q LEFT JOIN repaired r USING (message_id)
LEFT JOIN passes p ON p.radar_id = r.radar_id AND p.vehicle_id = r.vehicle_id
                  AND r.event_time BETWEEN pass_start AND last_time
"""

WAREHOUSE_AFTER_RADAR = f"""
WITH {PASSES}, {_TICKET_PLATES}
SELECT DISTINCT verdict_id, radar_id, vehicle_id, event_time, avg_speed, coordinates[1] AS lat,
       coordinates[2] AS lon, is_ticketed, license_plate, image_url
FROM verdict_history
UNION ALL
SELECT NULL, radar_id, vehicle_id, last_time, avg_speed, lat, lon, is_ticketed, license_plate,
       image_url
FROM judged
"""

LANDED_READINGS = f"""
WITH {READINGS} SELECT message_id, radar_id, event_time, vehicle_id, speed, lat, lon FROM readings
"""

INVALID_TELEMETRY = f"""
WITH {READINGS}
SELECT message_id, radar_id, reason, coalesce(octet_length(payload), 0) AS payload_bytes
FROM telemetry WHERE reason IS NOT NULL
"""

PASSES_WITH_SPEEDS = f"""
WITH {PASSES}
SELECT radar_id, vehicle_id, pass_start, pass_end, readings, speeds, avg_speed, lat, lon FROM passes
"""

PASS_VERDICTS = f"""
WITH {PASSES} SELECT radar_id, vehicle_id, pass_start, avg_speed, lat, lon, is_ticketed FROM passes
"""

PASSES_BY_OUTCOME = f"""
WITH {PASSES}
SELECT if(is_ticketed, 'fined_vehicles', 'non_fined_vehicles') AS outcome, radar_id, vehicle_id,
       pass_start, avg_speed
FROM passes
"""

OUTCOME_COUNTS = f"""
WITH {PASSES}
SELECT 'fined_vehicles' AS outcome, count(*) AS passes FROM passes WHERE is_ticketed
UNION ALL
SELECT 'non_fined_vehicles', count(*) FROM passes WHERE NOT is_ticketed
"""

TICKETS_WITH_TIMELY_PHOTOS = f"""
WITH {PASSES}
SELECT radar_id, vehicle_id, pass_start, avg_speed, photo_id, image_url,
       octet_length(image_bytes) AS byte_count
FROM {_tickets_with_photos_sql("f.uploaded_at <= p.pass_end + INTERVAL 10 MINUTE")}
"""

TICKETS_WITH_PLATES = f"""
WITH {PASSES}, {_TICKET_PLATES}
SELECT radar_id, vehicle_id, pass_start, avg_speed, photo_id, image_url, license_plate
FROM judged WHERE is_ticketed
"""

# Archive URLs are omitted because they depend on the archive location.
ARCHIVED_PHOTOS = f"""
WITH {PASSES}
SELECT radar_id, vehicle_id, pass_start, photo_id, image_url,
       octet_length(image_bytes) AS byte_count, sha256(image_bytes) AS sha256
FROM {_tickets_with_photos_sql()} WHERE octet_length(image_bytes) > 0
"""

# The raw payload is omitted because its number formatting is unspecified.
REPUBLISHED_HISTORY = """
SELECT DISTINCT verdict_id, event_time,
       if(is_ticketed, 'fined_vehicles', 'non_fined_vehicles') AS route, radar_id, vehicle_id,
       CASE WHEN isfinite(avg_speed) THEN avg_speed END AS avg_speed, license_plate, image_url
FROM verdict_history WHERE is_ticketed IS NOT NULL
"""
