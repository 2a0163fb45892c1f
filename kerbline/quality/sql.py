"""DuckDB SQL reference implementations of the data quality checks, used in tests."""

from kerbline.radar.sql import (
    PHOTO_JOIN_CONDITION,
    PASSES,
    READINGS,
    TIMELY_READINGS,
    passes_sql,
)
from kerbline.sources.sql import json_objects
from kerbline.warehouse.sql import VERDICTS

_VIOLATIONS = {
    "missing_field": "vehicle_id IS NULL OR is_ticketed IS NULL OR finite_speed IS NULL",
    "wrong_flag": "is_ticketed <> (finite_speed > 40)",
    "bad_coordinates": """(len(coordinates) = 2 AND isfinite(coordinates[1])
                           AND isfinite(coordinates[2])) IS NOT TRUE""",
    "ticket_without_photo": "is_ticketed AND image_url IS NULL",
    "evidence_without_ticket": "NOT is_ticketed AND coalesce(license_plate, image_url) IS NOT NULL",
    "unknown_radar": "radar_id NOT IN (SELECT radar_id FROM road_sections)",
}

RULE_VIOLATIONS = f"WITH {VERDICTS} " + " UNION ALL ".join(
    f"SELECT verdict_id, '{name}' AS violation, radar_id FROM verdicts WHERE {condition}"
    for name, condition in _VIOLATIONS.items()
)

DOUBLE_TICKETS = f"""
WITH {VERDICTS},
marked AS (
    SELECT *, if(event_time <= lag(event_time) OVER w + INTERVAL 60 SECOND, 0, 1) AS opens
    FROM tickets WHERE vehicle_id IS NOT NULL
    WINDOW w AS (PARTITION BY radar_id, vehicle_id ORDER BY event_time, verdict_id)),
chained AS (
    SELECT *, sum(opens) OVER (PARTITION BY radar_id, vehicle_id
                               ORDER BY event_time, verdict_id) AS number
    FROM marked)
SELECT verdict_id, radar_id, vehicle_id, first(verdict_id) OVER w AS original_id,
       (epoch_us(event_time) - first(epoch_us(event_time)) OVER w) / 1e6 AS seconds_after
FROM chained
WINDOW w AS (PARTITION BY radar_id, vehicle_id, number ORDER BY event_time, verdict_id)
QUALIFY verdict_id <> original_id
"""

LATE_CORRECTIONS = f"""
WITH {PASSES}, early AS {passes_sql(TIMELY_READINGS)}
SELECT p.radar_id, p.vehicle_id, p.pass_start,
       (p.readings - coalesce(sum(e.readings), 0))::BIGINT AS late_readings, p.is_ticketed,
       count(e.readings) AS early_passes, count(*) FILTER (e.is_ticketed) AS early_tickets,
       p.is_ticketed::INTEGER - early_tickets AS ticket_change
FROM passes p LEFT JOIN early e ON e.radar_id = p.radar_id AND e.vehicle_id = p.vehicle_id
 AND e.pass_start BETWEEN p.pass_start AND p.last_time
GROUP BY p.radar_id, p.vehicle_id, p.pass_start, p.readings, p.is_ticketed
HAVING late_readings > 0
"""

EVIDENCE_FINDINGS = f"""
WITH {PASSES}
SELECT 'ticket_without_photo' AS finding, radar_id, vehicle_id, pass_start AS found_at,
       NULL::BIGINT AS photo_id
FROM passes p WHERE is_ticketed AND NOT EXISTS (FROM vehicle_photos f WHERE {PHOTO_JOIN_CONDITION})
UNION ALL
SELECT if(p.pass_start IS NULL, 'photo_without_pass', 'photo_without_ticket'), f.radar_id,
       f.vehicle_id, captured_at, photo_id
FROM vehicle_photos f LEFT JOIN passes p ON {PHOTO_JOIN_CONDITION} WHERE p.is_ticketed IS NOT TRUE
"""

DUPLICATE_PHOTOS = """
SELECT photo_id, first(photo_id) OVER (same ORDER BY captured_at, photo_id) AS first_photo_id,
       count(*) OVER same AS copies, count(DISTINCT vehicle_id) OVER same AS vehicles
FROM vehicle_photos WHERE octet_length(image_bytes) > 0
WINDOW same AS (PARTITION BY image_bytes) QUALIFY copies > 1
"""

PAYLOAD_FIELDS = f"""
SELECT field.key AS field_name,
       CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS json_type,
       count(DISTINCT message_id) AS messages, count(DISTINCT radar_id) AS radars,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {json_objects("telemetry_messages")} m, json_each(m.doc) field GROUP BY ALL
"""

FEED_HEALTH = f"""
WITH {READINGS},
timed AS (
    SELECT *, epoch_us(arrival_time) - epoch_us(event_time) AS lag_us,
           max(event_time) OVER (PARTITION BY radar_id ORDER BY epoch_us(arrival_time)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM telemetry
    JOIN (SELECT message_id, count(*) AS copies FROM telemetry_messages GROUP BY ALL)
    USING (message_id))
SELECT radar_id, (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
       sum(copies)::BIGINT AS deliveries, count(*) AS messages, count(reason) AS invalid,
       count(*) FILTER (lag_us > 15000000) AS late,
       count(*) FILTER (newest > event_time) AS out_of_order, max(lag_us) AS max_lag_us
FROM timed GROUP BY ALL
"""

GLITCH_VERDICTS = f"""
WITH {PASSES}
SELECT radar_id, vehicle_id, pass_start, is_ticketed, avg_speed,
       list_avg(plausible) AS plausible_speed, readings - len(plausible) AS glitches
FROM (SELECT *, [speed FOR speed IN speeds IF speed BETWEEN 0 AND 150] AS plausible FROM passes)
WHERE is_ticketed <> coalesce(plausible_speed > 40, false)
"""

RESENT_READINGS = f"""
WITH {READINGS}
SELECT radar_id, vehicle_id, event_time, speed, lat, lon, min(message_id) AS first_message_id,
       count(*) AS sends
FROM readings GROUP BY ALL HAVING sends > 1
"""

INCOMPLETE_PASSES_BY_WAIT = f"""
WITH {PASSES}
SELECT wait_seconds, count(*) AS passes, count(*) FILTER (incomplete) AS incomplete_passes,
       count(*) FILTER (incomplete AND is_ticketed) AS incomplete_tickets
FROM (SELECT *, whole_at > pass_end + to_seconds(wait_seconds) AS incomplete
      FROM passes, unnest([15, 60, 300, 1800, 3600, 21600]) w(wait_seconds))
GROUP BY ALL
"""
