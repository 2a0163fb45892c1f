"""DuckDB reference SQL for the warehouse jobs, used to verify results in tests."""

from kerbline.functions.sql import normalise_plate, extract_plate, window_start
from kerbline.radar.sql import ISSUED_VERDICTS, PASSES

VERDICTS = f"""
verdicts AS (
    SELECT DISTINCT v.*, event_time AT TIME ZONE 'UTC' AS utc_time,
           CASE WHEN isfinite(avg_speed) THEN avg_speed END AS finite_speed,
           {normalise_plate("license_plate")} AS read_plate,
           coalesce(s.district, 'unknown') AS district
    FROM verdict_history v LEFT JOIN road_sections s USING (radar_id)),
tickets AS (SELECT * FROM verdicts WHERE is_ticketed)"""

REVIEWED_TICKETS = f"""{VERDICTS},
reviews AS (
    SELECT image_url, review_id, {normalise_plate("plate")} AS reviewed_plate FROM plate_reviews
    QUALIFY row_number() OVER (PARTITION BY image_url
                               ORDER BY reviewed_at DESC, review_id DESC) = 1),
reviewed AS (SELECT * FROM tickets LEFT JOIN reviews USING (image_url))"""

CURRENT_VERDICTS = f"""
WITH {ISSUED_VERDICTS},
history AS (
    SELECT *, coordinates[1] AS lat, coordinates[2] AS lon FROM verdict_history
    QUALIFY row_number() OVER (PARTITION BY radar_id, vehicle_id, event_time
                               ORDER BY verdict_id DESC) = 1)
SELECT radar_id, vehicle_id, event_time, avg_speed, lat, lon, is_ticketed, license_plate, image_url,
       CASE WHEN count(*) OVER pass = 2 THEN 'updated'
            WHEN message_id IS NULL THEN 'kept' ELSE 'inserted' END AS outcome
FROM (FROM history UNION ALL BY NAME FROM standing)
WINDOW pass AS (PARTITION BY radar_id, vehicle_id, event_time)
QUALIFY message_id IS NOT NULL OR count(*) OVER pass = 1
"""

VERDICT_VERSIONS = f"""
WITH {ISSUED_VERDICTS},
history AS (
    FROM verdict_history
    QUALIFY row_number() OVER (PARTITION BY radar_id, vehicle_id, event_time
                               ORDER BY verdict_id DESC) = 1),
openers AS (
    SELECT *, (avg_speed, is_ticketed, license_plate, image_url) AS stated
    FROM (FROM history UNION ALL BY NAME FROM issued)
    QUALIFY stated IS DISTINCT FROM lag(stated) OVER (
        PARTITION BY radar_id, vehicle_id, event_time
        ORDER BY arrival_time NULLS FIRST, message_id))
SELECT radar_id, vehicle_id, event_time, row_number() OVER pass AS version, avg_speed, is_ticketed,
       license_plate, image_url, arrival_time AS valid_from,
       lead(arrival_time) OVER pass AS valid_to
FROM openers
WINDOW pass AS (PARTITION BY radar_id, vehicle_id, event_time
                ORDER BY arrival_time NULLS FIRST, message_id)
"""

RETAINED_AND_EXPIRED_TOTALS = f"""
WITH {VERDICTS}
SELECT radar_id, {window_start("event_time", 3600)} AS hour_start,
       count(*) FILTER (NOT expires) AS kept, count(*) FILTER (expires) AS expired,
       avg(finite_speed) AS mean_speed
FROM (SELECT *, is_ticketed IS FALSE AND utc_time < '2025-02-03' AS expires FROM verdicts)
GROUP BY ALL
"""

DAILY_VERDICT_TOTALS = f"""
WITH {PASSES}
SELECT radar_id, (last_time AT TIME ZONE 'UTC')::DATE AS pass_date, count(*) AS passes,
       count(*) FILTER (is_ticketed) AS tickets, sum(readings)::BIGINT AS readings,
       max(avg_speed) AS max_avg_speed
FROM passes GROUP BY ALL
"""

REVIEWED_PLATES = f"""
WITH {REVIEWED_TICKETS}
SELECT verdict_id, if(review_status = 'corrected', reviewed_plate, license_plate) AS license_plate,
       review_status, review_id
FROM (SELECT *, CASE WHEN review_id IS NULL THEN 'unreviewed'
                     WHEN reviewed_plate IS NULL THEN 'illegible'
                     WHEN reviewed_plate = read_plate THEN 'confirmed'
                     ELSE 'corrected' END AS review_status
      FROM reviewed)
"""

FILLED_PLATES = f"""
WITH {VERDICTS},
answers AS (
    SELECT * FROM text_detections WHERE texts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY image_url
                               ORDER BY detected_at DESC, detection_id DESC) = 1)
SELECT verdict_id, detection_id, {extract_plate("texts")} AS license_plate
FROM tickets t LEFT JOIN answers USING (image_url) WHERE t.license_plate IS NULL
"""
