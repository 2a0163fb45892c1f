"""DuckDB SQL reference implementations of the plate analyses, used in tests."""

from kerbline.functions.sql import metres
from kerbline.warehouse.sql import REVIEWED_TICKETS, VERDICTS

READ_ACCURACY = f"""
WITH {REVIEWED_TICKETS}
SELECT radar_id, count(*) AS tickets, count(read_plate) AS with_plate,
       count(reviewed_plate) AS checked, count(*) FILTER (read_plate = reviewed_plate) AS correct,
       correct / nullif(checked, 0) AS accuracy
FROM reviewed GROUP BY radar_id
"""

CHARACTER_CONFUSIONS = f"""
WITH {REVIEWED_TICKETS}
SELECT true_char, read_char, count(*) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY true_char) AS share
FROM (SELECT unnest(string_split(reviewed_plate, '')) AS true_char,
             unnest(string_split(read_plate, '')) AS read_char
      FROM reviewed WHERE length(read_plate) = length(reviewed_plate))
GROUP BY true_char, read_char
"""

SUSPECT_READS = f"""
WITH {VERDICTS},
used AS (SELECT * FROM tickets WHERE vehicle_id IS NOT NULL AND read_plate IS NOT NULL),
usual AS (
    SELECT vehicle_id, read_plate AS usual_plate, count(*) AS usual_reads
    FROM used GROUP BY vehicle_id, read_plate
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY vehicle_id)),
suspects AS (
    SELECT verdict_id, vehicle_id, read_plate, usual_plate, usual_reads,
           array_to_string(list_distinct(string_split(read_plate || usual_plate, '')), '') AS seen,
           array_to_string([chr(code::INTEGER) FOR code IN range(33, 127)], '') AS one_byte
    FROM used JOIN usual USING (vehicle_id) WHERE read_plate <> usual_plate)
SELECT * EXCLUDE (seen, one_byte),
       levenshtein(translate(read_plate, seen, one_byte),
                   translate(usual_plate, seen, one_byte))::INTEGER AS edit_distance
FROM suspects
"""

CLONED_PLATES = f"""
WITH {VERDICTS},
steps AS (
    SELECT read_plate AS plate, lag(verdict_id) OVER w AS first_id, verdict_id AS second_id,
           lag(end_lat) OVER w AS from_lat, lag(end_lon) OVER w AS from_lon, end_lat, end_lon,
           epoch_us(event_time) - lag(epoch_us(event_time)) OVER w AS gap_us
    FROM tickets JOIN road_sections USING (radar_id) WHERE read_plate IS NOT NULL
    WINDOW w AS (PARTITION BY read_plate ORDER BY event_time, verdict_id))
SELECT plate, first_id, second_id, {metres("from_lat", "from_lon", "end_lat", "end_lon")} AS metres,
       gap_us
FROM steps WHERE metres > 200 / 3.6 * gap_us / 1e6
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE {VERDICTS},
seen AS MATERIALIZED (
    SELECT DISTINCT vehicle_id, read_plate FROM verdicts
    WHERE vehicle_id IS NOT NULL AND read_plate IS NOT NULL),
reach AS (
    SELECT vehicle_id, vehicle_id AS other FROM seen
    UNION
    SELECT r.vehicle_id, b.vehicle_id
    FROM reach r JOIN seen a ON a.vehicle_id = r.other JOIN seen b ON b.read_plate = a.read_plate)
SELECT r.vehicle_id, min(other) AS group_id, count(DISTINCT other) AS group_vehicles,
       count(DISTINCT read_plate) AS group_plates
FROM reach r JOIN seen s ON s.vehicle_id = r.other GROUP BY r.vehicle_id
"""

UNREVIEWED_TICKETS = f"""
WITH {REVIEWED_TICKETS}
SELECT verdict_id, radar_id, image_url, count(*) OVER (PARTITION BY radar_id) AS eligible
FROM reviewed WHERE image_url IS NOT NULL AND review_id IS NULL
"""
