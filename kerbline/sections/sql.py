"""DuckDB reference SQL for the section queries, used to compute expected results in tests."""

from kerbline.functions.sql import metres
from kerbline.radar.sql import PASSES, READINGS, passes_sql

MEASURING_POINTS = """
SELECT radar_id, i::INTEGER AS point_index, start_lat + i / 9 * (end_lat - start_lat) AS lat,
       start_lon + i / 9 * (end_lon - start_lon) AS lon
FROM road_sections, range(10) r(i)
"""

_DISTANCE = metres("r.lat", "r.lon", "p.lat", "p.lon")

_NEAREST_OWN_POINTS = f"""{READINGS}, points AS ({MEASURING_POINTS}),
own AS (
    SELECT r.*, p.point_index, {_DISTANCE} AS metres FROM readings r JOIN points p USING (radar_id)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY metres, point_index) = 1)"""

POINT_PROFILE = f"""
WITH {_NEAREST_OWN_POINTS}
SELECT radar_id, point_index, count(message_id) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       avg(speed) AS mean_speed
FROM points LEFT JOIN (FROM own WHERE metres <= 25) USING (radar_id, point_index) GROUP BY ALL
"""

MISPLACED_READINGS = f"""
WITH {_NEAREST_OWN_POINTS},
strays AS MATERIALIZED (
    FROM readings WHERE message_id NOT IN (SELECT message_id FROM own WHERE metres <= 50)),
nearest AS (
    SELECT message_id, p.radar_id AS nearest_radar, point_index, {_DISTANCE} AS metres
    FROM strays r, points p WHERE metres <= 50
    QUALIFY row_number() OVER (PARTITION BY message_id
                               ORDER BY metres, p.radar_id, point_index) = 1)
SELECT message_id, radar_id, nearest_radar, point_index
FROM strays LEFT JOIN nearest USING (message_id)
"""

TRAVEL_SPEEDS = f"""
WITH {PASSES}
SELECT radar_id, vehicle_id, pass_start, avg_speed,
       {metres("first_lat", "first_lon", "lat", "lon")} * 3.6e6
       / (epoch_us(last_time) - epoch_us(pass_start)) AS travel_speed,
       is_ticketed <> (travel_speed > 40) AS disputed
FROM passes WHERE last_time > pass_start
"""

HARSH_SPEED_CHANGES = f"""
WITH {READINGS}
SELECT message_id, radar_id, vehicle_id, event_time, gained / 3.6 / elapsed AS acceleration
FROM (SELECT *, speed - lag(speed) OVER w AS gained,
             (epoch_us(event_time) - lag(epoch_us(event_time)) OVER w) / 1e6 AS elapsed
      FROM readings WINDOW w AS (PARTITION BY radar_id, vehicle_id ORDER BY event_time, message_id))
WHERE elapsed > 0 AND elapsed < 15 AND abs(acceleration) > 2
"""

GAP_SENSITIVITY = f"WITH {READINGS} " + " UNION ALL ".join(
    f"""SELECT {gap} AS gap_seconds, radar_id, count(*) AS passes,
               count(*) FILTER (is_ticketed) AS tickets,
               count(*) FILTER (readings = 1) AS single_reading_passes
        FROM {passes_sql("readings", gap)} GROUP BY radar_id"""
    for gap in (5, 15, 60, 300)
)

PEAK_OCCUPANCY = f"""
WITH {PASSES}
SELECT s.radar_id, (s.pass_start AT TIME ZONE 'UTC')::DATE AS pass_date, count(*) AS peak_vehicles,
       s.pass_start AS peak_at
FROM (SELECT DISTINCT radar_id, pass_start FROM passes) s
JOIN passes p ON p.radar_id = s.radar_id AND s.pass_start BETWEEN p.pass_start AND p.last_time
GROUP BY s.radar_id, s.pass_start
QUALIFY row_number() OVER (PARTITION BY s.radar_id, pass_date
                           ORDER BY peak_vehicles DESC, peak_at) = 1
"""

SPEEDING_HOTSPOTS = f"""
WITH RECURSIVE {READINGS},
hot AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY cell_row, cell_col) AS id
    FROM (SELECT floor(lat * 2000)::BIGINT AS cell_row, floor(lon * 2000)::BIGINT AS cell_col,
                 count(*) AS n, count(*) FILTER (speed > 40) AS fast
          FROM readings WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL)
    WHERE n >= 5 AND 3 * fast > n),
touching AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM hot a JOIN hot b
      ON abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) <= 1),
reach AS (
    SELECT id, id AS other FROM hot
    UNION
    SELECT id, b FROM reach JOIN touching ON a = other)
SELECT corner.cell_row, corner.cell_col, count(*) AS cells, sum(cell.n)::BIGINT AS readings,
       sum(cell.fast)::BIGINT AS speeding
FROM (SELECT id, min(other) AS least FROM reach GROUP BY id) r
JOIN hot cell ON cell.id = r.id JOIN hot corner ON corner.id = r.least GROUP BY ALL
"""
