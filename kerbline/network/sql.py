"""DuckDB SQL reference implementations of the network analyses, used by tests."""

from kerbline.warehouse.sql import VERDICTS

_STEPS = f"""{VERDICTS},
steps AS (
    SELECT *, lag(radar_id) OVER w AS from_radar,
           epoch_us(event_time) - lag(epoch_us(event_time)) OVER w AS duration_us
    FROM verdicts WHERE vehicle_id IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, verdict_id))"""

_TRIPS = f"""{_STEPS},
trips AS (
    SELECT vehicle_id, min(event_time) AS trip_start, max(event_time) AS trip_end,
           string_agg(radar_id, '>' ORDER BY event_time, verdict_id) AS route, count(*) AS passes,
           count(*) FILTER (is_ticketed) AS tickets,
           first(district ORDER BY event_time, verdict_id) AS origin,
           last(district ORDER BY event_time, verdict_id) AS destination
    FROM (SELECT *, sum(if(duration_us < 900000000, 0, 1))
                    OVER (PARTITION BY vehicle_id ORDER BY event_time, verdict_id) AS number
          FROM steps)
    GROUP BY vehicle_id, number)"""

VEHICLE_TRIPS = f"WITH {_TRIPS} SELECT * EXCLUDE (origin, destination) FROM trips"

TRIPS_BETWEEN_DISTRICTS = f"""
WITH {_TRIPS}
SELECT origin, destination, count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (tickets > 0) AS ticketed_trips,
       avg(epoch_us(trip_end) - epoch_us(trip_start)) / 1e6 AS mean_seconds
FROM trips WHERE passes >= 2 GROUP BY ALL
"""

LINK_TRAVEL_TIMES = f"""
WITH {_STEPS}
SELECT from_radar, to_radar, moves, durations[(50 * moves + 99) // 100] AS median_us,
       durations[(95 * moves + 99) // 100] AS p95_us
FROM (SELECT from_radar, radar_id AS to_radar, count(*) AS moves,
             list(duration_us ORDER BY duration_us) AS durations
      FROM steps WHERE from_radar <> radar_id AND duration_us > 0 AND duration_us < 900000000
      GROUP BY ALL)
"""

RACING_PAIRS = f"""
WITH {VERDICTS}
SELECT a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b, count(*) AS encounters,
       count(DISTINCT a.radar_id) AS radars, min(least(a.event_time, b.event_time)) AS first_seen
FROM tickets a JOIN tickets b ON a.radar_id = b.radar_id AND a.vehicle_id < b.vehicle_id
 AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 5000000
GROUP BY ALL HAVING radars >= 3
"""
