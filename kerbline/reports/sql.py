"""DuckDB reference queries that compute the expected report results for tests."""

from kerbline.radar.sql import READINGS
from kerbline.warehouse.sql import VERDICTS

_COUNTS = "count(verdict_id) AS passes, count(*) FILTER (is_ticketed) AS tickets"

ENFORCEMENT_TOTALS = f"""
WITH {VERDICTS},
radars AS (
    SELECT district, radar_id, verdict_id, vehicle_id, is_ticketed FROM verdicts
    UNION ALL BY NAME
    SELECT coalesce(district, 'unknown') AS district, radar_id FROM road_sections)
SELECT ['radar', 'district', 'city'][1 + grouping(district) + grouping(radar_id)] AS rollup_level,
       district, radar_id, {_COUNTS},
       count(DISTINCT vehicle_id) FILTER (is_ticketed) AS fined_vehicles,
       tickets / nullif(passes, 0) AS ticket_rate
FROM radars GROUP BY ROLLUP (district, radar_id)
"""

SPEEDING_BY_HOUR_OF_WEEK = f"""
WITH {VERDICTS}
SELECT district, isodow(utc_time)::INTEGER AS day_of_week, hour(utc_time)::INTEGER AS hour_of_day,
       {_COUNTS}, tickets / passes AS ticket_rate, avg(finite_speed) AS mean_speed
FROM verdicts GROUP BY 1, 2, 3
"""

WEEKLY_TREND = f"""
WITH {VERDICTS},
dated AS (SELECT *, date_trunc('week', utc_time)::DATE AS week_start FROM verdicts),
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
           AS week_start
    FROM dated),
counted AS (
    SELECT radar_id, week_start, {_COUNTS}
    FROM (SELECT * FROM (SELECT DISTINCT radar_id FROM dated), weeks)
    LEFT JOIN dated USING (radar_id, week_start) GROUP BY ALL)
SELECT *, tickets / nullif(passes, 0) AS ticket_rate,
       lag(tickets / nullif(passes, 0)) OVER w AS previous_rate,
       sum(tickets) OVER (w ROWS 3 PRECEDING) / nullif(sum(passes) OVER (w ROWS 3 PRECEDING), 0)
       AS four_week_rate
FROM counted WINDOW w AS (PARTITION BY radar_id ORDER BY week_start)
"""

HEATMAP = f"""
WITH {VERDICTS}
SELECT cells_per_degree, floor(coordinates[1] * cells_per_degree)::BIGINT AS cell_row,
       floor(coordinates[2] * cells_per_degree)::BIGINT AS cell_col, {_COUNTS},
       avg(finite_speed) AS mean_speed
FROM verdicts, (VALUES (10), (100), (1000)) z(cells_per_degree)
WHERE len(coordinates) = 2 AND abs(coordinates[1]) <= 90 AND abs(coordinates[2]) <= 180
GROUP BY ALL
"""

LIMIT_SCENARIOS = f"""
WITH {VERDICTS}
SELECT scenario, radar_id, count(*) AS passes, count(*) FILTER (avg_speed > kmh) AS tickets,
       count(DISTINCT vehicle_id) FILTER (avg_speed > kmh) AS vehicles
FROM verdicts,
     (VALUES ('kmh_30', 30e0), ('kmh_40', 40), ('mph_25', 40.2336), ('kmh_50', 50)) s(scenario, kmh)
WHERE finite_speed IS NOT NULL GROUP BY ALL
"""

TOP_SPEEDERS = f"""
WITH {VERDICTS},
fastest AS (
    SELECT * FROM tickets WHERE vehicle_id IS NOT NULL AND finite_speed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY radar_id, vehicle_id
                               ORDER BY avg_speed DESC, verdict_id) = 1)
SELECT radar_id,
       row_number() OVER (PARTITION BY radar_id ORDER BY avg_speed DESC, verdict_id)::INTEGER
       AS speed_rank, vehicle_id, verdict_id, avg_speed, license_plate
FROM fastest QUALIFY speed_rank <= 10
"""

REPEAT_OFFENDERS = f"""
WITH {VERDICTS}
SELECT vehicle_id, count(*) AS tickets, count(DISTINCT radar_id) AS radars,
       max(recent) AS peak_tickets, min(event_time) FILTER (recent >= 3) AS first_reached
FROM (SELECT *, count(*) OVER (PARTITION BY vehicle_id ORDER BY epoch_us(event_time)
                               RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS recent
      FROM tickets WHERE vehicle_id IS NOT NULL)
GROUP BY vehicle_id HAVING peak_tickets >= 3
"""

DETERRENCE = f"""
WITH {VERDICTS}
SELECT floor(since_us / 604800e6)::INTEGER AS week_offset, count(*) AS passes,
       count(DISTINCT vehicle_id) AS vehicles, count(*) FILTER (is_ticketed) AS tickets,
       avg(finite_speed) AS mean_speed
FROM (SELECT *, epoch_us(event_time) - min(epoch_us(event_time)) FILTER (is_ticketed)
                OVER (PARTITION BY vehicle_id) AS since_us
      FROM verdicts WHERE vehicle_id IS NOT NULL)
WHERE since_us <> 0 GROUP BY ALL
"""

SPEED_PERCENTILES = f"""
WITH {READINGS}
SELECT radar_id, n AS readings, speeds[(50 * n + 99) // 100] AS p50,
       speeds[(85 * n + 99) // 100] AS p85, speeds[(95 * n + 99) // 100] AS p95
FROM (SELECT radar_id, count(*) AS n, list(speed ORDER BY speed) AS speeds
      FROM readings GROUP BY ALL)
"""

# Exact baselines for checking the accuracy of the approximate reports.

HOURLY_SPEEDS = f"""
WITH {READINGS}
SELECT radar_id, hour(event_time AT TIME ZONE 'UTC') AS hour_of_day, list(speed) AS speeds
FROM readings GROUP BY ALL
"""

EXACT_DISTINCT_VEHICLES = f"""
WITH {VERDICTS}
SELECT radar_id, date_trunc('week', utc_time)::DATE AS week_start,
       count(DISTINCT vehicle_id) AS vehicles
FROM verdicts WHERE vehicle_id IS NOT NULL GROUP BY CUBE (1, 2)
"""

EXACT_SHARED_VEHICLES = """
WITH seen AS (
    SELECT radar_id, list(DISTINCT vehicle_id) AS vehicles FROM verdict_history
    WHERE vehicle_id IS NOT NULL GROUP BY ALL)
SELECT a.radar_id AS radar_a, b.radar_id AS radar_b,
       len(list_intersect(a.vehicles, b.vehicles)) AS shared_vehicles,
       len(a.vehicles) + len(b.vehicles) - shared_vehicles AS either_vehicles
FROM seen a JOIN seen b ON a.radar_id < b.radar_id
"""
