"""DuckDB reference queries that tests compare with the monitoring jobs' final results."""

from kerbline.functions.sql import window_start
from kerbline.radar.sql import ISSUED_VERDICTS, READINGS

DASHBOARD_WINDOWS = f"""
WITH {ISSUED_VERDICTS}
SELECT radar_id, {window_start("event_time", 20, "back")} AS window_start, count(*) AS passes,
       count(*) FILTER (is_ticketed) AS tickets, avg(avg_speed) AS mean_speed
FROM standing, range(3) r(back) GROUP BY ALL
"""

LATEST_POSITIONS = f"""
WITH {READINGS}
SELECT vehicle_id, radar_id, event_time AS last_seen, lat, lon, count(*) OVER vehicle AS readings,
       avg(speed) OVER vehicle AS avg_speed
FROM readings WINDOW vehicle AS (PARTITION BY vehicle_id)
QUALIFY row_number() OVER (vehicle ORDER BY event_time DESC, message_id DESC) = 1
"""

SILENCES = """
SELECT radar_id, event_time AS silent_since,
       lead(event_time) OVER (PARTITION BY radar_id ORDER BY event_time) AS resumed_at
FROM (SELECT DISTINCT radar_id, event_time FROM telemetry_messages)
QUALIFY coalesce(resumed_at, max(event_time) OVER ()) >= event_time + INTERVAL 30 MINUTE
"""

REPEAT_TICKET_ALERTS = f"""
WITH RECURSIVE {ISSUED_VERDICTS},
fined AS (SELECT DISTINCT radar_id, vehicle_id, event_time FROM issued WHERE is_ticketed),
due AS MATERIALIZED (
    SELECT DISTINCT vehicle_id, event_time AS alert_time,
           count(*) OVER (PARTITION BY vehicle_id ORDER BY epoch_us(event_time)
                          RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS tickets
    FROM fined QUALIFY tickets >= 3),
alerts AS (
    SELECT vehicle_id, min(alert_time) AS alert_time FROM due GROUP BY vehicle_id
    UNION ALL
    SELECT d.vehicle_id, min(d.alert_time)
    FROM alerts a JOIN due d
      ON d.vehicle_id = a.vehicle_id AND d.alert_time >= a.alert_time + INTERVAL 24 HOUR
    GROUP BY d.vehicle_id)
SELECT vehicle_id, alert_time, tickets FROM alerts JOIN due USING (vehicle_id, alert_time)
"""

CONGESTION_EPISODES = f"""
WITH {READINGS},
slow AS (
    SELECT radar_id, {window_start("event_time", 300)} AS opens, count(*) AS n, sum(speed) AS total
    FROM readings GROUP BY ALL HAVING avg(speed) < 20)
SELECT radar_id, min(opens) AS episode_start, max(opens) + INTERVAL 5 MINUTE AS episode_end,
       sum(n)::BIGINT AS readings, sum(total) / sum(n) AS mean_speed
FROM (SELECT *, epoch_us(opens) // 300000000
                - row_number() OVER (PARTITION BY radar_id ORDER BY opens) AS run FROM slow)
GROUP BY radar_id, run
"""
