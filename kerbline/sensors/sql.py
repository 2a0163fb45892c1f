"""DuckDB reference SQL for the temperature queries, used to compute expected results in tests."""

from kerbline.functions.sql import window_start
from kerbline.radar.sql import READINGS
from kerbline.sources.sql import json_integer, json_objects

_TEMPERATURES = f"""
temperatures AS MATERIALIZED (
    SELECT * FROM (SELECT *, {json_integer("temp")} AS degrees
                   FROM {json_objects("temperature_messages")})
    WHERE degrees IS NOT NULL)"""

_TOTALS = "try_cast(sum(degrees) AS BIGINT) AS total, count(*) AS readings"
_SLIDING_START = window_start("event_time", 20, "back")

TEMPERATURE_FIELDS = (
    f"WITH {_TEMPERATURES} SELECT message_id, degrees AS temp FROM temperatures"
)

FIXED_TOTALS = f"""
WITH {_TEMPERATURES}
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, {_TOTALS}
FROM (SELECT *, {window_start("event_time", 10)} AS window_start FROM temperatures) GROUP BY ALL
"""

SLIDING_TOTALS = f"""
WITH {_TEMPERATURES}
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, {_TOTALS}
FROM (SELECT *, {_SLIDING_START} AS window_start FROM temperatures, range(3) r(back)) GROUP BY ALL
"""

SENSOR_SLIDING_TOTALS = f"""
WITH {_TEMPERATURES}
SELECT sensor_id, {_SLIDING_START} AS window_start, {_TOTALS}
FROM temperatures, range(3) r(back) GROUP BY ALL
"""

ROAD_CONDITIONS = f"""
WITH {READINGS}, {_TEMPERATURES},
s AS (SELECT {window_start("event_time", 300)} AS window_start, count(*) AS n, avg(speed) AS mean
      FROM readings GROUP BY ALL),
t AS (SELECT {window_start("event_time", 300)} AS window_start, count(*) AS n, avg(degrees) AS mean
      FROM temperatures GROUP BY ALL)
SELECT window_start, coalesce(s.n, 0) AS speed_readings, s.mean AS mean_speed,
       coalesce(t.n, 0) AS temp_readings, t.mean AS mean_temp
FROM s FULL JOIN t USING (window_start)
"""

KEPT_AND_DROPPED = f"""
WITH {_TEMPERATURES},
judged AS (
    SELECT degrees, {window_start("event_time", 10)} AS window_start,
           coalesce(max(event_time) OVER earlier >= window_start + INTERVAL 10 SECOND, false)
           AS late
    FROM temperatures
    WINDOW earlier AS (ORDER BY epoch_us(arrival_time)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT window_start, try_cast(sum(degrees) FILTER (NOT late) AS BIGINT) AS total,
       count(*) FILTER (NOT late) AS kept, count(*) FILTER (late) AS dropped
FROM judged GROUP BY ALL
"""
