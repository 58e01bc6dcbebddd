"""DuckDB SQL equivalent of :func:`flowsurge.queries.models.match_uplift_fit`."""

from flowsurge.queries.common_sql import (
    SEASON_KICKOFFS,
    SLOT_OF_BF_TIME,
    in_kickoff_window,
)

MATCH_UPLIFT_FIT = f"""
WITH rates AS (
    SELECT bf_date, ip, {SLOT_OF_BF_TIME} AS slot, sum(gbps) AS gbps
    FROM traffic_export GROUP BY ALL
), slots AS (
    SELECT *, EXISTS (FROM (SELECT ko_timestamp FROM ({SEASON_KICKOFFS}))
                      WHERE {in_kickoff_window("bf_date + to_minutes(5 * slot)", 0, 110)})::INT AS m
    FROM (SELECT *, unnest(range(288)) AS slot FROM (SELECT DISTINCT bf_date FROM rates))
), points AS (
    SELECT ip, bf_date, m, coalesce(gbps, 0) AS y
    FROM (SELECT DISTINCT bf_date, ip FROM rates) JOIN slots USING (bf_date)
    LEFT JOIN rates USING (bf_date, ip, slot)
)
SELECT ip, count(DISTINCT bf_date) AS days,
       round(regr_intercept(y, m), 9) + 0.0 AS base_gbps,
       round(regr_slope(y, m), 9) + 0.0 AS uplift_gbps,
       CASE WHEN min(y) = max(y) THEN 0 ELSE round(regr_r2(y, m), 9) END AS r_squared
FROM points GROUP BY ip HAVING min(m) < max(m)
"""
