"""DuckDB SQL reference queries for :mod:`flowsurge.queries.detection`.

These use one row per slot and window frames, so they are independent of the library's array logic.
"""

from flowsurge.queries.common_sql import (
    SEASON_KICKOFFS,
    SLOT_OF_BF_TIME,
    TIME_OF_SLOT,
    VERDICTS,
)

ARCHIVED_TRAFFIC = "SELECT * FROM traffic_export"


def slot_rates(traffic_sql: str) -> str:
    """Build SQL that sums the rate of each high-volume IP per observed slot."""
    return f"""
    SELECT bf_date, ip, {SLOT_OF_BF_TIME} AS slot, sum(coalesce(gbps, 0)) AS gbps
    FROM ({traffic_sql}) WHERE gbps_day > 1 GROUP BY ALL
    """


def dense_series(traffic_sql: str) -> str:
    """Build SQL that zero-fills each top talker's series to all 288 slots."""
    return f"""
    WITH rates AS ({slot_rates(traffic_sql)}),
    kept AS (SELECT bf_date, ip FROM rates GROUP BY ALL HAVING max(gbps) > 0.02)
    SELECT bf_date, ip, slot::INT AS slot, coalesce(gbps, 0) AS gbps
    FROM (SELECT *, unnest(range(288)) AS slot FROM kept) LEFT JOIN rates USING (bf_date, ip, slot)
    """


def with_rise(series_sql: str) -> str:
    """Build SQL that adds normalised, smoothed and differenced values to a series."""
    return f"""
    WITH scaled AS (
        SELECT *, coalesce((gbps - min(gbps) OVER day)
                           / nullif(max(gbps) OVER day - min(gbps) OVER day, 0), 0) AS normalised
        FROM ({series_sql}) WINDOW day AS (PARTITION BY bf_date, ip)
    ), averaged AS (
        SELECT *, CASE WHEN count(*) OVER near = 8 THEN avg(normalised) OVER near END AS smoothed
        FROM scaled
        WINDOW near AS (PARTITION BY bf_date, ip ORDER BY slot
                        ROWS BETWEEN 3 PRECEDING AND 4 FOLLOWING)
    )
    SELECT *, smoothed - lag(smoothed, 4) OVER (PARTITION BY bf_date, ip ORDER BY slot) AS rise
    FROM averaged
    """


def window_slots(traffic_sql: str) -> str:
    """Build SQL that selects each top talker's slots in each kick-off window on the same date."""
    return f"""
    SELECT * FROM ({with_rise(dense_series(traffic_sql))}) JOIN ({SEASON_KICKOFFS}) USING (bf_date)
    WHERE slot BETWEEN k - 6 AND k + 20
    """


def rising_slots(slots_sql: str) -> str:
    """Build SQL that counts rising slots per kick-off and IP."""
    return f"""
    SELECT ko_timestamp, ip, count(*) FILTER (rise > 0.1) AS rising_slots
    FROM ({slots_sql}) GROUP BY ALL
    """


def detections(slots_sql: str) -> str:
    """Build SQL that selects and ranks the flagged IPs for each kick-off."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY ko_timestamp ORDER BY rising_slots DESC, ip) AS rank
    FROM ({rising_slots(slots_sql)}) WHERE rising_slots > 10
    """


SERIES = dense_series(ARCHIVED_TRAFFIC)
RISES = with_rise(SERIES)
WINDOW_SLOTS = window_slots(ARCHIVED_TRAFFIC)

DETECT_SURGING_IPS = detections(WINDOW_SLOTS)

OBSERVED_SERIES = f"""
SELECT bf_date, ip, gbps, position AS slot, n
FROM ({SERIES}) JOIN (
    SELECT *, row_number() OVER (PARTITION BY bf_date ORDER BY slot) - 1 AS position,
           count(*) OVER (PARTITION BY bf_date) AS n
    FROM (SELECT DISTINCT bf_date, slot FROM ({slot_rates(ARCHIVED_TRAFFIC)}))
) USING (bf_date, slot)
"""

DETECT_ON_OBSERVED_TIMES = detections(f"""
SELECT *, 12 * hour(ko_timestamp) + minute(ko_timestamp) / 5 AS exact_k, trunc(exact_k - 6) AS opens
FROM ({with_rise(OBSERVED_SERIES)}) JOIN ({SEASON_KICKOFFS}) USING (bf_date)
WHERE slot >= CASE WHEN opens < 0 THEN n + opens ELSE opens END AND slot < trunc(exact_k + 21)
""")

KICKOFF_WINDOW_SCORES = f"""
SELECT ko_timestamp, ip,
       count(*) FILTER (rise > 0.1) AS rising_slots,
       min(bf_date + to_minutes(5 * slot)) FILTER (rise > 0.1) AS first_rise,
       round(max(rise), 9) + 0.0 AS max_rise,
       CASE WHEN rising_slots > 10 THEN 'flagged' WHEN rising_slots >= 9 THEN 'near_miss'
            ELSE 'clear' END AS outcome
FROM ({WINDOW_SLOTS})
GROUP BY ko_timestamp, ip
"""

TOP_TALKERS = f"""
SELECT bf_date, ip, peak_gbps,
       min({TIME_OF_SLOT}) FILTER (gbps >= peak_gbps - 1e-9) AS peak_time,
       count(*) FILTER (gbps > 0) AS active_slots, 300 * sum(gbps) AS gigabits, networks
FROM (SELECT *, max(gbps) OVER (PARTITION BY bf_date, ip) AS peak_gbps FROM ({SERIES}))
JOIN (
    SELECT bf_date, ip, count(DISTINCT asn) AS networks
    FROM traffic_export WHERE gbps_day > 1 GROUP BY ALL
) USING (bf_date, ip)
GROUP BY ALL
"""

RISE_SERIES = f"""
SELECT * REPLACE (round(smoothed, 9) AS smoothed, round(rise, 9) + 0.0 AS rise) FROM ({RISES})
"""

IP_DAY_VECTORS = f"""
SELECT bf_date, ip, list(gbps ORDER BY slot) AS gbps, list(normalised ORDER BY slot) AS normalised
FROM ({RISES}) GROUP BY ALL
"""

MATRIX_COLUMNS = ", ".join(
    f"max(gbps) FILTER (place = {n}) AS gbps_{n}" for n in range(1, 11)
)

TRAFFIC_MATRIX = f"""
WITH series AS ({SERIES}), busiest AS (
    SELECT bf_date, ip,
           row_number() OVER (PARTITION BY bf_date ORDER BY round(max(gbps), 9) DESC, ip) AS place
    FROM series GROUP BY bf_date, ip QUALIFY place <= 10
)
SELECT bf_date, {TIME_OF_SLOT} AS bf_time, string_agg(ip, ',' ORDER BY place) AS ips,
       {MATRIX_COLUMNS}
FROM series JOIN busiest USING (bf_date, ip)
GROUP BY ALL
"""

SURGE_EPISODES = f"""
WITH rising AS (
    SELECT *, slot - row_number() OVER (PARTITION BY bf_date, ip ORDER BY slot) AS run
    FROM ({RISES}) WHERE rise > 0.1
), episodes AS (
    SELECT bf_date, ip, min(slot) AS start_slot, max(slot) AS end_slot, max(gbps) AS peak_gbps
    FROM rising GROUP BY bf_date, ip, run HAVING count(*) >= 11
), explained AS (
    SELECT bf_date, ip, start_slot, ko_timestamp,
           least(end_slot, k + 20) - greatest(start_slot, k - 6) + 1 AS shared
    FROM episodes JOIN ({SEASON_KICKOFFS}) USING (bf_date)
    WHERE shared > 0
    QUALIFY row_number() OVER (PARTITION BY bf_date, ip, start_slot
                               ORDER BY shared DESC, ko_timestamp) = 1
)
SELECT * EXCLUDE (shared), coalesce(shared, 0)::INT AS shared_slots
FROM episodes LEFT JOIN explained USING (bf_date, ip, start_slot)
"""

THRESHOLD_SWEEP = f"""
WITH grid AS (
    SELECT *, unnest([8, 9, 10, 11, 12]) AS min_slots
    FROM (SELECT unnest([6, 8, 10, 12, 14]) AS min_rise_pct)
), flags AS (
    SELECT min_rise_pct, min_slots, ko_timestamp, ip
    FROM ({WINDOW_SLOTS}) JOIN grid ON rise > min_rise_pct / 100
    GROUP BY min_rise_pct, min_slots, ko_timestamp, ip HAVING count(*) > min_slots
), counts AS (
    SELECT min_rise_pct, min_slots,
           count(DISTINCT (ko_timestamp, ip)) FILTER (ip IS NOT NULL) AS flagged,
           count(*) FILTER (is_restream) AS true_pos, count(*) FILTER (NOT is_restream) AS false_pos
    FROM grid LEFT JOIN flags USING (min_rise_pct, min_slots)
    LEFT JOIN ({VERDICTS}) USING (ko_timestamp, ip)
    GROUP BY ALL
)
SELECT *, true_pos / nullif(true_pos + false_pos, 0) AS "precision",
       true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM (
    SELECT *, (SELECT count(*) FROM ip_verdicts WHERE is_restream) - true_pos AS false_neg
    FROM counts
)
"""

IDLE_DAY_FALSE_ALARMS = f"""
WITH kickoffs AS ({SEASON_KICKOFFS}), trials AS (
    SELECT bf_date, ip, ko_time, count(*) FILTER (rise > 0.1) AS rising_slots
    FROM ({RISES}) JOIN (SELECT DISTINCT ko_timestamp::TIME::VARCHAR AS ko_time, k FROM kickoffs)
      ON slot BETWEEN k - 6 AND k + 20
    WHERE bf_date NOT IN (SELECT bf_date FROM kickoffs)
    GROUP BY ALL
)
SELECT bf_date, ko_time, count(*) AS examined, count(*) FILTER (rising_slots > 10) AS flagged,
       flagged / examined AS alarm_rate
FROM trials GROUP BY bf_date, ko_time
"""

MIRRORED_SERVER_PAIRS = rf"""
WITH varying AS (
    SELECT *, regexp_replace(ip, '\.[^.]*$', '') AS subnet FROM ({SERIES})
    WHERE contains(ip, '.')
    WINDOW day AS (PARTITION BY bf_date, ip) QUALIFY max(gbps) OVER day > min(gbps) OVER day
)
SELECT bf_date, a.ip AS ip_a, b.ip AS ip_b, subnet, corr(a.gbps, b.gbps) AS correlation
FROM varying a JOIN varying b USING (bf_date, subnet, slot)
WHERE a.ip < b.ip
GROUP BY ALL HAVING correlation >= 0.9
"""
