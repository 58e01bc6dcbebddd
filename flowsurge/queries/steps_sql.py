"""DuckDB SQL equivalents of the queries in :mod:`flowsurge.queries.steps`."""

from flowsurge.queries import detection_sql, lists_sql, report_sql, rollup_sql
from flowsurge.queries.common_sql import (
    BUCKET_SCALE,
    FLOW_COLUMNS,
    FLOWS,
    FROM_ANALYSED_NETWORK,
    FROM_FLAGGED_ROUTER,
    INGESTED_ON_TIME,
    SCALED_FLOWS,
    SEASON_KICKOFFS,
)
from flowsurge.queries.detection_sql import RISES, WINDOW_SLOTS
from flowsurge.queries.lists_sql import CURRENT_LISTS

FILTER_ON_TIME_FLOWS = f"SELECT {FLOW_COLUMNS} FROM ({FLOWS}) WHERE {INGESTED_ON_TIME}"
ADD_SOURCE_IP = f"SELECT {FLOW_COLUMNS}, source AS ip FROM ({FLOWS})"
FILTER_IPV4_SOURCES = f"{ADD_SOURCE_IP} WHERE contains(source, '.')"
FILTER_SUSPECT_ASNS = (
    f"SELECT {FLOW_COLUMNS} FROM ({FLOWS}) WHERE {FROM_ANALYSED_NETWORK}"
)
FILTER_FLAGGED_ROUTERS = (
    f"SELECT {FLOW_COLUMNS} FROM ({FLOWS}) WHERE {FROM_FLAGGED_ROUTER}"
)

ADD_TIME_BUCKET = f"""
SELECT {FLOW_COLUMNS}, bucket AS bucket_start, flow_date AS bf_date,
       bucket::TIME::VARCHAR AS bf_time
FROM ({FLOWS})
"""

JOIN_SCALE_FACTORS = f"""
SELECT {FLOW_COLUMNS}, scale, in_bytes::DOUBLE * 10000 * scale * 8 / 1e9 AS gigabits
FROM ({FLOWS})
JOIN (SELECT bucket, sum(scale) AS scale FROM ({BUCKET_SCALE}) GROUP BY ALL) USING (bucket)
"""

AGGREGATE_BUCKET_GBPS = rollup_sql.SOURCE_RATES
ADD_DAILY_TOTAL = rollup_sql.RATES_WITH_DAY_TOTAL
HEAVY_HITTERS = "SELECT * FROM traffic_export WHERE gbps_day > 1"
MATCH_DAYS = (
    f"SELECT * FROM traffic_export SEMI JOIN ({SEASON_KICKOFFS}) USING (bf_date)"
)
BUILD_IP_SERIES = detection_sql.slot_rates(detection_sql.ARCHIVED_TRAFFIC)

DENSIFY_SERIES = f"""
WITH rates AS ({BUILD_IP_SERIES})
SELECT bf_date, ip, slot::INT AS slot, coalesce(gbps, 0) AS value
FROM (SELECT *, unnest(range(288)) AS slot FROM (SELECT DISTINCT bf_date, ip FROM rates))
LEFT JOIN rates USING (bf_date, ip, slot)
"""

MINMAX_NORMALISE = f"SELECT bf_date, ip, slot, normalised AS value FROM ({RISES})"

ROLLING_MEAN = f"""
SELECT bf_date, ip, slot, CASE WHEN slot >= 7 THEN avg(normalised) OVER last_eight END AS value
FROM ({RISES})
WINDOW last_eight AS (PARTITION BY bf_date, ip ORDER BY slot ROWS 7 PRECEDING)
"""

SHIFT_SERIES = f"SELECT bf_date, ip, slot, smoothed AS value FROM ({RISES})"
COMPUTE_LAG_DIFF = f"SELECT bf_date, ip, slot, rise AS value FROM ({RISES})"

FILTER_MATCH_WINDOW_SLOTS = f"""
SELECT ko_timestamp, ip, slot, rise FROM ({WINDOW_SLOTS}) WHERE rise IS NOT NULL
"""

COUNT_RISING_SLOTS = f"""
SELECT ko_timestamp, ip,
       trunc(12 * hour(ko_timestamp) + minute(ko_timestamp) / 5 - 6)::INT AS start_slot,
       (k + 21)::INT AS end_slot, count(*) FILTER (rise > 0.1) AS rising_slots
FROM ({WINDOW_SLOTS}) GROUP BY ALL
"""

PARSE_LIST_KICKOFFS = f"""
SELECT file_name, uploaded_at, ip AS line, ko_timestamp,
       strftime(ko_timestamp, 'ips_%Y%m%d_%H%M_UTC.csv') AS standard_name
FROM ({lists_sql.LINES}) JOIN ({lists_sql.UPLOADS}) USING (file_name, uploaded_at)
"""

ADD_ANALYSIS_BOUNDS = f"""
SELECT ko_timestamp, ip, ko_timestamp - INTERVAL 90 MINUTE AS analysis_start,
       ko_timestamp + INTERVAL 110 MINUTE AS analysis_end
FROM ({CURRENT_LISTS})
"""

FIND_GAME_WEEK_VIOLATIONS = f"""
SELECT ko_timestamp, has_list, pairs, status FROM ({lists_sql.KICKOFF_GAME_WEEKS})
WHERE status <> 'ok'
"""

FILTER_LISTED_IPS = f"""
SELECT {FLOW_COLUMNS} FROM ({FLOWS}) WHERE ipv4_src_addr IN (SELECT ip FROM ({CURRENT_LISTS}))
"""

AGGREGATE_BUCKET_GIGABITS = f"""
SELECT ko_timestamp, ip, "timestamp", src_asn AS asn, sum(gigabits) AS gigabits
FROM ({report_sql.flows_in_windows(SCALED_FLOWS, CURRENT_LISTS)})
GROUP BY ALL
"""

ENRICH_ASN = f"""
SELECT asn, ko_timestamp, ip, "timestamp", sum(gigabits) AS gigabits, name AS as_name,
       CASE WHEN s."analyse" = 1 AND NOT is_pl2020 THEN 2 ELSE s."analyse" END AS "analyse"
FROM ({AGGREGATE_BUCKET_GIGABITS}) LEFT JOIN suspect_asn s USING (asn)
GROUP BY ALL
"""

ENRICH_VPN = f"""
SELECT ip, ko_timestamp, "timestamp", asn, sum(gigabits) AS gigabits,
       is_vpn_datacenter IS TRUE AS vpn, vpn_service_name AS vpn_name
FROM ({AGGREGATE_BUCKET_GIGABITS}) LEFT JOIN vpn_ips USING (ip)
GROUP BY ALL
"""

MERGE_SPLIT_BUCKETS = report_sql.merged_buckets(report_sql.MATCH_IP_TRAFFIC)
SELECT_IP_ATTRIBUTES = report_sql.best_attributes(report_sql.MATCH_IP_TRAFFIC)
LABEL_MATCH_PHASES = (
    f"SELECT *, {report_sql.PHASE} AS phase FROM ({MERGE_SPLIT_BUCKETS})"
)
ADD_BASELINE_NOISE = report_sql.above_noise(MERGE_SPLIT_BUCKETS)
APPEND_REPORT = report_sql.CURRENT_REPORT
