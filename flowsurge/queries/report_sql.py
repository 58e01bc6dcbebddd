"""DuckDB SQL equivalents of the queries in :mod:`flowsurge.queries.report`."""

from flowsurge.queries.common_sql import (
    FLOW_COLUMNS,
    FLOWS,
    SCALED_FLOWS,
    in_kickoff_window,
)
from flowsurge.queries.detection_sql import detections, window_slots
from flowsurge.queries.lists_sql import CURRENT_LISTS, LEAGUE_WEEKS, VERSIONS
from flowsurge.queries.rollup_sql import DAILY_IP_TRAFFIC

IN_BASELINE = in_kickoff_window('"timestamp"', -90, -30)
IN_MATCH = in_kickoff_window('"timestamp"', 0, 110)


def flows_in_windows(flows: str, listings: str) -> str:
    """Return SQL that joins each listing to its IP's flows within the kick-off window."""
    return f"""
    SELECT ko_timestamp, ip, bucket AS "timestamp", f.*
    FROM ({listings}) JOIN ({flows}) f ON ipv4_src_addr = ip
    WHERE {in_kickoff_window("first_switched", -90, 110)}
      AND partition_date BETWEEN (ko_timestamp - INTERVAL 90 MINUTE)::DATE
                             AND (ko_timestamp + INTERVAL 110 MINUTE)::DATE
    """


def match_traffic(listings: str) -> str:
    """Return SQL that sums traffic by listing, bucket, and ASN and VPN attributes."""
    return f"""
    SELECT ko_timestamp, "timestamp", ip, src_asn AS asn, name AS as_name,
           CASE WHEN s."analyse" = 1 AND NOT is_pl2020 THEN 2 ELSE s."analyse" END AS "analyse",
           is_vpn_datacenter IS TRUE AS vpn, vpn_service_name AS vpn_name, sum(gigabits) AS gigabits
    FROM ({flows_in_windows(SCALED_FLOWS, listings)})
    LEFT JOIN vpn_ips USING (ip)
    LEFT JOIN suspect_asn s ON s.asn = src_asn
    GROUP BY ALL
    """


def merged_buckets(traffic: str) -> str:
    """Return SQL that aggregates traffic to one row per listing and bucket."""
    return f"""
    SELECT ko_timestamp, ip, "timestamp", coalesce(sum(gigabits), 0) AS gigabits
    FROM ({traffic}) GROUP BY ALL
    """


def best_attributes(traffic: str) -> str:
    """Return SQL that deduplicates ASN and VPN attributes to one row per listing."""
    return f"""
    SELECT DISTINCT ON (ko_timestamp, ip) ko_timestamp, ip, asn, as_name, "analyse", vpn, vpn_name
    FROM ({traffic}) ORDER BY ALL DESC NULLS LAST
    """


def above_noise(buckets: str, source_col: str = "ip") -> str:
    """Return SQL for in-match buckets with their source's noise baseline and excess traffic."""
    return f"""
    WITH buckets AS ({buckets}), noise AS (
        SELECT ko_timestamp, {source_col},
               coalesce(sum(gigabits) FILTER ({IN_BASELINE}), 0) / 12 AS noise_gigabits
        FROM buckets GROUP BY ALL
    )
    SELECT *, greatest(gigabits - noise_gigabits, 0) AS piracy_gigabits
    FROM buckets JOIN noise USING (ko_timestamp, {source_col})
    WHERE {IN_MATCH}
    """


def report(listings: str) -> str:
    """Return SQL that builds the excess traffic report for the given listings."""
    return f"""
    WITH traffic AS ({match_traffic(listings)})
    SELECT ip, asn, as_name, "analyse", vpn, vpn_name, season, game_week, ko_timestamp, "timestamp",
           gigabits, piracy_gigabits, gigabits / 300 AS gbps, piracy_gigabits / 300 AS piracy_gbps
    FROM ({above_noise(merged_buckets("FROM traffic"))})
    JOIN ({best_attributes("FROM traffic")}) USING (ko_timestamp, ip)
    JOIN ({LEAGUE_WEEKS}) USING (ko_timestamp)
    WHERE pairs = 1 AND game_week IS NOT NULL
    """


MATCH_IP_TRAFFIC = match_traffic(CURRENT_LISTS)
CURRENT_REPORT = report(CURRENT_LISTS)
MATCH_DAY_RUN = report(detections(window_slots(DAILY_IP_TRAFFIC)))

REPLACE_REPORT_BY_KICKOFF = f"""
SELECT r.*, least(versions, 2)::INT AS load_no
FROM ({CURRENT_REPORT}) r JOIN ({VERSIONS}) USING (ko_timestamp)
WHERE version = 1
"""

PHASE = f"CASE WHEN {IN_BASELINE} THEN 'baseline' WHEN {IN_MATCH} THEN 'match' ELSE 'neither' END"

FLOWS_AROUND_KICKOFFS = f"""
SELECT ko_timestamp, {PHASE} AS phase, {FLOW_COLUMNS}
FROM ({flows_in_windows(FLOWS, CURRENT_LISTS)})
"""

MISSING_LISTED_IPS = f"""
SELECT ko_timestamp, ip,
       CASE WHEN NOT EXISTS (FROM flows WHERE ipv4_src_addr = l.ip) THEN 'never_seen'
            WHEN NOT EXISTS (FROM ({FLOWS_AROUND_KICKOFFS}) f
                             WHERE f.ko_timestamp = l.ko_timestamp AND f.ipv4_src_addr = l.ip)
            THEN 'outside_window' ELSE 'filtered' END AS reason
FROM ({CURRENT_LISTS}) l ANTI JOIN ({MATCH_IP_TRAFFIC}) USING (ko_timestamp, ip)
"""

LISTED_IP_BASELINES = f"""
SELECT ko_timestamp, ip, max(asn) AS asn, count(DISTINCT asn) AS networks,
       count(DISTINCT "timestamp") FILTER ({IN_BASELINE}) AS baseline_buckets,
       count(DISTINCT "timestamp") FILTER ({IN_MATCH}) AS match_buckets,
       coalesce(sum(gigabits) FILTER ({IN_BASELINE}), 0) / 12 AS noise_gigabits,
       count(DISTINCT "timestamp") FILTER (parts > 1) AS split_buckets
FROM (
    SELECT *, count(*) OVER (PARTITION BY ko_timestamp, ip, "timestamp") AS parts
    FROM ({MATCH_IP_TRAFFIC})
)
GROUP BY ALL
"""

SAME_TIME_BASELINE = f"""
WITH idle AS (
    SELECT flow_date FROM ({FLOWS}) WHERE flow_date IS NOT NULL
    EXCEPT SELECT date FROM season_fixtures
), sums AS (
    SELECT ko_timestamp, ip,
           coalesce(sum(gigabits) FILTER ({in_kickoff_window("bucket", 0, 110)}), 0) AS match_gigabits,
           coalesce(sum(gigabits) FILTER (
               flow_date IN (FROM idle)
               AND (date_diff('minute', ko_timestamp, bucket) % 1440 + 1440) % 1440 < 110
           ) / (SELECT count(*) FROM idle), 0) AS idle_gigabits
    FROM ({CURRENT_LISTS}) LEFT JOIN ({SCALED_FLOWS}) ON ipv4_src_addr = ip
    GROUP BY ko_timestamp, ip
)
SELECT *, greatest(match_gigabits - idle_gigabits, 0) AS excess_gigabits FROM sums
"""

EXCESS_TOTALS = f"""
SELECT CASE grouping(game_week, ko_timestamp) WHEN 0 THEN 'kickoff' WHEN 1 THEN 'game_week'
            ELSE 'season' END AS level,
       season, game_week, ko_timestamp,
       count(DISTINCT ko_timestamp) AS kickoffs, count(DISTINCT ip) AS addresses,
       sum(gigabits) AS gigabits, sum(piracy_gigabits) AS piracy_gigabits,
       sum(piracy_gigabits) / nullif(sum(gigabits), 0) AS excess_share
FROM ({CURRENT_REPORT})
GROUP BY season, ROLLUP (game_week, ko_timestamp)
"""

EXCESS_BY_NETWORK = f"""
SELECT *,
       piracy_gigabits / nullif(sum(piracy_gigabits) OVER week, 0) AS share,
       row_number() OVER (week ORDER BY round(piracy_gigabits, 6) DESC, asn NULLS LAST) AS rank
FROM (
    SELECT season, game_week, asn, max(as_name) AS as_name, count(DISTINCT ip) AS addresses,
           sum(piracy_gigabits) AS piracy_gigabits
    FROM ({CURRENT_REPORT}) GROUP BY ALL
)
WINDOW week AS (PARTITION BY season, game_week)
"""

EXCESS_BY_VPN_SERVICE = f"""
SELECT *, piracy_gigabits / nullif(sum(piracy_gigabits) OVER (PARTITION BY season), 0) AS share
FROM (
    SELECT season, vpn, vpn_name, "analyse", count(DISTINCT ip) AS addresses,
           count(DISTINCT ko_timestamp) AS kickoffs, sum(gigabits) AS gigabits,
           sum(piracy_gigabits) AS piracy_gigabits
    FROM ({CURRENT_REPORT}) GROUP BY ALL
)
"""

TOP_OFFENDERS = f"""
SELECT season, game_week,
       row_number() OVER (PARTITION BY season, game_week
                          ORDER BY round(piracy_gigabits, 6) DESC, ip) AS rank,
       ip, piracy_gigabits, peak_piracy_gbps, kickoffs
FROM (
    SELECT season, game_week, ip, sum(piracy_gigabits) AS piracy_gigabits,
           max(piracy_gbps) AS peak_piracy_gbps, count(DISTINCT ko_timestamp) AS kickoffs
    FROM ({CURRENT_REPORT}) GROUP BY ALL
)
WHERE round(piracy_gigabits, 6) <> 0
QUALIFY rank <= 20
"""

MATCH_CURVES = f"""
WITH report AS ({CURRENT_REPORT}), grid AS (
    SELECT ko_timestamp, ko_timestamp + to_minutes("minute") AS "timestamp",
           "minute"::INT AS "minute"
    FROM (SELECT *, unnest(range(110)) AS "minute" FROM (SELECT DISTINCT ko_timestamp FROM report))
    WHERE minute("timestamp") % 5 = 0
)
SELECT ko_timestamp, "timestamp", "minute", count(ip) AS addresses,
       coalesce(sum(gbps), 0) AS gbps, coalesce(sum(piracy_gbps), 0) AS piracy_gbps,
       sum(coalesce(sum(piracy_gigabits), 0)) OVER (PARTITION BY ko_timestamp ORDER BY "minute")
           AS running_piracy_gigabits
FROM grid LEFT JOIN report USING (ko_timestamp, "timestamp")
GROUP BY ko_timestamp, "timestamp", "minute"
"""

OVERLAP_FREE_EXCESS = f"""
SELECT "timestamp"::DATE AS bf_date, count(DISTINCT ip) AS addresses,
       count(*) FILTER (nth = 2) AS shared_buckets, sum(piracy_gigabits) AS reported_gigabits,
       sum(piracy_gigabits) FILTER (nth = 1) AS net_gigabits
FROM (
    SELECT *, row_number() OVER (PARTITION BY ip, "timestamp" ORDER BY piracy_gigabits DESC) AS nth
    FROM ({CURRENT_REPORT})
)
GROUP BY ALL
"""
