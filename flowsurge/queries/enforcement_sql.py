"""DuckDB SQL reference queries for :mod:`flowsurge.queries.enforcement`."""

from flowsurge.queries.common_sql import BUCKET_SCALE, FLOWS, FROM_FLAGGED_ROUTER
from flowsurge.queries.detection_sql import window_slots
from flowsurge.queries.lists_sql import CURRENT_LISTS, IS_IPV4, LINES, UPLOADS
from flowsurge.queries.quality_sql import EXPORTER_SILENCES
from flowsurge.queries.report_sql import (
    CURRENT_REPORT,
    IN_BASELINE,
    IN_MATCH,
    above_noise,
    flows_in_windows,
    merged_buckets,
)
from flowsurge.queries.rollup_sql import ELIGIBLE_FLOWS, DAILY_IP_TRAFFIC

REPORT_FLOWS = flows_in_windows(
    f"FROM ({FLOWS}) WHERE {FROM_FLAGGED_ROUTER}", CURRENT_LISTS
)
GIGABITS = "in_bytes::DOUBLE * 10000 * scale * 8 / 1e9"
LOOKUP_JOINS = f"""
JOIN ({BUCKET_SCALE}) USING (bucket)
LEFT JOIN vpn_ips USING (ip)
LEFT JOIN suspect_asn ON asn = src_asn
"""

EXCESS_SAMPLING_ERROR = f"""
WITH samples AS (
    SELECT ko_timestamp, ip, "timestamp", flow_no, coalesce(sum({GIGABITS}), 0) AS v
    FROM (SELECT *, row_number() OVER () AS flow_no FROM ({REPORT_FLOWS})) {LOOKUP_JOINS}
    GROUP BY ALL
)
SELECT ko_timestamp, ip,
       count(*) FILTER ({IN_MATCH}) AS match_samples,
       count(*) FILTER ({IN_BASELINE}) AS baseline_samples,
       sum(v) FILTER ({IN_MATCH}) AS match_gigabits,
       22 / 12 * coalesce(sum(v) FILTER ({IN_BASELINE}), 0) AS expected_gigabits,
       sqrt(0.9999 * (sum(v * v) FILTER ({IN_MATCH})
                      + pow(22 / 12, 2) * coalesce(sum(v * v) FILTER ({IN_BASELINE}), 0)))
           AS std_error,
       match_gigabits - expected_gigabits > 1.96 * std_error AS significant
FROM samples SEMI JOIN ({CURRENT_REPORT}) USING (ko_timestamp, ip)
GROUP BY ko_timestamp, ip
"""


def summed_excess(volumes_sql: str, alias: str) -> str:
    """Build SQL that computes each listing's total excess from rows of gigabit volumes."""
    return f"""
    SELECT ko_timestamp, ip, sum(piracy_gigabits) AS {alias}
    FROM ({above_noise(merged_buckets(volumes_sql))}) GROUP BY ALL
    """


def zero_if_negligible(gigabits_expr: str) -> str:
    """Build a SQL expression that returns the volume, or 0 if it is within rounding error of 0."""
    return f"CASE WHEN abs({gigabits_expr}) > 1e-6 THEN {gigabits_expr} ELSE 0 END"


REPORT_WITHOUT_REDELIVERIES = f"""
WITH records AS (
    SELECT DISTINCT * EXCLUDE (partition_date) FROM ({REPORT_FLOWS})
), multiplied AS (
    SELECT *, {GIGABITS} AS gigabits FROM records {LOOKUP_JOINS}
), counted_once AS (
    SELECT *, {GIGABITS} AS gigabits
    FROM records
    JOIN (SELECT bucket, avg(DISTINCT scale) AS scale FROM ({BUCKET_SCALE}) GROUP BY ALL)
    USING (bucket)
), as_reported AS (
    SELECT ko_timestamp, ip, season, game_week, sum(piracy_gigabits) AS reported
    FROM ({CURRENT_REPORT}) GROUP BY ALL
)
SELECT ko_timestamp, ip, season, game_week,
       {zero_if_negligible("reported")} AS reported_excess,
       {zero_if_negligible("deduplicated")} AS deduplicated_excess,
       {zero_if_negligible("clean")} AS clean_excess,
       {zero_if_negligible("reported - deduplicated")} AS due_to_redeliveries,
       {zero_if_negligible("deduplicated - clean")} AS due_to_lookups
FROM as_reported
JOIN ({summed_excess("FROM multiplied", "deduplicated")}) USING (ko_timestamp, ip)
JOIN ({summed_excess("FROM counted_once", "clean")}) USING (ko_timestamp, ip)
"""

DETECTIONS_AFTER_SILENCE = f"""
WITH rolled_up AS ({DAILY_IP_TRAFFIC}), flagged AS (
    SELECT ko_timestamp, bf_date, k, ip, count(*) AS rising_slots,
           min(bf_date + to_minutes(5 * slot)) AS first_rise
    FROM ({window_slots("FROM rolled_up")}) WHERE rise > 0.1
    GROUP BY ALL HAVING count(*) > 10
), counted AS (
    FROM ({ELIGIBLE_FLOWS}) SEMI JOIN rolled_up USING (bf_date, bf_time, asn, ip)
)
SELECT ko_timestamp, ip, rising_slots, first_rise, exporter, silent_from, resumed_at,
       coalesce(sum(gigabits) FILTER (exporter_ipv4_address = exporter), 0)
           / nullif(sum(gigabits), 0) AS exporter_share
FROM flagged
JOIN ({EXPORTER_SILENCES})
  ON resumed_at BETWEEN first_rise - INTERVAL 30 MINUTE AND first_rise + INTERVAL 20 MINUTE
JOIN counted USING (bf_date, ip)
WHERE bucket BETWEEN resumed_at AND bf_date + to_minutes(5 * (k + 20))
GROUP BY ko_timestamp, ip, rising_slots, first_rise, exporter, silent_from, resumed_at
HAVING bool_or(exporter_ipv4_address = exporter)
"""

PREMATCH_BLOCK_BACKTEST = f"""
WITH sums AS (
    SELECT ko_timestamp, ip, sum(piracy_gigabits) AS excess FROM ({CURRENT_REPORT}) GROUP BY ALL
), trials AS (
    SELECT *, unnest([1, 3, 7, 14]) AS keep_days FROM (SELECT DISTINCT ko_timestamp FROM sums)
), known AS (
    SELECT t.*, file_name, uploaded_at
    FROM trials t JOIN ({UPLOADS}) u
      ON uploaded_at < t.ko_timestamp
     AND u.ko_timestamp BETWEEN t.ko_timestamp - to_days(keep_days) AND t.ko_timestamp
    QUALIFY row_number() OVER (PARTITION BY t.ko_timestamp, keep_days, u.ko_timestamp
                               ORDER BY uploaded_at DESC, file_name DESC) = 1
), block_lists AS (
    SELECT DISTINCT ko_timestamp, keep_days, ip, true AS is_blocked
    FROM known JOIN ({LINES}) USING (file_name, uploaded_at) WHERE is_address
), addresses AS (
    FROM (FROM trials JOIN sums USING (ko_timestamp) WHERE excess > 1e-6)
    FULL JOIN block_lists USING (ko_timestamp, keep_days, ip)
)
SELECT ko_timestamp, keep_days, count(is_blocked) AS blocked, count(excess) AS offenders,
       count(excess) FILTER (is_blocked) AS caught, coalesce(sum(excess), 0) AS piracy_gigabits,
       coalesce(sum(excess) FILTER (is_blocked), 0) AS caught_gigabits,
       caught_gigabits / sum(excess) AS caught_share
FROM trials LEFT JOIN addresses USING (ko_timestamp, keep_days)
GROUP BY ko_timestamp, keep_days
"""

NETWORK_NOTICES = f"""
WITH evidence AS (
    SELECT *, dense_rank() OVER (ORDER BY season, game_week, asn) AS notice,
           try_cast(string_split(ip, '.') AS BIGINT[]) AS o,
           o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] AS number
    FROM ({CURRENT_REPORT}) WHERE piracy_gigabits > 1e-6 AND asn IS NOT NULL AND {IS_IPV4}
), in_full_block AS (
    FROM (SELECT *, unnest(range(33)) AS bits FROM (SELECT DISTINCT notice, number FROM evidence))
    QUALIFY count(*) OVER (PARTITION BY notice, bits, number >> bits) = 1::BIGINT << bits
), placed AS (
    SELECT notice, number, max(bits) AS bits, number >> max(bits) << max(bits) AS base
    FROM in_full_block GROUP BY notice, number
)
SELECT season, game_week, asn, max(max(as_name)) OVER (PARTITION BY notice) AS as_name,
       row_number() OVER (PARTITION BY notice ORDER BY base) AS block_no,
       printf('%d.%d.%d.%d/%d', base >> 24, (base >> 16) % 256, (base >> 8) % 256, base % 256,
              32 - bits) AS cidr,
       1::BIGINT << bits AS addresses,
       min("timestamp") AS first_evidence, max("timestamp") AS last_evidence,
       count(DISTINCT ko_timestamp) AS kickoffs, sum(piracy_gigabits) AS piracy_gigabits
FROM evidence JOIN placed USING (notice, number)
GROUP BY notice, season, game_week, asn, base, bits
"""
