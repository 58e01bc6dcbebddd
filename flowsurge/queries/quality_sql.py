"""DuckDB SQL equivalents of the queries in :mod:`flowsurge.queries.quality`."""

from flowsurge.queries.common_sql import (
    BUCKET_SCALE,
    FLOWS,
    FROM_ANALYSED_NETWORK,
    FROM_FLAGGED_ROUTER,
    SEASON_KICKOFFS,
)

FLOW_TOTALS = (
    "count(*) AS flow_count, coalesce(sum(in_bytes), 0)::BIGINT AS sampled_bytes"
)

FLOW_FILTER_FUNNEL = f"""
SELECT partition_date,
       CASE WHEN first_switched IS NULL THEN 'no_time'
            WHEN partition_date < flow_date THEN 'early'
            WHEN partition_date > flow_date + 1 THEN 'too_late'
            WHEN ({FROM_FLAGGED_ROUTER}) IS NOT TRUE THEN 'router'
            WHEN ({FROM_ANALYSED_NETWORK}) IS NOT TRUE THEN 'network'
            WHEN contains(source, '.') IS NOT TRUE THEN 'address'
            WHEN (bucket IN (SELECT bucket FROM ({BUCKET_SCALE}))) IS NOT TRUE THEN 'no_scale'
            ELSE 'kept' END AS outcome,
       {FLOW_TOTALS}
FROM ({FLOWS})
GROUP BY ALL
"""

INGESTION_LATENESS = f"""
WITH deliveries AS (
    SELECT exporter_ipv4_address AS exporter, in_bytes,
           (partition_date - flow_date)::INT AS lag_days,
           row_number() OVER (PARTITION BY first_switched, ipv4_src_addr, ipv6_src_addr, src_asn,
                                           in_bytes, exporter_ipv4_address
                              ORDER BY partition_date) AS delivery
    FROM ({FLOWS})
)
SELECT exporter, lag_days, {FLOW_TOTALS},
       count(*) / sum(count(*)) OVER (PARTITION BY exporter) AS share,
       count(*) FILTER (delivery > 1) AS redelivered
FROM deliveries
GROUP BY exporter, lag_days
"""

SCALE_GAPS = f"""
SELECT bucket AS bucket_start,
       CASE WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'repeated'
            ELSE 'null_factor' END AS problem,
       coalesce(n, 0) AS scale_rows, flow_count, sampled_bytes
FROM (SELECT bucket, {FLOW_TOTALS} FROM ({FLOWS}) WHERE bucket IS NOT NULL GROUP BY ALL)
LEFT JOIN (
    SELECT bucket, count(*) AS n, count(scale) AS factors FROM ({BUCKET_SCALE}) GROUP BY ALL
) USING (bucket)
WHERE (n = 1 AND factors = 1) IS NOT TRUE
"""


def duplicate_keys(table: str, key: str, flow_key: str) -> str:
    """Return SQL that finds duplicate keys in a lookup table and totals the matching flows."""
    return f"""
    SELECT '{table}' AS lookup, {key}::VARCHAR AS lookup_key, row_count, variants,
           count({flow_key}) AS flow_count, coalesce(sum(in_bytes), 0)::BIGINT AS sampled_bytes
    FROM (
        SELECT {key}, count(*) AS row_count, count(DISTINCT t) AS variants
        FROM {table} t WHERE {key} IS NOT NULL GROUP BY ALL HAVING row_count > 1
    )
    LEFT JOIN flows ON {flow_key} = {key}
    GROUP BY ALL
    """


REPEATED_LOOKUP_KEYS = f"""
{duplicate_keys("suspect_asn", "asn", "src_asn")}
UNION ALL
{duplicate_keys("vpn_ips", "ip", "ipv4_src_addr")}
"""

EXPORTER_SILENCES = f"""
WITH occupied AS (
    SELECT DISTINCT exporter_ipv4_address AS exporter, bucket
    FROM ({FLOWS}) WHERE bucket IS NOT NULL AND {FROM_FLAGGED_ROUTER}
), gaps AS (
    SELECT exporter, bucket + INTERVAL 5 MINUTE AS silent_from,
           lead(bucket) OVER (PARTITION BY exporter ORDER BY bucket) AS resumed_at
    FROM occupied
)
SELECT *, date_diff('minute', silent_from, resumed_at) // 5 AS buckets,
       (SELECT count(*) FROM ({SEASON_KICKOFFS})
        WHERE ko_timestamp - INTERVAL 90 MINUTE < resumed_at
          AND ko_timestamp + INTERVAL 110 MINUTE > silent_from) AS kickoffs_hit
FROM gaps
WHERE buckets >= 6
"""

FILL_MISSING_ASN = f"""
WITH located AS ({FLOWS}), donors AS (
    SELECT source, first_switched, max(src_asn) AS asn FROM located
    WHERE src_asn IS NOT NULL AND first_switched IS NOT NULL GROUP BY ALL
)
SELECT f.first_switched, f.source AS ip, in_bytes, exporter_ipv4_address, partition_date,
       coalesce(earlier.asn, later.asn) AS filled_asn,
       CASE WHEN earlier.asn IS NOT NULL THEN 'earlier' WHEN later.asn IS NOT NULL THEN 'later'
            ELSE 'none' END AS filled_from
FROM (FROM located WHERE src_asn IS NULL) f
ASOF LEFT JOIN donors earlier
  ON f.source = earlier.source AND f.first_switched >= earlier.first_switched
ASOF LEFT JOIN donors later ON f.source = later.source AND f.first_switched < later.first_switched
"""
