"""DuckDB SQL equivalents of the queries in :mod:`flowsurge.queries.rollup`."""

from flowsurge.queries.common_sql import (
    FLOW_COLUMNS,
    FLOWS,
    FROM_ANALYSED_NETWORK,
    INGESTED_ON_TIME,
    SCALED_FLOWS,
)

ELIGIBLE_FLOWS = f"""
SELECT *, flow_date AS bf_date, bucket::TIME::VARCHAR AS bf_time, src_asn AS asn, source AS ip
FROM ({SCALED_FLOWS})
WHERE {INGESTED_ON_TIME} AND {FROM_ANALYSED_NETWORK} AND contains(source, '.')
"""

SOURCE_RATES = f"""
SELECT bf_date, bf_time, asn, ip, sum(gigabits) / 300 AS gbps
FROM ({ELIGIBLE_FLOWS})
GROUP BY ALL
"""

RATES_WITH_DAY_TOTAL = f"""
SELECT *, sum(gbps) OVER (PARTITION BY bf_date, asn, ip) AS gbps_day FROM ({SOURCE_RATES})
"""

DAILY_IP_TRAFFIC = f"SELECT * FROM ({RATES_WITH_DAY_TOTAL}) WHERE gbps_day > 1"

SOURCE_DAY_TOTALS = f"""
SELECT bf_date, asn, ip, count(*) AS buckets, sum(gbps) AS gbps_day, max(gbps) AS peak_gbps,
       coalesce(sum(gbps) > 1, false) AS heavy
FROM ({SOURCE_RATES})
GROUP BY ALL
"""

MERGE_LATE_FLOWS = f"""
SELECT bf_date, bf_time, asn, ip,
       sum(gigabits) / 300 AS gbps,
       sum(gigabits) FILTER (partition_date = bf_date) / 300 AS first_gbps,
       CASE WHEN min(partition_date) > bf_date THEN 'inserted'
            WHEN max(partition_date) > bf_date THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ({ELIGIBLE_FLOWS})
GROUP BY bf_date, bf_time, asn, ip
"""

SORTED_TRAFFIC_EXPORT = f"""
SELECT row_number() OVER (ORDER BY bf_date, ip, bf_time, asn) AS position, *
FROM ({DAILY_IP_TRAFFIC})
"""

SCAN_FLOW_PARTITIONS = f"""
SELECT {FLOW_COLUMNS} FROM ({FLOWS}) WHERE partition_date BETWEEN '2021-04-12' AND '2021-04-13'
"""

QUERY_FLOWS_BY_PARAMETERS = f"""
SELECT ipv4_src_addr AS ip, count(*) AS flow_count,
       coalesce(sum(in_bytes), 0)::BIGINT AS sampled_bytes,
       min(first_switched) AS first_seen, max(first_switched) AS last_seen
FROM ({FLOWS})
WHERE first_switched >= '2021-04-12 16:30:00' AND first_switched < '2021-04-12 19:50:00'
GROUP BY ALL
"""
