"""DuckDB SQL equivalents of the queries in :mod:`flowsurge.queries.networks`."""

from flowsurge.queries.common_sql import (
    FLOWS,
    FROM_ANALYSED_NETWORK,
    SCALED_FLOWS,
    SEASON_KICKOFFS,
    in_kickoff_window,
)
from flowsurge.queries.report_sql import above_noise

NETWORK_PEAK_RATES = f"""
WITH rates AS (
    SELECT flow_date AS bf_date, src_asn AS asn, bucket, coalesce(sum(gigabits), 0) / 300 AS gbps
    FROM ({SCALED_FLOWS}) GROUP BY ALL
), days AS (
    SELECT bf_date, asn, count(*) AS active_buckets,
           list_sort(list_resize(list(gbps), 288, 0)) AS ordered
    FROM rates GROUP BY ALL
)
SELECT bf_date, asn, active_buckets, list_avg(ordered) AS mean_gbps, ordered[274] AS p95_gbps,
       ordered[288] AS peak_gbps
FROM days
"""

NETWORK_NORMAL_LEVELS = """
WITH RECURSIVE sums AS (
    SELECT asn, sum(coalesce(gbps, 0)) AS gbps FROM traffic_export GROUP BY asn, bf_date, bf_time
), passes AS (
    SELECT asn, list(gbps) AS kept FROM sums GROUP BY asn
    UNION ALL
    SELECT asn, [gbps FOR gbps IN kept IF gbps <= bound]
    FROM (
        SELECT *, list_avg(kept) + 3 * list_aggregate(kept, 'stddev_pop') + 1e-9 AS bound
        FROM passes
    )
    WHERE list_max(kept) > bound
), outcomes AS (
    SELECT asn, max(len(kept)) AS buckets, arg_min(kept, len(kept)) AS kept FROM passes GROUP BY asn
)
SELECT asn, buckets, buckets - len(kept) AS discarded, list_avg(kept) AS normal_gbps,
       round(list_aggregate(kept, 'stddev_pop'), 9) AS spread_gbps
FROM outcomes
"""

UNANALYSED_BUCKETS = f"""
SELECT ko_timestamp, src_asn AS asn, bucket AS "timestamp", coalesce(sum(gigabits), 0) AS gigabits
FROM ({SCALED_FLOWS}) JOIN ({SEASON_KICKOFFS}) ON {in_kickoff_window("bucket", -90, 110)}
WHERE src_asn IS NOT NULL AND ({FROM_ANALYSED_NETWORK}) IS NOT TRUE
GROUP BY ALL
"""

UNANALYSED_NETWORK_UPLIFT = f"""
SELECT ko_timestamp, asn, sum(gigabits) AS match_gigabits, noise_gigabits,
       sum(piracy_gigabits) AS excess_gigabits
FROM ({above_noise(UNANALYSED_BUCKETS, "asn")})
GROUP BY ALL
"""

ADDRESS_NETWORK_HISTORY = f"""
WITH daily AS (
    SELECT source AS ip, flow_date, src_asn AS asn
    FROM ({FLOWS})
    WHERE source IS NOT NULL AND src_asn IS NOT NULL AND flow_date IS NOT NULL
    GROUP BY source, flow_date, src_asn
    QUALIFY row_number() OVER (PARTITION BY ip, flow_date ORDER BY count(*) DESC, asn DESC) = 1
), runs AS (
    SELECT *, rank() OVER (PARTITION BY ip ORDER BY flow_date)
              - rank() OVER (PARTITION BY ip, asn ORDER BY flow_date) AS run
    FROM daily
)
SELECT ip, min(flow_date) AS valid_from,
       lead(min(flow_date)) OVER (PARTITION BY ip ORDER BY min(flow_date)) AS valid_to,
       asn, count(*) AS days_seen
FROM runs GROUP BY ip, asn, run
"""
