"""Shared SQL fragments. All timestamps are converted to timezone-naive UTC before use."""

FLOWS = """
SELECT *,
       first_switched::DATE AS flow_date,
       time_bucket(INTERVAL 5 MINUTE, first_switched) AS bucket,
       CASE WHEN ipv6_src_addr = '::' THEN ipv4_src_addr ELSE ipv6_src_addr END AS source
FROM (SELECT * REPLACE (timezone('UTC', first_switched) AS first_switched) FROM flows)
"""

FLOW_COLUMNS = """
first_switched, ipv4_src_addr, ipv6_src_addr, src_asn, in_bytes, exporter_ipv4_address,
partition_date
"""

INGESTED_ON_TIME = "partition_date - flow_date IN (0, 1)"
FROM_FLAGGED_ROUTER = "exporter_ipv4_address IN (SELECT ip FROM routers WHERE is_pt)"
FROM_ANALYSED_NETWORK = 'src_asn IN (SELECT asn FROM suspect_asn WHERE "analyse" = 1)'

BUCKET_SCALE = "SELECT timezone('UTC', time) AS bucket, scale FROM bucket_scale"

SCALED_FLOWS = f"""
SELECT *, in_bytes::DOUBLE * 10000 * scale * 8 / 1e9 AS gigabits
FROM ({FLOWS}) JOIN ({BUCKET_SCALE}) USING (bucket)
WHERE {FROM_FLAGGED_ROUTER}
"""

SEASON_KICKOFFS = """
SELECT *, ko_timestamp::DATE AS bf_date, 12 * hour(ko_timestamp) + minute(ko_timestamp) // 5 AS k
FROM (
    SELECT DISTINCT date + try_cast(ko_time[1:5] AS TIME) AS ko_timestamp
    FROM season_fixtures
    WHERE season = '2020-2021' AND date IS NOT NULL
      AND regexp_full_match(ko_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
"""

VERDICTS = (
    "SELECT * REPLACE (timezone('UTC', ko_timestamp) AS ko_timestamp) FROM ip_verdicts"
)

SLOT_OF_BF_TIME = "(12 * bf_time[1:2]::INT + bf_time[4:5]::INT // 5)"
TIME_OF_SLOT = "(TIME '00:00:00' + to_minutes(5 * slot))::VARCHAR"


def in_kickoff_window(timestamp_expr: str, start: int, end: int) -> str:
    """Build a SQL predicate for a timestamp within ``[start, end)`` minutes of ``ko_timestamp``."""
    return (
        f"({timestamp_expr} >= ko_timestamp + to_minutes({start})"
        f" AND {timestamp_expr} < ko_timestamp + to_minutes({end}))"
    )
