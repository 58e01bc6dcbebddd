"""DuckDB SQL equivalent of :func:`flowsurge.queries.sketches.approx_heavy_sources`."""

from flowsurge.queries.common_sql import FLOWS

APPROX_HEAVY_SOURCES = f"""
SELECT flow_date AS bf_date, source AS ip, sum(in_bytes)::BIGINT AS estimated_bytes,
       (sum(sum(in_bytes)) OVER (PARTITION BY flow_date))::BIGINT AS day_bytes
FROM ({FLOWS})
WHERE source IS NOT NULL AND flow_date IS NOT NULL
GROUP BY flow_date, source
QUALIFY day_bytes > 0 AND estimated_bytes >= day_bytes / 1000
"""
