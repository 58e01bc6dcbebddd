"""Ad hoc queries against catalog tables, using bound parameters to prevent SQL injection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowsurge.periods import as_utc

SOURCES_IN_PERIOD = """
SELECT ipv4_src_addr AS ip,
       count(*) AS flow_count,
       coalesce(sum(in_bytes), 0) AS sampled_bytes,
       min(first_switched) AS first_seen,
       max(first_switched) AS last_seen
FROM IDENTIFIER(:table)
WHERE first_switched >= :analysis_start AND first_switched < :analysis_end
GROUP BY ipv4_src_addr
"""


def query_tables(spark: SparkSession, sql: str, **parameters: object) -> DataFrame:
    """Run parameterised Spark SQL, with ``:name`` for values and ``IDENTIFIER(:name)`` for tables.

    Raises:
        ValueError: If a parameter is ``None``, which would silently match no rows.
        pyspark.errors.AnalysisException: If a table is not found or a parameter marker is unbound.
    """
    null_params = [name for name, value in parameters.items() if value is None]
    if null_params:
        raise ValueError(f"Parameters without a value: {', '.join(null_params)}")
    sql_args = {
        name: as_utc(value) if isinstance(value, datetime) else value
        for name, value in parameters.items()
    }
    return spark.sql(sql, args=sql_args)


def sources_in_period(
    spark: SparkSession, table: str, analysis_start: datetime, analysis_end: datetime
) -> DataFrame:
    """Aggregate a flow table by source IPv4 address over ``[analysis_start, analysis_end)``."""
    period_params = {"analysis_start": analysis_start, "analysis_end": analysis_end}
    return query_tables(spark, SOURCES_IN_PERIOD, table=table, **period_params)
