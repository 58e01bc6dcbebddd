"""Access to the input tables in a warehouse directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsurge import schemas
from flowsurge.sources.tables import read_parquet


class Warehouse:
    """The input tables, each a Parquet file or directory named ``<table>.parquet``.

    Tables are loaded lazily, so only those that a job reads have to exist. To load a table from
    another source, such as a catalog, assign its DataFrame to the attribute.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def flows(self) -> DataFrame:
        """Sampled flow records."""
        return self._read("flows", schemas.FLOWS)

    @cached_property
    def bucket_scale(self) -> DataFrame:
        """Scale factors that extrapolate each bucket's traffic to all providers."""
        return self._read("bucket_scale", schemas.BUCKET_SCALE)

    @cached_property
    def suspect_asn(self) -> DataFrame:
        """Monitored networks, by ASN."""
        return self._read("suspect_asn", schemas.SUSPECT_ASN)

    @cached_property
    def routers(self) -> DataFrame:
        """Flow exporters, with a flag for whether their flows are included."""
        return self._read("routers", schemas.ROUTERS)

    @cached_property
    def vpn_ips(self) -> DataFrame:
        """IP addresses of VPN services."""
        return self._read("vpn_ips", schemas.VPN_IPS)

    @cached_property
    def season_fixtures(self) -> DataFrame:
        """League matches with their date and kick-off time."""
        return self._read("season_fixtures", schemas.SEASON_FIXTURES)

    @cached_property
    def match_calendar(self) -> DataFrame:
        """Matches of every competition with their game week."""
        return self._read("match_calendar", schemas.MATCH_CALENDAR)

    @cached_property
    def ip_list_lines(self) -> DataFrame:
        """Raw lines of every uploaded IP list."""
        return self._read("ip_list_lines", schemas.IP_LIST_LINES)

    @cached_property
    def traffic_export(self) -> DataFrame:
        """Archived five-minute rates."""
        return self._read("traffic_export", schemas.IP_TRAFFIC)

    @cached_property
    def ip_verdicts(self) -> DataFrame:
        """Analyst verdicts by IP and kick-off."""
        return self._read("ip_verdicts", schemas.IP_VERDICTS)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/{table_name}.parquet", schema)
