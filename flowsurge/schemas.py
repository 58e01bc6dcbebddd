"""Schemas for the input tables and the tables shared between jobs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INTEGER = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the base schemas' fields, followed by ``columns`` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


FLOWS = schema(
    first_switched=TIMESTAMP,
    ipv4_src_addr=STRING,
    ipv6_src_addr=STRING,
    src_asn=LONG,
    in_bytes=LONG,
    exporter_ipv4_address=STRING,
    partition_date=DATE,
)
# Flows have no unique ID, so the deduplication key is every column except the ingestion date.
FLOW_RECORD = [name for name in FLOWS.names if name != "partition_date"]

BUCKET_SCALE = schema(time=TIMESTAMP, scale=DOUBLE)
SUSPECT_ASN = schema(asn=LONG, name=STRING, analyse=LONG, is_pl2020=BOOLEAN)
ROUTERS = schema(ip=STRING, is_pt=BOOLEAN)
VPN_IPS = schema(ip=STRING, is_vpn_datacenter=BOOLEAN, vpn_service_name=STRING)
SEASON_FIXTURES = schema(season=STRING, date=DATE, ko_time=STRING)
MATCH_CALENDAR = schema(
    season=STRING, game_week=LONG, match_time_utc=TIMESTAMP, type=STRING
)
IP_VERDICTS = schema(
    verdict_id=LONG, ko_timestamp=TIMESTAMP, ip=STRING, is_restream=BOOLEAN
)
IP_LIST_LINES = schema(file_name=STRING, uploaded_at=TIMESTAMP, line=STRING)

UPLOADS = schema(file_name=STRING, uploaded_at=TIMESTAMP, ko_timestamp=TIMESTAMP)
LISTED = schema(ko_timestamp=TIMESTAMP, ip=STRING)
IP_TRAFFIC = schema(
    bf_date=DATE, bf_time=STRING, asn=LONG, ip=STRING, gbps=DOUBLE, gbps_day=DOUBLE
)
DETECTIONS = schema(LISTED, rising_slots=LONG, rank=LONG)
IP_ATTRIBUTES = schema(
    asn=LONG, as_name=STRING, analyse=LONG, vpn=BOOLEAN, vpn_name=STRING
)
REPORT = schema(
    schema(ip=STRING),
    IP_ATTRIBUTES,
    season=STRING,
    game_week=LONG,
    ko_timestamp=TIMESTAMP,
    timestamp=TIMESTAMP,
    gigabits=DOUBLE,
    piracy_gigabits=DOUBLE,
    gbps=DOUBLE,
    piracy_gbps=DOUBLE,
)
NOTICE_BLOCKS = schema(
    season=STRING,
    game_week=LONG,
    asn=LONG,
    as_name=STRING,
    block_no=LONG,
    cidr=STRING,
    addresses=LONG,
    first_evidence=TIMESTAMP,
    last_evidence=TIMESTAMP,
    kickoffs=LONG,
    piracy_gigabits=DOUBLE,
)
