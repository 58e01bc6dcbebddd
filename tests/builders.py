"""Builders for small test inputs. All IP addresses, networks and names are fictitious."""

from datetime import UTC, date, datetime, time, timedelta
from time import sleep

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsurge import schemas
from flowsurge.session import create_control_df, collect_control_rows
from flowsurge.sources.warehouse import Warehouse

DAY = date(2021, 4, 12)
SEASON = "2020-2021"
ROUTER, IDLE_ROUTER = "192.0.2.1", "192.0.2.2"
NETWORK = 64512
OTHER_NETWORK = 64513
UNANALYSED_NETWORK = 64520
A, B, C, D = (f"198.51.100.{host}" for host in (1, 2, 3, 4))
# At scale 1 these sampled bytes extrapolate to 300 gigabits, which is 1 Gbps for one bucket.
ONE_GBPS_BYTES = 3_750_000
# Valid list file names whose kick-offs or windows fall outside Python's datetime range.
BOUNDARY_FILE_NAMES = [
    "ips_00010101_0000_+0100.csv",
    "ips_99991231_2359_UTC.csv",
    "ips_99991231_2359_-0100.csv",
]
INVALID_FILE_NAMES = [
    "ips_20210412_1900_+01:00.csv",
    "_draft.csv",
    ".partial",
    "a {b,c} [1]*%20.gz",
]
EDGE_CASE_FILE_NAMES = BOUNDARY_FILE_NAMES + INVALID_FILE_NAMES


def day(offset: int = 0) -> date:
    return DAY + timedelta(offset)


def at(clock: str, offset: int = 0) -> datetime:
    return datetime.combine(day(offset), time.fromisoformat(clock), UTC)


def slot_time(slot: int) -> str:
    return f"{slot // 12:02}:{slot % 12 * 5:02}:00"


KICKOFF = at("18:00")


def make_df(rows, schema: StructType | str) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_control_df(SparkSession.active(), rows, struct_type)


def collect_sorted_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with doubles rounded to 9 places."""
    rows = collect_control_rows(df.select(*columns) if columns else df)
    rounded = [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    ]
    return sorted(
        rounded, key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate(expression: Column, schema: str, *rows) -> list:
    """Evaluate an expression on each row and return the values in order."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in collect_control_rows(
            make_df(tuples, schema).select(expression.alias("value"))
        )
    ]


def make_flow(
    event_time, ip=A, size=ONE_GBPS_BYTES, asn=NETWORK, router=ROUTER, late=0, ipv6="::"
) -> tuple:
    ingestion_date = (event_time.date() if event_time else DAY) + timedelta(late)
    return event_time, ip, ipv6, asn, size, router, ingestion_date


def flows(rows) -> DataFrame:
    return make_df(rows, schemas.FLOWS)


def make_surge_flows(
    kickoff: datetime = KICKOFF, ip: str = A, **overrides
) -> list[tuple]:
    """Build flows that keep an IP at 1 Gbps for the 22 buckets of a match."""
    return [
        make_flow(kickoff + timedelta(minutes=5 * n), ip, **overrides)
        for n in range(22)
    ]


def rates(
    ip: str, slots, offset: int = 0, asn: int = NETWORK, total: float = 9.0
) -> list[tuple]:
    """Build rollup rows from a slot-to-rate mapping, or from an iterable of slots at 1 Gbps."""
    gbps_by_slot = slots if isinstance(slots, dict) else dict.fromkeys(slots, 1.0)
    return [
        (day(offset), slot_time(slot), asn, ip, gbps, total)
        for slot, gbps in gbps_by_slot.items()
    ]


def traffic(rows) -> DataFrame:
    return make_df(rows, schemas.IP_TRAFFIC)


def kickoffs(*timestamps: datetime) -> DataFrame:
    return make_df([(timestamp,) for timestamp in timestamps], "ko_timestamp timestamp")


def listed(ips_by_kickoff: dict) -> DataFrame:
    return make_df(
        [(ko, ip) for ko, ips in ips_by_kickoff.items() for ip in ips], schemas.LISTED
    )


def make_list_file_name(kickoff: datetime) -> str:
    return f"ips_{kickoff:%Y%m%d_%H%M}_UTC.csv"


def make_list_lines(*uploads) -> DataFrame:
    """Build IP list lines from ``(file_name, uploaded_at, ips)`` tuples."""
    rows = [
        (file_name, uploaded_at, line)
        for file_name, uploaded_at, ips in uploads
        for line in ["ip", *ips]
    ]
    return make_df(rows, schemas.IP_LIST_LINES)


def warehouse(flow_rows=(), matches=(KICKOFF,), **overrides) -> Warehouse:
    """Build a warehouse with default lookups: scale 1 per bucket and game week 31 per match."""
    buckets = [at("00:00", -1) + timedelta(minutes=5 * n) for n in range(288 * 9)]
    rows_by_table = {
        "flows": flow_rows,
        "bucket_scale": [(bucket, 1.0) for bucket in buckets],
        "suspect_asn": [
            (NETWORK, "First Net", 1, True),
            (OTHER_NETWORK, "Other Net", 1, False),
            (UNANALYSED_NETWORK, "Plain Net", 0, None),
        ],
        "routers": [(ROUTER, True), (IDLE_ROUTER, False)],
        "vpn_ips": [],
        "season_fixtures": [(SEASON, ko.date(), f"{ko:%H:%M:%S}") for ko in matches],
        "match_calendar": [(SEASON, 31, ko, "PL") for ko in matches],
        **overrides,
    }
    stub_warehouse = Warehouse(SparkSession.active(), "unused")
    for name, rows in rows_by_table.items():
        setattr(stub_warehouse, name, make_df(rows, getattr(schemas, name.upper())))
    return stub_warehouse


def require_incremental_writes(df: DataFrame, folder, min_files: int) -> DataFrame:
    """Run ``df`` through one task that fails unless ``min_files`` files exist before it finishes.

    About ten thousand rows are needed to flush the first ones through the intermediate buffers.
    """

    def yield_then_wait_for_files(batches):
        yield from batches
        for _ in range(300):
            if len(list(folder.rglob("*.parquet"))) >= min_files:
                return
            sleep(0.1)
        raise TimeoutError("The rows are being held back")

    return df.coalesce(1).mapInArrow(yield_then_wait_for_files, df.schema)


def files_in(folder) -> set:
    """List Parquet files recursively. Spark never reuses file names, so rewrites are detectable."""
    return set(folder.rglob("*.parquet"))
