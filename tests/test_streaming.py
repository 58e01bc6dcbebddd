import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.operators.live import live_surge_alerts
from flowsurge.operators.series import ip_series
from flowsurge.streaming.dedup import FlowDeduplicator
from flowsurge.streaming.detection import DailyDetection, LiveSurgeAlerts
from flowsurge.streaming.inbox import ReportInbox
from flowsurge.streaming.job import read_parquet_stream, monitor_query
from flowsurge.streaming.match_excess import MatchExcess
from flowsurge.streaming.rates import (
    BucketRates,
    HeavyHitterAlerts,
    ScaledNetworkTraffic,
)
from flowsurge.streaming.sessions import SourceSessions
from tests.builders import (
    EDGE_CASE_FILE_NAMES,
    DAY,
    KICKOFF,
    NETWORK,
    ONE_GBPS_BYTES,
    A,
    B,
    C,
    D,
    at,
    day,
    files_in,
    make_flow,
    make_df,
    kickoffs,
    make_list_file_name,
    listed,
    rates,
    collect_sorted_rows,
    slot_time,
    traffic,
    warehouse,
)

NOON = at("12:00")
STATE_PARTITIONS = 2
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


class StreamJobHarness:
    """Feed input batches to a streaming job, restarting it from its checkpoint each time."""

    def __init__(self, job, *input_schemas):
        self.job = job
        self.inputs = {
            f"{job.folder}/input-{n}": schema for n, schema in enumerate(input_schemas)
        }

    def deliver(self, *input_batches):
        """Append each batch to its input, run the job and return the total state row count."""
        for rows, (path, schema) in zip(input_batches, self.inputs.items()):
            make_df(rows, schema).coalesce(1).write.mode("append").parquet(path)
        streams = [
            read_parquet_stream(self.job.spark, *source)
            for source in self.inputs.items()
        ]
        query = self.job.start(*streams, state_partitions=STATE_PARTITIONS)
        self.too_late = monitor_query(query)
        self.states = query.lastProgress.stateOperators
        return sum(state.numRowsTotal for state in self.states)

    def deliver_with_crash(self, *input_batches):
        """Fail the job between writing and committing the batch, then restart to replay it."""
        crash_after_storing(self.job, lambda: self.deliver(*input_batches))
        self.deliver()


def crash_after_storing(job, run_job):
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("machine lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "store", store_and_fail)
        with pytest.raises(StreamingQueryException, match="machine lost"):
            run_job()


def test_rates_accept_flows_within_two_day_watermark_then_evict_state(
    spark, tmp_path, caplog
):
    job = BucketRates(spark, str(tmp_path), warehouse())
    harness = StreamJobHarness(job, schemas.FLOWS)
    future_dated_flow = make_flow(at("12:00", 6), late=-5)
    harness.deliver(
        [make_flow(at("00:00")), make_flow(at("23:59:59.999", 1)), future_dated_flow]
    )
    harness.deliver_with_crash(
        [make_flow(at("00:00"), late=1), make_flow(at("00:00"), late=2)]
    )
    assert collect_sorted_rows(job.result(), "bucket_start", "gbps") == [
        (at("00:00"), 2),
        (at("23:55", 1), 1),
    ]

    assert harness.deliver([make_flow(at("12:00", 5))]) == 3
    assert harness.deliver([make_flow(at("12:00", 5))]) == 1
    assert job.result().count() == 3
    finalized_df = spark.read.parquet(job.table.path)
    assert collect_sorted_rows(finalized_df, "bucket_start", "gbps") == [
        (at("00:00"), 2),
        (at("23:55", 1), 1),
    ]
    assert [state.numShufflePartitions for state in harness.states] == [
        STATE_PARTITIONS
    ]

    harness.deliver([make_flow(at("00:00"))])
    assert harness.too_late == 1 and "released" in caplog.text


def test_late_flow_moves_alert_earlier_without_duplicating_it(spark, tmp_path):
    job = HeavyHitterAlerts(spark, str(tmp_path), warehouse())
    harness = StreamJobHarness(job, schemas.FLOWS)
    harness.deliver(
        [
            make_flow(NOON),
            make_flow(KICKOFF),
            make_flow(NOON, B),
            make_flow(at("01:00"), size=None),
        ]
    )
    assert collect_sorted_rows(job.result()) == [(DAY, NETWORK, A, KICKOFF, 2.0)]
    harness.deliver_with_crash(
        [make_flow(at("06:00"), size=ONE_GBPS_BYTES // 2, late=1)]
    )
    assert collect_sorted_rows(job.result()) == [(DAY, NETWORK, A, NOON, 1.5)]

    assert harness.deliver([make_flow(at("12:00", 5), C)]) == 3
    assert [state.numRowsUpdated for state in harness.states] == [1]
    assert collect_sorted_rows(job.table.read()) == [(DAY, NETWORK, A, NOON, 1.5)]
    assert harness.deliver([make_flow(at("12:00", 5), C)]) == 1


def test_large_batch_is_split_into_partitions_regardless_of_core_count(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.minPartitionNum": "1"})
    # Pad each of the three files to about 5 MB with a dummy column outside the read schema.
    padded_df = make_df([make_flow(NOON)], schemas.FLOWS).withColumn(
        "pad", F.repeat(F.lit("x"), 5_000_000)
    )
    for _ in range(3):
        padded_df.write.parquet(f"{tmp_path}/input", mode="append", compression="none")
    marker_dir = tmp_path / "tasks"
    marker_dir.mkdir()

    @F.udf("boolean")
    def record_partition(partition_id):
        (marker_dir / str(partition_id)).touch()
        return True

    stream_df = read_parquet_stream(spark, f"{tmp_path}/input", schemas.FLOWS)
    job = HeavyHitterAlerts(spark, str(tmp_path), warehouse())
    job.run(
        stream_df.filter(record_partition(F.spark_partition_id())),
        state_partitions=STATE_PARTITIONS,
    )
    assert len(list(marker_dir.iterdir())) == 3
    assert collect_sorted_rows(job.result()) == [(DAY, NETWORK, A, NOON, 3.0)]


def test_flows_join_scale_factors_regardless_of_arrival_order(spark, tmp_path):
    job = ScaledNetworkTraffic(spark, str(tmp_path))
    harness = StreamJobHarness(job, schemas.FLOWS, schemas.BUCKET_SCALE)
    harness.deliver(
        [make_flow(NOON, asn=None)], [(KICKOFF, 2.0), (at("12:01"), 9.0), (None, 9.0)]
    )
    assert job.result().isEmpty()
    harness.deliver_with_crash(
        [make_flow(KICKOFF, late=1), make_flow(NOON, asn=None, size=None)],
        [(NOON, 1.0), (NOON, 3.0)],
    )
    assert collect_sorted_rows(job.result()) == [
        (NOON, None, 4, 1200.0),
        (KICKOFF, NETWORK, 1, 600.0),
    ]

    later_batches = [make_flow(at("12:00", 5))], [(at("12:00", 5), 1.0)]
    harness.deliver(*later_batches)
    assert harness.deliver(*later_batches) == 2
    assert collect_sorted_rows(spark.read.parquet(job.table.path), "pairs") == [
        (1,),
        (4,),
    ]


def test_late_baseline_flow_updates_excess(spark, tmp_path):
    job = MatchExcess(spark, str(tmp_path), listed({KICKOFF: [A, B]}), warehouse())
    harness = StreamJobHarness(job, schemas.FLOWS)
    harness.deliver(
        [
            make_flow(KICKOFF),
            make_flow(at("18:05"), size=None),
            make_flow(at("17:00"), B),
        ]
    )
    assert collect_sorted_rows(job.result()) == [(KICKOFF, A, 2, 300.0, 0.0, 300.0)]
    harness.deliver_with_crash([make_flow(at("17:00")), make_flow(KICKOFF)])
    assert collect_sorted_rows(job.result()) == [(KICKOFF, A, 2, 600.0, 25.0, 575.0)]


def test_deduplicates_redelivered_records_and_evicts_expired_state(spark, tmp_path):
    job = FlowDeduplicator(spark, str(tmp_path))
    harness = StreamJobHarness(job, schemas.FLOWS)
    midnight_flow = make_flow(at("00:00"), asn=None)
    near_duplicate = make_flow(at("00:00:00.000001"), asn=None)
    latest_flow = make_flow(at("23:59:59.999999", 1))
    harness.deliver(
        [
            make_flow(NOON, late=1),
            make_flow(NOON),
            make_flow(NOON),
            midnight_flow,
            latest_flow,
            make_flow(None),
        ]
    )
    harness.deliver_with_crash(
        [make_flow(at("00:00"), asn=None, late=1), near_duplicate]
    )
    assert collect_sorted_rows(job.result()) == [
        midnight_flow,
        near_duplicate,
        make_flow(NOON),
        latest_flow,
    ]
    assert job.log.keys() == [DAY, day(1)]

    harness.deliver([make_flow(at("12:00", 5))])
    assert harness.deliver([make_flow(at("12:00", 5))]) == 1
    assert job.result().count() == 5


def test_backlog_processing_does_not_cache_state_between_batches(
    spark, tmp_path, settings
):
    settings(
        {"spark.sql.streaming.stateStore.providerClass": HDFS_STATE_STORE_PROVIDER}
    )
    for rows in ([make_flow(NOON)], [make_flow(NOON), make_flow(NOON, B)]):
        make_df(rows, schemas.FLOWS).coalesce(1).write.parquet(
            f"{tmp_path}/input", mode="append"
        )
    job = FlowDeduplicator(spark, str(tmp_path))
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/input", schemas.FLOWS, files_per_batch=1
    )
    query = job.start(stream_df, state_partitions=STATE_PARTITIONS)
    monitor_query(query)
    (state,) = query.lastProgress.stateOperators
    assert state.customMetrics["loadedMapCacheMissCount"] == STATE_PARTITIONS
    assert collect_sorted_rows(job.result()) == [make_flow(NOON), make_flow(NOON, B)]


def test_late_flow_merges_two_sessions_across_midnight(spark, tmp_path):
    job = SourceSessions(spark, str(tmp_path))
    harness = StreamJobHarness(job, schemas.FLOWS)
    before_midnight = at("23:30")
    after_midnight = at("00:30", 1)
    after_gap = at("01:00:00.000001", 1)
    midday_flows = [make_flow(NOON, B, 1), make_flow(at("12:20"), B, 1)]
    harness.deliver(
        [make_flow(ts, size=1) for ts in (before_midnight, after_midnight, after_gap)]
        + midday_flows
    )
    assert job.result().count() == 4
    harness.deliver_with_crash(
        [make_flow(at("00:00", 1), size=None), make_flow(at("12:10"), B, 1, late=1)]
    )
    harness.deliver([make_flow(None)])
    expected = [
        (A, before_midnight, after_midnight, 3, 2),
        (A, after_gap, after_gap, 1, 1),
        (B, NOON, at("12:20"), 3, 3),
    ]
    assert collect_sorted_rows(job.result()) == expected

    later_ts = at("12:00", 5)
    harness.deliver([make_flow(later_ts, C, None)])
    assert harness.deliver([make_flow(later_ts, C, None)]) == 1
    assert collect_sorted_rows(job.result()) == [
        *expected,
        (C, later_ts, later_ts, 2, 0),
    ]


def test_single_file_with_hot_key_is_sorted_in_parallel(spark, tmp_path, capsys):
    timestamps = [
        at(f"{hour:02}:{minute:02}") for hour in range(24) for minute in range(60)
    ]
    flows_df = make_df([make_flow(ts, size=2) for ts in timestamps * 2], schemas.FLOWS)
    flows_df.coalesce(1).write.parquet(f"{tmp_path}/input")
    job = SourceSessions(spark, str(tmp_path))
    query = job.start(
        read_parquet_stream(spark, f"{tmp_path}/input", schemas.FLOWS),
        state_partitions=8,
    )
    monitor_query(query)
    assert collect_sorted_rows(job.result()) == [
        (A, timestamps[0], timestamps[-1], 2_880, 5_760)
    ]

    query.explain()
    exchange_node, _, scan_stage = (
        capsys.readouterr().out.rpartition("Exchange")[2].partition("\n")
    )
    assert "Sort" not in scan_stage and "Aggregate" not in scan_stage
    assert "first_switched" in exchange_node


def test_detection_is_retracted_when_remaining_daily_traffic_arrives(spark, tmp_path):
    next_day_kickoff = at("18:00", 1)
    job = DailyDetection(
        spark, str(tmp_path), kickoffs(KICKOFF, next_day_kickoff, at("18:00", 7))
    )
    harness = StreamJobHarness(job, schemas.IP_TRAFFIC)
    harness.deliver(rates(A, range(216, 238)) + rates(B, range(216, 238), offset=1))
    assert collect_sorted_rows(job.result()) == [
        (KICKOFF, A, 11, 1),
        (next_day_kickoff, B, 11, 1),
    ]
    files_before = files_in(tmp_path / "detections" / f"bf_date={DAY}")

    harness.deliver_with_crash(rates(B, {280: 5.0}, offset=1))
    assert collect_sorted_rows(job.result()) == [(KICKOFF, A, 11, 1)]
    assert files_in(tmp_path / "detections" / f"bf_date={DAY}") == files_before

    harness.deliver(rates(C, range(216, 238)) + rates(C, [0], offset=7))
    assert collect_sorted_rows(job.result()) == [
        (KICKOFF, A, 11, 1),
        (KICKOFF, C, 11, 2),
    ]
    assert [state.numRowsUpdated for state in harness.states] == [2]
    assert harness.deliver(rates(C, [1], offset=7)) == 1


def test_live_alerts_are_emitted_during_match_once_slots_are_complete(spark, tmp_path):
    next_day_kickoff = at("18:00", 1)
    job = LiveSurgeAlerts(spark, str(tmp_path), kickoffs(KICKOFF, next_day_kickoff))
    harness = StreamJobHarness(job, schemas.IP_TRAFFIC)
    harness.deliver(rates(A, range(216, 227)))
    assert job.result().isEmpty()

    harness.deliver_with_crash(rates(A, {226: 0.5, 227: 1.0}))
    alert = (KICKOFF, A, at("18:55"), 1.5)
    assert collect_sorted_rows(job.result()) == [alert]

    late_and_new_rows = rates(A, {10: 99.0, 280: 99.0}) + rates(
        B, range(216, 220), offset=1
    )
    harness.deliver_with_crash(late_and_new_rows)
    harness.deliver(rates(B, range(220, 227), offset=1))
    harness.deliver(rates(C, [216]))
    assert collect_sorted_rows(job.result()) == [alert]
    assert collect_sorted_rows(
        job.tracks.before(job.next_batch()), "bf_date", "ip"
    ) == [(day(1), B)]
    assert collect_sorted_rows(job.late.read(), "ip", "slot", "gbps") == [
        (A, 10, 99.0),
        (C, 216, 1.0),
    ]

    job.close_day()
    assert collect_sorted_rows(job.result()) == [
        alert,
        (next_day_kickoff, B, at("18:55", 1), 1.0),
    ]


def test_incremental_live_alerts_match_batch_result_despite_future_dated_rows(
    spark, tmp_path
):
    kickoffs_df = kickoffs(KICKOFF, at("18:00", 30))
    job = LiveSurgeAlerts(spark, str(tmp_path), kickoffs_df)
    # Traffic from IP B stops before its last rising slots.
    doubling_rates = {slot: 2.0 ** (slot - 214) for slot in range(214, 222)}
    rows = (
        rates(A, range(216, 238)) + rates(B, doubling_rates) + rates(C, range(214, 238))
    )
    future_dated_rows = (
        rates(A, [100], offset=30) + rates(A, [100], offset=31) + rates(D, [287])
    )
    for batch_id, start_slot in enumerate(range(214, 238, 2)):
        batch_rows = [
            row
            for row in rows
            if slot_time(start_slot) <= row[1] < slot_time(start_slot + 2)
        ]
        job.store(traffic(batch_rows + future_dated_rows * (batch_id == 0)), batch_id)
    expected_df = live_surge_alerts(ip_series(traffic(rows)), kickoffs_df)
    assert (
        collect_sorted_rows(job.result()) == collect_sorted_rows(expected_df)
        and expected_df.count() == 3
    )
    assert job.tracks.before(12).count() == 5 and job.late.read().isEmpty()


def test_inbox_records_invalid_file_names_verbatim_and_processes_valid_list(tmp_path):
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    for folder in (inbox, inbox / "20210413T080000Z"):
        folder.mkdir()
        for name in (*EDGE_CASE_FILE_NAMES, make_list_file_name(KICKOFF)):
            (folder / name).write_text(f"ip\n{A}\n")
    job = ReportInbox(
        warehouse([make_flow(KICKOFF)]), str(tmp_path), str(inbox), str(archive)
    )
    for _ in range(2):
        job.sweep()
    assert collect_sorted_rows(job.result(), "ko_timestamp", "ip") == [(KICKOFF, A)]
    rejected_df = job.handled.read().filter("status = 'rejected'")
    assert collect_sorted_rows(rejected_df, "file_name") == sorted(
        zip(EDGE_CASE_FILE_NAMES * 2)
    )
    assert {path.name for path in inbox.rglob("*") if path.is_file()} == {
        "_draft.csv",
        ".partial",
    }


def test_inbox_applies_corrections_and_recovers_from_crash(tmp_path):
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    inbox.mkdir()
    kickoff_times = [NOON, KICKOFF]
    tables = warehouse(
        [make_flow(kickoff, ip) for kickoff in kickoff_times for ip in (A, B, C)],
        kickoff_times,
    )
    job = ReportInbox(tables, str(tmp_path), str(inbox), str(archive))

    def upload(name, day_offset, *ips):
        (inbox / name).write_text("\n".join(["ip", *ips]))
        os.utime(inbox / name, (0, at("08:00", day_offset).timestamp()))

    job.sweep()
    upload(make_list_file_name(NOON), 20, A)
    upload(make_list_file_name(KICKOFF), 20, A)
    upload("notes.txt", 20, A)
    crash_after_storing(job, job.sweep)
    job.sweep()
    assert collect_sorted_rows(job.result(), "ko_timestamp", "ip") == [
        (NOON, A),
        (KICKOFF, A),
    ]

    upload(make_list_file_name(NOON), 21)
    upload(make_list_file_name(KICKOFF), 21, B)
    job.sweep()
    upload(make_list_file_name(KICKOFF), 1, C)
    job.sweep()

    assert collect_sorted_rows(job.result(), "ko_timestamp", "ip") == [(KICKOFF, B)]
    status_counts_df = job.handled.read().groupBy("status").count()
    assert collect_sorted_rows(status_counts_df) == [
        ("current", 4),
        ("rejected", 1),
        ("superseded", 1),
    ]
    assert len(list(archive.glob("*/*"))) == 6 and not list(inbox.glob("*/*"))


def test_inbox_handles_empty_file_and_duplicate_upload(tmp_path):
    folder = tmp_path / "inbox" / "20210413T080000Z"
    name = make_list_file_name(KICKOFF)
    folder.mkdir(parents=True)
    job = ReportInbox(
        warehouse(), str(tmp_path), str(folder.parent), str(tmp_path / "archive")
    )
    for _ in range(2):
        (folder / name).touch()
        job.sweep()
    assert collect_sorted_rows(job.handled.read()) == [
        (name, at("08:00", 1), KICKOFF, "current", None)
    ]
    assert {path.name for path in tmp_path.glob("archive/*/*")} == {name, f"{name}.1"}
