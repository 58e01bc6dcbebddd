from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from flowsurge.functions import addresses, clock, kickoffs, vectors, volumes
from flowsurge.periods import DayRange, format_path_timestamp
from flowsurge.settings import MatchWindow, SurgeRule
from tests.builders import DAY, KICKOFF, ONE_GBPS_BYTES, at, day, evaluate


@pytest.fixture
def x():
    return F.col("x")


def test_floor_to_bucket_rounds_down_including_before_epoch(x):
    before_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    timestamps = [at("00:04:59.999999"), at("00:05"), before_epoch, None]
    expected = [
        at("00:00"),
        at("00:05"),
        datetime(1969, 12, 31, 23, 55, tzinfo=UTC),
        None,
    ]
    assert evaluate(clock.floor_to_bucket(x), "x timestamp", *timestamps) == expected


def test_bucket_date_and_time_are_utc(x):
    parts = evaluate(
        F.struct(*clock.bucket_date_time(x)), "x timestamp", at("00:00"), at("23:55")
    )
    assert parts == [(DAY, "00:00:00"), (DAY, "23:55:00")]


def test_timestamp_format_matches_between_python_and_spark(x):
    timestamps = [KICKOFF, at("00:00:07.000120")]
    expected = ["20210412T180000Z", "20210412T000007.000120Z"]
    assert evaluate(clock.format_stamp(x), "x timestamp", *timestamps) == expected
    assert [format_path_timestamp(timestamp) for timestamp in timestamps] == expected


def test_fixture_kickoff_requires_valid_time_and_truncates_seconds(x):
    times = ["18:00:59", "TBC", "24:00:00", "8:00:00", "18:00:00\n", "18:00", None]
    actual = evaluate(kickoffs.fixture_kickoff(F.lit(DAY), x), "x string", *times)
    assert actual == [KICKOFF] + [None] * 6


def test_kickoff_is_parsed_from_file_name_with_any_valid_utc_offset(x):
    expected = {
        "ips_20210412_1800_UTC.csv": KICKOFF,
        "ips_20210412_1800_Z.csv": KICKOFF,
        "ips_20210412_1900_+0100.csv": KICKOFF,
        "ips_20210412_1230_-0530.csv": KICKOFF,
        "ips_20210412_1800_-0000.csv": KICKOFF,
        "ips_20210413_1200_+1800.csv": KICKOFF,
        "ips_20210413_1201_+1801.csv": None,
        "ips_20210412_1800_+0060.csv": None,
        "ips_20210412_1800.csv": None,
        "ips_20211312_1800_UTC.csv": None,
        "ips_20210431_1800_UTC.csv": None,
        "ips_20210412_2400_UTC.csv": None,
        "ips_00000412_1800_UTC.csv": None,
        "ips_20210412_1800_utc.csv": None,
        "ips_20210412_1800_UTC.csv.bak": None,
        "2021-04-12 18:00:00": None,
    }
    assert evaluate(kickoffs.kickoff_from_name(x), "x string", *expected) == [
        *expected.values()
    ]


def test_kickoff_round_trips_through_ip_list_name(x):
    name = kickoffs.ip_list_name(x)
    assert evaluate(name, "x timestamp", at("00:20")) == ["ips_20210412_0020_UTC.csv"]
    assert evaluate(kickoffs.kickoff_from_name(name), "x timestamp", at("00:20")) == [
        at("00:20")
    ]


def test_window_bounds_are_truncated_toward_zero(x):
    bounds = F.array(*kickoffs.kickoff_slot_bounds(clock.time_string_to_minute(x)))
    times = ["18:00:00", "20:15:00", "18:03:00", "00:25:00", "00:27:00"]
    expected = [[210, 237], [237, 264], [210, 237], [-1, 26], [0, 26]]
    assert evaluate(bounds, "x string", *times) == expected


def test_phases_are_half_open(x):
    expected = {
        "16:25": "neither",
        "16:30": "baseline",
        "17:25": "baseline",
        "17:30": "neither",
        "18:00": "match",
        "19:45": "match",
        "19:50": "neither",
    }
    phases = evaluate(
        kickoffs.phase_of(x, F.lit(KICKOFF)), "x timestamp", *map(at, expected)
    )
    assert phases == [*expected.values()]


def test_source_ip_uses_ipv4_only_when_ipv6_is_the_unspecified_address():
    pairs = [
        ("10.0.0.1", ipv6) for ipv6 in ("::", "2001:db8::1", "::ffff:10.0.0.1", None)
    ]
    actual = evaluate(
        addresses.source_ip(), "ipv4_src_addr string, ipv6_src_addr string", *pairs
    )
    assert actual == ["10.0.0.1", "2001:db8::1", "::ffff:10.0.0.1", None]


def test_is_ipv4_accepts_only_canonical_dotted_quads(x):
    valid = ["0.0.0.0", "255.255.255.255", "10.20.199.9"]
    invalid = [
        "256.1.1.1",
        "01.1.1.1",
        "1.1.1",
        "1.1.1.1.1",
        " 1.1.1.1",
        "1.1.1.1:80",
        "1.1.1.1 ",
    ]
    assert (
        evaluate(addresses.is_ipv4(x), "x string", *valid, *invalid)
        == [True] * 3 + [False] * 7
    )
    assert (
        evaluate(
            addresses.number_to_ipv4(addresses.ipv4_to_number(x)), "x string", *valid
        )
        == valid
    )


def test_subnet_is_prefix_before_last_dot(x):
    actual = evaluate(
        addresses.subnet_of(x), "x string", "10.1.2.3", "::ffff:10.1.2.3", "a.", ".b"
    )
    assert actual == ["10.1.2", "::ffff:10.1.2", "a", ""]


def test_analysis_code_changes_only_when_known_to_be_new(x):
    cases = [(1, False), (1, True), (1, None), (0, False), (None, False)]
    code = addresses.recode_analyse(x, F.col("earlier"))
    assert evaluate(code, "x long, earlier boolean", *cases) == [2, 1, 1, 0, None]


def test_extrapolation_does_not_overflow(x):
    gigabits = evaluate(
        volumes.sampled_gigabits(x, F.lit(1.0)), "x long", ONE_GBPS_BYTES, 2**62, None
    )
    assert gigabits == [300.0, pytest.approx(2**62 * 8e-5), None]


def test_excess_is_non_negative_and_treats_null_baseline_as_zero(x):
    excess = volumes.excess_over_noise(F.lit(6.0), x)
    assert evaluate(excess, "x double", 2.0, 10.0, None) == [4.0, 0.0, 6.0]


def test_to_dense_vector_zero_fills_gaps_and_accepts_unsorted_points(x):
    points = [[(3, 2.0), (0, 1.0)], [(4, 5.0)], []]
    filled = evaluate(
        vectors.to_dense_vector(x, 5), "x array<struct<slot:int,value:double>>", *points
    )
    assert filled == [[1, 0, 0, 2, 0], [0, 0, 0, 0, 5], [0] * 5]


def test_series_functions(x):
    results = F.array(
        vectors.minmax_normalise(x),
        vectors.rolling_mean(x, 2),
        vectors.shift_series(x, -1),
        vectors.shift_series(x, 2),
        vectors.lag_diff(x, 2),
        vectors.slice_vector(x, F.lit(-3), F.lit(2)),
        vectors.slice_vector(x, F.lit(3), F.lit(1)),
    )
    assert evaluate(results, "x array<double>", [2.0, 4.0, 10.0, 6.0])[0] == [
        [0, 0.25, 1, 0.5],
        [None, 3, 7, 8],
        [4, 10, 6, None],
        [None, None, 2, 4],
        [None, None, 8, 2],
        [2, 4],
        [],
    ]


def test_constant_series_normalises_to_zero(x):
    assert evaluate(vectors.minmax_normalise(x), "x array<double>", [3.0, 3.0]) == [
        [0, 0]
    ]


def test_day_ranges():
    assert DayRange(day(0), day(1)).extended(1).days() == [day(0), day(1), day(2)]
    assert date.max in DayRange(first=DAY) and day(-1) not in DayRange(first=DAY)


@pytest.mark.parametrize(
    "build",
    [
        lambda: DayRange(day(1), day(0)),
        lambda: DayRange(first=DAY).days(),
        lambda: SurgeRule(smoothing_slots=0),
        lambda: MatchWindow(baseline_end=10),
        lambda: MatchWindow(match_end=112),
    ],
)
def test_rejects_invalid_parameters(build):
    with pytest.raises(ValueError):
        build()
