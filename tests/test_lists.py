import ipaddress
import random

from flowsurge.operators import list_history, lists
from flowsurge.operators.block_lists import block_list_ranges
from flowsurge.plans.register import OffenderRegister
from tests.builders import (
    KICKOFF,
    A,
    B,
    C,
    at,
    make_flow,
    flows,
    kickoffs,
    make_list_lines,
    make_list_file_name,
    listed,
    collect_sorted_rows,
)

NAME = make_list_file_name(KICKOFF)
SAME_KICKOFF = "ips_20210412_1900_+0100.csv"
FIRST, SECOND, THIRD = (at("08:00", offset) for offset in (7, 8, 9))


def test_current_lists_use_latest_upload_and_break_ties_by_greatest_file_name():
    lines = make_list_lines(
        (SAME_KICKOFF, FIRST, [A]), (NAME, SECOND, [B]), (SAME_KICKOFF, SECOND, [C, C])
    )
    assert collect_sorted_rows(lists.current_lists(lines)) == [
        (KICKOFF, C, SAME_KICKOFF)
    ]


def test_empty_correction_clears_list_but_keeps_kickoff():
    lines = make_list_lines((NAME, FIRST, [A]), (NAME, SECOND, []))
    assert lists.current_lists(lines).isEmpty()
    assert collect_sorted_rows(lists.listed_kickoffs(lines)) == [(KICKOFF,)]


def test_check_uploads_reports_status_and_line_counts():
    # Synthetic lines with deliberate duplicates, blanks, headers and whitespace.
    dirty_lines = [A, A, "", "  ", "ip", "IP", f"{A} ", "\t"]
    lines = make_list_lines(
        (NAME, FIRST, dirty_lines), (NAME, SECOND, []), ("notes.txt", THIRD, [A])
    )
    assert collect_sorted_rows(lists.check_uploads(lines)) == [
        (NAME, FIRST, KICKOFF, "superseded", 9, 4, 4, 1, 3),
        (NAME, SECOND, KICKOFF, "current", 1, 1, 0, 0, 0),
        ("notes.txt", THIRD, None, "bad_name", 2, 1, 1, 0, 0),
    ]


def test_list_corrections_diff_consecutive_uploads():
    lines = make_list_lines(
        (NAME, FIRST, [A, B]), (SAME_KICKOFF, SECOND, [B, C]), (NAME, THIRD, [])
    )
    assert collect_sorted_rows(
        lists.list_corrections(lines), "uploaded_at", "ip", "change"
    ) == [
        (SECOND, A, "removed"),
        (SECOND, C, "added"),
        (THIRD, B, "removed"),
        (THIRD, C, "removed"),
    ]


def test_list_churn_includes_empty_lists():
    days = [at("18:00", offset) for offset in range(4)]
    listings = listed({days[0]: [A, B], days[1]: [A, C], days[3]: [B]})
    assert collect_sorted_rows(list_history.list_churn(listings, kickoffs(*days))) == [
        (days[0], None, 2, 0, 2, 0, 0),
        (days[1], days[0], 2, 1, 1, 0, 1),
        (days[2], days[1], 0, 0, 0, 0, 2),
        (days[3], days[2], 1, 0, 0, 1, 0),
    ]


def test_activity_after_listing_splits_at_end_of_first_match():
    sizes = {"19:49:59.9": 1, "19:50": 10, "20:30": None}
    flow_rows = [
        make_flow(at(time_of_day), size=size) for time_of_day, size in sizes.items()
    ]
    matches = kickoffs(KICKOFF, at("19:49"), at("19:50"), at("20:00"), at("20:31"))
    listings = listed({KICKOFF: [A, B], at("20:00"): [A]})
    activity = list_history.activity_after_listing(
        flows([*flow_rows, make_flow(None)]), listings, matches
    )
    assert collect_sorted_rows(activity) == [
        (A, KICKOFF, 1, 10, at("20:30"), 2),
        (B, KICKOFF, 0, 0, None, 0),
    ]


def test_later_uploads_insert_update_and_delete_register_rows(spark, tmp_path):
    monday, tuesday, wednesday = (
        make_list_file_name(at("18:00", offset)) for offset in range(3)
    )
    register = OffenderRegister(spark, str(tmp_path))
    initial_batch = make_list_lines((monday, FIRST, [A, B]), (wednesday, FIRST, [A]))
    columns = ["ip", "kickoffs", "longest_streak", "is_repeat"]

    register.apply(initial_batch)
    assert collect_sorted_rows(register.read(), *columns) == [
        (A, 2, 2, True),
        (B, 1, 1, False),
    ]

    for batch in (
        make_list_lines((tuesday, SECOND, [C]), (monday, SECOND, [A])),
        initial_batch,
    ):
        register.apply(batch)
        assert collect_sorted_rows(register.read(), *columns) == [
            (A, 2, 1, True),
            (C, 1, 1, False),
        ]


def test_cidr_blocks_match_stdlib_collapse_addresses():
    rng = random.Random(2)
    cross_zone_range = range(5 * 2**16 - 3, 7 * 2**16 + 2**15 + 5, 1)
    random_ip_ints = [2**24 + rng.randrange(600) for _ in range(500)]
    ip_ints = {
        0,
        1,
        2**32 - 1,
        *random_ip_ints,
        *cross_zone_range,
        *range(2**17, 2**18),
    }
    ips = [ipaddress.ip_address(ip_int) for ip_int in ip_ints]
    # The last three are malformed on purpose.
    listings = listed(
        {KICKOFF: [*map(str, ips), "1.2.3", "01.2.3.4", "x"], FIRST: ["0.0.0.2"]}
    )
    expected = [
        (KICKOFF, str(net), net.num_addresses)
        for net in ipaddress.collapse_addresses(ips)
    ]
    assert collect_sorted_rows(block_list_ranges(listings)) == sorted(
        [*expected, (FIRST, "0.0.0.2/32", 1)]
    )
