"""Tests for the analyses, using small synthetic histories and snapshots with hand-computed results.

Each test runs twice: with the default config, and with one that forces the code paths for large and skewed data.
"""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from recension import History, tables
from recension.analysis import classes, links, records, revisions, snapshots
from recension.crime import REPORTS
from recension.queries.dataset import SCHEMAS
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    settings,
)
from tests.landed_files import day

INDEX, OTHER, UNLISTED = "0110", "0420", "9999"


@pytest.fixture(autouse=True, params=[{}, LARGE_DATA_CONF], ids=["small", "large"])
def either_size(spark, request):
    with settings(spark, request.param):
        yield


@pytest.fixture
def codes(spark):
    rows = [{"iucr": "110", "index_code": "I"}, {"iucr": "420", "index_code": "N"}]
    return create_df(spark, rows, SCHEMAS["offence_codes"])


def noon(number: int) -> datetime:
    """Return noon on `day(number)`, rolling over into adjacent months when needed."""
    return datetime(2025, 3, 1, 12) + timedelta(number - 1)


def create_history(spark, *reports: list[dict]) -> History:
    """Build a history from one list of cumulative edits per report.

    Report IDs start at 1. By default, each report's versions start on days 1, 2 and so on.
    """
    rows = []
    for report_id, edits in enumerate(reports, start=1):
        version = {"id": report_id, "deleted_flag": False}
        for number, edit in enumerate(edits, start=1):
            metadata = {
                "row_id": len(rows),
                "start_date": noon(number),
                "current_flag": number == len(edits),
            }
            version = version | metadata | edit
            rows.append(version)
    return History(create_df(spark, rows, REPORTS.history_schema), REPORTS)


def values(column: str, *column_values, **common_fields) -> list[dict]:
    return [common_fields | {column: value} for value in column_values]


def create_snapshots_df(spark, *daily_rows: list[dict]):
    rows = [
        {"file_date": day(number), "line_num": line_num} | row
        for number, file_rows in enumerate(daily_rows, start=1)
        for line_num, row in enumerate(file_rows, start=1)
    ]
    return create_df(spark, rows, REPORTS.snapshot_schema)


def test_reclassification_matrix_nets_reverse_transitions(spark, codes):
    reports = (
        values("iucr", INDEX, OTHER, INDEX, OTHER),
        values("iucr", INDEX, UNLISTED),
        values("iucr", INDEX, None),
    )
    assert_same_rows(
        collect_sorted_rows(
            classes.build_reclassification_matrix(
                create_history(spark, *reports), codes
            )
        ),
        [
            (INDEX, OTHER, "index", "non-index", 2, 1, 2 / 3, 1),
            (INDEX, UNLISTED, "index", "unknown", 1, 1, 1 / 3, 1),
            (OTHER, INDEX, "non-index", "index", 1, 1, 1.0, -1),
        ],
    )


def test_downgrade_is_attributed_to_first_published_location(spark, codes):
    history = create_history(
        spark,
        [{"iucr": INDEX, "district": "1", "beat": "11"}, {"iucr": OTHER, "beat": "12"}],
        values("iucr", INDEX, OTHER, INDEX, district="1", beat="12"),
        values("iucr", OTHER, district="2", beat="21"),
    )
    assert_same_rows(
        collect_sorted_rows(classes.compute_downgrade_rates(history, codes)),
        [
            ("beat", "1", "11", 1, 1, 1.0, 0.5 / sqrt(0.25)),
            ("beat", "1", "12", 1, 0, 0.0, -0.5 / sqrt(0.25)),
            ("district", "1", None, 2, 1, 0.5, 0.0),
            ("city", None, None, 2, 1, 0.5, 0.0),
        ],
    )


def test_later_downgrade_restates_index_count_for_incident_year(spark, codes):
    first_version = {"iucr": INDEX, "orig_date": datetime(2024, 6, 1)}
    history = create_history(
        spark, [first_version, {"iucr": OTHER, "start_date": noon(40)}], [first_version]
    )
    assert collect_sorted_rows(classes.index_count_restatement(history, codes)) == [
        (date(2025, 4, 1), 2024, 2, 2, 0, 0, None),
        (date(2025, 5, 1), 2024, 2, 1, 1, 0, -1),
    ]


def test_suggests_match_for_code_with_trailing_space(spark, codes):
    history = create_history(
        spark, values("iucr", "110 ", "110 ", INDEX), values("iucr", UNLISTED)
    )
    unmatched = collect_sorted_rows(classes.find_unmatched_codes(history, codes))
    assert unmatched == [
        ("110 ", 0, 2, 1, False, "110"),
        (UNLISTED, 0, 1, 1, False, None),
    ]


def test_code_list_update_reclassifies_live_reports_from_effective_date(spark, codes):
    code_snapshots_df = create_df(
        spark,
        [{"file_date": day(2), "iucr": "110", "index_code": "N"}],
        SCHEMAS["code_snapshots"],
    )
    history = create_history(
        spark,
        values("iucr", INDEX),
        values("iucr", OTHER),
        values("iucr", INDEX, deleted_flag=True),
    )
    impact_df = classes.compute_code_update_impact(history, codes, code_snapshots_df)
    assert collect_sorted_rows(impact_df, "id", "old_class", "new_class") == [
        (1, "index", "non-index")
    ]

    snapshots_df = create_snapshots_df(
        spark, values("id", 1, 1, 2, iucr=INDEX), [{"id": 1, "iucr": INDEX}, {"id": 2}]
    )
    assert collect_sorted_rows(
        classes.compare_daily_and_final_classes(snapshots_df, codes, code_snapshots_df)
    ) == [
        (day(1), "index", "non-index", 2),
        (day(2), "non-index", "non-index", 1),
        (day(2), "unknown", "unknown", 1),
    ]


def test_edits_are_logged_and_counted_by_column(spark):
    history = create_history(
        spark,
        [{"iucr": INDEX}, {"iucr": OTHER, "ward": 7}, {"ward": None}],
        values("ward", 1),
    )
    assert collect_sorted_rows(revisions.field_change_log(history)) == [
        (1, noon(2), "iucr", True, INDEX, OTHER),
        (1, noon(2), "ward", False, None, "7"),
        (1, noon(3), "ward", False, "7", None),
    ]
    assert collect_sorted_rows(revisions.compute_field_change_frequency(history)) == [
        (day(1), "iucr", 1, 1, 0, 0, 0, 0.5),
        (day(1), "ward", 2, 1, 1, 1, 1, 1.0),
    ]


def test_one_hour_date_correction_can_cross_year_boundary(spark):
    before = datetime(2024, 12, 31, 23, 30)
    after = datetime(2025, 1, 1, 0, 30)
    history = create_history(spark, values("orig_date", before, after, None, year=2024))
    assert collect_sorted_rows(revisions.find_date_corrections(history)) == [
        (1, noon(2), before, after, 3600, True, True, True)
    ]


def test_reverts_require_consecutive_edits_ignoring_nulls(spark):
    history = create_history(
        spark, values("iucr", "A", "B", None, "A"), values("iucr", "A", "B", "C", "A")
    )
    assert collect_sorted_rows(revisions.reverted_edits(history)) == [
        (1, "iucr", noon(2), noon(4), "A", "B")
    ]


def test_summarizes_added_and_withdrawn_arrests(spark):
    theft = {"primary_type": "THEFT", "orig_date": noon(1)}
    arrest_sequences = (
        (False, True),
        (False, None, True, False),
        (False, False, False, False, True),
        (True,),
        (None, True),
    )
    history = create_history(
        spark, *(values("arrest", *arrests, **theft) for arrests in arrest_sequences)
    )
    assert collect_sorted_rows(revisions.summarize_arrest_status_updates(history)) == [
        ("THEFT", 3, 1, 3, 2, 4)
    ]


def test_load_activity_combines_history_and_ledger_by_day(spark):
    history = create_history(
        spark, [{}, {}, {"start_date": noon(9)}], [{"start_date": noon(2)}]
    )
    attempts = [
        (2, "failed - data format error"),
        (2, "success"),
        (8, "failed - encoding error"),
    ]
    ledger_df = create_df(
        spark,
        [{"file_date": day(n), "etl_status": status} for n, status in attempts],
        tables.LEDGER_SCHEMA,
    )
    assert collect_sorted_rows(
        revisions.summarize_load_activity(history, ledger_df)
    ) == [
        (day(1), 1, 0, 1, 0, 0, 0),
        (day(2), 1, 1, 2, 1, 2, 1),
        (day(8), 0, 0, 2, 1, 1, 0),
        (day(9), 0, 1, 2, 1, 0, 0),
    ]


def test_detects_bulk_edits_against_median_of_earlier_days(spark):
    history = create_history(
        spark, values("iucr", "A", "B", "C"), *[values("iucr", "A", "A", "C")] * 4
    )
    daily_edits_df = (
        revisions.detect_bulk_edit_days(history)
        .filter("column_name = 'iucr'")
        .drop("column_name")
    )
    assert collect_sorted_rows(daily_edits_df) == [
        (day(1), 0, None, False),
        (day(2), 1, 0.0, False),
        (day(3), 5, 0.5, True),
    ]


def test_reissue_matches_deleted_report_to_next_report_with_same_case_number(spark):
    case = {"case_number": "A1", "block": "here", "orig_date": noon(0), "iucr": INDEX}
    candidates = (
        [case | {"iucr": OTHER, "start_date": noon(number)}] for number in (1, 5, 3)
    )
    history = create_history(spark, [case | {"deleted_flag": True}], *candidates)
    assert collect_sorted_rows(records.reissued_records(history)) == [
        (1, 4, "A1", noon(3), INDEX, OTHER, True)
    ]


def test_deletion_rates_and_most_revised_blocks(spark):
    common_fields = {"district": "1", "primary_type": "THEFT"}
    history = create_history(
        spark,
        values("block", "B", "A", "A", deleted_flag=True, **common_fields),
        values("block", "B", deleted_flag=True, **common_fields),
        values("block", "A", "A", **common_fields),
        values("block", "C", **common_fields),
    )
    assert collect_sorted_rows(
        records.compute_deletion_rates(history).filter("level = 'all'")
    ) == [("all", None, None, 4, 2, 1, 0.5)]
    assert collect_sorted_rows(records.find_most_revised_blocks(history)) == [
        ("1", 1, "B", 2, 1, 2),
        ("1", 2, "A", 1, 1, 1),
    ]


def test_publication_lag_triangle_accumulates_late_reports(spark):
    history = create_history(
        spark,
        *([{"orig_date": noon(1), "start_date": noon(n)}] for n in (1, 2, 3, 4, 70))
    )
    assert collect_sorted_rows(records.build_publication_lag_triangle(history)) == [
        (day(1), 0, 3, 3, 0.75),
        (day(1), 2, 1, 4, 1.0),
    ]


def test_unrevised_reports_stay_at_risk_until_censored(spark, codes):
    start_days = (1, 2), (1, 11), (1,), (9,)
    history = create_history(
        spark,
        *(values("start_date", *map(noon, days), iucr=INDEX) for days in start_days)
    )
    survival = collect_sorted_rows(
        records.estimate_time_to_first_revision(history, codes)
    )
    assert survival == [("index", 1, 4, 1, 0.75), ("index", 10, 2, 1, 0.375)]


def test_location_correction_has_distance_unless_geocoding_failed(spark):
    original = {
        "id": 1,
        "block": "A",
        "district": "1",
        "latitude": 40.0,
        "longitude": 10.0,
    }
    moved_north = original | {"latitude": 40.001, "district": "2"}
    failed_geocode = original | {"latitude": 0.0, "longitude": 0.0}
    snapshots_df = create_snapshots_df(
        spark,
        [original],
        [{"id": 2}],
        [moved_north],
        [failed_geocode | {"district": None}],
    )
    assert collect_sorted_rows(snapshots.location_corrections(snapshots_df)) == [
        (1, day(3), day(1), "A", "A", pytest.approx(111, abs=0.5), True),
        (1, day(4), day(3), "A", "A", None, False),
    ]


def test_edits_are_unversioned_only_without_tracked_change(spark):
    history = create_history(spark, *[[{"iucr": INDEX, "block": "A"}]] * 2)
    snapshots_df = create_snapshots_df(
        spark,
        [{"id": 1, "block": "B", "ward": 3}, {"id": 2, "iucr": OTHER, "block": "B"}],
    )
    assert collect_sorted_rows(
        snapshots.find_unversioned_edits(snapshots_df, history)
    ) == [
        (day(1), "block", False, 0, 0, 1),
        (day(1), "iucr", True, 0, 1, 0),
        (day(1), "ward", False, 1, 0, 0),
    ]


def test_update_timestamp_reliability_by_edit_type(spark):
    edits = (
        {"iucr": INDEX, "updated_on": noon(2)},
        {"iucr": INDEX},
        {"ward": 1, "updated_on": noon(0)},
        {},
    )
    initial_rows = values("id", 1, 2, 3, 4, updated_on=noon(1))
    snapshots_df = create_snapshots_df(
        spark,
        initial_rows,
        [row | edit for row, edit in zip(initial_rows, edits, strict=True)],
    )
    assert collect_sorted_rows(
        snapshots.compute_update_timestamp_reliability(snapshots_df)
    ) == [
        (day(2), "none", "same", 1, 1.0),
        (day(2), "tracked", "later", 1, 0.5),
        (day(2), "tracked", "same", 1, 0.5),
        (day(2), "untracked", "earlier", 1, 1.0),
    ]


def test_presence_gaps_stay_open_until_record_reappears(spark):
    snapshots_df = create_snapshots_df(
        spark,
        values("id", 1, 2, iucr=INDEX),
        [{"id": 2}],
        [{"id": 3}],
        values("id", 1, 3, iucr=OTHER),
    )
    gaps = collect_sorted_rows(snapshots.find_presence_gaps(snapshots_df, REPORTS))
    assert gaps == [
        (1, day(2), day(1), 2, day(4), True),
        (2, day(3), day(2), 2, None, None),
    ]


def test_profile_counts_added_and_removed_values(spark):
    snapshots_df = create_snapshots_df(
        spark, values("block", "A", "A", "", None), values("block", "A", "BB", "C")
    )
    assert collect_sorted_rows(
        snapshots.profile_snapshots(snapshots_df, REPORTS).filter(
            "column_name = 'block'"
        )
    ) == [
        (day(1), "block", 4, 1, 1, 2, 1, None, None),
        (day(2), "block", 3, 0, 0, 3, 2, 2, 1),
    ]


def test_links_reports_on_any_version_ignoring_blank_keys(spark):
    history = create_history(
        spark,
        values("case_number", "B", "A"),
        [{"case_number": "B", "block": "X", "orig_date": noon(1)}],
        [
            {
                "case_number": "C",
                "block": "X",
                "orig_date": noon(1),
                "deleted_flag": True,
            }
        ],
        [{"case_number": "", "block": "X"}],
        [{"case_number": "", "block": "X"}],
        [{"case_number": "X", "block": "X", "orig_date": noon(2)}],
    )
    linked = [(key, 1, 3, 1) for key in (1, 2, 3)]
    unlinked = [(key, key, 1, 0) for key in (4, 5, 6)]
    assert collect_sorted_rows(links.linked_report_groups(history)) == linked + unlinked


def test_hotspots_connect_diagonal_cells_and_exclude_average_cells(spark):
    def make_report(latitude, longitude, num_versions):
        return [{"latitude": latitude, "longitude": longitude}] * num_versions

    revised = [
        make_report(10.5, -0.5, 2),
        make_report(11.5, 0.5, 2),
        make_report(13.5, 2.5, 2),
        make_report(20.5, 20.5, 2),
        make_report(0.0, 0.0, 2),
    ]
    history = create_history(
        spark, *revised, *[make_report(12.5, 1.5, 1)] * 3, make_report(20.5, 20.5, 1)
    )
    assert collect_sorted_rows(
        links.find_revision_hotspots(history, cells_per_degree=1)
    ) == [
        (10, -1, 1, 1, 10, -1, 2),
        (11, 0, 1, 1, 10, -1, 2),
        (13, 2, 1, 1, 13, 2, 1),
    ]


def test_audit_sample_weights_sum_to_changed_report_count_per_stratum(spark):
    thefts = [values("primary_type", "ROBBERY", "THEFT")] * 5
    history = create_history(
        spark,
        *thefts,
        values("primary_type", "THEFT", None),
        values("primary_type", "THEFT")
    )
    null_type_row, *theft_rows = collect_sorted_rows(
        records.draw_audit_sample(history, per_stratum=2)
    )
    assert null_type_row == (None, 1, 6, 1, 1.0)
    assert [(*row[:2], *row[3:]) for row in theft_rows] == [
        ("THEFT", 1, 5, 2.5),
        ("THEFT", 2, 5, 2.5),
    ]
    assert len({row[2] for row in theft_rows} & {1, 2, 3, 4, 5}) == 2
