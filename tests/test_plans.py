"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from recension.crime import REPORTS
from recension.operators.versioning import merge, get_staged_days
from recension.plans.groups import MAX_GROUP_ROWS_SETTING
from recension.plans.scratch import ScratchSpace
from recension.queries.dataset import Dataset
from recension.sources.landing import read_parsed_lines
from recension.spec import Rules
from tests.helpers import LARGE_DATA_CONF, QUERIES, get_query_plan, settings

# Maximum shuffle count per query. Only covers queries whose returned plan includes all of their work.
EXPECTED_SHUFFLES = {
    "current_versions": 0,
    "padded_code_lookup": 0,
    "dedup_keep_last": 1,
    "duplicate_rank": 1,
    "key_integrity_audit": 1,
    "deleted_versions": 1,
    "report_change_list": 1,
    "report_record_detail": 1,
    "report_grouped_history": 1,
    "history_integrity_audit": 1,
    "field_change_log": 1,
    "reverted_edits": 1,
    "location_corrections": 1,
    "snapshot_file_validation": 2,
}

# Simulate tables that are too large to broadcast and have no skewed keys.
LARGE_UNSKEWED_CONF = LARGE_DATA_CONF | {
    MAX_GROUP_ROWS_SETTING: 100_000,
    "spark.sql.maxMetadataStringLength": 1000,
}


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_stays_within_shuffle_limit_and_avoids_expensive_operators(
    spark, folder, name
):
    plan = get_query_plan(QUERIES[name](spark, folder))
    assert _count_shuffles(plan) <= EXPECTED_SHUFFLES[name]
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)


@pytest.mark.parametrize("days", [1, 8])
def test_merge_shuffles_each_side_once_regardless_of_day_count(spark, folder, days):
    dataset = Dataset(spark, folder)
    with settings(spark, LARGE_UNSKEWED_CONF):
        merge_result = merge(
            dataset.history(),
            dataset.snapshots(),
            get_staged_days(dataset.snapshots())[:days],
            0,
            Rules(),
        )
        plan = get_query_plan(merge_result.versions)
    assert _count_shuffles(plan) == plan.count("FileScan") == 2


@pytest.mark.parametrize(
    "name",
    ["duplicate_rank", "report_record_detail", "reverted_edits", "field_change_log"],
)
def test_large_unskewed_tables_need_no_extra_shuffles(spark, folder, name):
    with settings(
        spark, LARGE_UNSKEWED_CONF | {"spark.sql.autoBroadcastJoinThreshold": 20_000}
    ):
        assert (
            _count_shuffles(get_query_plan(QUERIES[name](spark, folder)))
            <= EXPECTED_SHUFFLES[name]
        )


def test_deleted_flag_filter_is_pushed_down_to_wide_scan(spark, folder):
    with settings(spark, LARGE_UNSKEWED_CONF):
        history = Dataset(spark, folder).history()
        for deleted_df in (history.deleted(), history.changed_and_marked().rows):
            [wide_scan] = [
                line
                for line in get_query_plan(deleted_df).splitlines()
                if "FileScan" in line and "block" in line
            ]
            assert "EqualTo(deleted_flag,true)" in wide_scan


def test_skewed_report_is_partitioned_by_id_and_field(spark, odd_data, as_if_large):
    plan = get_query_plan(QUERIES["report_record_detail"](spark, str(odd_data)))
    assert re.search(r"hashpartitioning\(id#\d+L, field_no", plan)


def test_duplicates_are_dropped_before_shuffle(spark, folder):
    pre_shuffle_plan = get_query_plan(QUERIES["dedup_keep_last"](spark, folder)).split(
        "Exchange"
    )[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_lookup_filter_is_pushed_down_to_scan(spark, folder):
    assert "EqualTo(id,3000000007)" in get_query_plan(
        QUERIES["record_lookup"](spark, folder, 3_000_000_007)
    )


def test_each_line_is_parsed_once(spark, folder):
    assert (
        get_query_plan(QUERIES["snapshot_file_validation"](spark, folder)).count(
            "from_csv"
        )
        == 1
    )


def test_parser_codegen_stays_within_jit_method_size_limit(spark, landing, monkeypatch):
    """HotSpot does not JIT-compile methods over 8,000 bytes, so exceeding that makes parsing several times slower."""
    method_sizes = []
    original_keep = ScratchSpace.keep

    def record_method_sizes(scratch: ScratchSpace, df):
        method_sizes.extend(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")),
            )
        )
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchSpace, "keep", record_method_sizes)
    with ScratchSpace(spark) as scratch:
        read_parsed_lines(
            spark, landing.folder, [landing.add(1).name], REPORTS, scratch
        )
    assert method_sizes and max(method_sizes) <= 8000
