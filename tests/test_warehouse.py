"""Tests that warehouse publishing is atomic and never deletes existing data files."""

from pathlib import Path

import pytest

from recension.plans.scratch import ScratchSpace, get_checkpoint_dir
from recension.sources.warehouse import ConcurrentWriteError
from tests.helpers import create_df, collect_sorted_rows
from tests.landed_files import day


def test_tables_become_visible_atomically_on_publish(spark, warehouse):
    with warehouse.publishing() as draft:
        draft.replace("a", spark.range(1))
    first_version = warehouse.latest()

    with warehouse.publishing() as draft:
        draft.replace("a", spark.range(5, 6))
        draft.append("b", spark.range(1))
        draft.append("b", spark.range(1))
        assert collect_sorted_rows(warehouse.read("a")) == [(0,)]
        assert "b" not in warehouse.latest()

    assert collect_sorted_rows(warehouse.read("a")) == [(5,)]
    assert collect_sorted_rows(warehouse.read("b")) == [(0,), (0,)]
    assert collect_sorted_rows(first_version.read("a")) == [(0,)]
    assert warehouse.unused_folders() == first_version.folders("a")


def test_failed_job_publishes_nothing(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.publishing() as draft:
        draft.replace("a", spark.range(1))
        raise ZeroDivisionError
    assert collect_sorted_rows(warehouse.read("a", "id bigint")) == []
    with pytest.raises(KeyError):
        warehouse.read("a")


def test_rejects_second_concurrent_publish(warehouse):
    first_draft = warehouse.draft()
    second_draft = warehouse.draft()
    first_draft.notes["by"], second_draft.notes["by"] = "first", "second"
    first_draft.publish()
    with pytest.raises(ConcurrentWriteError):
        second_draft.publish()
    assert warehouse.latest().notes == {"by": "first"}


def test_replace_days_overwrites_only_affected_partitions(spark, warehouse):
    def write_partitions(values_by_day: dict[int, str], cleared_days=()):
        rows = [
            {"file_date": day(number), "v": value}
            for number, value in values_by_day.items()
        ]
        with warehouse.publishing() as draft:
            draft.replace_days(
                "t", create_df(spark, rows, "file_date date, v string"), cleared_days
            )

    write_partitions({1: "old", 2: "old", 3: "old"})
    write_partitions({2: "new"}, cleared_days=[day(3)])
    assert collect_sorted_rows(warehouse.read("t")) == [
        (day(1), "old"),
        (day(2), "new"),
    ]
    assert collect_sorted_rows(warehouse.read("t", days=[day(2), day(3)])) == [
        (day(2), "new")
    ]
    assert warehouse.unused_folders() == []


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        [file_uri] = scratch.keep(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file:"))
        assert path.exists() and path.is_relative_to(get_checkpoint_dir(spark))
    assert not path.exists()
