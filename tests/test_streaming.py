"""Tests that streaming queries match the batch result regardless of row order and recover from crashes."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from recension import Loader, tables
from recension.crime import REPORTS
from recension.queries.dataset import SCHEMAS, Dataset
from recension.sources.warehouse import Transaction
from recension.streaming import batches, live_tables
from recension.streaming.files import start_landing_stream
from tests.helpers import SQL, create_df, collect_sorted_rows, run_sql
from tests.landed_files import day

# Stream name -> (source table, function that starts the query, function that reads its result).
STREAMS = {
    "stream_code_upserts": (
        "code_snapshots",
        lambda stream_df, warehouse, dataset: live_tables.start_code_upsert_stream(
            stream_df, warehouse
        ),
        lambda warehouse: warehouse.read(tables.CODES),
    ),
    "stream_latest_records": (
        "report_snapshots",
        lambda stream_df, warehouse, dataset: live_tables.start_latest_records_stream(
            stream_df, warehouse, REPORTS
        ),
        lambda warehouse: live_tables.latest_records(warehouse, REPORTS),
    ),
    "stream_reclassification_alerts": (
        "report_snapshots",
        lambda stream_df, warehouse, dataset: live_tables.start_reclassification_stream(
            stream_df, warehouse, dataset.history(), dataset.codes()
        ),
        lambda warehouse: warehouse.read(live_tables.ALERTS),
    ),
    "stream_weekly_class_counts": (
        "report_snapshots",
        lambda stream_df, warehouse, dataset: live_tables.start_weekly_counts_stream(
            stream_df, warehouse, dataset.codes()
        ),
        lambda warehouse: warehouse.read(live_tables.WEEKLY_COUNTS),
    ),
    "stream_arrest_flips": (
        "report_snapshots",
        lambda stream_df, warehouse, dataset: live_tables.start_arrest_flips_stream(
            stream_df, warehouse
        ),
        live_tables.arrest_flips,
    ),
}


def _run_until_crash(start_query, published: bool) -> None:
    """Run a stream and inject a failure just after its first commit if `published`, otherwise just before it."""
    original_publish = Transaction.publish

    def publish_with_failure(txn: Transaction) -> None:
        if published:
            original_publish(txn)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Transaction, "publish", publish_with_failure)
        start_query().awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_result_after_crashes(
    spark, warehouse, odd_data, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(batches, "MAX_FOLDERS", 2)
    table_name, start_stream, read_result = STREAMS[name]
    table = pq.read_table(odd_data / f"{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
    (tmp_path / "in").mkdir()
    for part in range(3):
        pq.write_table(
            table.take(shuffled_indices[part::3]), tmp_path / "in" / f"{part}.parquet"
        )

    def start_query():
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", 1
        )
        return start_stream(
            reader.parquet(str(tmp_path / "in")),
            warehouse,
            Dataset(spark, str(odd_data)),
        )

    _run_until_crash(start_query, published=True)
    _run_until_crash(start_query, published=False)
    start_query().awaitTermination()
    warehouse_version = warehouse.latest()
    assert warehouse_version.number == 3 and all(
        len(warehouse_version.folders(table)) <= 2 for table in warehouse_version
    )
    assert collect_sorted_rows(read_result(warehouse)) == collect_sorted_rows(
        run_sql(SQL[name], odd_data)
    )


@pytest.mark.parametrize(
    "name",
    ["stream_latest_records", "stream_arrest_flips", "stream_reclassification_alerts"],
)
def test_single_row_micro_batch_writes_at_most_one_row_per_folder(
    spark, warehouse, odd_data, tmp_path, name
):
    dataset = Dataset(spark, str(odd_data))

    def ingest_and_list_folders(batch_df) -> set[str]:
        batch_df.write.mode("append").parquet(
            str(tmp_path / "report_snapshots.parquet")
        )
        stream_df = Dataset(spark, str(tmp_path)).read_stream("report_snapshots")
        STREAMS[name][1](stream_df, warehouse, dataset).awaitTermination()
        warehouse_version = warehouse.latest()
        return {
            folder
            for table in warehouse_version
            for folder in warehouse_version.folders(table)
        }

    before = ingest_and_list_folders(dataset.snapshots())
    after = ingest_and_list_folders(
        dataset.snapshots().filter("id IS NOT NULL").limit(1)
    )
    assert before < after and all(
        pq.read_table(folder).num_rows <= 1 for folder in after - before
    )


def test_late_row_retracts_arrest_flip_and_later_days_update_counts(
    spark, warehouse, tmp_path
):
    def ingest_and_collect_flips(
        *observations: tuple[int, int, bool | None]
    ) -> list[tuple]:
        rows = [
            {"id": 1, "file_date": day(n), "line_num": line_num, "arrest": arrest}
            for n, line_num, arrest in observations
        ]
        batch_df = create_df(spark, rows, REPORTS.snapshot_schema)
        batch_df.write.mode("append").parquet(
            str(tmp_path / "report_snapshots.parquet")
        )
        stream_df = Dataset(spark, str(tmp_path)).read_stream("report_snapshots")
        live_tables.start_arrest_flips_stream(stream_df, warehouse).awaitTermination()
        return collect_sorted_rows(live_tables.arrest_flips(warehouse))

    assert ingest_and_collect_flips((1, 1, False), (2, 1, True)) == [
        (1, 1, 0, day(2), day(2), True)
    ]
    assert ingest_and_collect_flips((2, 2, None)) == []
    assert ingest_and_collect_flips((3, 1, True), (4, 1, None)) == [
        (1, 1, 0, day(3), day(3), True)
    ]
    assert ingest_and_collect_flips((5, 1, False), (6, 1, True)) == [
        (1, 2, 1, day(3), day(6), True)
    ]


def test_landing_stream_attempts_each_file_once_in_date_order(warehouse, landing):
    def start_query():
        return start_landing_stream(
            Loader(warehouse, landing.folder), files_per_batch=1
        )

    landing.add(2, b"made-up faulty line")
    _run_until_crash(start_query, published=True)

    landing.add(3, {"id": 1, "arrest": False})
    # Backdate the later file's modification time so that the file source picks it up first.
    os.utime(landing.add(4, {"id": 1, "arrest": True}), (10**9, 10**9))
    start_query().awaitTermination()

    landing.add(1, {"id": 7})
    start_query().awaitTermination()

    ledger_rows = collect_sorted_rows(
        warehouse.read(tables.LEDGER), "file_date", "etl_status"
    )
    assert ledger_rows == [
        (day(2), "failed - data format error"),
        (day(3), "success"),
        (day(4), "success"),
    ]
    versions = collect_sorted_rows(
        warehouse.read(tables.HISTORY), "id", "arrest", "current_flag"
    )
    assert versions == [(1, False, False), (1, True, True)]
    assert warehouse.read(tables.CHANGED_RECORDS).count() == 2
