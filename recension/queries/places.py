"""Queries on the master index, a spatiotemporal index shared by several datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recension import tables
from recension.crime import REPORTS
from recension.jobs import indexing, maintenance
from recension.operators import master_index, proximity
from recension.operators.versioning import get_staged_days
from recension.queries.dataset import Dataset


def master_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first staged day's new reports to the index and return the added entries."""
    dataset = Dataset(spark, data_dir)
    staged_days = get_staged_days(dataset.snapshots())
    if not staged_days:
        return master_index.build_entries(dataset.history().rows.limit(0))
    with dataset.new_warehouse("report_history", "master_index").publishing() as draft:
        return indexing.add_new_reports(draft, dataset.snapshots(), staged_days[0])


def master_index_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire the entries of versions superseded by the first staged day and return the updated index."""
    dataset = Dataset(spark, data_dir)
    with dataset.new_warehouse("report_history", "master_index").publishing() as draft:
        if staged_days := get_staged_days(dataset.snapshots()):
            indexing.expire_index_entries(draft, dataset.snapshots(), staged_days[0])
        return draft.read(tables.MASTER_INDEX)


def indexed_dated_load(
    spark: SparkSession, data_dir: str, file_date: date | None = None
) -> DataFrame:
    """Run the complete day-grain load for one staged day (the first by default) and return the updated index.

    The index and the history are published together.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse("report_history", "master_index")
    if staged_days := [
        day
        for day in get_staged_days(dataset.snapshots())
        if file_date in (None, day.date)
    ]:
        indexing.indexed_load(warehouse, dataset.snapshots(), staged_days[0])
    return warehouse.read(tables.MASTER_INDEX)


def master_index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index with its crime report entries rebuilt from the history and other datasets unchanged."""
    return maintenance.rebuild_index(
        Dataset(spark, data_dir).new_warehouse("report_history", "master_index"),
        REPORTS,
    )


def master_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inconsistencies between the index and the history it references."""
    dataset = Dataset(spark, data_dir)
    return master_index.audit(dataset.read("master_index"), dataset.history())


def master_index_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations from all datasets by grid cell and month."""
    return master_index.count_by_grid_cell(
        Dataset(spark, data_dir).read("master_index")
    )


def master_index_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations from other datasets within 250 metres and 24 hours of each crime report."""
    return proximity.count_nearby_observations(
        Dataset(spark, data_dir).read("master_index")
    )
