"""Queries on the offence code list and on reclassifications between index and non-index offences."""

from pyspark.sql import DataFrame, SparkSession

from recension.analysis import classes
from recension.crime import CODES
from recension.jobs import code_list
from recension.operators import codes
from recension.queries.dataset import Dataset


def padded_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot row to every matching entry in the code list."""
    dataset = Dataset(spark, data_dir)
    return codes.join_listed_codes(dataset.snapshots(), dataset.codes()).selectExpr(
        "file_date",
        "line_num",
        "id",
        "iucr",
        "listed_iucr",
        *CODES.values,
        f"{codes.INDEX_CRIME_LABEL} AS index_crime",
    )


def code_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the version history of the code list."""
    dataset = Dataset(spark, data_dir)
    return code_list.publish_code_history(
        dataset.new_warehouse(), dataset.read("code_snapshots")
    )


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report codes that have no match or multiple matches in the code list."""
    dataset = Dataset(spark, data_dir)
    return classes.find_unmatched_codes(dataset.history(), dataset.codes())


def code_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose class changes only because the code list was updated."""
    dataset = Dataset(spark, data_dir)
    return classes.compute_code_update_impact(
        dataset.history(), dataset.codes(), dataset.read("code_snapshots")
    )


def class_on_file_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's reports by their class under that day's code list and under the latest one."""
    dataset = Dataset(spark, data_dir)
    return classes.compare_daily_and_final_classes(
        dataset.snapshots(), dataset.codes(), dataset.read("code_snapshots")
    )


def reclassification_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of offence codes."""
    dataset = Dataset(spark, data_dir)
    return classes.build_reclassification_matrix(dataset.history(), dataset.codes())


def downgrade_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute index to non-index downgrade rates at beat, district and city level."""
    dataset = Dataset(spark, data_dir)
    return classes.compute_downgrade_rates(dataset.history(), dataset.codes())


def index_count_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each year's index offence count was restated from one month end to the next."""
    dataset = Dataset(spark, data_dir)
    return classes.index_count_restatement(dataset.history(), dataset.codes())
