"""Approximate (sketch-based) queries and statistical models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recension.analysis import sketches
from recension.crime import REPORTS
from recension.jobs import modelling, sketching
from recension.models import clusters, odds, surprise
from recension.queries.dataset import Dataset


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reports, cases, blocks and locations, per day and overall."""
    dataset = Dataset(spark, data_dir)
    columns = ["id", "case_number", "block", "location"]
    return sketches.estimate_distinct_counts(
        sketching.store_distinct_sketches(
            dataset.new_warehouse(), dataset.snapshots(), columns
        )
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise similarity of staged snapshots from their stored sketches."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_snapshot_overlap(
        sketching.store_content_sketches(
            dataset.new_warehouse(), dataset.snapshots(), REPORTS
        )
    )


def approx_revision_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag between an incident and revisions to each tracked field."""
    return sketches.estimate_revision_lag_quantiles(Dataset(spark, data_dir).history())


def approx_frequent_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blocks that account for a disproportionate share of all snapshot rows (heavy hitters)."""
    return sketches.find_frequent_values(Dataset(spark, data_dir).snapshots(), "block")


def revision_risk_model(
    spark: SparkSession, data_dir: str, split: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on earlier reports and predict each recent report's probability of revision within 90 days."""
    dataset = Dataset(spark, data_dir)
    return modelling.train_revision_risk(
        dataset.new_warehouse(), dataset.history(), split
    )


def downgrade_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of district, arrest and domestic status on the odds of a downgrade."""
    dataset = Dataset(spark, data_dir)
    return odds.compute_downgrade_odds(dataset.history(), dataset.codes())


def beat_revision_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster police beats into four groups by their revision patterns."""
    return clusters.cluster_beats_by_revisions(Dataset(spark, data_dir).history())


def unusual_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all revisions by how anomalous they are compared with typical corrections."""
    dataset = Dataset(spark, data_dir)
    return surprise.rank_unusual_revisions(dataset.history(), dataset.codes())
