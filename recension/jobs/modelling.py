"""Jobs for training and publishing the revision risk model and running batch inference."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from recension.models import risk
from recension.operators.history import History
from recension.plans.scratch import checkpoint
from recension.sources.warehouse import Warehouse

RISK_MODEL = "revision_risk_model"
RISK_EVALUATION = "revision_risk_evaluation"

_LOG = logging.getLogger(__name__)


def train_revision_risk(
    warehouse: Warehouse, history: History, split_date: date
) -> DataFrame:
    """Train on reports first published before `split_date` and return scores for the remaining reports.

    The model is published together with its evaluation metrics on that holdout set.
    """
    examples_df = checkpoint(risk.build_examples(history))
    train_filter = f"start_date < TIMESTAMP_NTZ '{split_date}'"
    train_df = examples_df.filter(train_filter)
    with warehouse.publishing() as txn:
        model_path = txn.reserve(RISK_MODEL)
        risk.train(train_df).save(model_path)
        # Reload the model: a newly fitted one references its session, which is not serializable after observing metrics.
        scored_df = risk.score(
            PipelineModel.load(model_path), examples_df.filter(f"NOT {train_filter}")
        )
        for row in txn.replace(
            RISK_EVALUATION, risk.evaluate(scored_df, train_df)
        ).collect():
            _LOG.info(
                "area under the ROC curve of the %s: %s",
                row.scorer,
                row.area_under_curve,
            )
    return scored_df.select("id", "label", "probability")


def score_revision_risk(warehouse: Warehouse, history: History) -> DataFrame:
    """Use the published model to score reports that are too recent to have a label."""
    [model_path] = warehouse.latest().folders(RISK_MODEL)
    unlabeled_df = risk.build_examples(history).filter("label IS NULL")
    return risk.score(PipelineModel.load(model_path), unlabeled_df).select(
        "id", "probability"
    )
