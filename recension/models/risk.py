"""Logistic regression that predicts from a report's first version whether it will be revised soon."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.analysis.records import get_first_revisions
from recension.functions.columns import alias_columns
from recension.operators.history import History
from recension.plans.scratch import checkpoint

# All features are categorical. The initial load contains old reports, which are revised far less often than new ones.
_FEATURES = {
    "offence_group": "upper(trim(primary_type))",
    "district": "district",
    "arrest": "arrest",
    "domestic": "domestic",
    "backlog": "date(start_date) = first_load",
}
_NUM_HASH_FEATURES = 2**15

# Strength of the L2 penalty relative to the summed log loss. It mainly affects rare categories.
_REGULARIZATION = 4.0


def build_examples(history: History, within_days: int = 90) -> DataFrame:
    """Return one row per report with its features and `label`, which is null until `within_days` have been observed."""
    horizon = f"INTERVAL {int(within_days)} DAYS"
    label = f"IF(observed_until - start_date >= {horizon}, (revised_at - start_date <= {horizon}) IS TRUE, NULL)"
    features = {
        name: f"coalesce(string({feature}), 'missing')"
        for name, feature in _FEATURES.items()
    }
    return (
        get_first_revisions(history)
        .withColumn(
            "first_load", history.rows.agg(F.expr("date(min(start_date))")).scalar()
        )
        .select(
            "id", "start_date", "primary_type", *alias_columns(label=label, **features)
        )
    )


def train(training: DataFrame) -> PipelineModel:
    """Fit on the labelled examples. Identical examples are aggregated into weighted rows, so the input is scanned once."""
    grouped = training.filter("label IS NOT NULL").groupBy(
        *_FEATURES, *alias_columns(outcome="double(label)")
    )
    # A pseudocount of 0.5 per class keeps the fit defined when the data is empty or has only one class.
    prior = training.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS outcome, 0.5D AS weight"
    )
    weighted = checkpoint(
        grouped.agg(*alias_columns(weight="double(count(*))")).unionByName(
            prior, allowMissingColumns=True
        )
    )
    regression = LogisticRegression(
        labelCol="outcome",
        weightCol="weight",
        probabilityCol="probabilities",
        regParam=_REGULARIZATION / weighted.agg(F.sum("weight")).first()[0],
        standardization=False,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the predicted revision `probability` to each example."""
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probabilities")[1].alias("probability")
    )


def with_baseline(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add `baseline`: the training revision rate for the row's `primary_type`, falling back to the overall rate."""
    revision_rate = F.expr("avg(int(label)) AS baseline")
    joined = df.join(
        training.groupBy("primary_type").agg(revision_rate), "primary_type", "left"
    )
    return joined.withColumn(
        "baseline", F.coalesce("baseline", training.agg(revision_rate).scalar())
    )


def evaluate(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of the model and the baseline over the labelled rows.

    There is one score per combination of categories, so the window runs over a histogram, not individual reports.
    """
    counts = {"positives": "count_if(label)", "negatives": "count_if(NOT label)"}
    totals = alias_columns(**{name: f"sum({name})" for name in counts})
    histogram = scored.groupBy("primary_type", "probability").agg(
        *alias_columns(**counts)
    )
    concordant_pairs = "positives * (sum(negatives) OVER (PARTITION BY scorer ORDER BY score) - negatives / 2)"
    return (
        with_baseline(histogram, training)
        .selectExpr(
            "stack(2, 'model', probability, 'baseline', baseline) AS (scorer, score)",
            *counts,
        )
        .groupBy("scorer", "score")
        .agg(*totals)
        .withColumn("wins", F.expr(concordant_pairs))
        .groupBy("scorer")
        .agg(
            *totals,
            *alias_columns(
                area_under_curve="try_divide(sum(wins), double(sum(positives)) * sum(negatives))"
            ),
        )
    )
