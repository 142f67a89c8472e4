"""Effects of district, arrest and domestic status on the odds that an index offence is downgraded."""

from math import exp

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.analysis.classes import get_initial_index_offences
from recension.functions.columns import alias_columns
from recension.operators.history import History
from recension.plans.scratch import checkpoint
from recension.plans.sizes import create_local_df

_SCHEMA = "term string, odds_ratio double, examples bigint, downgraded bigint"
_INTERCEPT = "intercept"
_FLAG_COLUMNS = ("arrest", "domestic")
_DISTRICT_PREFIX = "district="


def compute_downgrade_odds(history: History, codes: DataFrame) -> DataFrame:
    """Fit a logistic regression and return the odds ratio of each term, or no rows unless both outcomes occur.

    The objective is the summed log loss plus an L2 penalty of half the squared coefficients, excluding the
    intercept. The most frequent district is the reference category. Reports are scanned once and aggregated to
    one weighted row per combination of inputs, and only one row per term is collected to the driver.
    """
    flags_sql = ", ".join(f"IF({flag}, '{flag}', NULL)" for flag in _FLAG_COLUMNS)
    weighted_examples = checkpoint(
        get_initial_index_offences(history, codes, "district", *_FLAG_COLUMNS)
        .groupBy("district", *_FLAG_COLUMNS, *alias_columns(label="int(downgraded)"))
        .agg(*alias_columns(weight="count(*)"))
        .selectExpr(
            "label",
            "weight",
            f"array_compact(array({flags_sql}, '{_DISTRICT_PREFIX}' || district)) AS terms",
        )
    )
    by_term = weighted_examples.selectExpr(
        "*", f"explode(array_append(terms, '{_INTERCEPT}')) AS term"
    ).groupBy("term")
    term_counts = {
        term: (num_examples, num_downgraded)
        for term, num_examples, num_downgraded in by_term.agg(
            F.sum("weight"), F.expr("sum(weight * label)")
        ).collect()
    }
    num_examples, num_downgraded = term_counts.get(_INTERCEPT, (0, 0))
    coefficients = (
        _fit_coefficients(weighted_examples, _select_terms(term_counts), num_examples)
        if 0 < num_downgraded < num_examples
        else {}
    )
    rows = [
        (term, exp(coefficient), *term_counts.get(term, (0, 0)))
        for term, coefficient in coefficients.items()
    ]
    return create_local_df(codes.sparkSession, rows, _SCHEMA)


def _select_terms(term_counts: dict[str, tuple[int, int]]) -> list[str]:
    districts = [term for term in term_counts if term.startswith(_DISTRICT_PREFIX)]
    districts_by_frequency = sorted(
        districts, key=lambda term: (-term_counts[term][0], term)
    )
    return [*_FLAG_COLUMNS, *districts_by_frequency[1:]]


def _fit_coefficients(
    weighted_examples: DataFrame, terms: list[str], num_examples: int
) -> dict[str, float]:
    vectorizer = CountVectorizerModel.from_vocabulary(
        terms, inputCol="terms", outputCol="features"
    )
    # MLlib averages the loss over the examples, so scale the penalty to match.
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / num_examples,
        standardization=False,
        tol=1e-12,
        maxIter=1000,
    )
    model = regression.fit(vectorizer.transform(weighted_examples))
    return {_INTERCEPT: model.intercept} | dict(
        zip(terms, model.coefficients.toArray().tolist(), strict=True)
    )
