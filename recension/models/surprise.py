"""Anomaly ranking of revisions, to highlight possible data manipulation among ordinary corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.functions import geo
from recension.functions.columns import alias_columns, struct_sql
from recension.functions.compare import build_diff_conditions, concat_matching_names
from recension.functions.text import string_literal
from recension.operators.codes import with_offence_classes
from recension.operators.history import History
from recension.plans.groups import SkewAwareGroups
from recension.plans.scratch import stored

_DAYS_SINCE_PREVIOUS = "datediff(start_date, old.start_date)"
_METRES_MOVED = geo.haversine_metres(
    "old.latitude", "old.longitude", "latitude", "longitude"
)

# Low-cardinality categorical features of a revision.
_FEATURES = {
    "class_move": "IF(old_class = new_class, 'none', old_class || ' to ' || new_class)",
    "arrest_move": """
        CASE WHEN arrest > old.arrest THEN 'added' WHEN arrest < old.arrest THEN 'withdrawn' ELSE 'none' END""",
    "date_move": """
        CASE WHEN year(orig_date) <> year(old.orig_date) THEN 'to another year'
             WHEN month(orig_date) <> month(old.orig_date) THEN 'to another month'
             WHEN orig_date <> old.orig_date THEN 'within the month' ELSE 'none' END""",
    "place_move": f"""
        CASE WHEN district <> old.district THEN 'to another district'
             WHEN usable AND old.usable AND {_METRES_MOVED} > 500 THEN 'over 500 metres' ELSE 'none' END""",
    "stamp": """
        CASE WHEN updated_on > old.updated_on THEN 'later' WHEN updated_on = old.updated_on THEN 'same'
             WHEN updated_on < old.updated_on THEN 'earlier' ELSE 'unknown' END""",
    "delay": f"""
        CASE WHEN {_DAYS_SINCE_PREVIOUS} <= 30 THEN 'within 30 days' WHEN {_DAYS_SINCE_PREVIOUS} <= 180 THEN 'within 180 days'
             WHEN {_DAYS_SINCE_PREVIOUS} <= 730 THEN 'within two years' ELSE 'after two years' END""",
}


def rank_unusual_revisions(history: History, codes: DataFrame) -> DataFrame:
    """Return every revision with its features, `surprise` score, `rank` by score, and rarest feature as `reason`.

    The score is the summed surprisal of the features: a value found in one in 2^n revisions adds n bits.
    Revisions with identical features share a rank. Scores and ranks are computed per feature combination and
    joined back, which avoids sorting the revisions. The categories are fixed, so there are at most about a
    million combinations, and only hundreds in practice.
    """
    flagged_history = history.derive(
        history.rows.withColumn("usable", F.expr(geo.HAS_VALID_COORDINATES))
    )
    compared_columns = [
        *history.spec.tracked,
        "start_date",
        "updated_on",
        "district",
        "latitude",
        "longitude",
        "usable",
    ]
    edited_columns = concat_matching_names(
        build_diff_conditions(history.spec.tracked, null_safe=True)
    )
    features = {"edited_columns": edited_columns} | _FEATURES
    classified = with_offence_classes(
        flagged_history.revisions(compared_columns),
        codes,
        old_class="old.iucr",
        new_class="iucr",
    )
    revisions = stored(
        classified.select(
            "id",
            "row_id",
            "start_date",
            *alias_columns(old_iucr="old.iucr", new_iucr="iucr", **features),
        )
    )

    surprisals = {
        name: f"log2(sum(count) OVER () / sum(count) OVER (PARTITION BY {name}))"
        for name in features
    }
    reasons_sql = ", ".join(
        struct_sql(
            bits=f"bits.{name}", reason=f"{string_literal(f'{name}: ')} || {name}"
        )
        for name in features
    )
    combinations = (
        revisions.groupBy(*features)
        .count()
        .withColumn("bits", F.expr(struct_sql(**surprisals)))
        .select(
            *features,
            "count",
            *alias_columns(
                surprise=f"round({' + '.join(f'bits.{name}' for name in features)}, 6)",
                reason=f"greatest({reasons_sql}).reason",
            ),
        )
        .withColumn(
            "rank",
            F.expr("sum(count) OVER () - sum(count) OVER (ORDER BY surprise) + 1"),
        )
    )
    ranked = SkewAwareGroups(revisions, list(features)).join(
        revisions, stored(combinations)
    )
    return ranked.select("rank", "surprise", "reason", *revisions.columns)
