"""Analyses of which fields are edited and when. A *revision* is a version paired with its previous version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.functions.columns import alias_columns
from recension.functions.compare import (
    column_differs,
    build_diff_conditions,
    matching_names_array,
)
from recension.functions.text import to_display_string
from recension.operators.diff import edits
from recension.operators.history import VERSION_ORDER, History
from recension.operators.ledger import IS_SUCCESS
from recension.plans import along


def field_change_log(history: History) -> DataFrame:
    """Return one row per revision and changed column, with the old and new values as strings."""
    spec = history.spec
    return edits(
        history.revisions(spec.values),
        spec.values,
        null_safe=True,
        tracked=lambda name: str(name in spec.tracked),
        old_value=lambda name: to_display_string(f"old.{name}", spec.types[name]),
        new_value=lambda name: to_display_string(name, spec.types[name]),
    ).select(
        *history.key, "start_date", "column_name", "tracked", "old_value", "new_value"
    )


def compute_field_change_frequency(history: History) -> DataFrame:
    """Count edits per month and column, including changes from and to null.

    `alone` counts the revisions in which no other column changed, ignoring `updated_on`.
    """
    columns = history.spec.values
    revisions = history.revisions(columns).select(
        "id",
        *alias_columns(
            month="trunc(date(start_date), 'month')",
            edited=matching_names_array(build_diff_conditions(columns, null_safe=True)),
            null_before=matching_names_array(
                {name: f"old.{name} IS NULL" for name in columns}
            ),
            null_after=matching_names_array(
                {name: f"{name} IS NULL" for name in columns}
            ),
        ),
    )
    # Also count every revision under an empty-string sentinel column name to get monthly totals in the same pass.
    return (
        revisions.selectExpr(
            "*",
            "size(edited) - int(array_contains(edited, 'updated_on')) AS besides_stamp",
        )
        .selectExpr("*", "explode(array_append(edited, '')) AS column_name")
        .groupBy("month", "column_name")
        .agg(
            *alias_columns(
                edits="count(*)",
                reports="count(DISTINCT id)",
                filled="count_if(array_contains(null_before, column_name))",
                blanked="count_if(array_contains(null_after, column_name))",
                alone="count_if(besides_stamp = int(column_name <> 'updated_on'))",
            )
        )
        .selectExpr("*", "edits / max(edits) OVER (PARTITION BY month) AS share")
        .filter("column_name <> ''")
    )


def find_date_corrections(history: History) -> DataFrame:
    """Find revisions that change the incident timestamp, flagging those that cross a month or year boundary."""
    return (
        history.revisions(["orig_date"])
        .filter("old.orig_date <> orig_date")
        .select(
            "id",
            "start_date",
            *alias_columns(
                old_date="old.orig_date",
                new_date="orig_date",
                shift_seconds="(orig_date - old.orig_date) DIV INTERVAL 1 SECOND",
                crosses_month="trunc(date(orig_date), 'month') <> trunc(date(old.orig_date), 'month')",
                crosses_year="year(orig_date) <> year(old.orig_date)",
                year_stale="(year <> year(orig_date)) IS TRUE",
            ),
        )
    )


def reverted_edits(history: History) -> DataFrame:
    """Find edits to tracked columns that the column's next edit reverted. Intermediate nulls are ignored."""
    spec = history.spec
    with_last_known = history.scan(
        **{f"_known_{name}": along.last_non_null(name) for name in spec.tracked}
    )
    value_changes = edits(
        with_last_known.withColumn(
            "old",
            F.struct(
                *alias_columns(**{name: f"_known_{name}" for name in spec.tracked})
            ),
        ),
        spec.tracked,
        null_safe=False,
        exact_before=lambda name: f"string(old.{name})",
        exact_after=lambda name: f"string({name})",
        original_value=lambda name: to_display_string(f"old.{name}", spec.types[name]),
        interim_value=lambda name: to_display_string(name, spec.types[name]),
    ).drop(
        "old",
        *(
            name
            for name in with_last_known.columns
            if name not in (*history.key, *VERSION_ORDER)
        ),
    )
    return (
        history.derive(value_changes)
        .scan(
            ["column_name", *VERSION_ORDER],
            next=along.following("column_name", "exact_after", "start_date"),
        )
        .filter("next.column_name = column_name AND next.exact_after = exact_before")
        .selectExpr(
            *history.key,
            "column_name",
            "start_date AS changed_at",
            "next.start_date AS reverted_at",
            "original_value",
            "interim_value",
        )
    )


def summarize_arrest_status_updates(history: History) -> DataFrame:
    """Count arrests added and withdrawn after publication per primary type, with lag percentiles for additions.

    The percentiles are exact. They are computed from a histogram of lags in days, which avoids a full sort.
    """
    arrest_changes = history.derive(
        history.rows.filter("arrest IS NOT NULL")
    ).revisions(["arrest"])
    arrest_changes = arrest_changes.filter("arrest <> old.arrest").select(
        "id",
        "arrest",
        "primary_type",
        *alias_columns(days="IF(arrest, datediff(start_date, orig_date), NULL)"),
    )
    counts = arrest_changes.groupingSets(
        [["primary_type", "days"], ["primary_type"]], "primary_type", "days"
    ).agg(
        *alias_columns(
            is_total="grouping(days) = 1",
            added="count_if(arrest)",
            withdrawn="count_if(NOT arrest)",
            reports="count(DISTINCT id)",
        )
    )
    lag_count = "sum(IF(days IS NULL, 0, added))"
    return (
        counts.selectExpr(
            "*",
            f"{lag_count} OVER (PARTITION BY primary_type ORDER BY days) AS so_far",
            f"{lag_count} OVER (PARTITION BY primary_type) AS lags",
        )
        .groupBy("primary_type")
        .agg(
            *alias_columns(
                **{
                    name: f"max(IF(is_total, {name}, NULL))"
                    for name in ("added", "withdrawn", "reports")
                },
                median_days="min(IF(2 * so_far >= lags, days, NULL))",
                p90_days="min(IF(10 * so_far >= 9 * lags, days, NULL))",
            )
        )
    )


def summarize_load_activity(history: History, ledger: DataFrame) -> DataFrame:
    """Summarize daily new reports and revisions alongside the load attempts recorded in the ledger."""
    # Union the three inputs and aggregate once, so the window functions process only one row per date.
    daily_counts = (
        history.per_record(load_date="date(min(start_date))")
        .selectExpr("load_date", "'first' AS kind")
        .union(history.rows.selectExpr("date(start_date)", "'version'"))
        .union(
            ledger.selectExpr("file_date", f"IF({IS_SUCCESS}, 'success', 'failure')")
        )
        .groupBy("load_date")
        .agg(
            *alias_columns(
                new_reports="count_if(kind = 'first')",
                revisions="count_if(kind = 'version') - count_if(kind = 'first')",
                attempts="count_if(kind IN ('success', 'failure'))",
                successes="count_if(kind = 'success')",
            )
        )
    )
    return daily_counts.selectExpr(
        "load_date",
        "new_reports",
        "revisions",
        "sum(new_reports) OVER (ORDER BY load_date) AS known_reports",
        "sum(revisions) OVER (ORDER BY load_date RANGE 6 PRECEDING) AS revisions_7d",
        "attempts",
        "successes",
    )


def detect_bulk_edit_days(
    history: History, baseline_days: int = 28, factor: int = 5, min_edits: int = 5
) -> DataFrame:
    """Flag bulk edits by comparing each tracked column's daily edit count with its median over preceding load days."""
    tracked_columns = history.spec.tracked
    count_exprs = {
        name: f"count_if(old IS NOT NULL AND {column_differs(name, null_safe=True)})"
        for name in tracked_columns
    }
    baseline_window = f"PARTITION BY column_name ORDER BY load_date ROWS BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"
    median = "(get(earlier, int((size(earlier) - 1) / 2)) + get(earlier, int(size(earlier) / 2))) / 2"
    return (
        history.scan(old=along.previous_row(*tracked_columns))
        .groupBy(*alias_columns(load_date="date(start_date)"))
        .agg(*alias_columns(**count_exprs))
        .unpivot("load_date", list(tracked_columns), "column_name", "edits")
        .withColumn(
            "earlier",
            F.expr(f"sort_array(collect_list(edits) OVER ({baseline_window}))"),
        )
        .withColumn("baseline", F.expr(median))
        .withColumn(
            "is_bulk",
            F.expr(f"(edits >= {min_edits} AND edits > {factor} * baseline) IS TRUE"),
        )
        .drop("earlier")
    )
