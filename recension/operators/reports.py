"""Reporting queries over crime reports that have changed.

`changed_history` is the history of records with more than one version: either the stored changed-records table or
`History.changed()`. If a full history is passed instead, the results also include single-version records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.crime import SUMMARY_COLUMNS
from recension.functions.columns import alias_columns, struct_sql
from recension.functions.compare import concat_matching_names, varies
from recension.functions.text import (
    to_display_string,
    to_canonical_string,
    string_literal,
)
from recension.operators.codes import INDEX_CRIME_LABEL, join_listed_codes
from recension.operators.history import VERSION_ORDER, History
from recension.operators.paging import Page, page_totals, with_totals
from recension.plans import along

# Sort by the publisher's update timestamp, nulls last.
UPDATE_ORDER = ("updated_on IS NULL", "updated_on", *VERSION_ORDER)

_OFFENCE_COLUMNS = (
    "iucr",
    "primary_type || ' - ' || description AS description",
    "fbi_code",
    "index_code",
)
_CROSSES_INDEX_BOUNDARY = "(_on_boundary AND _lowest <> _highest) IS TRUE"


def change_list(history: History) -> DataFrame:
    """Return one row per changed report, with the maximum of each summary column and the changed fields."""
    summaries = history.per_record(
        **{name: f"max({name})" for name in SUMMARY_COLUMNS},
        changed_fields=concat_matching_names(
            {label: varies(name) for name, label in history.spec.labels.items()}, ", "
        ),
        code_changed=varies("iucr"),
    )
    return summaries.filter("versions > 1").selectExpr(
        "id",
        *SUMMARY_COLUMNS,
        "versions AS change_count",
        "changed_fields",
        "code_changed",
    )


def build_record_detail(changed_history: History, codes: DataFrame) -> DataFrame:
    """Return one row per report and field, with the field's value in each version and whether it changed."""
    fields = [
        (name, label, changed_history.spec.types[name])
        for name, label in changed_history.spec.labels.items()
    ]
    fields.insert(
        list(changed_history.spec.labels).index("iucr") + 1,
        ("index_crime", "Index crime?", "string"),
    )
    field_metadata = {
        name: {"field_no": str(n), "field": string_literal(label)}
        for n, (name, label, _) in enumerate(fields, 1)
    }
    field_types = {name: data_type for name, _, data_type in fields}
    sort_key = f"struct({', '.join(UPDATE_ORDER)}, listed_iucr)"
    versions = join_listed_codes(changed_history.rows, codes).select(
        "*", *alias_columns(index_crime=INDEX_CRIME_LABEL, place=sort_key)
    )
    cold_versions, hot_versions = changed_history.groups.split(versions)
    detail = _build_detail_by_report(cold_versions, field_metadata, field_types)
    return (
        detail
        if hot_versions is None
        else detail.unionByName(
            _build_detail_by_field(hot_versions, field_metadata, field_types)
        )
    )


def _build_detail_by_report(
    versions: DataFrame, field_metadata: dict[str, dict], field_types: dict[str, str]
) -> DataFrame:
    """Collect each report's versions once, then unpivot to one row per field."""
    field_structs = (
        struct_sql(
            **field_metadata[name],
            field_values=f"transform(versions.{name}, value -> {to_display_string('value', data_type)})",
            varies=f"exists(versions.{name}, value -> value IS DISTINCT FROM versions[0].{name})",
        )
        for name, data_type in field_types.items()
    )
    return (
        versions.groupBy("id")
        .agg(
            *alias_columns(
                versions=f"sort_array(collect_list(struct(place, {', '.join(field_types)})))"
            )
        )
        .selectExpr("id", f"inline(array({', '.join(field_structs)}))")
    )


def _build_detail_by_field(
    versions: DataFrame, field_metadata: dict[str, dict], field_types: dict[str, str]
) -> DataFrame:
    """Unpivot before aggregating, so that a single report's fields are distributed across tasks."""
    field_structs = (
        struct_sql(
            **field_metadata[name],
            shown=to_display_string(name, data_type),
            exact=to_canonical_string(name, data_type),
        )
        for name, data_type in field_types.items()
    )
    return (
        versions.selectExpr("id", "place", f"inline(array({', '.join(field_structs)}))")
        .groupBy("id", "field_no", "field")
        .agg(
            *alias_columns(
                field_values="sort_array(collect_list(struct(place, shown))).shown",
                varies=varies("exact"),
            )
        )
    )


def deleted_records(changed_history: History, codes: DataFrame) -> DataFrame:
    """Return soft-deleted versions, numbered in version order, with their classification from the code list."""
    deleted_history = changed_history.derive(
        join_listed_codes(changed_history.rows.filter("deleted_flag"), codes)
    )
    numbered = deleted_history.numbered([*VERSION_ORDER, "listed_iucr"])
    return numbered.selectExpr(
        "id", "position", *_OFFENCE_COLUMNS, "orig_date", "deleted_on"
    )


def reclassified(changed_history: History, codes: DataFrame) -> DataFrame:
    """Return all versions of reports reclassified into or out of the crime index, numbered in update order.

    A report qualifies if it has more than one distinct `index_code`, counting null, and at least one is I or N.
    """
    classified = join_listed_codes(changed_history.rows, codes).selectExpr(
        "id", *_OFFENCE_COLUMNS, "updated_on", *VERSION_ORDER, "listed_iucr"
    )
    numbered = changed_history.derive(classified).scan(
        [*UPDATE_ORDER, "listed_iucr"],
        position=along.position(),
        **_class_range_columns(),
    )
    return numbered.filter(_CROSSES_INDEX_BOUNDARY).selectExpr(
        "id",
        "int(position) AS position",
        "iucr",
        "description",
        "fbi_code",
        "index_code",
        "updated_on",
    )


def classified_versions(changed_history: History, codes: DataFrame) -> DataFrame:
    """Return one row per version and matching listed code, with a `reclassified` flag for its report."""
    columns = ("id", "start_date", "deleted_on", "iucr", "listed_iucr", "index_code")
    classified_history = changed_history.derive(
        join_listed_codes(changed_history.rows, codes).select(*columns)
    )
    return classified_history.scan(
        ["start_date", "listed_iucr"], **_class_range_columns()
    ).select(*columns, *alias_columns(reclassified=_CROSSES_INDEX_BOUNDARY))


def _class_range_columns() -> dict[str, along.WindowColumn]:
    """Return the per-report window aggregates that `_CROSSES_INDEX_BOUNDARY` depends on."""
    return {
        "_lowest": along.group_aggregate(F.min, "struct(index_code)"),
        "_highest": along.group_aggregate(F.max, "struct(index_code)"),
        "_on_boundary": along.group_aggregate(F.max, "index_code IN ('I', 'N')"),
    }


def select_labelled_columns(
    df: DataFrame, history: History, *passthrough_columns: str
) -> DataFrame:
    """Select `passthrough_columns`, followed by the display columns aliased to their snake_case labels."""
    aliases = {
        label.lower().replace(" ", "_"): name
        for name, label in history.spec.labels.items()
    }
    return df.select(*passthrough_columns, *alias_columns(**aliases))


def compute_page_totals(history: History) -> DataFrame:
    """Return a single row with the total version count and page count for changed reports."""
    return history.changed_keys().agg(*page_totals("coalesce(sum(versions), 0)"))


def get_versions_page(history: History, page: Page) -> DataFrame:
    """Return a page of changed reports' versions, in id and version order, with totals for the full result."""
    # Only the key column is aggregated. At most the first `page.end` reports can contribute to the page.
    keys = history.changed_keys()
    if page.is_near_top:
        keys = keys.orderBy(*history.key).limit(page.end)
    versions = page.of(history.of_keys(keys).rows, [*history.key, *VERSION_ORDER])
    return with_totals(
        select_labelled_columns(versions, history, "position"),
        compute_page_totals(history),
    )
