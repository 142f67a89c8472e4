"""Tables updated incrementally from a stream of staged rows. Results are independent of arrival order and batching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recension.analysis.classes import DOWNGRADED, UPGRADED
from recension.functions.columns import alias_columns
from recension.functions.compare import all_not_null
from recension.jobs.code_list import upsert_codes
from recension.operators.codes import with_offence_classes
from recension.operators.history import History
from recension.plans.groups import first_per_group
from recension.plans.scratch import ScratchSpace, stored
from recension.plans.sizes import broadcast_if_small
from recension.sources.warehouse import Transaction, Warehouse
from recension.spec import TableSpec
from recension.streaming.batches import append_and_compact, start_merge_stream

LATEST_RECORDS = "latest_records"
ALERTS = "reclassification_alerts"
WEEKLY_COUNTS = "weekly_class_counts"
ARREST_TALLIES = "arrest_tallies"

ALERTS_SCHEMA = "id bigint, new_iucr string, old_iucr string, direction string"
WEEKLY_COUNTS_SCHEMA = "file_date date, week_start date, offence_class string, reports bigint, arrests bigint"

_WEEKLY_MEMBERS = "weekly_class_members"
_ARREST_OBSERVATIONS = "arrest_sightings"

_ARREST_STATUS_SCHEMA = "id bigint, file_date date, arrest boolean"
_OBSERVATIONS_SCHEMA = f"{_ARREST_STATUS_SCHEMA}, line_num bigint"
_TALLIES_SCHEMA = f"{_ARREST_STATUS_SCHEMA}, added int, withdrawn int, first_flip date, last_flip date, edition int"


def start_code_upsert_stream(
    code_lists_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of dated code lists into the codes table. Older rows never overwrite newer ones."""
    return start_merge_stream(
        code_lists_df, warehouse, "code_lists", upsert_codes, interval
    )


def start_latest_records_stream(
    snapshots_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest published row and the snapshot dates for each key. Read them with `latest_records`."""

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        row_expr = f"struct(file_date, line_num, {', '.join(spec.values)})"
        records_df = (
            batch_df.filter(all_not_null(spec.key))
            .groupBy(*spec.key)
            .agg(
                *alias_columns(
                    latest=f"max({row_expr})",
                    days="collect_set(file_date)",
                    lines_seen="count(*)",
                )
            )
        )
        append_and_compact(
            txn,
            LATEST_RECORDS,
            records_df,
            lambda partials_df: _merge_partial_records(partials_df, spec),
        )

    return start_merge_stream(
        snapshots_df, warehouse, LATEST_RECORDS, merge_batch, interval
    )


def latest_records(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return the latest row for each key, with its first and last seen dates and occurrence counts."""
    key_ddl, values_ddl = (
        ", ".join(f"{name} {spec.types[name]}" for name in names)
        for names in (spec.key, spec.values)
    )
    schema = f"{key_ddl}, latest struct<file_date date, line_num bigint, {values_ddl}>, days array<date>, lines_seen bigint"
    return _merge_partial_records(warehouse.read(LATEST_RECORDS, schema), spec).select(
        *(name if name in spec.key else f"latest.{name}" for name in spec.columns),
        *alias_columns(
            first_seen="array_min(days)",
            last_seen="array_max(days)",
            days_seen="size(days)",
        ),
        "lines_seen",
    )


def _merge_partial_records(partials_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge per-batch partial aggregates by key. Each key has at most one row per data directory."""
    days_expr = "array_distinct(flatten(collect_list(days)))"
    return partials_df.groupBy(*spec.key).agg(
        *alias_columns(
            latest="max(latest)", days=days_expr, lines_seen="sum(lines_seen)"
        )
    )


def start_reclassification_stream(
    snapshots_df: DataFrame,
    warehouse: Warehouse,
    history: History,
    codes_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert the first time a given code reclassifies a known report between index and non-index offences."""
    latest_df = with_offence_classes(
        history.latest().selectExpr("id", "iucr AS old_iucr"),
        codes_df,
        old_class="old_iucr",
    )
    baseline_df = stored(latest_df.filter("old_class <> 'unknown'"))
    direction_expr = (
        f"CASE WHEN {DOWNGRADED} THEN 'downgrade' WHEN {UPGRADED} THEN 'upgrade' END"
    )

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Only listed codes can raise an alert, so rows per report are bounded by the listed codes' spelling variants.
        incoming_df = with_offence_classes(
            batch_df.selectExpr("id", "iucr AS new_iucr"),
            codes_df,
            new_class="new_iucr",
        )
        with ScratchSpace(txn.spark) as scratch:
            classified_df = scratch.keep(
                incoming_df.filter("new_class <> 'unknown'").distinct()
            )
            alerts_df = (
                baseline_df.join(broadcast_if_small(classified_df), "id")
                .selectExpr(
                    "id", "new_iucr", "old_iucr", f"{direction_expr} AS direction"
                )
                .filter("direction IS NOT NULL")
            )
            existing_alerts_df = _filter_state_to_batch(
                txn.read(ALERTS, ALERTS_SCHEMA), classified_df
            )
            append_and_compact(
                txn,
                ALERTS,
                alerts_df.join(existing_alerts_df, ["id", "new_iucr"], "anti"),
            )

    return start_merge_stream(snapshots_df, warehouse, ALERTS, merge_batch, interval)


def start_weekly_counts_stream(
    snapshots_df: DataFrame,
    warehouse: Warehouse,
    codes_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact distinct counts of reports and arrests by snapshot, incident week and offence class.

    An append-only state table records which reports have been counted, so each batch adds only new ones.
    A batch is deduplicated against the state for its own file dates only; other dates are skipped in the scan.
    """
    group_cols = ["file_date", "week_start", "offence_class"]

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        members_df = (
            with_offence_classes(
                batch_df.filter(all_not_null(["id", "orig_date"])),
                codes_df,
                offence_class="iucr",
            )
            .withColumn("week_start", F.expr("trunc(date(orig_date), 'week')"))
            .groupBy(*group_cols, "id")
            .agg(*alias_columns(arrest="bool_or(arrest)"))
            .selectExpr(
                *group_cols,
                "id",
                "explode(IF(arrest, array(false, true), array(false))) AS as_arrest",
            )
        )
        with ScratchSpace(txn.spark) as scratch:
            members_df = scratch.keep(members_df)
            if _WEEKLY_MEMBERS in txn:
                file_dates = [
                    row.file_date
                    for row in members_df.select("file_date").distinct().collect()
                ]
                counted_df = _filter_state_to_batch(
                    txn.read(_WEEKLY_MEMBERS).filter(
                        F.col("file_date").isin(file_dates)
                    ),
                    members_df,
                )
                members_df = scratch.keep(
                    members_df.join(counted_df, members_df.columns, "anti")
                )
            append_and_compact(txn, _WEEKLY_MEMBERS, members_df)
            increments_df = members_df.select(
                *group_cols,
                *alias_columns(
                    reports="bigint(NOT as_arrest)", arrests="bigint(as_arrest)"
                ),
            )
            grouped_counts = (
                txn.read(WEEKLY_COUNTS, WEEKLY_COUNTS_SCHEMA)
                .unionByName(increments_df)
                .groupBy(*group_cols)
            )
            txn.replace(
                WEEKLY_COUNTS,
                grouped_counts.agg(
                    *alias_columns(reports="sum(reports)", arrests="sum(arrests)")
                ),
            )

    return start_merge_stream(
        snapshots_df, warehouse, WEEKLY_COUNTS, merge_batch, interval
    )


def start_arrest_flips_stream(
    snapshots_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain a tally of arrest status changes for each report. Read it with `arrest_flips`.

    Rows with later dates update a report's tally incrementally. Late-arriving rows can override any date, so
    the last row per report and date is also stored and used to recompute the affected tallies. Each batch
    appends new tallies for the reports it contains, superseding their earlier versions.
    """

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with ScratchSpace(txn.spark) as scratch:
            incoming_df = scratch.keep(
                _deduplicate_observations(batch_df.filter("id IS NOT NULL"))
            )
            tallies = scratch.keep(
                _get_latest_tallies(
                    _filter_state_to_batch(
                        txn.read(ARREST_TALLIES, _TALLIES_SCHEMA), incoming_df
                    )
                )
            )
            matched_df = incoming_df.join(
                tallies.selectExpr("id", "file_date AS tallied_until"), "id"
            )
            late_ids_df = scratch.measured(
                matched_df.filter("file_date <= tallied_until").select("id").distinct()
            )
            observations_df = incoming_df
            if not late_ids_df.isEmpty():
                previous_df = _filter_state_to_batch(
                    txn.read(_ARREST_OBSERVATIONS, _OBSERVATIONS_SCHEMA), late_ids_df
                )
                observations_df, tallies = _deduplicate_observations(
                    previous_df.unionByName(incoming_df)
                ), tallies.join(late_ids_df, "id", "anti")
            updated_df = _update_tallies(tallies, observations_df).withColumn(
                "edition", F.lit(txn.number)
            )
            append_and_compact(txn, ARREST_TALLIES, updated_df, _get_latest_tallies)
            append_and_compact(
                txn, _ARREST_OBSERVATIONS, incoming_df, _deduplicate_observations
            )

    return start_merge_stream(
        snapshots_df, warehouse, ARREST_TALLIES, merge_batch, interval
    )


def arrest_flips(warehouse: Warehouse) -> DataFrame:
    """Return reports whose arrest status changed, with counts per direction, first and last dates, and current status."""
    tallies = _get_latest_tallies(
        warehouse.read(ARREST_TALLIES, _TALLIES_SCHEMA)
    ).filter("first_flip IS NOT NULL")
    return tallies.select(
        "id", "added", "withdrawn", "first_flip", "last_flip", "arrest"
    )


def _filter_state_to_batch(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the state rows for the batch's report IDs. Small batches are broadcast to avoid shuffling the state."""
    return state_df.join(broadcast_if_small(batch_df.select("id")), "id", "semi")


def _get_latest_tallies(tallies: DataFrame) -> DataFrame:
    return first_per_group(tallies, ["id"], F.desc("edition"))


def _deduplicate_observations(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "file_date").agg(
        *alias_columns(arrest="max_by(arrest, line_num)", line_num="max(line_num)")
    )


def _update_tallies(tallies: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Update tallies with later observations. Each tally row summarizes all earlier dates for its report.

    The window input has at most one row per report and date.
    """
    prev_arrest_expr = (
        "lag(arrest) IGNORE NULLS OVER (PARTITION BY id ORDER BY file_date)"
    )
    return (
        tallies.unionByName(observations_df, allowMissingColumns=True)
        .withColumn(
            "flipped_on", F.expr(f"IF(arrest <> {prev_arrest_expr}, file_date, NULL)")
        )
        .groupBy("id")
        .agg(
            *alias_columns(
                file_date="max(file_date)",
                arrest="max_by(arrest, file_date) FILTER (WHERE arrest IS NOT NULL)",
                added="int(zeroifnull(max(added)) + count(flipped_on) FILTER (WHERE arrest))",
                withdrawn="int(zeroifnull(max(withdrawn)) + count(flipped_on) FILTER (WHERE NOT arrest))",
                first_flip="min(coalesce(first_flip, flipped_on))",
                last_flip="max(coalesce(last_flip, flipped_on))",
            )
        )
    )
