"""Build and query the load ledger, an audit table with one row per attempt to load a file."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from enum import StrEnum
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recension import tables
from recension.functions.columns import alias_columns
from recension.plans.sizes import create_local_df
from recension.sources.landing import file_date_sql
from recension.spec import TableSpec


class LoadStatus(StrEnum):
    """The values of `etl_status`. Only SUCCESS marks a day as loaded."""

    SUCCESS = "success"
    FORMAT_ERROR = "failed - data format error"
    DATABASE_ERROR = "failed - database error"
    ENCODING_ERROR = "failed - encoding error"
    MISSING_FILE = "failed - missing file"
    FAULTY_CODES = "failed - faulty code file"
    TOO_MANY_DELETIONS = "refused - too many deletions"
    ROLLED_BACK = "rolled back"


IS_SUCCESS = f"etl_status = '{LoadStatus.SUCCESS}'"


@dataclass(frozen=True)
class LoadAttempt:
    """The outcome of an attempt to load one file. A count is None if the load stopped before computing it."""

    filename: str
    file_date: date
    status: LoadStatus
    records: int | None = None
    new_ids: int | None = None
    changed_ids: int | None = None
    absent_ids: int | None = None
    history_rows: int | None = None


def build_ledger_rows(
    spark: SparkSession, attempts: Sequence[LoadAttempt]
) -> DataFrame:
    """Convert load attempts to ledger rows with the current UTC timestamp."""
    now = datetime.now(UTC).replace(tzinfo=None)
    get_counts = attrgetter(*tables.LOAD_COUNT_COLUMNS)
    rows = [
        (
            attempt.filename,
            now,
            attempt.status.value,
            attempt.file_date,
            *get_counts(attempt),
        )
        for attempt in attempts
    ]
    return create_local_df(spark, rows, tables.LEDGER_SCHEMA).coalesce(1)


def last_loaded(ledger: DataFrame) -> date | None:
    """Return the latest successfully loaded date, if any. Only files after this high-water mark may be loaded."""
    latest_row = _get_last_loaded_date(ledger).first()
    return latest_row.file_date if latest_row else None


def get_file_states(
    lines: DataFrame,
    spec: TableSpec,
    code_lines: DataFrame,
    code_spec: TableSpec,
    ledger: DataFrame,
) -> DataFrame:
    """Return one row per landed file with its state: 'ignored', 'loaded', 'too old' or 'pending'."""
    files_df = lines.groupBy("filename").agg(
        *alias_columns(file_date=file_date_sql(spec), records="count(*) - 1")
    )
    code_dates_df = (
        code_lines.select("filename")
        .distinct()
        .select(*alias_columns(file_date=file_date_sql(code_spec), codes="true"))
    )
    attempts_df = ledger.groupBy("file_date").agg(
        *alias_columns(attempts="count(*)", loaded=f"bool_or({IS_SUCCESS})")
    )
    state_sql = """
        CASE WHEN file_date IS NULL THEN 'ignored' WHEN loaded THEN 'loaded'
             WHEN file_date < last_loaded THEN 'too old' ELSE 'pending' END"""
    return (
        files_df.join(attempts_df, "file_date", "left")
        .join(code_dates_df, "file_date", "left")
        .withColumn("last_loaded", _get_last_loaded_date(ledger).scalar())
        .withColumn("state", F.expr(state_sql))
        .selectExpr(
            "filename",
            "file_date",
            "records",
            "coalesce(attempts, 0) AS attempts",
            "codes IS TRUE AS has_code_file",
            "state",
            "IF(state = 'pending', row_number() OVER (PARTITION BY state ORDER BY file_date), NULL) AS load_order",
        )
    )


def coverage(ledger: DataFrame) -> DataFrame:
    """Return a single row with the first and last file date attempted, as dates and as formatted strings."""
    # Month names are in English regardless of the system locale.
    date_label_template = "coalesce(date_format({}(file_date), 'MMMM d, y'), 'No data')"
    return ledger.agg(
        *alias_columns(
            first_date="min(file_date)",
            last_date="max(file_date)",
            start_date=date_label_template.format("min"),
            end_date=date_label_template.format("max"),
        )
    )


def find_load_gaps(ledger: DataFrame) -> DataFrame:
    """Return the date ranges without a successful load, during which changes may have been missed."""
    daily_df = ledger.groupBy("file_date").agg(
        *alias_columns(
            loaded=f"bool_or({IS_SUCCESS})",
            attempts="count(*)",
            last="max(struct(date_added, etl_status))",
        )
    )
    # Gaps and islands: each loaded day starts a new group. The unpartitioned windows process only one row per date.
    islands_df = daily_df.selectExpr(
        "*",
        "count_if(loaded) OVER (ORDER BY file_date) AS stretch",
        "coalesce(date_sub(lead(file_date) OVER (ORDER BY file_date), 1), file_date) AS until",
    )
    return (
        islands_df.groupBy("stretch")
        .agg(
            *alias_columns(
                gap_start="min(IF(loaded, date_add(file_date, 1), file_date))",
                gap_end="max(until)",
                failed_attempts="sum(IF(loaded, 0, attempts))",
                tried_days="count_if(NOT loaded)",
                last_status="max(IF(loaded, NULL, last)).etl_status",
            )
        )
        .withColumn("days", F.expr("datediff(gap_end, gap_start) + 1"))
        .filter("days > 0")
        .selectExpr(
            "gap_start",
            "gap_end",
            "days",
            "failed_attempts",
            "int(days - tried_days) AS untried_days",
            "last_status",
        )
    )


def mark_rolled_back(ledger: DataFrame, from_date: date) -> DataFrame:
    """Return the ledger with successful loads on or after `from_date` marked as rolled back, so they are reloaded."""
    should_roll_back = f"{IS_SUCCESS} AND file_date >= DATE '{from_date}'"
    return ledger.withColumn(
        "etl_status",
        F.expr(f"IF({should_roll_back}, '{LoadStatus.ROLLED_BACK}', etl_status)"),
    )


def _get_last_loaded_date(ledger: DataFrame) -> DataFrame:
    return (
        ledger.filter(IS_SUCCESS)
        .select("file_date")
        .orderBy(F.desc("file_date"))
        .limit(1)
    )
