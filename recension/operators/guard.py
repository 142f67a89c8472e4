"""Deletion guard that rejects a snapshot missing too many live records, such as a truncated download.

A record is live if it has a current version that is not soft-deleted. The checks read only keys, flags and
tracked columns, and run before anything is written.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.operators.history import History
from recension.operators.versioning import LoadDay, count_live_record_changes
from recension.spec import Rules


@dataclass(frozen=True)
class GuardResult:
    """Check result for one day. `live_ids` counts the live records before it, `newly_absent` those it is missing."""

    day: LoadDay
    accepted: bool
    live_ids: int
    newly_absent: int

    @property
    def deleted_fraction(self) -> float:
        return self.newly_absent / self.live_ids if self.live_ids else 0.0


def check_next_days(
    history: History,
    snapshots: DataFrame,
    days: Sequence[LoadDay],
    rules: Rules,
    max_accepted: int,
) -> list[GuardResult]:
    """Return results for any leading rejected days, followed by up to `max_accepted` consecutive accepted days.

    A rejected day leaves the history unchanged, so one join on the keys finds all consecutive rejections. Later
    days depend on the accepted batch and must be checked after it is loaded.
    """
    independent_results = _check_days_independently(history, snapshots, days, rules)
    rejected = list(takewhile(lambda result: not result.accepted, independent_results))
    batch = independent_results[len(rejected) :][:max_accepted]
    if len(batch) > 1:
        sequential_results = _check_days_sequentially(
            history,
            snapshots,
            [result.day for result in batch],
            rules,
            batch[0].live_ids,
        )
        batch = list(takewhile(lambda result: result.accepted, sequential_results))
    return rejected + batch


def _check_days_independently(
    history: History, snapshots: DataFrame, days: Sequence[LoadDay], rules: Rules
) -> list[GuardResult]:
    """Check each day as if it were the next to be loaded."""
    live_keys_df = (
        history.rows.filter("current_flag AND NOT deleted_flag")
        .select(*history.key)
        .distinct()
    )
    batch_df = snapshots.filter(F.col("file_date").isin([day.date for day in days]))
    seen_dates_df = batch_df.groupBy(*history.key).agg(
        F.collect_set("file_date").alias("_seen")
    )
    # Also count every live record under a null date, which gives the total number of live records.
    date_or_null = F.expr(
        "explode(array_append(coalesce(_seen, array()), CAST(NULL AS DATE))) AS file_date"
    )
    counts_df = (
        live_keys_df.join(seen_dates_df, history.key, "left")
        .select(date_or_null)
        .groupBy("file_date")
        .count()
    )
    present_counts = Counter(dict(counts_df.collect()))
    return [
        _check_deletion_threshold(
            day,
            present_counts[None],
            present_counts[None] - present_counts[day.date],
            rules,
        )
        for day in days
    ]


def _check_days_sequentially(
    history: History,
    snapshots: DataFrame,
    days: Sequence[LoadDay],
    rules: Rules,
    live_count: int,
) -> Iterator[GuardResult]:
    """Check each day as if all preceding days had been loaded."""
    changes_by_date = {
        file_date: counts
        for file_date, *counts in count_live_record_changes(
            history, snapshots, days, rules
        ).collect()
    }
    for day in days:
        newly_absent, newly_live = changes_by_date.get(day.date, (0, 0))
        yield _check_deletion_threshold(day, live_count, newly_absent, rules)
        live_count += newly_live - newly_absent


def _check_deletion_threshold(
    day: LoadDay, live_count: int, newly_absent: int, rules: Rules
) -> GuardResult:
    # Parse the threshold as an exact decimal to avoid float rounding, so exactly 10% passes a threshold of 0.1.
    return GuardResult(
        day,
        newly_absent <= Fraction(str(rules.max_deleted_fraction)) * live_count,
        live_count,
        newly_absent,
    )
