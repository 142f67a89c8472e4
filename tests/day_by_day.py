"""Brute-force reference implementation that loads day by day and row by row, used to verify the single-pass merge."""

from datetime import date, datetime, time, timedelta
from fractions import Fraction

from recension.spec import Rules, TableSpec


def load_day(
    history: list[dict], rows: list[dict], day: date, spec: TableSpec, rules: Rules
) -> dict:
    """Apply one daily snapshot to `history` in place and return the load metrics."""

    def get_key(row: dict) -> tuple:
        return tuple(row.get(name) for name in spec.key)

    def has_changed(old: dict, new: dict) -> bool:
        pairs = [(old.get(name), new.get(name)) for name in spec.tracked]
        return any(a != b and (rules.null_safe or None not in (a, b)) for a, b in pairs)

    midnight = datetime.combine(day, time())
    sorted_rows = sorted(rows, key=lambda row: row["line_num"])
    incoming = {get_key(row): row for row in sorted_rows if None not in get_key(row)}
    active_keys = {
        get_key(version)
        for version in history
        if version["current_flag"] and not version["deleted_flag"]
    }
    newly_absent = len(active_keys - set(incoming)) if rules.flag_absent else 0
    delete_threshold = rules.max_deleted_fraction
    accepted = delete_threshold is None or newly_absent <= Fraction(
        str(delete_threshold)
    ) * len(active_keys)

    for version in history if accepted and rules.flag_absent else []:
        if get_key(version) in incoming:
            if rules.revive:
                version.update(deleted_flag=False, deleted_on=None)
        elif not (rules.keep_first_absence and version["deleted_flag"]):
            version.update(deleted_flag=True, deleted_on=midnight)

    for key, row in incoming.items() if accepted else []:
        versions = [version for version in history if get_key(version) == key]
        current_versions = [version for version in versions if version["current_flag"]]
        if versions and not any(
            has_changed(version, row) for version in current_versions
        ):
            continue
        for version in current_versions:
            version.update(
                current_flag=False,
                end_date=midnight - timedelta(days=rules.inclusive_end),
            )
        scd_fields = {
            "start_date": midnight,
            "current_flag": True,
            "deleted_flag": False,
        }
        if not versions:
            scd_fields |= {"dup_ver": 1, "source_filename": spec.filename(day)}
        history.append({name: row.get(name) for name in spec.columns} | scd_fields)

    absent_ids = (
        len(set(map(get_key, history)) - set(incoming))
        if accepted and rules.flag_absent
        else 0
    )
    delete_check = {
        "live_ids": len(active_keys),
        "newly_absent": newly_absent,
        "accepted": accepted,
    }
    return delete_check | {"absent_ids": absent_ids, "history_rows": len(history)}


def load_days(
    history: list[dict], snapshots: list[dict], spec: TableSpec, rules: Rules
) -> list[dict]:
    days = sorted({row["file_date"] for row in snapshots})
    return [
        load_day(
            history,
            [row for row in snapshots if row["file_date"] == day],
            day,
            spec,
            rules,
        )
        for day in days
    ]
