"""File-level validation of parsed lines. A single malformed record causes the whole file to be rejected."""

from pyspark.sql import DataFrame

from recension.functions.columns import alias_columns
from recension.operators.ledger import LoadStatus
from recension.plans import along
from recension.plans.groups import SkewAwareGroups
from recension.spec import TableSpec

# Maps each fault kind to the name of its count column.
FAULT_COUNT_COLUMNS = {
    "encoding": "bad_encoding",
    "shape": "bad_shape",
    "value": "bad_value",
    "length": "too_long",
    "null id": "null_id",
}


def validate_files(parsed_lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per file with its `records` count, fault counts by kind and resulting `etl_status`.

    The header is the line with the lowest `pos`. To avoid a separate pass to find it, all lines are counted
    and the header's own fault is then subtracted.
    """
    group_keys = ["filename", "fault.kind", *(spec.key if spec.unique_key else ())]
    fault_counts = {
        name: f"sum(IF(kind = '{kind}', _lines, 0)) - int(min_by(kind, _first) <=> '{kind}')"
        for kind, name in FAULT_COUNT_COLUMNS.items()
    }
    # Ties go to the key whose first occurrence is latest, so the header's key is only chosen when there is no tie.
    most_frequent_key = "max(struct(_lines, _first))"
    max_key_count = (
        f"{most_frequent_key}._lines - int({most_frequent_key}._first = min(_first))"
    )
    file_stats = (
        parsed_lines.groupBy(*group_keys)
        .agg(*alias_columns(_lines="count(*)", _first="min(pos)"))
        .groupBy("filename")
        .agg(
            *alias_columns(
                records="sum(_lines) - 1", _copies=max_key_count, **fault_counts
            )
        )
    )
    is_malformed = f"{' + '.join(fault_counts)} > 0" + (
        " OR _copies > 1" if spec.unique_key else ""
    )
    status = f"""
        CASE WHEN bad_encoding > 0 THEN '{LoadStatus.ENCODING_ERROR}'
             WHEN {is_malformed} THEN '{LoadStatus.FORMAT_ERROR}' ELSE '{LoadStatus.SUCCESS}' END"""
    return file_stats.selectExpr(
        "filename", "records", *fault_counts, f"{status} AS etl_status"
    )


def get_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return malformed records with their raw bytes and their `line_num` in the file, excluding the header."""
    # Valid lines are only needed for numbering, so drop their bytes before the shuffle.
    pruned = parsed_lines.selectExpr(
        "filename", "pos", "fault", "IF(fault IS NULL, NULL, line_bytes) AS line_bytes"
    )
    numbered = SkewAwareGroups(pruned, ["filename"]).scan(
        pruned, ["pos"], _line=along.position()
    )
    return numbered.filter("_line > 1 AND fault IS NOT NULL").selectExpr(
        "filename",
        "pos",
        "_line - 1 AS line_num",
        "fault.kind AS fault",
        "fault.column_name",
        "line_bytes",
    )
