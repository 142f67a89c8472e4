"""Read and write dated CSV files in the landing directory.

A landing file is either a single file or, for a large extract, a directory of the same name containing
consecutive part files. Part files are ordered by name length, then by name, and must end on line boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recension.functions.text import string_literal, matches
from recension.plans import along
from recension.plans.groups import SkewAwareGroups
from recension.plans.scratch import ScratchSpace
from recension.plans.sizes import broadcast_if_small, create_empty_df
from recension.sources.csv_lines import (
    LINES_SCHEMA,
    format_line,
    join_wrapped_lines,
    parse_lines,
    strip_trailing_cr,
)
from recension.sources.filesystem import Location
from recension.spec import TableSpec


def list_dated_files(
    spark: SparkSession, landing_dir: str, spec: TableSpec
) -> list[str]:
    """Return the names of the table's files in the landing directory, oldest first."""
    location = Location(spark, landing_dir)
    if not location.exists():
        # Fail on a mistyped path: treating it as an empty archive would make a rebuild produce an empty history.
        raise FileNotFoundError(f"there is no landing folder {landing_dir}")
    return [name for name in location.names() if spec.file_date(name)]


def file_date_sql(spec: TableSpec) -> str:
    """Return SQL that extracts the date from `filename`, or null if it does not match the table's pattern."""
    pattern = string_literal(rf"\A{spec.filename_pattern}\z")
    return f"try_cast(regexp_extract(filename, {pattern}) AS DATE)"


def read_parsed_lines(
    spark: SparkSession,
    landing_dir: str,
    filenames: Sequence[str],
    spec: TableSpec,
    scratch: ScratchSpace,
) -> DataFrame:
    """Read the given dated files, parse them with `parse_lines` and add `file_date`.

    `pos` starts at 0 for the header, and `line_bytes` is retained only for invalid lines. The input is read and
    parsed once, in parallel splits, into a scratch table. For a `multiline` table, each row is a whole record.
    """
    if not filenames:
        return parse_lines(
            create_empty_df(spark, f"{LINES_SCHEMA}, file_date date"), spec
        )
    if spec.multiline:
        lines = read_lines(spark, landing_dir, filenames, scratch, multiline=True)
    else:
        lines = _read_splits(spark, landing_dir, filenames)
    dated_df = lines.withColumn("file_date", F.expr("date(substr(filename, -14, 10))"))
    parsed_df = parse_lines(dated_df, spec).withColumn(
        "line_bytes", F.expr("IF(fault IS NULL, NULL, line_bytes)")
    )
    return (
        scratch.keep(parsed_df)
        if spec.multiline
        else _assign_line_positions(scratch.keep(parsed_df), scratch)
    )


def read_lines(
    spark: SparkSession,
    landing_dir: str,
    filenames: Sequence[str],
    scratch: ScratchSpace,
    multiline: bool = False,
) -> DataFrame:
    """Read the given files as raw lines in the archive table schema. With `multiline`, each row is a whole record."""
    if not filenames:
        return create_empty_df(spark, LINES_SCHEMA)
    numbered_df = _assign_line_positions(
        scratch.keep(
            _read_splits(spark, landing_dir, filenames, keep_returns=multiline)
        ),
        scratch,
    )
    lines = numbered_df.select("filename", "pos", "line_bytes")
    return join_wrapped_lines(scratch.keep(lines)) if multiline else lines


def restore_landing_files(
    lines: DataFrame, landing_dir: str, verbatim: bool = False
) -> None:
    """Restore archived raw lines to a landing directory, writing each file as a directory of part files.

    Filenames come from the data, so only plain names are restored, to prevent path traversal.
    Set `verbatim` if only the line feed was stripped from each line, rather than a preceding carriage return too.
    """
    target_dir = Location(lines.sparkSession, landing_dir)
    temp_dir = target_dir.hidden_child()
    # Double a trailing carriage return that is part of the data, since readers strip one as the line terminator.
    line_sql = (
        r"CAST(line_bytes AS STRING) || IF(endswith(line_bytes, x'0D'), '\r', '')"
    )
    (
        lines.filter(matches("filename", r"\w[\w.-]*"))
        .repartitionByRange("filename", "pos")
        .sortWithinPartitions("filename", "pos")
        .selectExpr(
            "filename",
            f"{'CAST(line_bytes AS STRING)' if verbatim else line_sql} AS value",
        )
        .write.partitionBy("filename")
        .text(str(temp_dir))
    )
    for name in temp_dir.names():
        if name.startswith("filename="):
            (temp_dir / name).move_to(target_dir / name.removeprefix("filename="))
    temp_dir.remove()


def write_landing_file(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Write `df` as a new landing file: a directory of part files, the first of which is the header.

    Raises ValueError if a string contains a line feed and the table is not `multiline`, since every load
    would reject the file.
    """
    if not spec.multiline and not df.filter(format_line(spec).contains("\n")).isEmpty():
        raise ValueError(
            "a text holds a line feed, which only a multiline table's files can carry"
        )
    df.select(format_line(spec)).write.text(path)
    Location(df.sparkSession, path).create("header.csv", ",".join(spec.columns) + "\n")


def _read_splits(
    spark: SparkSession,
    landing_dir: str,
    filenames: Sequence[str],
    keep_returns: bool = False,
) -> DataFrame:
    """Read raw lines, tagging each with its input split and a counter that is consecutive within the split."""
    raw_df = spark.read.text(
        [f"{landing_dir}/{name}" for name in filenames], lineSep="\n"
    )
    part_name = F.col("_metadata.file_name")
    parent_dir = F.expr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    return raw_df.select(
        F.when(part_name.isin(*filenames), part_name)
        .otherwise(parent_dir)
        .alias("filename"),
        part_name.alias("_piece"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_counter"),
        F.expr(
            "CAST(value AS BINARY)" if keep_returns else strip_trailing_cr("value")
        ).alias("line_bytes"),
    )


def _assign_line_positions(staged_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Convert per-split counters to positions within the file. Only split sizes are shuffled, not the lines."""
    split_key = ["filename", "_piece", "_start"]
    split_sizes = scratch.measured(
        staged_df.groupBy(*split_key).agg(
            F.expr("min(_counter) AS first"), F.expr("count(*) AS lines")
        )
    )
    order_by = ["length(_piece)", "_piece", "_start"]
    running_totals = SkewAwareGroups(split_sizes, ["filename"]).scan(
        split_sizes, order_by, until=along.running_sum("lines")
    )
    offsets = scratch.keep(
        running_totals.selectExpr(*split_key, "until - lines - first AS _shift")
    )
    return (
        staged_df.join(broadcast_if_small(offsets), split_key)
        .withColumn("pos", F.expr("_counter + _shift"))
        .drop("_piece", "_start", "_counter", "_shift")
    )
