"""Maintain the offence code lookup table and join reports to it.

The code list omits leading zeros, so a report's code matches every row that equals it either as listed or
zero-padded to four characters. The report's code is never modified, and it may match several rows or none.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recension.crime import CODES
from recension.functions.columns import alias_columns
from recension.plans.groups import first_per_group
from recension.plans.sizes import broadcast_if_small

INDEX_CRIME_LABEL = "IF(index_code = 'I', 'Yes', 'No')"


def build_code_variants(codes: DataFrame) -> DataFrame:
    """Return one row per listed code (`listed_iucr`) and matching report code (`iucr`).

    This allows an equi-join; an "as listed OR padded" join condition would need a nested loop join.
    """
    variants_sql = "array_distinct(array(listed_iucr, lpad(listed_iucr, 4, '0')))"
    return codes.withColumnRenamed("iucr", "listed_iucr").selectExpr(
        f"explode({variants_sql}) AS iucr", "*"
    )


def join_listed_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Inner join each row to every listed code that matches its `iucr`. Unmatched rows are dropped."""
    return df.join(broadcast_if_small(build_code_variants(codes)), "iucr")


def offence_class_agg_sql(filter_sql: str = "true") -> str:
    """Return a SQL aggregate that classifies a code from its matches that satisfy `filter_sql`.

    The result is 'index' if any match is an index offence, 'non-index' if none is, and 'unknown' without matches.
    """
    return f"""
        CASE bool_or(index_code <=> 'I') FILTER (WHERE {filter_sql})
        WHEN true THEN 'index' WHEN false THEN 'non-index' ELSE 'unknown' END"""


def with_offence_classes(
    df: DataFrame, codes: DataFrame, **code_exprs: str
) -> DataFrame:
    """Add a column per keyword with the offence class of its SQL code expression. No row is dropped or duplicated."""
    lookup_df = (
        build_code_variants(codes)
        .groupBy(F.expr("iucr AS _code"))
        .agg(*alias_columns(_class=offence_class_agg_sql()))
    )
    lookup_df = broadcast_if_small(lookup_df)
    for name, code_sql in code_exprs.items():
        joined_df = df.withColumn("_code", F.expr(code_sql)).join(
            lookup_df, "_code", "left"
        )
        df = joined_df.selectExpr(*df.columns, f"coalesce(_class, 'unknown') AS {name}")
    return df


def upsert(existing_df: DataFrame, code_snapshots: DataFrame) -> DataFrame:
    """Upsert each code's row from the latest snapshot containing it, nulls included. Other codes are unchanged.

    `last_listed` is that snapshot's `file_date`. If `existing_df` also has this column, older snapshots do not
    overwrite newer rows.
    """
    incoming_df = code_snapshots.selectExpr(
        *CODES.columns, "file_date AS last_listed", "true AS _incoming"
    )
    combined_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
    return first_per_group(
        combined_df, CODES.key, F.desc("last_listed"), F.desc("_incoming")
    ).drop("_incoming")


def code_history(code_snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per code and period of unchanged tracked values. `valid_to` is exclusive."""
    key_window = Window.partitionBy(*CODES.key).orderBy("file_date")
    tracked_values = F.struct(*CODES.tracked)
    return (
        code_snapshots.withColumn(
            "_repeats", F.lag(tracked_values).over(key_window) == tracked_values
        )
        .filter("_repeats IS NOT TRUE")
        .withColumn("valid_to", F.lead("file_date").over(key_window))
        .selectExpr(
            *CODES.columns,
            "file_date AS valid_from",
            "valid_to",
            "valid_to IS NULL AS current_flag",
        )
    )
