"""Connected-component analyses: reports of the same incident, and adjacent grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.functions import geo
from recension.functions.columns import alias_columns
from recension.operators.history import History
from recension.plans import along
from recension.plans.components import connected_components
from recension.plans.groups import SkewAwareGroups
from recension.plans.scratch import checkpoint

# A cell id is the latitude index times this value, plus the longitude index offset to be positive.
_CELLS_PER_ROW = 2**32


def linked_report_groups(history: History) -> DataFrame:
    """Group reports that are transitively linked by a shared case number, or by a shared block and time."""
    match_keys = history.rows.selectExpr(
        "id",
        "stack(2, case_number, CAST(NULL AS TIMESTAMP_NTZ), IF(orig_date IS NULL, NULL, block), orig_date) "
        "AS (text, moment)",
    ).filter("text <> ''")
    # Linking each report to the lowest id with the same match key connects them without generating all pairs.
    key_groups = SkewAwareGroups(match_keys, ["text", "moment"])
    star_edges = key_groups.scan(
        key_groups.cluster(match_keys).distinct(),
        ["id"],
        lowest=along.group_aggregate(F.min, "id"),
    )
    components = connected_components(star_edges.selectExpr("id AS a", "lowest AS b"))
    members = (
        history.latest()
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr("id", "coalesce(root, id) AS root", "deleted_flag")
    )
    return (
        SkewAwareGroups(components, ["root"])
        .scan(
            members,
            ["id"],
            group_size=along.group_size(),
            deleted_ids=along.group_aggregate(F.sum, "int(deleted_flag)"),
        )
        .selectExpr("id", "root AS group_id", "group_size", "deleted_ids")
    )


def find_revision_hotspots(history: History, cells_per_degree: int = 500) -> DataFrame:
    """Find grid cells with an above-average revision rate and group them into contiguous areas."""
    hotspot_cells = checkpoint(_find_hotspot_cells(history, cells_per_degree))
    # Edges are undirected, so checking the east cell and the three northern cells covers all eight neighbours.
    neighbour_offsets = (
        f"1, {_CELLS_PER_ROW - 1}, {_CELLS_PER_ROW}, {_CELLS_PER_ROW + 1}"
    )
    edges = (
        hotspot_cells.selectExpr("node", f"explode(array({neighbour_offsets})) AS step")
        .selectExpr("node AS a", "node + step AS b")
        .join(hotspot_cells.selectExpr("node AS b"), "b", "semi")
    )
    components = connected_components(edges)
    labelled_cells = hotspot_cells.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return (
        SkewAwareGroups(components, ["root"])
        .scan(labelled_cells, ["node"], hotspot_cells=along.group_size())
        .selectExpr(
            "cell_lat",
            "cell_lon",
            "reports",
            "revised",
            "int(shiftright(root, 32)) AS hotspot_lat",
            f"int(pmod(root, {_CELLS_PER_ROW}) - {_CELLS_PER_ROW // 2}) AS hotspot_lon",
            "hotspot_cells",
        )
    )


def _find_hotspot_cells(history: History, cells_per_degree: int) -> DataFrame:
    cells = (
        history.per_record(first=["latitude", "longitude"])
        .select("versions", "first.*")
        .filter(geo.HAS_VALID_COORDINATES)
        .groupBy(
            *alias_columns(
                cell_lat=geo.grid_cell("latitude", cells_per_degree),
                cell_lon=geo.grid_cell("longitude", cells_per_degree),
            )
        )
        .agg(*alias_columns(reports="count(*)", revised="count_if(versions > 1)"))
    )
    city_totals = cells.agg(
        F.expr("struct(sum(reports) AS reports, sum(revised) AS revised)")
    ).scalar()
    # Cross-multiply as decimals to compare the rates exactly, so a cell that equals the average is never a hotspot.
    above_average = "CAST(revised AS DECIMAL(19)) * city.reports > CAST(reports AS DECIMAL(19)) * city.revised"
    cell_id = f"cell_lat * {_CELLS_PER_ROW} + cell_lon + {_CELLS_PER_ROW // 2}"
    return (
        cells.withColumn("city", city_totals)
        .filter(above_average)
        .selectExpr(*cells.columns, f"{cell_id} AS node")
    )
