"""Point-in-polygon spatial join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.config import CALIFORNIA, BoundingBox
from homeledger.operators.joins import join_lookup

LAT_BANDS_PER_DEGREE = 32
COLUMNS_PER_DEGREE = 4


def _grid_span(
    low: str, high: str, region_min: float, region_max: float, cells_per_degree: int
) -> str:
    """Return SQL that generates the grid indices from ``low`` to ``high``, clamped to the region."""
    first, last = (
        f"floor(least(greatest({bound}, {region_min}), {region_max}) * {cells_per_degree})"
        for bound in (low, high)
    )
    return f"explode(sequence({first}, {last}))"


def _group_edges_by_cell(shapes: DataFrame, region: BoundingBox) -> DataFrame:
    """Return one row per shape and grid cell it may cover, with all of its edges in that latitude band."""
    attribute_cols = [name for name in shapes.columns if name != "rings"]
    finite_vertices_sql = "filter(ring, corner -> corner.lon - corner.lon = 0 AND corner.lat - corner.lat = 0)"
    edges_sql = "transform(ring, (corner, i) -> named_struct('a', corner, 'b', ring[(i + 1) % size(ring)]))"
    edges = (
        shapes.selectExpr(*attribute_cols, "explode(rings) AS ring")
        .selectExpr(*attribute_cols, f"{finite_vertices_sql} AS ring")
        .selectExpr(*attribute_cols, f"inline({edges_sql})")
    )
    bands_sql = _grid_span(
        "least(a.lat, b.lat)",
        "greatest(a.lat, b.lat)",
        region.south,
        region.north,
        LAT_BANDS_PER_DEGREE,
    )
    edges_by_band = (
        edges.withColumn("_band", F.expr(bands_sql))
        .groupBy(*attribute_cols, "_band")
        .agg(
            F.expr(
                "collect_list(struct(a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2)) AS _edges"
            ),
            F.expr("min(least(a.lon, b.lon)) AS west"),
            F.expr("max(greatest(a.lon, b.lon)) AS east"),
        )
    )
    grid_columns_sql = _grid_span(
        "west", "east", region.west, region.east, COLUMNS_PER_DEGREE
    )
    return edges_by_band.withColumn("_column", F.expr(grid_columns_sql)).drop(
        "west", "east"
    )


def match_shapes(
    points: DataFrame, shapes: DataFrame, region: BoundingBox = CALIFORNIA
) -> DataFrame:
    """Join each point in the region to its candidate shapes and add a boolean ``contained`` column.

    A point with no candidates is kept as a single row. Containment uses ray casting with the even-odd
    rule: an eastward ray must cross an odd number of edges across the shape's ``rings``, so holes and
    multipolygons need no special handling. Only edges in the point's latitude band can be crossed,
    so a detailed boundary costs little more than a simple one.
    """
    cell_keys = {
        "_band": F.floor(F.col("latitude") * LAT_BANDS_PER_DEGREE),
        "_column": F.floor(F.col("longitude") * COLUMNS_PER_DEGREE),
    }
    crossed_edges_sql = """
        filter(_edges, e -> (e.y1 > latitude) != (e.y2 > latitude)
                            AND longitude < e.x1 + (latitude - e.y1) / (e.y2 - e.y1) * (e.x2 - e.x1))
    """
    candidates = join_lookup(
        points.withColumns(cell_keys),
        _group_edges_by_cell(shapes, region),
        list(cell_keys),
    )
    return candidates.withColumn(
        "contained", F.expr(f"array_size({crossed_edges_sql}) % 2 <=> 1")
    ).drop("_edges", *cell_keys)
