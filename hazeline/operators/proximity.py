"""Single-linkage clustering of locations by great-circle distance, without comparing all pairs.

Locations are converted to 3D Cartesian points, which handles the poles and the antimeridian. The points are
bucketed into cubic grid *cells* small enough that all points in a cell are within the link distance of each
other, however many there are. Two nearby cells are linked if any point in one is within the link distance of any
point in the other. Their bounding boxes and one sample point each usually decide this. If not, both cells are
subdivided into smaller boxes, and only the box pairs that remain unresolved are refined further.
"""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazeline.operators.components import connected_components
from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
SPLITS_PER_AXIS = 4

# A cell's diagonal is about the link distance, so linked cells are at most two apart per axis. Each pair is visited once.
_FORWARD_NEIGHBOR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]
_SAMPLE_DISTANCE_SQUARED = " + ".join(
    f"pow(a.sample.{axis} - b.sample.{axis}, 2)" for axis in AXES
)
_BOX_DISTANCE_SQUARED = " + ".join(
    f"pow(greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0), 2)"
    for axis in AXES
)


def find_connected_regions(
    locations: DataFrame, id_column: str, link_km: float
) -> DataFrame:
    """Add `region_id`, the lowest id in a location's region, and `region_size`, the number of locations in it."""
    if link_km <= 0:
        raise ValueError(f"The link distance must be positive, not {link_km}")
    max_chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(link_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    side_km = 0.999 * max_chord_km / math.sqrt(3)
    points = materialize(
        _add_cartesian_coordinates(locations).selectExpr(
            "*", f"{_box_key(side_km)} AS cell"
        )
    )
    cells = materialize(_build_boxes(points, id_column, side_km))
    links = _find_linked_cells(points, id_column, cells, side_km, max_chord_km)
    regions = (
        cells.selectExpr("key AS cell", "box.first_id AS node", "n_places")
        .join(connected_components(links), "node", "left")
        .selectExpr("cell", "coalesce(root, node) AS region_id", "n_places")
    )
    region_sizes = regions.groupBy("region_id").agg(
        expr("sum(n_places) AS region_size")
    )
    labels = materialize(regions.join(region_sizes, "region_id"))
    return lookup_join(points, labels, ["cell"]).select(
        *locations.columns, "region_id", "region_size"
    )


def _add_cartesian_coordinates(locations: DataFrame) -> DataFrame:
    xy_radius_expr = f"{EARTH_RADIUS_KM}D * cos(radians(latitude))"
    return locations.selectExpr(
        "*",
        f"{xy_radius_expr} * cos(radians(longitude)) AS x",
        f"{xy_radius_expr} * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS_KM}D * sin(radians(latitude)) AS z",
    )


def _box_key(side_km: float) -> str:
    return f"array({', '.join(f'floor({axis} / {side_km!r}D)' for axis in AXES)})"


def _build_boxes(points: DataFrame, id_column: str, side_km: float) -> DataFrame:
    """Group points into grid cubes of side `side_km`, returning each non-empty cube with its bounding box and parent key."""
    min_exprs, max_exprs = (
        ", ".join(f"{agg}({axis}) AS {axis}" for axis in AXES) for agg in ("min", "max")
    )
    box_expr = f"""struct(
        min({id_column}) AS first_id, min(struct(x, y, z)) AS sample, struct({min_exprs}) AS low, struct({max_exprs}) AS high)"""
    return points.groupBy(
        expr(f"{_box_key(side_km)} AS key"),
        expr(f"{_box_key(side_km * SPLITS_PER_AXIS)} AS parent"),
    ).agg(expr(f"{box_expr} AS box"), expr("count(*) AS n_places"))


def _find_linked_cells(
    points: DataFrame,
    id_column: str,
    cells: DataFrame,
    side_km: float,
    max_chord_km: float,
) -> DataFrame:
    """Return the cell pairs, identified by their lowest ids `a` and `b`, that have points within `max_chord_km` of each other."""
    offsets_sql = ", ".join(
        f"array({', '.join(map(str, offset))})" for offset in _FORWARD_NEIGHBOR_OFFSETS
    )
    pairs = (
        cells.selectExpr(
            "key AS key_a", "box AS a", f"explode(array({offsets_sql})) AS step"
        )
        .selectExpr(
            "key_a",
            "a",
            "array(key_a[0] + step[0], key_a[1] + step[1], key_a[2] + step[2]) AS key_b",
        )
        .join(cells.selectExpr("key AS key_b", "box AS b"), "key_b")
        .selectExpr("*", "struct(a.first_id AS a, b.first_id AS b) AS link")
    )
    links = None
    while True:
        candidates = materialize(
            pairs.where(f"{_BOX_DISTANCE_SQUARED} <= {max_chord_km**2!r}D").selectExpr(
                "link",
                "key_a",
                "key_b",
                f"{_SAMPLE_DISTANCE_SQUARED} <= {max_chord_km**2!r}D AS proven",
            )
        )
        confirmed = candidates.where("proven").select("link").distinct()
        links = confirmed if links is None else links.union(confirmed)
        unresolved = candidates.where("NOT proven").join(confirmed, "link", "left_anti")
        if unresolved.isEmpty():
            return links.select("link.*")
        side_km /= SPLITS_PER_AXIS
        pairs = _refine_box_pairs(unresolved, _build_boxes(points, id_column, side_km))


def _refine_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Replace each pair of boxes with all pairs of their child boxes. A pair of single-point boxes always resolves."""
    for suffix in ("a", "b"):
        children = child_boxes.selectExpr(
            "parent", f"key AS key_{suffix}", f"box AS {suffix}"
        )
        pairs = (
            pairs.withColumnRenamed(f"key_{suffix}", "parent")
            .join(children, "parent")
            .drop("parent")
        )
    return pairs
