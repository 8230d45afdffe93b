"""Reverse geocode coordinates to countries with a planar point-in-polygon test, using a join and aggregations.

Polygon rings are split into edges and indexed by the latitude strips they span. Each point is joined only to
the edges in its own strip, and eastward ray casting (the even-odd rule) determines which rings contain it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hazeline.functions.strict_json import parse_json_object
from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize
from hazeline.schemas import TEXT, build_schema

STRIPS_PER_DEGREE = 4

_RINGS_TYPE = "array<array<array<double>>>"
_POLYGONS_EXPR = f"""
    CASE geometry_type
        WHEN 'Polygon' THEN array(from_json(geojson, 'coordinates {_RINGS_TYPE}').coordinates)
        WHEN 'MultiPolygon' THEN from_json(geojson, 'coordinates array<{_RINGS_TYPE}>').coordinates
    END"""
# Positive if the point is to the left of the edge, and zero if it is collinear with the edge.
_CROSS_PRODUCT = "(x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1)"
_CROSSES_RAY = f"""
    (y1 <= latitude AND latitude < y2 AND {_CROSS_PRODUCT} > 0)
    OR (y2 <= latitude AND latitude < y1 AND {_CROSS_PRODUCT} < 0)"""
_ON_EDGE = f"""
    latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
    AND {_CROSS_PRODUCT} = 0"""


def explode_polygons(shapes: DataFrame) -> DataFrame:
    """Explode GeoJSON shapes into one row per polygon. `rings` holds the exterior ring followed by any holes."""
    typed_shapes = shapes.withColumn(
        "geometry_type",
        parse_json_object(col("geojson"), build_schema(type=TEXT))["type"],
    )
    return typed_shapes.selectExpr(
        "shape_id",
        "country",
        "continent",
        f"posexplode({_POLYGONS_EXPR}) AS (polygon_no, rings)",
    ).where("array_size(get(rings, 0)) > 0")


def describe_polygons(polygons: DataFrame) -> DataFrame:
    """Return the hole count, point count and bounding box of each polygon."""
    longitudes, latitudes = (
        f"transform(rings[0], point -> get(point, {axis}))" for axis in (0, 1)
    )
    return polygons.selectExpr(
        "shape_id",
        "polygon_no",
        "country",
        "continent",
        "array_size(rings) - 1 AS n_holes",
        "array_size(flatten(rings)) AS n_points",
        f"array_min({longitudes}) AS min_longitude",
        f"array_max({longitudes}) AS max_longitude",
        f"array_min({latitudes}) AS min_latitude",
        f"array_max({latitudes}) AS max_latitude",
    )


def build_border_index(shapes: DataFrame) -> DataFrame:
    """Index the edges of every ring by latitude strip. Build the index once and reuse it across `geocode` calls."""
    edges = (
        explode_polygons(shapes)
        .selectExpr(
            "struct(country, shape_id, continent, polygon_no) AS polygon", "rings"
        )
        .selectExpr("polygon", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(
            "polygon",
            "ring_no",
            """inline(transform(slice(ring, 2, array_size(ring)), (point, previous) -> named_struct(
                'x1', get(ring[previous], 0), 'y1', get(ring[previous], 1),
                'x2', get(point, 0), 'y2', get(point, 1))))""",
        )
    )
    strip_expr = f"explode(sequence({_latitude_strip('least(y1, y2)')}, {_latitude_strip('greatest(y1, y2)')})) AS strip"
    return materialize(
        edges.selectExpr("*", strip_expr)
        .groupBy("strip", "polygon", "ring_no")
        .agg(
            expr("min(least(x1, x2)) AS west"),
            expr("max(greatest(x1, x2)) AS east"),
            expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
        )
    )


def geocode(locations: DataFrame, borders: DataFrame) -> DataFrame:
    """Add `match_kind`, `country` and `continent` to distinct rows that have a latitude and longitude.

    An 'interior' match takes precedence over a 'boundary' match, and ties are broken by country name in
    ascending order. Unmatched rows have a `match_kind` of 'none' and a null country and continent.
    """
    input_columns = locations.columns
    candidate_edges = lookup_join(
        locations.selectExpr("*", f"{_latitude_strip('latitude')} AS strip"),
        borders,
        ["strip"],
    ).selectExpr(
        *input_columns,
        "IF(longitude BETWEEN west AND east, polygon, NULL) AS polygon",
        "ring_no",
        "inline_outer(IF(longitude BETWEEN west AND east, edges, NULL))",
    )
    rings = candidate_edges.groupBy(*input_columns, "polygon", "ring_no").agg(
        expr(f"count_if({_CROSSES_RAY}) % 2 = 1 AS encloses"),
        expr(f"count_if({_ON_EDGE}) > 0 AS touches"),
    )
    polygons = rings.groupBy(*input_columns, "polygon").agg(
        expr("any(touches) AS touches"),
        expr(
            "any(encloses AND ring_no = 0) AND NOT any(encloses AND ring_no > 0) AS encloses"
        ),
    )
    return (
        polygons.groupBy(*input_columns)
        .agg(
            expr(
                "min(struct(touches, polygon)) FILTER (WHERE touches OR encloses) AS best"
            )
        )
        .selectExpr(
            *input_columns,
            "CASE best.touches WHEN false THEN 'interior' WHEN true THEN 'boundary' ELSE 'none' END AS match_kind",
            "best.polygon.country",
            "best.polygon.continent",
        )
    )


def _latitude_strip(latitude_expr: str) -> str:
    return f"floor(least(greatest({latitude_expr}, -90), 90) * {STRIPS_PER_DEGREE})"
