import json
import math
import random

from hazeline.operators.geocoding import (
    build_border_index,
    describe_polygons,
    geocode,
    explode_polygons,
)
from hazeline.schemas import COUNTRY_SHAPE
from tests.builders import make_df, shapes, make_square, collect_sorted


def geocode_points(spark, shapes_df, points):
    geocoded_df = geocode(
        make_df(spark, "longitude double, latitude double", points),
        build_border_index(shapes_df),
    )
    return {
        (row.longitude, row.latitude): (row.match_kind, row.country)
        for row in geocoded_df.collect()
    }


def test_geocode_handles_interiors_boundaries_holes_and_overlaps(spark):
    shapes_df = shapes(
        spark,
        Bland=[make_square(0, 0, 10), make_square(4, 4, 2)],
        Aland=[make_square(10, 0, 10)],
        Enclave=[make_square(4.5, 4.5, 0.5)],
        Zland=[make_square(18, 0, 10)],
        Diamond=[[[50, 0], [55, 5], [50, 10], [45, 5], [50, 0]]],
        Pole=[[[-180, -90], [180, -90], [180, -80], [-180, -80], [-180, -90]]],
    )
    expected = {
        (1, 1): ("interior", "Bland"),
        (1, 4): ("interior", "Bland"),
        (0, 0): ("boundary", "Bland"),
        (5, 10): ("boundary", "Bland"),
        (4, 5): ("boundary", "Bland"),
        (5.5, 5.5): ("none", None),
        (4.75, 4.75): ("interior", "Enclave"),
        (10, 5): ("boundary", "Aland"),
        (19, 5): ("interior", "Aland"),
        (20, 5): ("interior", "Zland"),
        (50, 5): ("interior", "Diamond"),
        (52.5, 2.5): ("boundary", "Diamond"),
        (49, 10): ("none", None),
        (46, 1): ("none", None),
        (179, -85): ("interior", "Pole"),
        (0, -90): ("boundary", "Pole"),
        (0, 70): ("none", None),
    }
    assert geocode_points(spark, shapes_df, expected) == expected


def test_concave_polygon_matches_winding_number_reference(spark):
    rng = random.Random(3)
    polar_vertices = [
        (rng.uniform(2, 20), 2 * math.pi * step / 200) for step in range(200)
    ]
    ring = [
        [radius * math.cos(angle), radius * math.sin(angle)]
        for radius, angle in [*polar_vertices, polar_vertices[0]]
    ]
    points = [(rng.uniform(-20, 20), rng.uniform(-20, 20)) for _ in range(500)]

    def is_inside_ring(x, y):
        angles = [math.atan2(py - y, px - x) for px, py in ring]
        return (
            abs(
                sum(
                    math.remainder(b - a, 2 * math.pi)
                    for a, b in zip(angles, angles[1:], strict=False)
                )
            )
            > 1
        )

    actual = geocode_points(spark, shapes(spark, Star=[ring]), points)
    assert actual == {
        point: ("interior", "Star") if is_inside_ring(*point) else ("none", None)
        for point in points
    }


def test_explode_polygons_skips_empty_malformed_and_non_polygon_geometries(spark):
    polygons = [
        [make_square(0, 0, 1)],
        [],
        [make_square(5, 6, 3), make_square(6, 7, 1)],
    ]
    # The invalid geometries are synthetic test data.
    geometries = [
        json.dumps({"type": "MultiPolygon", "coordinates": polygons}),
        json.dumps({"type": "Polygon", "coordinates": [[]]}),
        json.dumps({"type": "MultiLineString", "coordinates": [make_square(0, 0, 1)]}),
        '{"type": "Polygon", "coordinates": [[[0, 0], [1',
        None,
    ]
    shapes_df = make_df(
        spark,
        COUNTRY_SHAPE,
        [
            (shape_id, "Aland", "Terra", geojson)
            for shape_id, geojson in enumerate(geometries)
        ],
    )
    assert collect_sorted(
        describe_polygons(explode_polygons(shapes_df)).drop("country", "continent")
    ) == [
        (0, 0, 0, 5, 0, 1, 0, 1),
        (0, 2, 1, 10, 5, 8, 6, 9),
    ]


def test_geometry_must_be_exactly_one_json_object(spark):
    valid_json = json.dumps({"type": "Polygon", "coordinates": [make_square(0, 0, 1)]})
    # The malformed geometries are synthetic test data.
    geometries = [
        f" {valid_json}\n",
        valid_json + " junk",
        valid_json.replace('"', "'"),
        valid_json + ",{}]",
        valid_json * 2,
        valid_json[:-1],
    ]
    shapes_df = make_df(
        spark,
        COUNTRY_SHAPE,
        [
            (shape_id, "Aland", "Terra", geojson)
            for shape_id, geojson in enumerate(geometries)
        ],
    )
    assert collect_sorted(explode_polygons(shapes_df), "shape_id") == [(0,)]
