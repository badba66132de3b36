import numpy as np
import pandas as pd
import pytest

from questframe.plans import logins
from questframe.plans.logins_sql import LOGIN_POSITIONS
from questframe.spatial import sphere
from questframe.spatial.components import connected_components
from questframe.spatial.dbscan import dbscan, geo_dbscan
from questframe.spatial.geocoding import with_containing_shape, with_nearest_place
from tests.helpers import (
    to_sorted_pandas,
    create_df_from_columns,
    run_sql,
    collect_tuples,
)


def haversine_km(lat, lon, points):
    """Return the haversine distance in km from ``(lat, lon)`` to each point in a pandas DataFrame."""
    lat1 = np.radians(lat)
    lat2 = np.radians(points["lat"].to_numpy())
    dlon = np.radians(points["lon"].to_numpy() - lon)
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(
                np.sin((lat2 - lat1) / 2) ** 2
                + np.cos(lat1) * np.cos(lat2) * np.sin(dlon / 2) ** 2
            )
        )
    )


def reference_components(adjacency):
    """Label each node of a symmetric boolean adjacency matrix with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def reference_dbscan(
    points, distance_fn=lambda row, others: haversine_km(row.lat, row.lon, others)
):
    points = points.sort_values("login_id")
    ids = points["login_id"].to_numpy()
    within_eps = np.array(
        [distance_fn(row, points) <= 5 for row in points.itertuples()]
    )
    is_core = within_eps.sum(axis=1) >= 10
    clusters = ids[reference_components(within_eps & is_core & is_core[:, None])]
    roles = np.where(
        is_core, "core", np.where((within_eps & is_core).any(axis=1), "border", "noise")
    )
    return [
        (login_id, role, min(clusters[row & is_core], default=-1))
        for login_id, role, row in zip(ids, roles, within_eps)
    ]


def test_parse_coordinates_requires_valid_lat_and_lon(spark):
    df = create_df_from_columns(
        spark,
        lat=[" 90 ", "90.1", "1,5", "NaN", "0", None],
        lon=["-180", "0", "2", "2", "181", "2"],
    )
    assert collect_tuples(sphere.parse_coordinates(df)) == [(None, None)] * 5 + [
        (90, -180)
    ]


def test_nearest_place_across_antimeridian_and_pole(spark, either_size):
    places = create_df_from_columns(
        spark,
        place_id=[5, 2, 3, 4],
        lat=[10.0, 10.0, 10.0, 89.95],
        lon=[-179.99, -179.99, 179.8, 0.0],
    )
    coords = [
        (10.0, 179.99),
        (89.95, 180.0),
        (10.224, 179.8),
        (10.226, 179.8),
        (None, None),
    ]
    points = create_df_from_columns(
        spark,
        id=list(range(5)),
        lat=[lat for lat, _ in coords],
        lon=[lon for _, lon in coords],
    )
    assert [
        row[-1] for row in collect_tuples(with_nearest_place(points, places, "id"))
    ] == [2, 4, 3, None, None]


def test_nearest_place_in_dense_and_sparse_regions(spark, either_size):
    rng = np.random.default_rng(5)

    def sample_points(id_col, std_devs):
        lat, lon = rng.normal([[48.0], [11.0]], np.repeat(std_devs, 150))
        return pd.DataFrame({id_col: range(len(lat)), "lat": lat, "lon": lon})

    places = sample_points("place_id", [0.01, 0.1])
    points = sample_points("id", [0.01, 0.1, 0.5])
    distance_matrix = [
        haversine_km(row.lat, row.lon, places) for row in points.itertuples()
    ]
    result = with_nearest_place(
        spark.createDataFrame(points), spark.createDataFrame(places), "id"
    )
    assert [row.place_id for row in result.orderBy("id").collect()] == [
        distances.argmin() if distances.min() <= 25 else None
        for distances in distance_matrix
    ]


def test_containing_shape_excludes_holes_and_breaks_ties_by_lowest_id(
    spark, either_size
):
    def make_square(low, high):
        return [
            {"lon": lon, "lat": lat}
            for lon, lat in [
                (low, low),
                (high, low),
                (high, high),
                (low, high),
                (low, low),
            ]
        ]

    rings = [
        [make_square(-20.0, 20.0), make_square(1.0, 4.0), make_square(3.0, 6.0)],
        [make_square(4.5, 30.0)],
        [],
    ]
    shapes = create_df_from_columns(
        spark, shape_id=[1, 2, 0], zone=["holed", "corner", "void"], rings=rings
    )
    diagonal = [-15.0, 2.0, 3.5, 5.0, 10.0, 25.0, 40.0, None]
    points = create_df_from_columns(
        spark, id=list(range(8)), lat=diagonal, lon=diagonal
    )
    zones = [
        row[-1]
        for row in collect_tuples(with_containing_shape(points, shapes, "id", "zone"))
    ]
    assert zones == ["holed", None, None, "corner", "holed", "corner", None, None]


def test_geo_enrichment_matches_brute_force_search(spark, small_tables):
    places = pd.read_parquet(f"{small_tables}/gazetteer.parquet").sort_values(
        "place_id"
    )
    points = run_sql(small_tables, LOGIN_POSITIONS).to_pandas().set_index("login_id")
    result = to_sorted_pandas(logins.geo_enrichment(spark, small_tables)).set_index(
        "login_id"
    )
    assert result.index.is_unique
    assert result.drop(points.index).isna().all(axis=None)

    addresses = places.assign(postcode=places["postcode"].str[:5])[
        ["building_type", "postcode", "city", "state"]
    ]
    for row, address in zip(
        points.itertuples(),
        result.loc[points.index, addresses.columns].to_numpy().tolist(),
    ):
        distances = haversine_km(row.lat, row.lon, places)
        assert address == (
            addresses.iloc[distances.argmin()].tolist()
            if distances.min() <= 25
            else [None] * 4
        )

    def is_inside_ring(ring):
        vertices = np.array([vertex["lon"] + 1j * vertex["lat"] for vertex in ring])
        offsets = vertices - (points["lon"] + 1j * points["lat"]).to_numpy()[:, None]
        return (
            np.abs(np.angle(offsets[:, 1:] * offsets[:, :-1].conj()).sum(axis=1))
            > np.pi
        )

    zones = np.full(len(points), None)
    for shape in (
        pd.read_parquet(f"{small_tables}/zone_shapes.parquet")
        .sort_values("shape_id")[::-1]
        .itertuples()
    ):
        in_outer_ring, *in_holes = map(is_inside_ring, shape.rings)
        zones[in_outer_ring & ~np.any(in_holes, axis=0)] = shape.time_zone
    assert result.loc[points.index, "time_zone"].tolist() == zones.tolist()


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_on_paths_stars_and_cycles(spark, edges_per_task):
    nodes = np.random.default_rng(11).permutation(150)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *zip(nodes[100:], nodes[101:]),
        *[(299, leaf) for leaf in range(200, 299)],
    ]
    src, dst = np.array([*edges, (170, 170), (180, 181), (181, 180)]).T
    adjacency = np.zeros((300, 300), dtype=bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    result = collect_tuples(
        connected_components(
            create_df_from_columns(spark, a=src, b=dst), edges_per_task
        )
    )
    assert result == [
        (node, label)
        for node, label in enumerate(reference_components(adjacency))
        if adjacency[node].any()
    ]


def test_geo_dbscan_on_clusters_near_eps_boundary(spark, either_size):
    rng = np.random.default_rng(12)
    deg_per_km = 180 / np.pi / 6371

    def make_line(lat, lon):
        offsets = rng.uniform(0, 4 * deg_per_km, 400)
        return np.column_stack([lat + offsets, lon + offsets])

    def make_blob(lat, lon, size, std_dev):
        return np.column_stack(
            [
                rng.normal(lat, std_dev, size),
                (rng.normal(lon, std_dev, size) + 180) % 360 - 180,
            ]
        )

    lines = [
        make_line(0, 30),
        make_line(0, 30 + 5.002 * deg_per_km * 2**0.5),
        make_line(0, 40),
        make_line(0, 40 + 4.998 * deg_per_km * 2**0.5),
    ]
    polar_ring = np.column_stack([np.full(12, 89.99), np.linspace(-180, 180, 12)])
    blobs = [
        make_blob(-35, 180, 150, 0.08),
        make_blob(50, 8, 300, 0.2),
        make_blob(20, 20, 500, 0),
        make_blob(21, 21, 9, 0),
        polar_ring,
    ]
    points = pd.DataFrame(np.vstack(lines + blobs), columns=["lat", "lon"])
    points["login_id"] = rng.permutation(len(points))
    assert collect_tuples(
        geo_dbscan(spark.createDataFrame(points), "login_id")
    ) == reference_dbscan(points)


def test_geo_dbscan_without_core_points(spark):
    points = create_df_from_columns(spark, id=[1, 2], lat=[1.0, None], lon=[1.0, 2.0])
    assert collect_tuples(geo_dbscan(points, "id")) == [(1, "noise", -1)]


def test_dbscan_includes_neighbours_at_exactly_eps(spark):
    lattice = np.random.default_rng(18).integers(-45, 45, (800, 2))
    points = pd.DataFrame(lattice, columns=["a", "b"]).assign(login_id=range(800))
    expected = reference_dbscan(
        points, lambda row, others: np.hypot(others["a"] - row.a, others["b"] - row.b)
    )
    assert (
        collect_tuples(dbscan(spark.createDataFrame(points), "login_id", ["a", "b"]))
        == expected
    )


def test_login_clusters_match_brute_force_dbscan(spark, small_tables, tmp_path):
    expected = reference_dbscan(run_sql(small_tables, LOGIN_POSITIONS).to_pandas())
    assert (
        collect_tuples(logins.dbscan_logins(spark, small_tables, str(tmp_path)))
        == expected
    )
    clusters = [cluster for *_, cluster in expected]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/login_cluster_counts")) == [
        (len(set(clusters)) - 1, clusters.count(-1))
    ]
