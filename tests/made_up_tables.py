"""Small synthetic terrain tables. All values, including the malformed records, are generated for the tests."""

import json
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import Model

NAN, INF = float("nan"), float("inf")
CORNER = np.array([400_000.0, 4_300_000.0])
EXTENT = np.array([12_000.0, 9_000.0])
START = datetime(2025, 3, 1)
LARGE_SURVEY_ID = 2**40
NETWORK_TYPES = {
    "intercept": pa.float64(),
    "centers": pa.list_(pa.list_(pa.float64())),
    "sigma": pa.list_(pa.float64()),
    "coefficients": pa.list_(pa.float64()),
}
# Synthetic lines, deliberately malformed to exercise the parser.
EDGE_CASE_LINES = [
    *(
        "",
        " ",
        "  ",
        "x y z",
        "# höhe geprüft",
        "401000,5 4301000,5 250,5",
        "401000\t4301000\t250",
        "401000",
    ),
    *(
        "401000\xa04301000\xa0250",
        " 401000 4301000 250",
        "401000  4301000 250",
        "401000 4301000 250 ",
    ),
    *(
        "401000 4301000 NaN",
        "401000 Inf 250",
        "401000 1e999 250",
        "401000 4301000 1d",
        "٤٠١ 4301000 250",
    ),
    *(
        "+402000. 4.302E+6 .37e3",
        "402000 4302000 370 1",
        "402000 4302000 370 ",
        '"402000" 4302000 370',
    ),
    *(
        "402000 4302000 -",
        "9" * 4000 + "x 1 2",
        "402000 4302000",
        "402000 . 1",
        "402000 1e 1",
        "402000 1.2.3 1",
    ),
    *(
        "402000 +-1 1",
        "402000 e5 1",
        "402000 0x1p3 1",
        "402000\t 4302000 1",
        "402000 4302000 1\u2028",
    ),
]


def height(points):
    u, v = ((points - CORNER) / EXTENT).T
    return (
        300
        + 90 * np.sin(11 * u) * np.cos(3 * v)
        + 120 * np.exp(-40 * ((u - 0.6) ** 2 + (v - 0.4) ** 2))
    )


def generate_random_points(rng, n_points):
    return np.round(CORNER + EXTENT * rng.random((n_points, 2)), 2)


def generate_grid_points(rng, nx, ny):
    cells = (
        np.indices((nx, ny)).reshape(2, -1).T
        + 0.5
        + rng.uniform(-0.2, 0.2, (nx * ny, 2))
    )
    return 2 * np.round((CORNER + EXTENT * cells / (nx, ny)) / 2)


def table(rows, **types):
    return pa.table(
        [pa.array(values, dtype) for values, dtype in zip(zip(*rows), types.values())],
        names=list(types),
    )


def center_sets(rng, blob_centers):
    """Generate centre sets. Each 2D set has a duplicate, a centre far from all rows and one at (0, 0) for lost position fixes."""
    sets = {
        "vector": [
            *(blob_centers + 0.3).tolist(),
            (blob_centers[0] + 0.3).tolist(),
            [1e6] * 8,
            [-900.0] * 8,
        ]
    }
    for name, shape in {"coarse": (4, 3), "medium": (6, 5), "fine": (10, 7)}.items():
        centers = generate_grid_points(rng, *shape).tolist()
        sets[name] = [*centers[:3], [9e6, 9e6], centers[1], *centers[3:], [0.0, 0.0]]
    sets["sparse"] = [*np.kron(np.eye(4), np.full(64, 0.1)).tolist(), [50.0] * 256]
    return sets


def survey_points(rng, centers_by_name):
    rows = []

    def add_row(survey_id, x, y, z):
        measured_at = START + timedelta(minutes=int(rng.integers(110 * 24 * 60)))
        received_at = measured_at + timedelta(
            days=int(rng.choice([0, 0, 0, 20])), hours=1
        )
        point_id = (len(rows) % 4 - 1) * 2**33 + len(rows)
        rows.append(
            (
                point_id,
                survey_id,
                x,
                y,
                z,
                None if len(rows) % 50 == 0 else measured_at,
                received_at,
            )
        )

    def add_points(survey_id, points, offset=0.0):
        for (x, y), z in zip(
            points, height(points) + offset + rng.normal(0, 2, len(points))
        ):
            add_row(survey_id, x, y, z)

    add_points(LARGE_SURVEY_ID, generate_random_points(rng, 1500))
    for survey_id, size in enumerate(
        [1, 2, 9, 10, 19, 20, 21, *rng.integers(25, 90, 18)], start=-3
    ):
        survey_center = CORNER + EXTENT * rng.uniform(0.1, 0.9, 2)
        add_points(
            survey_id,
            np.round(survey_center + rng.normal(0, 250, (size, 2)), 2),
            40.0 * (survey_id in (-1, 0)),
        )
    add_points(100, np.repeat(generate_random_points(rng, 1), 30, axis=0))
    for name in ("coarse", "medium", "fine"):
        first, second = np.array(centers_by_name[name][:2])
        add_points(LARGE_SURVEY_ID, np.array([first, (first + second) / 2]))
    x, y = generate_random_points(rng, 1)[0]
    for values in [
        (0.0, 0.0, 310.0),
        (-0.0, 0.0, 305.0),
        (x, y, 900.0),
        (None, y, 1.0),
        (x, NAN, 1.0),
    ]:
        add_row(LARGE_SURVEY_ID, *values)
    for values in [(-INF, y, 1.0), (x, y, None), (x, y, NAN), (x, y, INF)]:
        add_row(101, *values)
    rows += rows[::40] + [rows[1502]] * 12
    int64 = pa.int64()
    float64 = pa.float64()
    timestamp = pa.timestamp("us")
    return table(
        rows,
        point_id=int64,
        survey_id=int64,
        x=float64,
        y=float64,
        z=float64,
        measured_at=timestamp,
        received_at=timestamp,
    )


def resample_points(rng):
    points = generate_random_points(rng, 400)
    values = [
        (x, y, z if i % 3 else None)
        for i, ((x, y), z) in enumerate(zip(points, height(points)))
    ]
    x, y, z = values[1]
    values += [(x, y, z), (x, y, NAN), (x, y, None), (x, y, INF)] * 6
    values += [
        (y, x, None),
        (0.0, 0.0, None),
        (-0.0, 0.0, None),
        (x + 14_000, y, None),
        (x - 30_000, y, None),
    ]
    values += [(None, y, z), (x, NAN, z), (INF, y, z)]
    rows = [
        (
            2**35 - 7 * i,
            [LARGE_SURVEY_ID, i % 9, None if i % 2 else 77][i % 3],
            *point,
            START + timedelta(days=-i % 47),
        )
        for i, point in enumerate(reversed(values))
    ]
    int64, float64 = pa.int64(), pa.float64()
    return table(
        rows,
        target_id=int64,
        survey_id=int64,
        x=float64,
        y=float64,
        z=float64,
        requested_at=pa.timestamp("us"),
    )


def generate_text_files_table(rng, header, sizes):
    files = {
        "only-odd.txt": EDGE_CASE_LINES,
        "007": [""],
        "_Blank.txt": [" "],
        "_blank.txt": ["403000 4303000 301"] * 2,
    }
    files |= {
        name: ["404000 4304000 302"] for name in ("ölçüm 測点.gz", ".a=b%20[1]{c}* ")
    }
    formats = [
        "{:.2f} {:.2f} {:.2f}",
        "{:.0f} {:.0f} {:.0f}",
        "{:.8e} {:.8e} {:.4e}",
        "{:.1f} {:.1f}",
    ]
    for file_index, (size, line_format) in enumerate(zip(sizes, formats)):
        points = generate_random_points(rng, size)
        files[f"points+{file_index}.txt"] = [
            line_format.format(*point, z) for point, z in zip(points, height(points))
        ]
    files["points+0.txt"][5:5] = EDGE_CASE_LINES
    files["wide.txt"] = [
        "2147483647  9223372036854775807",
        "-2147483648  -2147483649",
        " 9223372036854775808",
    ]
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(header + lines, start=1)
    ]
    shuffled = [rows[index] for index in rng.permutation(len(rows))]
    return table(
        shuffled, file_name=pa.string(), line_no=pa.int64(), raw_line=pa.string()
    )


def feature_rows(rng, blob_centers):
    points = np.round(
        blob_centers[rng.integers(len(blob_centers), size=900)]
        + rng.normal(size=(900, 8)) * 1.5,
        3,
    )
    labels = (
        30
        + points[:, 0] * 0.4
        + 6 * np.sin(points[:, 1] / 15)
        + rng.normal(0, 0.2, len(points))
    )
    valid = points[0].tolist()
    values = [
        *zip(points.tolist(), labels),
        *[(valid, labels[0])] * 40,
        ([-900.0] * 8, None),
    ]
    values += [
        (valid, None),
        (valid, NAN),
        (valid, -INF),
        (None, 1.0),
        ([], NAN),
        (valid[:2], 1.0),
        (valid * 50, None),
    ]
    values += [
        ([*valid[:7], invalid_value], 1.0) for invalid_value in (None, NAN, INF, -INF)
    ]
    rows = [(7 * i - 2000 + (i % 2) * 2**34, *value) for i, value in enumerate(values)]
    return table(
        rows, row_id=pa.int64(), features=pa.list_(pa.float64()), label=pa.float64()
    )


def sparse_rows(rng):
    vectors = [
        (
            256,
            sorted(64 * (i % 4) + rng.choice(64, 9, replace=False)),
            rng.uniform(0.2, 2, 9).tolist(),
        )
        for i in range(200)
    ]
    vectors += [
        vectors[0],
        (256, [], []),
        (256, [3], [0.0]),
        (256, list(range(256)), rng.random(256).tolist()),
    ]
    vectors += [
        None,
        (None, [1], [1.0]),
        (256, None, [1.0]),
        (256, [1], None),
        (128, [1], [1.0]),
        (256, [1, 2], [1.0]),
    ]
    vectors += [
        (256, indices, [1.0, 2.0])
        for indices in ([5, 4], [4, 4], [-1, 4], [4, 256], [None, 4])
    ]
    vectors += [(256, [4], [invalid_value]) for invalid_value in (None, NAN, INF)]
    rows = [
        (i, vector, None if i == 7 else rng.normal(5, 2))
        for i, vector in enumerate(vectors)
    ]
    fields = {
        "dim": pa.int32(),
        "indices": pa.list_(pa.int32()),
        "entries": pa.list_(pa.float64()),
    }
    return table(
        rows, row_id=pa.int64(), features=pa.struct(fields), label=pa.float64()
    )


def grid_requests():
    x, y = CORNER + 2000
    grids = [
        (x, y, 40.0, 130, 66),
        (x, y, 25.0, 9, 12),
        (x, y, 25.0, 9, 12),
        (x, y, 7.5, 1, 1),
        (x, y, 90.0, 1, 65),
    ]
    grids += [(-5.0, 0.0, 0.1, 3, 3), (None, y, 1.0, 2, 2), (x, NAN, 1.0, 2, 2)]
    grids += [(x, y, spacing, 2, 2) for spacing in (None, 0.0, -1.0, NAN, INF)]
    grids += [(x, y, 1.0, nx, 2) for nx in (None, 0, -3)]
    rows = [(2**33 + i, *grid) for i, grid in enumerate(grids)]
    float64 = pa.float64()
    return table(
        rows,
        grid_id=pa.int64(),
        x0=float64,
        y0=float64,
        spacing=float64,
        nx=pa.int32(),
        ny=pa.int32(),
    )


INVALID_NETWORKS = [
    (0.0, [[1.0, 2.0]], [1.0, 2.0], [1.0]),
    (0.0, [], [], []),
    (0.0, [[1.0, 2.0], None], [1.0, 1.0], [1.0, 1.0]),
    (0.0, [[1.0, 2.0], [1.0]], [1.0, 1.0], [1.0, 1.0]),
    (0.0, [[]], [1.0], [1.0]),
    (0.0, [[1.0, None]], [0.0], [1.0]),
    (0.0, [[1.0, 2.0]], [1.0], [NAN]),
    (INF, [[1.0, 2.0]], [1.0], [1.0]),
    (0.0, [[1.0, 2.0]], [0.0], [1.0]),
    (0.0, [[1.0, 2.0]], [-1.0], [1.0]),
]


def survey_models(rng):
    versions = []
    for survey_id, day in [
        *((LARGE_SURVEY_ID, day) for day in (3, 10, 10, 25, 60)),
        (1, 0),
        (1, 20),
        (4, 30),
        (55, 1),
    ]:
        n_units = int(rng.integers(1, 6))
        params = (
            generate_random_points(rng, n_units),
            rng.uniform(2e3, 6e3, n_units),
            rng.normal(200, 50, n_units),
        )
        versions.append(
            (survey_id, day, rng.normal(), *(values.tolist() for values in params))
        )
    versions += [
        (LARGE_SURVEY_ID, 30, *network)
        for network in [*INVALID_NETWORKS, (0.0, [[1.0, 2.0, 3.0]], [1.0], [1.0])]
    ]
    rows = [
        (2**36 + i, survey, START + timedelta(days=day), *rest)
        for i, (survey, day, *rest) in enumerate(versions)
    ]
    return table(
        rows,
        model_id=pa.int64(),
        survey_id=pa.int64(),
        saved_at=pa.timestamp("us"),
        **NETWORK_TYPES,
    )


def saved_models(rng, blob_centers):
    def build_metadata(name):
        columns = {
            "featuresCol": "features",
            "labelCol": "yükseklik",
            "predictionCol": "prediction",
        }
        return json.dumps(
            {"class": "GaussianNetworkModel", "uid": f"net_{name}", "paramMap": columns}
        )

    networks = {}
    shapes = {
        "": (9, 7),
        "_old": (7, 5),
        "_small": (3, 3),
        "_medium": (5, 4),
        "_large": (40, 30),
    }
    for suffix, (nx, ny) in shapes.items():
        centers = generate_grid_points(rng, nx, ny)
        sigma = EXTENT[0] / nx * rng.uniform(1.1, 1.3, len(centers))
        weights = height(centers) / Model(centers, sigma).design(centers).sum(axis=1)
        networks[f"terrain{suffix}"] = (nx / 8, centers, sigma, weights)
    networks["terrain_medium_copy"] = networks["terrain_medium"]
    units = np.vstack([blob_centers, np.full(8, 1e5)])
    networks["vector"] = (
        0.5,
        units,
        rng.uniform(9, 14, len(units)),
        rng.uniform(5, 30, len(units)),
    )
    networks["sparse"] = (
        -0.25,
        rng.random((5, 256)) / 5,
        rng.uniform(4, 6, 5),
        rng.normal(3, 4, 5),
    )

    rows = [
        (name, build_metadata(name), intercept, *(values.tolist() for values in arrays))
        for name, (intercept, *arrays) in networks.items()
    ]
    rows += [
        (f"broken_{i}", build_metadata(i), *network)
        for i, network in enumerate(INVALID_NETWORKS)
    ]
    payloads = [
        '{"class": "Gaussi',
        "[]",
        "{}",
        '{"class": "gaussiannetworkmodel"}',
        "{'class': 'GaussianNetworkModel'}",
    ]
    payloads += [
        '{"class": "GaussianNetworkModel"} x',
        '{"class": "GaussianNetworkModel"}',
    ]
    payloads += [
        '{"class": "GaussianNetworkModel", "uid": "", "paramMap": {"labelCol": "", "other": 1}}'
    ]
    rows += [
        (f"odd/{i}: ü", payload, 0.1, [[1e-300, -0.3, 7.0]], [0.1 + 0.2], [1 / 3])
        for i, payload in enumerate(payloads)
    ]
    return table(rows, model_name=pa.string(), metadata=pa.string(), **NETWORK_TYPES)


def fit_settings():
    settings = [
        (None, None, None),
        (24, 3.0, 1995),
        (24, 3.0, -(2**40)),
        (8, None, 7),
        (1, 2.5, None),
    ]
    settings += [(0, 3.0, 1), (16, -3.0, 1), (16, 0.0, None), (8, NAN, 2), (8, INF, 2)]
    rows = [(f"setting {i}", *setting) for i, setting in enumerate(settings)]
    return table(
        rows,
        setting_name=pa.string(),
        num_gauss=pa.int32(),
        width_factor=pa.float64(),
        random_state=pa.int64(),
    )


def embeddings(rng):
    values = [(rng.normal(i % 5, 1, 64).tolist(), i % 5) for i in range(260)]
    values += [
        values[0],
        (None, 1),
        ([1.0] * 63, 1),
        ([NAN] * 64, 1),
        ([None] * 64, 1),
        ([1.0] * 64, None),
    ]
    rows = [(i, *value) for i, value in enumerate(values)]
    return table(
        rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()), label=pa.int32()
    )


def lineitem(rng):
    quantities = rng.integers(1, 51, 4000) * 1.0
    discounts = rng.integers(0, 11, 4000) / 100
    values = list(zip(quantities, discounts, rng.uniform(1e3, 9e4, 4000)))
    values += [(None, 0.1, 1.0), (1.0, NAN, 1.0), (1.0, 0.1, None)]
    rows = [(i // 4, *value) for i, value in enumerate(values)]
    float64 = pa.float64()
    return table(
        rows,
        l_orderkey=pa.int64(),
        l_quantity=float64,
        l_discount=float64,
        l_extendedprice=float64,
    )


def write_tables(output_dir):
    rng = np.random.default_rng(11)
    blob_centers = rng.normal(size=(10, 8)) * [20, 15, 10, 5, 2, 1, 1, 1] + [
        0,
        20,
        1000,
        5,
        0,
        10,
        0,
        50,
    ]
    centers_by_name = center_sets(rng, blob_centers)
    tables = {
        "center_sets": table(
            centers_by_name.items(),
            set_name=pa.string(),
            centers=NETWORK_TYPES["centers"],
        ),
        "survey_points": survey_points(rng, centers_by_name),
        "resample_points": resample_points(rng),
        "training_lines": generate_text_files_table(
            rng, ["x y z"], [1200, 500, 400, 3]
        ),
        "resample_lines": generate_text_files_table(rng, [], [150, 60, 50, 40]),
        "feature_rows": feature_rows(rng, blob_centers),
        "sparse_rows": sparse_rows(rng),
        "grid_requests": grid_requests(),
        "survey_models": survey_models(rng),
        "saved_models": saved_models(rng, blob_centers),
        "fit_settings": fit_settings(),
        "embeddings": embeddings(rng),
        "lineitem": lineitem(rng),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
