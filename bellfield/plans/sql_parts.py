"""DuckDB SQL fragments used to build the ``*_SQL`` constants. They favour clarity over speed."""

ACTIVATION = "exp(-sq_dist / (sigma * sigma))"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def all_finite(list_expr: str) -> str:
    """Build a predicate checking that a list has no null, NaN or infinite elements."""
    return f"len(list_filter({list_expr}, lambda v: isfinite(v))) = len({list_expr})"


VECTORS = (
    f"(SELECT * FROM feature_rows WHERE len(features) = 8 AND {all_finite('features')})"
)
LABELED_VECTORS = f"(SELECT * FROM {VECTORS} WHERE isfinite(label))"
GRID_NODES = """(
    SELECT grid_id, spacing, ix::INT AS ix, iy::INT AS iy, x0 + ix * spacing AS x, y0 + iy * spacing AS y,
           [x, y] AS features
    FROM (SELECT *, unnest(range(ny)) AS iy FROM (SELECT *, unnest(range(nx)) AS ix FROM grid_requests))
    WHERE isfinite(x0) AND isfinite(y0) AND isfinite(spacing) AND spacing > 0)"""


def with_finite_xy(table: str) -> str:
    """Select rows with finite x and y, adding both as a ``features`` list."""
    return (
        f"(SELECT *, [x, y] AS features FROM {table} WHERE isfinite(x) AND isfinite(y))"
    )


def measured(table: str) -> str:
    """Select rows with finite x, y and z, adding x and y as a ``features`` list."""
    return f"(SELECT * FROM {with_finite_xy(table)} WHERE isfinite(z))"


def parsed(table: str) -> str:
    """Split lines into fields and parse the first three as x, y and z, using null unless they are finite numbers."""
    coordinate_exprs = ", ".join(
        f"""CASE WHEN regexp_full_match(fields[{position}], '{DECIMAL}')
                  AND isfinite(try_cast(fields[{position}] AS DOUBLE))
            THEN try_cast(fields[{position}] AS DOUBLE) END AS {name}"""
        for position, name in enumerate("xyz", start=1)
    )
    return f"(SELECT *, {coordinate_exprs} FROM (SELECT *, string_split(raw_line, ' ') AS fields FROM {table}))"


def sq_dist(dimension: int = 2) -> str:
    """Build an expression for the squared distance between the ``features`` and ``center`` lists."""
    if dimension > 8:
        return "list_sum(list_transform(list_zip(features, center), lambda pair: (pair[1] - pair[2]) ** 2))"
    return (
        "("
        + " + ".join(
            f"(features[{i}] - center[{i}]) ** 2" for i in range(1, dimension + 1)
        )
        + ")"
    )


def units(model_name: str) -> str:
    """Unnest a saved model into one row per unit."""
    return f"""(
        SELECT (generate_subscripts(centers, 1) - 1)::INT AS unit_id, unnest(centers) AS center,
               unnest(sigma) AS sigma, unnest(coefficients) AS weight, intercept
        FROM saved_models WHERE model_name = '{model_name}')"""


def with_activations(relation: str, model_name: str, dimension: int = 2) -> str:
    """Cross join rows with a saved model's units, adding the squared distance and activation."""
    return f"(SELECT *, {sq_dist(dimension)} AS sq_dist, {ACTIVATION} AS activation FROM {relation}, {units(model_name)})"


def scored(
    relation: str,
    model_name: str = "terrain",
    dimension: int = 2,
    name: str = "prediction",
) -> str:
    """Add a saved model's prediction to each row."""
    prediction_expr = f"any_value(intercept) + sum(weight * exp(-{sq_dist(dimension)} / (sigma * sigma)))"
    return f"(SELECT *, (SELECT {prediction_expr} FROM {units(model_name)}) AS {name} FROM {relation})"


def with_residuals(table: str, model_name: str = "terrain") -> str:
    """Select rows with finite x, y and z, adding a surface model's prediction and residual."""
    return f"(SELECT *, z - prediction AS residual FROM {scored(measured(table), model_name)})"


def with_nearest_center(relation: str, center_set: str, dimension: int = 2) -> str:
    """Add the squared distance, id and coordinates of each row's nearest centre in ``center_set``."""
    centers_sql = f"""(SELECT (generate_subscripts(centers, 1) - 1)::INT AS unit_id, unnest(centers) AS center
                   FROM center_sets WHERE set_name = '{center_set}')"""
    nearest_expr = f"min(struct_pack(sq_dist := {sq_dist(dimension)}, unit_id := unit_id, center := center))"
    return f"(SELECT * EXCLUDE (best), best.* FROM (SELECT *, (SELECT {nearest_expr} FROM {centers_sql}) AS best FROM {relation}))"


def widths(relation: str, center_set: str) -> str:
    """Assign points to their nearest centre and compute each non-empty unit's width, using width factor 3."""
    return f"""(
        SELECT *, 3 * if(degenerate, avg(radius) FILTER (NOT degenerate) OVER (), radius) AS sigma
        FROM (SELECT unit_id, center, count(*) AS n_points, avg(sq_dist) AS mean_sq_dist,
                     sqrt(mean_sq_dist) AS radius,
                     radius <= 1e-12 * greatest(1, sqrt(list_dot_product(center, center))) AS degenerate
              FROM {with_nearest_center(relation, center_set)} GROUP BY unit_id, center))"""
