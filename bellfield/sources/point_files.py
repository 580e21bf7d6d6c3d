"""Space-delimited point files: ``x y z`` samples with a header, and headerless ``x y [z]`` targets.

Fields are separated by exactly one ASCII space, and nothing is trimmed. Lines are validated individually, so a
non-numeric value invalidates one line instead of causing the whole column to be inferred as a string.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bellfield.functions.columns import named
from bellfield.sources.storage import materialize
from bellfield.sources.text_files import split_off_headers

COORDINATES = ("x", "y", "z")
_LAYOUT_COLUMNS = ("n_columns", "x_place", "y_place", "z_place")
PREDICTION_FIELDS = "x double, y double, prediction double"

# SQL literals: regexes for ASCII integers and decimals, and the special values that a double column also accepts.
_INTEGER_PATTERN = r"r'\A[+-]?[0-9]++\z'"
_DECIMAL_PATTERN = r"r'\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z'"
_SPECIAL_DOUBLES = "('NaN', 'Inf', '-Inf', 'Infinity', '-Infinity')"
_TYPES_BY_WIDTH = "array('int', 'bigint', 'double', 'string')"


def _parse_decimal_sql(field: str) -> str:
    """Build SQL that casts only ASCII decimals to double; a plain cast also accepts padding, words and suffixes."""
    return f"if({field} RLIKE {_DECIMAL_PATTERN}, double({field}), NULL)"


def _parse_lines(
    lines: DataFrame,
    field_indices: Sequence[object],
    n_columns: object,
    status_expr: str,
) -> DataFrame:
    """Parse non-empty lines, keeping the coordinates of valid lines and the raw text of invalid ones.

    ``field_indices`` locates x, y and z, and ``n_columns`` is the number of fields to split out. Both take ints or SQL.
    """
    passthrough_columns = [name for name in lines.columns if name != "raw_line"]
    decimal_exprs = ", ".join(
        f"{_parse_decimal_sql(f'get(fields, {index})')} AS {name}"
        for name, index in zip(COORDINATES, field_indices)
    )
    finite_exprs = [
        f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
        for name in COORDINATES
    ]
    return (
        lines.filter("raw_line != ''")
        .selectExpr("*", f"split(raw_line, ' ', {n_columns} + 1) AS fields")
        # The inline generator ensures fields are parsed once, however often downstream filters reference them.
        .selectExpr(
            *passthrough_columns,
            "raw_line",
            f"inline(array(struct(size(fields) AS n_fields, {decimal_exprs})))",
        )
        .selectExpr(*passthrough_columns, "raw_line", "n_fields", *finite_exprs)
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            *passthrough_columns,
            "status",
            *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in COORDINATES),
            "if(status = 'ok', NULL, raw_line) AS raw_line",
        )
    )


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Parse each file's header into ``_LAYOUT_COLUMNS``: the column count and the indices of x, y and z."""
    position_exprs = [f"array_position(names, '{name}')" for name in COORDINATES]
    matches_by_name = " AND ".join(
        f"size(filter(names, name -> name = '{name}')) = 1" for name in COORDINATES
    )
    matches_by_position = " AND ".join(
        f"{position} IN (0, {default_position})"
        for default_position, position in enumerate(position_exprs, 1)
    )
    tokenized_headers = headers.selectExpr(
        "file_name", r"regexp_extract_all(lower(raw_line), r'\S+', 0) AS names"
    )
    return tokenized_headers.selectExpr(
        "file_name",
        f"CASE WHEN {matches_by_name} THEN size(names) WHEN {matches_by_position} THEN {len(COORDINATES)} ELSE 0 END AS n_columns",
        *(
            f"int(if({matches_by_name}, {position_exprs[default_position]} - 1, {default_position})) AS {name}"
            for default_position, name in enumerate(_LAYOUT_COLUMNS[1:])
        ),
    )


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Parse the non-empty data lines of training files into ``status``, ``x``, ``y`` and ``z``.

    Each file is parsed using its own header. If it names x, y and z once each, they may appear anywhere among other
    columns; otherwise the columns must be exactly x, y, z. The status is 'bad_header' if the header contradicts that
    order, 'field_count' for the wrong number of fields, 'not_numeric' unless all three are finite numbers, or 'ok'.
    Only invalid lines keep their ``raw_line``. Lines are joined to their header layouts only if the layouts differ.
    """
    headers, data_lines = split_off_headers(spark, path)
    layouts = _parse_header_layouts(headers)
    match layouts.select(*_LAYOUT_COLUMNS).distinct().take(2):
        case [shared_layout]:
            n_columns, *field_indices = shared_layout
        case _:
            data_lines, (n_columns, *field_indices) = (
                data_lines.join(materialize(layouts, "layouts"), "file_name"),
                _LAYOUT_COLUMNS,
            )
    status_expr = f"""CASE WHEN {n_columns} = 0 THEN 'bad_header' WHEN n_fields != {n_columns} THEN 'field_count'
        WHEN x IS NULL OR y IS NULL OR z IS NULL THEN 'not_numeric' ELSE 'ok' END"""
    return _parse_lines(data_lines, field_indices, n_columns, status_expr).drop(
        *_LAYOUT_COLUMNS
    )


def parse_targets(lines: DataFrame) -> DataFrame:
    """Parse headerless lines as in ``read_samples``, requiring only the first two fields to be numeric."""
    status_expr = "CASE WHEN n_fields < 2 THEN 'field_count' WHEN x IS NULL OR y IS NULL THEN 'not_numeric' ELSE 'ok' END"
    return _parse_lines(lines, range(len(COORDINATES)), len(COORDINATES), status_expr)


def infer_column_types(
    lines: DataFrame, group_keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Infer the narrowest type that fits all ``n_values`` non-empty fields, per file and ``column_name``."""
    type_rank_expr = f"""CASE
        WHEN field RLIKE {_INTEGER_PATTERN} THEN
            CASE WHEN try_cast(field AS int) IS NOT NULL THEN 0 WHEN try_cast(field AS bigint) IS NOT NULL THEN 1
            ELSE 2 END
        WHEN field RLIKE {_DECIMAL_PATTERN} OR field IN {_SPECIAL_DOUBLES} THEN 2
        ELSE 3 END"""
    return (
        lines.selectExpr(
            *group_keys, "posexplode(split(raw_line, ' ', 4)) AS (position, field)"
        )
        .filter(f"position < {len(COORDINATES)} AND field != ''")
        .groupBy(*group_keys, "position")
        .agg(*named(width=f"max({type_rank_expr})", n_values="count(*)"))
        .selectExpr(
            *group_keys,
            f"array{COORDINATES}[position] AS column_name",
            f"{_TYPES_BY_WIDTH}[width] AS inferred_type",
            "n_values",
        )
    )


def read_delimited(
    spark: SparkSession, path: str, header: bool, schema: str | None = None
) -> DataFrame:
    """Read well-formed space-delimited files with any columns, inferring their types unless ``schema`` is given.

    The header supplies column names, and a mismatched header fails the read. Without a header or schema, the first
    three columns are named x, y and z. Subdirectories are read recursively.
    """
    reader = spark.read.options(sep=" ", enforceSchema=False, recursiveFileLookup=True)
    df = reader.csv(path, schema=schema, header=header, inferSchema=schema is None)
    return (
        df
        if header
        else df.withColumnsRenamed(
            {f"_c{i}": name for i, name in enumerate(COORDINATES)}
        )
    )


def write_samples(points: DataFrame, path: str) -> None:
    """Overwrite ``path`` with training files containing x, y and z at full precision."""
    points.select(*COORDINATES).write.csv(path, mode="overwrite", sep=" ", header=True)


def write_predictions(scored_df: DataFrame, path: str, by_file: bool = False) -> None:
    """Overwrite ``path`` with headerless ``x y prediction`` lines at full precision.

    With ``by_file``, partition by ``file_name`` and overwrite only the partitions present in ``scored_df``.
    """
    partition_columns = ["file_name"] if by_file else []
    writer = scored_df.select(
        *partition_columns, "x", "y", "prediction"
    ).write.partitionBy(*partition_columns)
    writer.option("partitionOverwriteMode", "dynamic").csv(
        path, mode="overwrite", sep=" "
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all prediction files under ``path``."""
    return spark.read.csv(
        path,
        schema=PREDICTION_FIELDS,
        sep=" ",
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
