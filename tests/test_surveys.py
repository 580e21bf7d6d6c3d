"""Survey jobs scan their input only a few times and handle invalid points. All test data is synthetic."""

from unittest.mock import Mock, create_autospec

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from bellfield import Network
from bellfield.errors import EmptyInputError
from bellfield.jobs import repair
from bellfield.operators import group_offsets, hot_groups, least_squares, training
from bellfield.operators.samples import Samples
from bellfield.operators.tiles import Tiling
from bellfield.sources.tables import table_from_rows
from tests import brute_force
from tests.support import close, make_dataframe, get_query_plan

UNITS = Network(
    [[0.2, 0.2], [0.2, 0.8], [0.8, 0.2], [0.8, 0.8]], [0.7] * 4, np.zeros(4)
)
MODEL = brute_force.Model(UNITS.centers, UNITS.sigma)
POINTS = np.random.default_rng(23).random((900, 2))
HEIGHTS = MODEL.design(POINTS) @ [40.0, 10.0, 30.0, 20.0] + np.random.default_rng(
    24
).normal(size=len(POINTS))


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def repaired(spark, output_dir, rows, **repair_options):
    points_df = table_from_rows(
        spark, "point_id bigint, x double, y double, z double", rows
    )
    result_df = repair.repair_heights(
        points_df,
        UNITS,
        f"{output_dir}/repaired",
        f"{output_dir}/quarantine",
        **repair_options,
    )
    assert result_df.columns == [*points_df.columns, "status", "height"]
    return (
        result_df.orderBy("point_id").select("point_id", "status", "height").collect()
    )


def test_repair_materializes_points_once_and_prunes_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    parquet_spy = create_autospec(
        DataFrameWriter.parquet, side_effect=DataFrameWriter.parquet
    )
    overwrite_spy = Mock(wraps=repair.overwrite_table)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(repair, "overwrite_table", overwrite_spy)
    repaired(
        spark, tmp_path, [(0, 0.5, 0.5, 1.0), (1, 0.5, 0.5, None), (2, 9.0, 9.0, 1.0)]
    )
    assert parquet_spy.call_count == overwrite_spy.call_count + 1
    for call in overwrite_spy.call_args_list:
        assert "PartitionFilters" in get_query_plan(call.args[0], capsys)


@pytest.mark.parametrize(("many_units", "max_direct_units"), [(9, 9), (1, 9), (1, 1)])
def test_repair_excludes_spikes_from_refit(
    spark, tmp_path, monkeypatch, many_units, max_direct_units
):
    monkeypatch.setattr(least_squares, "MANY_UNITS", many_units)
    monkeypatch.setattr(training, "MAX_DIRECT_UNITS", max_direct_units)
    is_spike = np.arange(len(POINTS)) % 300 == 0
    z = HEIGHTS + 1e12 * is_spike
    _, statuses, heights = zip(
        *repaired(spark, tmp_path, zip(range(len(z)), *POINTS.T, z))
    )
    reference_model = MODEL.refit(POINTS[~is_spike], z[~is_spike])
    assert list(statuses) == np.where(is_spike, "spike", "kept").tolist()
    assert heights == close(np.where(is_spike, reference_model.predict(POINTS), z))


def test_repair_deduplicates_and_flags_invalid_points(spark, tmp_path):
    valid_rows = [(None, 0.5, 0.5, 2.0)] * 2 + [(0, 0.5, 0.5, 4.0)] * 5
    invalid_rows = [
        (1, 0.5, 0.5, None),
        (2, 0.5, 0.5, np.inf),
        (3, None, 0.5, 1.0),
        (4, 0.5, np.nan, None),
        (5, 9.0, 9.0, None),
    ]
    assert repaired(spark, tmp_path, valid_rows + invalid_rows * 2) == [
        (None, "kept", 2),
        (0, "kept", 4),
        (1, "filled", close(3)),
        (2, "filled", close(3)),
        (3, "no_position", None),
        (4, "no_position", None),
        (5, "uncovered", None),
    ]


def test_repair_imputes_zeros_without_valid_heights(spark, tmp_path):
    missing_rows = [(0, 0.5, 0.5, None)]
    spike_rows = [(1, 0.5, 0.5, 2.0), (2, 0.5, 0.5, 4.0)]
    expected = [(0, "filled", 0), (1, "spike", 0), (2, "spike", 0)]
    assert (
        repaired(spark, tmp_path, missing_rows + spike_rows, spike_rmses=0.5)
        == expected
    )
    assert repaired(spark, tmp_path, missing_rows) == expected[:1]
    assert repaired(spark, tmp_path, []) == []


@pytest.mark.parametrize(("limit", "merged_keys"), [(None, []), (200, [{0}])])
def test_offsets_scan_input_twice_and_merge_only_hot_groups(
    spark, monkeypatch, limit, merged_keys
):
    original_centred = group_offsets._centred
    actual_merged_keys = []

    def record_merged_keys(df, dimension, expand):
        if dimension > UNITS.dimension:
            actual_merged_keys.append({row.tag for row in df.collect()})
        return original_centred(df, dimension, expand)

    monkeypatch.setattr(group_offsets, "_centred", record_merged_keys)
    df, rows_read = with_row_counter(
        make_dataframe(
            spark,
            k=np.repeat(range(4), [600, 100, 100, 100]),
            features=POINTS,
            label=HEIGHTS,
        )
    )
    group_offsets.fit_group_offsets(df, "k", UNITS, limit=limit)
    assert (rows_read.value, actual_merged_keys) == (2 * len(POINTS), merged_keys)


@pytest.mark.parametrize("label", ["double(id)", "1d"])
def test_hot_group_is_salted_across_partitions_even_with_identical_rows(
    spark, monkeypatch, label
):
    monkeypatch.setattr(group_offsets, "ROWS_PER_STEP", 50)
    df = spark.range(6000, numPartitions=24)
    df = df.selectExpr(
        "array(1d) AS features",
        f"{label} AS label",
        "if(id % 4 = 0, id % 400, -1) AS tag",
    )
    repartitioned_df = group_offsets._repartition_by_group(
        df, hot_groups.find_hot_groups(df, "tag", 100)
    )
    tags, partition_ids = np.array(
        repartitioned_df.select("tag", spark_partition_id()).collect()
    ).T
    assert len(tags) == 6000 and np.bincount(partition_ids).max() < 2000
    assert all(len(set(partition_ids[tags == tag])) == 1 for tag in range(0, 400, 4))


@pytest.mark.parametrize(("limit", "max_broadcast"), [(None, 9), (200, 9), (1, 0)])
def test_offsets_skip_null_keys_and_keep_duplicates(
    spark, monkeypatch, limit, max_broadcast
):
    monkeypatch.setattr(group_offsets, "ROWS_PER_STEP", 50)
    monkeypatch.setattr(hot_groups, "MAX_BROADCAST_GROUPS", max_broadcast)
    indices = np.r_[:400, [399] * 300]
    group_ids = np.repeat([0, 1, 2], [2, 198, 500])
    points = POINTS[indices]
    z = HEIGHTS[indices] + 25 * group_ids
    keys = [*group_ids.tolist(), *[None] * len(POINTS)]
    df = make_dataframe(
        spark, k=keys, features=np.vstack([points, POINTS]), label=np.r_[z, -HEIGHTS]
    )
    fit = group_offsets.fit_group_offsets(df, "k", UNITS, limit=limit)
    offsets, expected_rmse = brute_force.group_offsets(
        MODEL.design(points), z, group_ids
    )
    expected = [
        (0, 2, False, close(offsets[0])),
        (1, 198, False, close(offsets[1])),
        (2, 500, True, 0),
    ]
    assert sorted(fit.offsets.collect()) == expected and fit.rmse == close(
        expected_rmse
    )


def test_offsets_raise_on_empty_input_and_null_labels(spark):
    df = make_dataframe(
        spark, k=[1, 1, None], features=POINTS[:3], label=[1.0, None, 2.0]
    )
    with pytest.raises(EmptyInputError):
        group_offsets.fit_group_offsets(df.filter("k IS NULL"), "k", UNITS)
    with pytest.raises(PythonException, match="a label is null"):
        group_offsets.fit_group_offsets(df, "k", UNITS, limit=1)


def test_hot_tiles_take_three_passes_and_aggregate_gram_matrices_once(
    spark, monkeypatch
):
    original_reduce, aggregates = Samples.reduce, []

    def record_aggregate(samples, summarize, merge):
        aggregates.append(original_reduce(samples, summarize, merge))
        return aggregates[-1]

    monkeypatch.setattr(Samples, "reduce", record_aggregate)
    df = make_dataframe(spark, x=POINTS[:, 0], y=POINTS[:, 1], z=HEIGHTS)
    assert Tiling(spacing=1.0, units_per_side=4).fit(df, limit=100).count() == 4
    assert [aggregate.shape for aggregate in aggregates[1:]] == [(4, 17, 17), (4, 17)]


@pytest.mark.parametrize("limit", [None, 100])
def test_tiles_keep_duplicates_and_skip_invalid_points(spark, limit):
    indices = np.r_[:300, [0] * 100]
    tiling = Tiling(spacing=1.0, units_per_side=4)
    points, z = POINTS[indices], HEIGHTS[indices]
    invalid_rows = [
        (None, 0.5, 1.0),
        (0.5, np.nan, 1.0),
        (0.5, 0.5, None),
        (0.5, 0.5, np.inf),
        (9.5, 9.5, 1.0),
    ]
    samples_df = table_from_rows(
        spark, "x double, y double, z double", [*zip(*points.T, z), *invalid_rows]
    )
    targets_df = make_dataframe(
        spark, i=[0, 1, 2], x=[0.0, None, 9.5], y=[0.0, 0.0, 9.5]
    )
    reference_model = brute_force.fit(
        points,
        z - z.mean(),
        np.array([[0.25, 0.25], [0.25, 0.75], [0.75, 0.25], [0.75, 0.75]]),
    )
    expected = [
        (0, 1, close(z.mean() + reference_model.predict(np.zeros((1, 2)))[0])),
        (1, 0, None),
        (2, 0, None),
    ]
    assert (
        sorted(tiling.blend(targets_df, "i", tiling.fit(samples_df, limit)).collect())
        == expected
    )
    assert tiling.fit(samples_df.filter("z IS NULL"), limit).collect() == []


@pytest.mark.parametrize("limit", [None, 100])
def test_tiles_scan_input_once_and_unpersist_cache(spark, limit):
    cached_before = set(spark._jsc.getPersistentRDDs())
    df, rows_read = with_row_counter(
        make_dataframe(spark, x=POINTS[:, 0], y=POINTS[:, 1], z=HEIGHTS)
    )
    assert len(Tiling(spacing=1.0).fit(df, limit).collect()) == 4
    assert rows_read.value == len(POINTS)
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before
