"""Stateful jobs produce the same result after a restart, a replayed batch or a duplicate delivery."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from bellfield import GaussianNetworkModel, Network
from bellfield.errors import InvalidSettingsError
from bellfield.jobs.incremental import IncrementalRefit
from bellfield.operators.kmeans import refine_with_checkpoints
from bellfield.operators.samples import Samples
from bellfield.sources.keyed_table import KeyedTable
from bellfield.sources.point_files import read_predictions
from bellfield.sources.storage import Journal, new_folder, scratch_tables, shared_root
from bellfield.streaming.learning import OnlineCenters, refit_weights, unit_widths
from bellfield.streaming.monitoring import daily_errors, survey_alerts
from bellfield.streaming.running import StreamJob, read_line_stream, read_table_stream
from bellfield.streaming.scoring import resample_arriving_lines, upsert_predictions
from tests import brute_force
from tests.support import close, make_dataframe, snapshot_folder

CONSTANT_NETWORK = Network([[0.0, 0.0]], [1.0], [0.0], 100.0)
POINTS = np.random.default_rng(16).random((600, 2))


def run_with_crash(job, checkpoint_dir):
    """Fail once after the batch's output is written but before the stream commits it, then restart."""

    def handle_then_fail(batch_df, batch_id):
        job.handle(batch_df, batch_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(job, handle=handle_then_fail).start(
            str(checkpoint_dir)
        ).awaitTermination()
    job.start(str(checkpoint_dir)).awaitTermination()


def feed_input_stream(spark, base_dir, **columns):
    df = make_dataframe(spark, 1, **columns)
    df.write.parquet(str(base_dir / "inbox"), mode="append")
    return spark.readStream.schema(df.schema).parquet(str(base_dir / "inbox"))


def test_new_folders_are_unique_and_under_session_checkpoint_dir(spark):
    assert new_folder(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_folder(spark, "job") != new_folder(spark, "job")


def test_scratch_tables_are_deleted_on_context_exit(spark):
    root = Path(shared_root(spark))
    with scratch_tables(spark, "brief") as materialize:
        assert materialize(spark.range(3)).count() == 3 and list(
            root.glob("bellfield/brief-*")
        )
    assert not list(root.glob("bellfield/brief-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(InvalidSettingsError, match="spark.checkpoint.dir"):
        shared_root(session)


def test_journal_sorts_numerically_and_ignores_uncommitted_files(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == (-1, None)
    for entry_number in (9, 10):
        journal.record(entry_number, {"value": entry_number / 3})
    (tmp_path / "_draft-1").write_text('{"val')
    assert journal.numbers() == [9, 10] and journal.latest() == (10, {"value": 10 / 3})
    with pytest.raises(OSError):
        journal.record(10, {})


def test_kmeans_resumes_from_checkpoint_with_same_result(spark, tmp_path):
    samples = Samples(make_dataframe(spark, features=POINTS))
    initial_centers = POINTS[:4]
    assert (
        refine_with_checkpoints(samples, initial_centers, str(tmp_path), max_iter=2)[1]
        == 2
    )
    snapshot = snapshot_folder(tmp_path)
    clusters, n_iterations = refine_with_checkpoints(
        samples, initial_centers, str(tmp_path), max_iter=4
    )
    assert n_iterations == 4 and snapshot.items() < snapshot_folder(tmp_path).items()
    assert clusters.centers == close(
        brute_force.run_kmeans_steps(POINTS, initial_centers, 4)[-1].moved, rel=1e-12
    )
    with pytest.raises(InvalidSettingsError, match="other centres"):
        refine_with_checkpoints(samples, initial_centers + 1, str(tmp_path))


def test_incremental_refit_applies_batches_once_and_in_order(spark, tmp_path):
    model = GaussianNetworkModel(
        Network(POINTS[[0, 1, 2, 3, 3]], np.full(5, 0.4), np.zeros(5), 9.0)
    )
    reference_model = brute_force.Model(model.network.centers, model.network.sigma)
    labels = POINTS.sum(axis=1)
    unreadable_df = spark.range(1).selectExpr(
        "array(1d, 2d) AS features", "double(raise_error('read')) AS label"
    )

    def restart_refit(base_model=model):
        return IncrementalRefit(spark, base_model, str(tmp_path))

    assert restart_refit().apply(
        3, make_dataframe(spark, features=POINTS[:2], label=labels[:2])
    )
    assert restart_refit().apply(
        8, make_dataframe(spark, features=POINTS[2:], label=labels[2:])
    )
    snapshot = snapshot_folder(tmp_path)
    assert not restart_refit().apply(3, unreadable_df) and not restart_refit().apply(
        8, unreadable_df
    )
    with pytest.raises(InvalidSettingsError, match="must ascend"):
        restart_refit().apply(5, unreadable_df)
    with pytest.raises(InvalidSettingsError, match="other units"):
        restart_refit(GaussianNetworkModel(CONSTANT_NETWORK)).apply(9, unreadable_df)
    assert snapshot_folder(tmp_path) == snapshot
    for version, n_rows in zip(restart_refit().versions(), (2, 600), strict=True):
        assert version.n_rows == n_rows
        assert version.weights == close(
            reference_model.refit(POINTS[:n_rows], labels[:n_rows]).weights
        )


def test_keyed_table_upserts_compacts_and_ignores_replayed_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_parts=2)
    for batch_id, keys, n_parts in [
        (0, [1, 2], 1),
        (1, [2, 3], 2),
        (1, [9], 2),
        (2, [3, 4], 1),
        (5, [1], 2),
    ]:
        table.upsert(
            make_dataframe(spark, 1, k=keys, v=[batch_id] * len(keys)), batch_id
        )
        assert len(table.parts()) == n_parts
    assert sorted(table.read().collect()) == [(1, 5), (2, 1), (3, 2), (4, 2)]


def test_survey_alerts_deduplicate_points_across_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["survey_id"])

    def build_job(ids, z):
        stream = feed_input_stream(
            spark,
            tmp_path,
            point_id=ids,
            survey_id=[1] * len(ids),
            features=POINTS[ids],
            z=z,
        )
        return survey_alerts(stream, CONSTANT_NETWORK, table, min_points=2)

    build_job([1, 2, 2], [130.0] * 3).start(
        str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert table.read().collect() == [(1, 2, 30.0, True)]
    run_with_crash(build_job([1, 3], [130.0, 100.0]), tmp_path / "checkpoint")
    assert table.read().collect() == [(1, 3, 20.0, False)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_request_is_counted_without_overwriting_newer_record(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["x", "y"])
    for ids, days, x, z in [
        ([1, 2], [9, 9], 0.0, [5.0, np.nan]),
        ([3], [1], -0.0, [7.0]),
    ]:
        times = [datetime(2025, 3, day) for day in days]
        stream = feed_input_stream(
            spark,
            tmp_path,
            target_id=ids,
            requested_at=times,
            x=[x] * len(ids),
            y=[2.0] * len(ids),
            z=z,
        )
        upsert_predictions(stream, CONSTANT_NETWORK, table).start(
            str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert table.read().collect() == [(2, 0.0, 2.0, 3, None, 100.0)]


def test_replayed_file_batch_writes_no_duplicates(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    output_path = str(tmp_path / "output")
    rejects_path = str(tmp_path / "rejects")
    job = resample_arriving_lines(
        read_line_stream(spark, str(tmp_path / "inbox")),
        CONSTANT_NETWORK,
        output_path,
        rejects_path,
    )
    for filename in ("first", "second"):
        (tmp_path / "inbox" / filename).write_text("1 2\n1 2\n?\n")
        run_with_crash(job, tmp_path / "checkpoint")
    assert read_predictions(spark, output_path).collect() == [(1, 2, 100)] * 4
    assert spark.read.parquet(rejects_path).count() == 2


def test_unit_widths_are_null_until_any_unit_has_nonzero_variance(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["unit_id"])
    centers = np.array([[0.0], [10.0], [99.0]])
    for features, expected in [
        ([[0.0]], [(0, 1, 0, None)]),
        ([[8.0], [12.0]], [(0, 1, 0, 6), (1, 2, 4, 6)]),
    ]:
        job = unit_widths(
            feed_input_stream(spark, tmp_path, features=features), centers, 3, table
        )
        job.start(str(tmp_path / "checkpoint")).awaitTermination()
        assert sorted(table.read().collect()) == expected


def test_online_centers_adapt_to_data_drift(spark, tmp_path):
    for batch_id, offset in [(0, 0), (1, 100), (1, 100), (2, None), (3, 200)]:
        batch_df = make_dataframe(spark, features=POINTS + (offset or 0)).limit(
            0 if offset is None else len(POINTS)
        )
        OnlineCenters(spark, str(tmp_path), n_centers=3, dimension=2).absorb(
            batch_df, batch_id
        )
    centers_df = (
        OnlineCenters(spark, str(tmp_path), n_centers=3, dimension=2)
        .table()
        .select("center", "n_absorbed")
    )
    assert sorted(centers_df.collect()) == [
        (close(POINTS.mean(axis=0) + offset), 600) for offset in (0, 100, 200)
    ]


def test_small_upserts_do_not_rewrite_large_base_part(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100_000).selectExpr("id", "xxhash64(id) AS v"), 0)
    [base_part] = table.parts()
    for batch_id in range(1, 51):
        table.upsert(
            spark.sql(f"SELECT {batch_id % 20}L AS id, {batch_id}L AS v"), batch_id
        )
    assert table.parts()[0] == base_part and len(table.parts()) <= 16
    assert sorted(table.read().filter("id < 20").collect()) == sorted(
        (n % 20, n) for n in range(31, 51)
    )
    assert table.read().count() == 100_000


def test_backlog_processing_respects_max_bytes_per_batch(spark, tmp_path):
    spark.range(300, numPartitions=3).write.parquet(str(tmp_path / "inbox"))
    batch_sizes = []
    stream = read_table_stream(
        spark, str(tmp_path / "inbox"), "id long", max_bytes_per_batch=1000
    )
    StreamJob(stream, lambda df, _: batch_sizes.append(df.count())).start(
        str(tmp_path / "state")
    ).awaitTermination()
    assert batch_sizes == [100, 100, 100]


@pytest.fixture
def run_on_dirty_rows(spark, tmp_path):
    """Return a helper that runs a job on invalid rows only, then restarts it on the same rows plus two valid ones."""

    def run(build_job, include_invalid_labels=False):
        invalid_values = [None, np.nan, np.inf, -np.inf]
        invalid_rows = [
            (None, features, 7.0) for features in (None, [], [1.0], [1.0, 2.0, 3.0])
        ]
        invalid_rows += [(value, [value, 0.0], 7.0) for value in invalid_values] + [
            (1.0, [1.0, 0.0], z) for z in invalid_values if include_invalid_labels
        ]
        for rows in (
            invalid_rows,
            [*invalid_rows, (0.0, [0.0, 0.0], 103.0), (0.0, [2.0, 0.0], 103.0)],
        ):
            x, features, z = map(list, zip(*rows))
            ids = np.arange(len(rows))
            ones = np.ones(len(rows), int)
            times = [datetime(2025, 3, 1)] * len(rows)
            columns = {
                "point_id": ids,
                "target_id": ids,
                "measured_at": times,
                "requested_at": times,
            }
            stream = feed_input_stream(
                spark,
                tmp_path,
                survey_id=ones,
                x=x,
                y=ones * 1.0,
                features=features,
                z=z,
                **columns,
            )
            build_job(stream).start(str(tmp_path / "checkpoint")).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("job", "arguments", "keys", "expected"),
    [
        (
            daily_errors,
            [CONSTANT_NETWORK],
            ["measured_day"],
            (date(2025, 3, 1), 2, 3, 3, 3),
        ),
        (survey_alerts, [CONSTANT_NETWORK], ["survey_id"], (1, 2, 3, False)),
        (upsert_predictions, [CONSTANT_NETWORK], ["x", "y"], (9, 0, 1, 2, 103, 100)),
        (unit_widths, [np.array([[1.0, 0.0]]), 3], ["unit_id"], (0, 2, 1, 3)),
    ],
)
def test_output_tables_exclude_invalid_rows(
    spark, tmp_path, run_on_dirty_rows, job, arguments, keys, expected
):
    table = KeyedTable(spark, str(tmp_path / "table"), keys)
    run_on_dirty_rows(
        lambda stream: job(stream, *arguments, table),
        job in (daily_errors, survey_alerts),
    )
    assert table.read().collect() == [expected]


def test_refit_weights_skips_invalid_rows(spark, tmp_path, run_on_dirty_rows):
    refit = IncrementalRefit(
        spark,
        GaussianNetworkModel(CONSTANT_NETWORK, labelCol="z"),
        str(tmp_path / "refit"),
    )
    run_on_dirty_rows(
        lambda stream: refit_weights(stream, refit), include_invalid_labels=True
    )
    [latest] = refit.versions(last=1)
    assert (latest.n_rows, latest.weights) == (
        2,
        close(brute_force.solve(np.exp([[0.0], [-4.0]]), [103, 103])),
    )


def test_online_centers_skip_invalid_rows(spark, tmp_path, run_on_dirty_rows):
    centers = OnlineCenters(spark, str(tmp_path / "centers"), n_centers=1, dimension=2)
    run_on_dirty_rows(centers.learn_from)
    assert centers.table().collect() == [(0, [1, 0], 2)]
