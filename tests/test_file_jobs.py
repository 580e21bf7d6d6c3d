"""Tests for point file I/O and the jobs and CLI commands built on it. All file contents are synthetic."""

import re
from itertools import product

import numpy as np
import pytest

from bellfield import GaussianNetworkModel, Network
from bellfield.cli import main
from bellfield.jobs import resumable
from bellfield.jobs.resumable import read_manifest, resample_pending_files
from bellfield.sources.point_files import (
    parse_targets,
    read_delimited,
    read_predictions,
    read_samples,
    write_predictions,
)
from bellfield.sources.text_files import (
    export_lines,
    list_files,
    read_lines,
    split_off_headers,
)
from bellfield.streaming.running import StreamJob, replay_files
from tests import brute_force
from tests.support import close, make_dataframe, get_query_plan, snapshot_folder

SURFACE = Network([[0.0, 0.0], [10.0, 0.0]], [3.0, 6.0], [2.0, 7.0], 0.5)


def write_files(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_output_numbers(folder):
    lines = [
        line
        for part in folder.rglob("part-*")
        for line in part.read_text().splitlines()
    ]
    return np.array(
        sorted([float(field) for field in line.split(" ")] for line in lines)
    )


def run_command(name, folder, *paths, **options):
    settings = {path: folder / path for path in paths} | options
    return main(
        [
            name,
            *(
                f"--{option.replace('_', '-')}={value}"
                for option, value in settings.items()
            ),
        ]
    )


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_only_first_line_of_each_file_is_header(spark, tmp_path, tiny_splits, capsys):
    files = {
        "long": "1\n" * 2500,
        "a+b c%.txt": "east north up\r\n \r\n\r\nlast",
        "bare": "x y z\n",
    }
    headers, lines = split_off_headers(spark, write_files(tmp_path, **files))
    assert sorted(headers.collect()) == sorted(
        (name, text.splitlines()[0]) for name, text in files.items()
    )
    assert "Exchange" not in get_query_plan(lines, capsys)
    assert (
        sorted(lines.collect())
        == [("a+b c%.txt", text) for text in ("", " ", "last")] + [("long", "1")] * 2499
    )
    assert lines.filter("raw_line = 'last'").count() == 1
    assert sorted(
        row.file_name for row in list_files(spark, str(tmp_path)).collect()
    ) == sorted(files)


def test_header_allows_reordered_and_extra_columns(spark, tmp_path):
    samples = read_samples(
        spark, write_files(tmp_path, a="Z note x y\n3 good 1 2\n1 2 3\n")
    )
    assert samples.collect() == [
        ("a", "ok", 1, 2, 3, None),
        ("a", "field_count", None, None, None, "1 2 3"),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, tiny_splits):
    files = {
        "a": "x y z\n1 2 3\n",
        "b": "z x y\n" + "3 1 2\n" * 900,
        "c": "y note z x\n2 hi 3 1\n",
    }
    files |= {"d": "east north up\n1 2 3\n", "swapped": "y x height\n2 1 3\n"}
    samples = read_samples(spark, write_files(tmp_path, **files))
    expected = [(name, "ok", 1, 2, 3, None) for name in "a" + "b" * 900 + "cd"]
    assert samples.orderBy("file_name").collect() == [
        *expected,
        ("swapped", "bad_header", None, None, None, "2 1 3"),
    ]


def test_read_delimited_rejects_mismatched_headers(spark, tmp_path):
    folder = write_files(tmp_path, a="x y z\n1 2 3\n", b="z x y\n3 1 2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, folder, header=True).collect()


def test_nested_files_are_named_by_relative_path(spark, tmp_path):
    folder = write_files(tmp_path / "all files", a="x y z\n1 2 3\n")
    write_files(tmp_path / "all files" / "day=2", a="z y x\n6 5 4\n")
    samples = read_samples(spark, folder).select("file_name", "x", "y", "z")
    assert sorted(samples.collect()) == [("a", 1, 2, 3), ("day=2/a", 4, 5, 6)]
    assert sorted(list_files(spark, f"{folder}/").collect()) == [("a",), ("day=2/a",)]
    assert read_lines(spark, f"{folder}/day=2/a").first() == ("a", "z y x")


def test_only_finite_ascii_decimals_parse_as_numbers(spark):
    fields = [
        "".join(parts)
        for length in range(5)
        for parts in product("1.e+-\tdx", repeat=length)
    ]
    fields += [
        "0x1p3",
        "0X1P3",
        "1F",
        "+NaN",
        "-inf",
        "1e999",
        "1e-999",
        "1_0",
        "\x001",
        "1\x1f",
        "1/",
        "１",
        "1٢1",
    ]
    parsed = parse_targets(
        make_dataframe(
            spark, raw_line=[f"0 0 {field}" for field in fields], field=fields
        )
    )
    decimals = [
        field
        for field in fields
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?", field)
    ]
    expected = {field: float(field) for field in decimals if field != "1e999"}
    assert (
        dict(parsed.filter("z IS NOT NULL").select("field", "z").collect()) == expected
    )


def test_long_file_is_exported_in_ordered_chunks(spark, tmp_path):
    numbers = np.random.default_rng(14).permutation(25) + 1
    lines = make_dataframe(
        spark,
        file_name=["01"] * 25,
        line_no=numbers,
        raw_line=[f" {number}" for number in numbers],
    )
    export_lines(lines, str(tmp_path / "files"), lines_per_piece=10)
    chunks = [
        part.read_text().split()
        for part in sorted((tmp_path / "files").rglob("part-*"))
    ]
    assert chunks == [
        list(map(str, range(start, min(start + 10, 26)))) for start in (1, 11, 21)
    ]
    headers, body = split_off_headers(spark, str(tmp_path / "files"))
    assert headers.collect() == [("01", " 1")]
    assert sorted(body.collect()) == sorted(
        ("01", f" {number}") for number in range(2, 26)
    )


def make_short_files(spark, n_files):
    """Return a DataFrame of three-line files f0, f1, ..., each line holding its file index and line number."""
    index_df = spark.range(3 * n_files).selectExpr(
        "id DIV 3 AS file", "id % 3 + 1 AS line_no"
    )
    return index_df.selectExpr(
        "'f' || file AS file_name", "line_no", "file || ' ' || line_no AS raw_line"
    )


def test_small_files_are_compacted_into_few_files_and_partitions(spark, tmp_path):
    folder = tmp_path / "files"
    n_cores = spark.sparkContext.defaultParallelism
    export_lines(make_short_files(spark, 200), str(folder))
    assert len(list(folder.rglob("part-*"))) <= n_cores
    headers, body = split_off_headers(spark, str(folder))
    assert body.rdd.getNumPartitions() <= n_cores
    assert sorted(headers.collect()) == sorted(
        (f"f{file}", f"{file} 1") for file in range(200)
    )
    assert sorted(body.collect()) == sorted(
        (f"f{file}", f"{file} {line}") for file in range(200) for line in (2, 3)
    )


def test_bundled_and_chunked_files_read_like_plain_files(spark, tmp_path, tiny_splits):
    files = {
        "0": [f"long {number}" for number in range(700)],
        "1": ["spans splits"] * 600,
        ">a+b\tc%$é.txt": ["\ufeffz x y", "\ufeff1", ">1\tx", "\t", "", None, " 1  2 "],
        "breaks": ["a\nb", "c\r\nd\re", "f\r", "g\n"],
        "blank": [""],
    }
    rows = [
        (name, number, text)
        for name, texts in files.items()
        for number, text in enumerate(texts, 1)
    ]
    rows += [
        ("twice", 1, "x y z"),
        ("twice", 1, "x y z"),
        ("late", 5, "first"),
        ("late", 900, "second"),
    ]
    files |= {"twice": ["x y z"] * 2, "late": ["first", "second"]}
    contents = {
        name: "".join(f"{text or ''}\n" for text in texts)
        for name, texts in files.items()
    }
    plain_path = write_files(tmp_path / "plain", **contents)
    export_path = str(tmp_path / "exported")
    lines = spark.createDataFrame(
        rows[::-1], "file_name string, line_no bigint, raw_line string"
    )
    export_lines(lines, export_path, lines_per_piece=600)

    def collect_reader_outputs(path):
        dfs = (
            list_files(spark, path),
            read_lines(spark, path),
            *split_off_headers(spark, path),
        )
        return [sorted(df.collect()) for df in dfs]

    assert collect_reader_outputs(export_path) == collect_reader_outputs(plain_path)
    assert list_files(spark, export_path, with_bundle=True).filter(
        "bundle IS NULL"
    ).collect() == [("0", None)]


def test_batch_reads_only_bundles_containing_its_files(spark, tmp_path, monkeypatch):
    targets, batches = str(tmp_path / "targets"), []
    export_lines(make_short_files(spark, 40), targets, lines_per_piece=12)

    def record_batch(lines, names, *_):
        batches.append((set(names), {row.file_name for row in lines.collect()}))

    monkeypatch.setattr(resumable, "_finish_wave", record_batch)
    assert (
        resample_pending_files(
            spark, SURFACE, targets, str(tmp_path / "output"), files_per_wave=10
        )
        == 40
    )
    assert all(
        requested_files <= scanned_files for requested_files, scanned_files in batches
    )
    assert sum(len(scanned_files) for _, scanned_files in batches) < 2 * 40


def test_streaming_bundles_preserves_text_and_file_names(spark):
    rows = []
    replay_files(
        make_short_files(spark, 20),
        lambda lines: StreamJob(lines, lambda batch, _: rows.extend(batch.collect())),
    )
    expected = [
        (f"f{file}", f"{file} {line}") for file in range(20) for line in (1, 2, 3)
    ]
    assert sorted((path.rpartition("#")[2], text) for path, text in rows) == sorted(
        expected
    )


def test_read_delimited_names_columns_and_infers_types(spark, tmp_path):
    write_files(
        tmp_path,
        named="z note x\n1.5 a 2\n",
        three="1 2.5 3\n",
        two="1 2\n",
        gap="1  2\n",
    )
    dfs = {
        file.name: read_delimited(spark, str(file), header=file.name == "named")
        for file in tmp_path.iterdir()
    }
    assert dfs["named"].dtypes == [("z", "double"), ("note", "string"), ("x", "int")]
    assert dfs["three"].dtypes == [("x", "int"), ("y", "double"), ("z", "int")]
    assert dfs["two"].columns == ["x", "y"]
    assert dfs["gap"].first() == (1, None, 2)


def test_write_predictions_is_lossless_and_overwrites_existing_output(spark, tmp_path):
    values = np.array([[1e-310, 0.1 + 0.2, -1 / 3], [4.3e6 + 1e-9, 2e-3, 1e22]])
    for rows in (values + 1, values):
        write_predictions(
            make_dataframe(spark, x=rows[:, 0], y=rows[:, 1], prediction=rows[:, 2]),
            str(tmp_path),
        )
    assert np.array_equal(read_output_numbers(tmp_path), values)
    assert np.array_equal(
        sorted(read_predictions(spark, str(tmp_path)).collect()), values
    )


def test_cli_commands_end_to_end(spark, tmp_path, capsys):
    samples = np.round(np.random.default_rng(15).random((200, 3)), 3)
    text = "x y z\n" + "".join(f"{x} {y} {z}\n" for x, y, z in samples)
    write_files(tmp_path / "training", a=text + "broken line\n")
    write_files(tmp_path / "targets", a="0.25 0.5\n0.75 0.5 9\nnot a point\n")
    (tmp_path / "centers").write_text("0.2 0.2\n0.8 0.8\n")
    targets = np.array([[0.25, 0.5], [0.75, 0.5]])

    assert (
        run_command(
            "resample",
            tmp_path,
            "training",
            "targets",
            "output",
            "model",
            "quarantine",
            units=5,
            seed=3,
        )
        == 0
    )
    model = GaussianNetworkModel.load(str(tmp_path / "model"))
    expected = brute_force.fit(samples[:, :2], samples[:, 2], model.network.centers)
    assert (model.network.n_units, model.getSeed()) == (5, 3)
    assert read_output_numbers(tmp_path / "output") == close(
        np.c_[targets, expected.predict(targets)]
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "*")).select(
        "raw_line", "status"
    )
    assert sorted(quarantined_df.collect()) == [
        ("broken line", "field_count"),
        ("not a point", "not_numeric"),
    ]

    assert (
        run_command(
            "train",
            tmp_path,
            "training",
            "model",
            "quarantine",
            "centers",
            width_factor=2,
        )
        == 0
    )
    expected = brute_force.fit(
        samples[:, :2], samples[:, 2], np.array([[0.2, 0.2], [0.8, 0.8]]), 2
    )
    assert (
        run_command("predict", tmp_path, "model", "targets", "output", "quarantine")
        == 0
    )
    assert (
        run_command("resume", tmp_path, "model", "targets", output=tmp_path / "resumed")
        == 0
    )
    watch_paths = {
        "output": tmp_path / "watched",
        "quarantine": tmp_path / "watched-quarantine",
    }
    assert (
        run_command(
            "watch",
            tmp_path,
            "model",
            "targets",
            "checkpoint",
            max_batch_bytes=10,
            **watch_paths,
        )
        == 0
    )
    for folder in ("output", "resumed/predictions", "watched"):
        assert read_output_numbers(tmp_path / folder) == close(
            np.c_[targets, expected.predict(targets)]
        )
    assert run_command("show", tmp_path, "model") == 0
    assert "[0.8, 0.8]" in capsys.readouterr().out


def test_query_command_lists_and_runs_queries(spark, sample_tables, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "residual_quantiles" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "preview_rows",
                f"--tables={sample_tables.path}",
                f"--result={tmp_path}/rows",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 20


@pytest.mark.parametrize(
    ("training", "options", "message"),
    [
        ("x y z\n", {}, "no rows"),
        ("x y z\n1 2 3\n1 2 4\n", {}, "every radius vanishes"),
        ("x y z\n1 2 3\n", {"units": 0}, "unit count"),
        ("x y z\n1 2 3\n", {"width_factor": -1}, "width factor"),
    ],
)
def test_invalid_job_reports_error_and_preserves_existing_output(
    spark, tmp_path, capsys, training, options, message
):
    for folder, text in {
        "training": training,
        "targets": "1 2\n",
        "output": "earlier",
    }.items():
        write_files(tmp_path / folder, a=text)
    assert (
        run_command(
            "resample",
            tmp_path,
            "training",
            "targets",
            "output",
            "model",
            "quarantine",
            **options,
        )
        == 1
    )
    assert message in capsys.readouterr().err
    assert (tmp_path / "output" / "a").read_text() == "earlier"


@pytest.mark.parametrize(
    "output", ["model", "model/inside", ".", "targets", "training/../training"]
)
def test_rejects_overlapping_paths(spark, tmp_path, capsys, output):
    paths = "training", "targets", "model", "quarantine"
    assert run_command("resample", tmp_path, *paths, output=f"{tmp_path}/{output}") == 1
    assert "must be separate" in capsys.readouterr().err


def test_interrupted_run_resumes_without_reprocessing_or_duplicates(
    spark, tmp_path, monkeypatch
):
    targets = write_files(
        tmp_path / "targets", a="1 0\n1 0\n?\n", b="\n", c="2 0 5\n", d="3 0\n"
    )
    output = tmp_path / "output"

    def run(**options):
        return resample_pending_files(spark, SURFACE, targets, str(output), **options)

    def write_then_interrupt(*args, **options):
        write_predictions(*args, **options)
        raise InterruptedError

    assert run(max_files=1) == 1
    partial_snapshot = snapshot_folder(output / "predictions")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(resumable, "write_predictions", write_then_interrupt)
        run(files_per_wave=2)
    assert read_manifest(spark, str(output)).count() == 1
    assert run(files_per_wave=2) == 3

    final_snapshot = snapshot_folder(output)
    assert partial_snapshot.items() <= final_snapshot.items()
    assert run() == 0 and snapshot_folder(output) == final_snapshot
    points = np.array([[1.0, 0], [1, 0], [2, 0], [3, 0]])
    assert read_output_numbers(output / "predictions") == close(
        np.c_[points, SURFACE.predict(points)]
    )
    manifest = sorted(read_manifest(spark, str(output)).collect())
    assert [row[:3] for row in manifest] == [
        ("a", 2, 1),
        ("b", 0, 0),
        ("c", 1, 0),
        ("d", 1, 0),
    ]
    assert manifest[1][3:] == (None, None, None)
