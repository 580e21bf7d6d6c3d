"""Tests that rebatching preserves all rows and that shard writes recover from task failures."""

from itertools import chain, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from bellfield.llm.batches import split_batches_by_bytes, rebatch_by_key
from bellfield.llm.frames import map_rows
from bellfield.llm.shard_files import create_output_folder, write_shard


def cut(
    values: list, data_type: pa.DataType, split_points: list[int]
) -> list[pa.RecordBatch]:
    batch = pa.record_batch({"value": pa.array(values, data_type)})
    return [
        batch[start:end] for start, end in pairwise([0, *sorted(split_points), 1000])
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-3, 9)).map(sorted),
    st.lists(st.integers(0, 30)),
    st.integers(1, 6),
)
def test_rebatch_yields_minimal_batches_without_splitting_key_groups(
    keys, split_points, min_rows
):
    batches = [
        batch["value"].to_pylist()
        for batch in rebatch_by_key(
            cut(keys, pa.int64(), split_points), "value", min_rows
        )
    ]
    assert list(chain(*batches)) == keys
    assert all(
        left[-1] < right[0] and len(left) >= min_rows
        for left, right in pairwise(batches)
    )
    assert all(batch.index(batch[-1]) < min_rows for batch in batches)


@settings(deadline=None, database=None)
@given(st.lists(st.binary()), st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_split_batches_exceed_byte_limit_by_at_most_one_value(
    texts, split_points, max_bytes
):
    batches = [
        batch["value"].to_pylist()
        for batch in split_batches_by_bytes(
            cut(texts, pa.binary(), split_points), "value", max_bytes
        )
    ]
    assert list(chain(*batches)) == texts
    assert all(batch and sum(map(len, batch[:-1])) < max_bytes for batch in batches)


def test_task_failure_during_write_leaves_no_partial_shard(spark, tmp_path):
    output_dir = create_output_folder(spark, str(tmp_path))

    def generate_flaky_chunks(rows):
        for (number,) in rows:
            yield b"%d" % number
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a made-up failure")

    numbers_df = spark.range(6, numPartitions=2)
    map_rows(
        numbers_df,
        lambda rows: [(write_shard(output_dir, ".bin", generate_flaky_chunks(rows)),)],
        "name string",
    ).count()
    assert sorted(path.read_bytes() for path in tmp_path.glob("part-*")) == [
        b"012",
        b"345",
    ]
