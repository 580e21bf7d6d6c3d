"""Tests that per-word encoding matches the reference tokenizer and that token files round-trip losslessly."""

import json
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from bellfield.errors import InvalidSettingsError
from bellfield.llm import tokenizing, varbyte
from bellfield.llm.token_files import read_token_files, write_token_files
from bellfield.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tests.llm.corpus import make_edge_case_texts, get_reference_token_ids, table

EDGE_CASE_FRAGMENTS = [
    *"abZs0 9.'\n\t\r_<|>é\u0301\u00a0\u0085\u2003\u3000İΣ中🙂\x00\x1c",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return TextEncoder(
        Path(resolve_vocabulary_path(request.param)).read_text(encoding="utf-8"),
        end_id=7,
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
        ).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert encode_texts(encoder, texts) == expected


def test_encoding_is_unchanged_when_cache_is_full(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 500)
    for _, text in make_edge_case_texts()[:30]:
        assert encode_texts(encoder, [text]) == [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids + [7]
        ]


def test_unknown_tokenizer_config_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(resolve_vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TextEncoder(json.dumps(tokenizer_config), end_id=0)
    assert encode_texts(encoder, ["one.\ntwo"]) == [
        encoder.tokenizer.encode("one.\ntwo").ids + [0]
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([0, 255, 256, 65535, 65536, 2**24])
    )
)
def test_varbyte_encoding_round_trips(values):
    control, data = varbyte.encode(np.array(values, dtype=np.uint32))
    assert varbyte.decode(control, data, len(values)).tolist() == values
    assert (
        len(data)
        == sum(max(1, -(-value.bit_length() // 8)) for value in values)
        + -len(values) % 4
    )


def test_varbyte_separates_control_and_data_bytes():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


def test_token_files_round_trip_in_id_order(spark, tmp_path, uncoalesced):
    rows = make_edge_case_texts()
    output_dir = tmp_path / "a b%20c"
    tokenizer_path = resolve_vocabulary_path("byte_bpe_50k.json")
    write_token_files(
        table(spark, [*rows, (None, "no id")]),
        str(output_dir),
        tokenizer_path,
        end_id=2,
    )
    rows.sort(key=lambda row: (row[0], (row[1] or "").encode()))
    encoded_docs = [
        [*token_ids, 2]
        for token_ids in get_reference_token_ids(
            tokenizer_path, [text for _, text in rows]
        )
    ]
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            token_ids,
        )
        for (doc_id, _), start, token_ids in zip(
            rows, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]
    assert (
        read_token_files(spark, str(output_dir)).orderBy("start").collect() == expected
    )
    assert len(list(output_dir.glob("*.tok"))) > 1
    counts = Counter(token for token_ids in encoded_docs for token in token_ids)
    assert json.loads((output_dir / "ranks.json").read_text()) == sorted(
        counts, key=lambda token: (-counts[token], token)
    )


def test_write_accepts_empty_input_and_rejects_non_empty_directory(spark, tmp_path):
    args = (
        table(spark, []),
        str(tmp_path),
        resolve_vocabulary_path("byte_bpe_50k.json"),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(InvalidSettingsError, match="not empty"):
        write_token_files(*args)


@pytest.mark.parametrize("kept_bytes", [0, 10, -1])
def test_truncated_shard_raises_error(spark, tmp_path, kept_bytes):
    write_token_files(
        table(spark, [(1, "some words")]),
        str(tmp_path),
        resolve_vocabulary_path("byte_bpe_50k.json"),
        2,
    )
    [shard] = tmp_path.glob("*.tok")
    shard.write_bytes(shard.read_bytes()[:kept_bytes])
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()
