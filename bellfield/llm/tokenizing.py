"""Tokenize text with a ``tokenizers`` vocabulary file, encoding each distinct word only once per worker."""

import json
import os
import pickle
import string
import zlib
from collections.abc import Iterable
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bellfield.llm.batches import build_binary_array, flatten_binary_array

TEXT_BYTES_PER_CALL = 4 << 20
MEMO_BYTES = 64 << 20
MAX_CACHE_CHUNKS = 256
WORDS_PER_CALL = 128
_SENTINEL = "0"
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.large_list(pa.uint32())})

# Pre-tokenizers that split at every boundary in ``word_boundary_mask``, and normalizers that never look across such a
# boundary. These are the ones used by byte-level BPE and by BPE with end-of-word suffixes.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_SPLITS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
)
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_SPACE, _SIGN, _LETTER, _WIDE = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if char in " \n"
        else (
            _LETTER
            if char in string.ascii_letters
            else _SIGN if "!" <= char <= "~" else _WIDE
        )
    )
    for char in map(chr, range(256))
)


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding word by word is known to give the same ids as encoding the whole text."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    return (
        get_steps("pre_tokenizer", "pretokenizers") in _WORDWISE_SPLITS
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(token["special"] for token in config.get("added_tokens", []))
        and not config["model"].get("dropout")
    )


def word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over the byte offsets of UTF-8 text, including its end, marking boundaries no token can span.

    A boundary falls between an ASCII letter and an ASCII digit, punctuation mark or space; between an ASCII digit or
    punctuation mark and a space; and between any two-byte character from U+00C0 upward and a space.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = (byte_classes[1:] < byte_classes[:-1]) & (
        byte_classes[:-1] != _WIDE
    )
    is_boundary[2:-1] |= (
        (byte_classes[2:] == _SPACE)
        & (data[:-2] >= 0xC3)
        & (byte_classes[1:-1] == _WIDE)
    )
    return is_boundary


class TextEncoder:
    """Encodes batches of texts exactly as the tokenizer would, and appends ``end_id`` to each.

    No special tokens are added, and special token strings in the input are treated as ordinary text. Previously seen
    words are looked up in a size-bounded cache. Unrecognized tokenizer configurations fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self.end_id = end_id
        self._definition = tokenizer_json
        self._wordwise = supports_wordwise_encoding(json.loads(tokenizer_json))
        self._tokenizer: Tokenizer | None = None
        self._memo = _CACHE_SCHEMA.empty_table()

    @property
    def tokenizer(self) -> Tokenizer:
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of the texts within them."""
        # Arrow would otherwise retain more memory from earlier calls than the cache itself uses.
        pa.default_memory_pool().release_unused()
        data, offsets = flatten_binary_array(texts)
        is_boundary = (
            word_boundary_mask(data)
            if self._wordwise
            else np.zeros(len(data) + 1, dtype=bool)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        return np.insert(
            encoded.values.to_numpy(), token_offsets[1:], self.end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token id list of each word, tokenizing and caching any misses. Words must be distinct."""
        word_indices = pc.index_in(self._memo["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        id_lists = self._memo["ids"].filter(word_indices.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached_words = words.take(miss_indices)
        id_lists.append(self._tokenize(uncached_words))
        self._remember(pa.table([uncached_words, id_lists[-1]], schema=_CACHE_SCHEMA))
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _remember(self, entries: pa.Table) -> None:
        """Append to the cache without copying it. When full, evict the newer half, as older words are more common."""
        cache = pa.concat_tables([self._memo, entries])
        while cache.nbytes > MEMO_BYTES:
            cache = cache[: len(cache) // 2]
        self._memo = (
            cache.combine_chunks()
            if cache["word"].num_chunks > MAX_CACHE_CHUNKS
            else cache
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = np.array(
            [word.decode(errors="replace") for word in words.to_pylist()], dtype=object
        )
        is_joinable = np.array(
            [self._wordwise and text.lstrip(" \n").isalpha() for text in texts],
            dtype=bool,
        )
        id_lists = pa.concat_arrays(
            [
                self._tokenize_joined(texts[is_joinable]),
                self._tokenize_each(texts[~is_joinable]),
            ]
        )
        return id_lists.take(
            np.argsort(
                np.concatenate(
                    [np.flatnonzero(is_joinable), np.flatnonzero(~is_joinable)]
                )
            )
        )

    def _tokenize_each(self, texts: Iterable[str]) -> pa.Array:
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return pa.array(ids, _CACHE_SCHEMA.field("ids").type)

    def _tokenize_joined(self, words: np.ndarray) -> pa.Array:
        """Tokenize alphabetic words as one string, which halves the cost. A sentinel digit token marks each word's end."""
        sentinel_ids = self.tokenizer.encode(_SENTINEL, add_special_tokens=False).ids
        ids = self._tokenize_each(
            _SENTINEL.join(batch) + _SENTINEL
            for batch in batched(words, WORDS_PER_CALL)
        ).values.to_numpy()
        word_ends = np.flatnonzero(np.isin(ids, sentinel_ids))
        if len(word_ends) != len(words):
            return self._tokenize_each(words)
        return pa.LargeListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )


class _PickleByValue:
    """Unpickles as the wrapped object even on workers without this package, where a plain broadcast would fail."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast:
    """Broadcast a ``TextEncoder``. It embeds the entire tokenizer file, so executors do not need access to the file."""
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    return spark.sparkContext.broadcast(_PickleByValue(encoder))


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each sequence of ids, serialized as little-endian unsigned 32-bit integers."""
    ids = ids.astype("<u4", copy=False)
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        dtype=np.int64,
    )
