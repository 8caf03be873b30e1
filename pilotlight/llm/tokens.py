"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pilotlight.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
)
from pilotlight.llm.batches import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_batches,
    sanitize_text,
)
from pilotlight.llm.texts import Texts

ID_TYPE = np.dtype("<u4")

# Bounds the memory used by each worker's word cache, at about 50 bytes per word.
REMEMBERED_WORDS = 1_000_000

_STRINGS_PER_CALL = 64
_WORDS_PER_PHRASE = 24
_SENTINEL = "\x01"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces of up to ``max_tokens``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Each input row produces its own pieces; a null or empty text
    produces one piece containing only ``eos_token_id``. Only the driver needs the tokenizer file.

    With ``word_by_word``, each worker tokenizes a distinct word only once, which is several times
    faster. This is only correct for tokenizers that drop whitespace and never merge across it.
    """
    # Workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"file": Path(tokenizer_file).read_bytes()}
    )
    encoder_cls = _CachingWordEncoder if word_by_word else _Encoder

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = encoder_cls(worker_state.value["file"])
        for chunk in iter_chunks(batch, encoder_cls.chunk_bytes):
            ids, counts = worker_state.value["encoder"].encode(chunk["text"])
            ids_with_eos = np.insert(ids, counts_to_offsets(counts)[1:], eos_token_id)
            piece_counts = counts // max_tokens + 1
            row = counts_to_row_indices(piece_counts)
            piece = concat_ranges(0, piece_counts)
            length = np.minimum(counts[row] + 1 - piece * max_tokens, max_tokens)
            id_bytes = Texts(
                ids_with_eos.view(np.uint8),
                counts_to_offsets(length) * ID_TYPE.itemsize,
            )
            yield {
                "doc_id": chunk["doc_id"].take(row),
                "piece": piece,
                "start": piece * max_tokens,
                "length": length,
                "ids": id_bytes.to_arrow(),
            }

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    return map_batches(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    chunk_bytes = CHUNK_BYTES

    def __init__(self, tokenizer_json: bytes):
        # Spark allocates one core per task, so the tokenizer must not start a thread per CPU core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each string."""
        ids, counts = [], []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings.slice(start, _STRINGS_PER_CALL).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                counts.append(len(encoding))
        return np.array(ids, ID_TYPE), np.array(counts, np.int64)


class _CachingWordEncoder:
    """Encoder that caches token ids per word, without eviction since common words appear early."""

    chunk_bytes = 4 * 1024 * 1024

    def __init__(self, tokenizer_json: bytes):
        self._plain = _Encoder(tokenizer_json)
        self._mark_ids, _ = self._plain.encode(pa.array([_SENTINEL]))
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.uint32()))
        self._names = _names(self._words)
        self._places = np.zeros(1, np.int32)

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(strings)
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.take(word_lists.offsets)
        ).astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. Cache hits are found by hash, verified by text."""
        hashes = _names(words)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        slots = np.searchsorted(self._names, hashes)
        cache_indices = self._places.take(slots, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_indices), words))
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        ids, counts = self._tokenized(words.take(misses))
        all_ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(counts_to_offsets(counts), ids)]
        )
        if len(all_ids) <= REMEMBERED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                all_ids,
            )
            self._names = np.insert(self._names, slots[misses], hashes[misses])
            self._places = np.insert(self._places, slots[misses], cache_indices[misses])
        return all_ids.take(cache_indices[np.argsort(order)])

    def _tokenized(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in sentinel-delimited phrases to amortize the high per-string overhead."""
        delimited = Texts.of(pc.binary_join_element_wise(words, _SENTINEL, "", " "))
        phrase_offsets = np.append(
            delimited.offsets[:-1:_WORDS_PER_PHRASE], len(delimited.data)
        )
        ids, _ = self._plain.encode(
            Texts(delimited.data, phrase_offsets).to_arrow().cast(pa.string())
        )
        sentinel_positions = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(sentinel_positions) != len(words):
            return self._plain.encode(words)
        return (
            np.delete(ids, sentinel_positions),
            np.diff(sentinel_positions, prepend=-1) - 1,
        )


def _names(words: pa.Array) -> np.ndarray:
    texts = Texts.of(words)
    return texts.names(texts.offsets[:-1], np.diff(texts.offsets))
