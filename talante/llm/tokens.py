"""Tokenize text with a Hugging Face tokenizer file and split it by maximum sequence length."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from talante.llm.words import NON_SPACE, Words, sizes_to_offsets, concat_ranges
from talante.llm.workers import release_memory, ship_package, iter_slices

ID_BYTES = 4

_WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_binary(), "ids": pa.list_(pa.uint32())}
)
_CACHE_BYTES = 24 * 2**20
_ENCODE_BATCH_SIZE = 1_000
_CLAUSE_END_PATTERN = r"([A-Za-z])([.,;:!?])"
_PROBE_TEXT = "It's 12.5%,\tNOT  e.g. 'ÉTÉ'!?\nΟΔΟΣ: áb; we'LL  pay $3... 世界, ok."


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split the ids into pieces of at most `max_tokens`.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `token_ids` (packed little-endian 32-bit
    integers). A null or empty text yields only `eos_id`. Each row is treated as a separate
    document, regardless of its id.

    With `by_word`, workers encode each distinct word once and cache the result, which is several
    times faster. This requires a tokenizer that ignores case and whitespace and never merges across
    word boundaries. Raises ValueError if a probe text shows that the tokenizer does not qualify.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word:
        encoder = _get_encoder(definition)
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(encoder.by_word(probe)[0], encoder.whole(probe)[0]):
            raise ValueError(f"{tokenizer_file} does not encode each word on its own")
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _get_encoder(broadcast_definition.value)
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                ids, offsets = (encoder.by_word if by_word else encoder.whole)(
                    batch["text"][rows]
                )
                with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows], with_eos, np.diff(offsets) + 1, max_tokens
                )
            release_memory()

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "start bigint, length bigint, doc_tokens bigint, token_ids binary"
    )
    return docs.select("doc_id", "text").mapInArrow(tokenize, schema)


class Encoder:
    """Encodes a batch of texts into a flat array of token ids and per-text offsets."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in special_tokens]
        self._known = pa.RecordBatch.from_pylist([], _WORD_CACHE_SCHEMA)

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text in full, bypassing the word cache."""
        return self._encode(texts.fill_null("").cast(pa.large_binary()).to_pylist())

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word, calling the tokenizer only for cache misses."""
        words = Words.of(
            pc.replace_substring_regex(texts, _CLAUSE_END_PATTERN, r"\1 \2"), NON_SPACE
        )
        content = words.data.tobytes()
        if any(token in content for token in self._special):
            # Special tokens are matched before case folding, so encode the original texts.
            return self.whole(texts)
        encoded = words.strings().dictionary_encode()
        ids = self._recall(encoded.dictionary).take(encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses."""
        if self._known.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = self._known[: len(self._known) // 2]
        word_idx = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        ids, offsets = self._encode(misses.to_pylist())
        new_entries = pa.record_batch(
            [misses, pa.ListArray.from_arrays(offsets, ids)], schema=_WORD_CACHE_SCHEMA
        )
        self._known = pa.concat_batches([self._known, new_entries])
        return self._known["ids"].take(cache_idx)

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _ENCODE_BATCH_SIZE]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            sizes += map(len, batch_ids)
        return np.concatenate(ids), sizes_to_offsets(sizes)


@lru_cache(1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // max_tokens)
    doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_tokens
    lengths = np.minimum(sizes[doc_idx] - starts, max_tokens)
    offsets = (sizes_to_offsets(lengths) * ID_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": sizes[doc_idx],
            "token_ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )
