"""Tokenize texts and split the token ids into chunks that fit in a sequence."""

import os
from array import array
from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm.words import (
    EncodedWords,
    lengths_to_offsets,
    configure_arrow_batch_size,
    split_batches,
)

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 1000
_REMEMBERED_BYTES = 32 << 20
_REMEMBERED_BATCHES = 1000


class Encoder:
    """Encodes each text with a ``tokenizers`` tokenizer, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        tokenizer = Tokenizer.from_file(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in _decode_texts(texts)
        )
        ids_per_text = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            np.array([len(ids) for ids in ids_per_text])
        )


class WordEncoder(Encoder):
    """Produces the same ids several times faster, for tokenizers that discard whitespace.

    Such tokenizers encode a word independently of its context, so each distinct word is encoded
    once and cached. Each worker's cache is bounded and evicts its newest entries first.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._words: list[pa.Array] = []
        self._ids = array("I")
        self._offsets = array("i", [0])
        probe = pa.array([" One  word,\n\tand then another's. "])
        if not np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
            raise ValueError("This tokenizer encodes white space; use Encoder for it.")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        words = EncodedWords.of(texts)
        cache_indices = self._look_up(words.vocabulary.cast(pa.string()))
        cached_ids = pa.ListArray.from_arrays(
            np.asarray(self._offsets), np.asarray(self._ids)
        )
        ids_per_word = cached_ids.take(cache_indices[words.codes])
        return ids_per_word.flatten().to_numpy(), ids_per_word.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _look_up(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses."""
        self._make_room()
        cached_words = pa.chunked_array(self._words, pa.string())
        vocab_indices = pc.index_in(cached_words, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1, np.int32)
        cache_indices[vocab_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))
        self._remember(vocabulary.take(misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = _decode_texts(words[start : start + _WORDS_PER_CALL])
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            self._offsets.fromlist((len(self._ids) + lengths.cumsum()).tolist())
            self._ids.fromlist(encoding.ids)
        self._words.append(words)

    def _make_room(self) -> None:
        def cache_bytes() -> int:
            num_ints = len(self._ids) + len(self._offsets)
            return num_ints * ID_TYPE.itemsize + sum(
                words.nbytes for words in self._words
            )

        while (
            cache_bytes() > _REMEMBERED_BYTES or len(self._words) > _REMEMBERED_BATCHES
        ):
            del self._offsets[len(self._offsets) - len(self._words.pop()) :]
            del self._ids[self._offsets[-1] :]


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``capacity`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` offset in the
    document, its ``length`` and its ``ids`` as little-endian uint32. A document's last chunk may
    be shorter. An empty text yields one chunk containing only ``end_id``.
    """
    configure_arrow_batch_size(docs.sparkSession)
    # Broadcast values persist on a worker across tasks, so the encoder's word cache is reused.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(encoder)}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = cloudpickle.loads(
                broadcast_state.value["pickled"]
            )
        for batch in split_batches(batches):
            ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                ID_TYPE, copy=False
            )
            yield _split_token_ids(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )
        pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    )
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * capacity, capacity
    )
    byte_offsets = pa.array(lengths_to_offsets(chunk_lengths) * ID_TYPE.itemsize).cast(
        pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_lengths), buffers),
        }
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in encoded]
