"""Split text into words on ASCII whitespace, as Spark columns or as Arrow arrays within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2 << 20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    With Spark's 64 MB default, the JVM and Python copies use a few hundred MB off-heap per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def split_words(text: Column | str) -> Column:
    """Split a text into an array of words, preserving order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def count_words(text: Column | str) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text)).cast("long")


def byte_slices(texts: pa.Array) -> list[slice]:
    """Return slices of about 2 MB of whole texts, to bound a task's working memory."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // _SLICE_BYTES, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(texts)])]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by the :func:`byte_slices` of its ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in byte_slices(batch["text"]))


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    """The vocabulary index of every word, concatenated across texts."""
    bounds: np.ndarray
    """Offsets into ``codes``: text ``i`` spans ``codes[bounds[i] : bounds[i + 1]]``."""

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split the texts into words and dictionary-encode them, treating null as empty."""
        split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
        parts = split_texts.flatten()
        is_word = pc.binary_length(parts).to_numpy() > 0
        encoded = parts.filter(pa.array(is_word)).dictionary_encode()
        bounds = lengths_to_offsets(is_word)[split_texts.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def spans(self) -> Iterator[tuple[int, int]]:
        """Yield each text's start and stop offsets into ``codes``."""
        return pairwise(self.bounds.tolist())
