"""Vectorised byte access and tokenisation for Arrow text arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tripstar.llm.arrays import lengths_to_offsets, iter_batch_slices
from tripstar.llm.rows import sanitize_text

# Intermediate arrays are tens of times larger than the text; small blocks help CPU cache locality.
_BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 1 << 10

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_IS_WORD_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))


def blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that batch the texts into small blocks without splitting any text."""
    return iter_batch_slices(
        pc.binary_length(texts).to_numpy(), _BLOCK_BYTES, BLOCK_ROWS
    )


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lowercase_and_pad(texts: pa.Array) -> pa.Array:
    """Lowercase each text and pad it with a space on both sides."""
    return pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the word count of each text.

    A word is a lowercased run of Unicode letters, marks and digits.
    """
    normalized = pc.replace_substring_regex(
        lowercase_and_pad(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    data, offsets = concat_text_bytes(normalized)
    word_mask = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    words = pa.StringArray.from_buffers(
        len(starts),
        pa.py_buffer(lengths_to_offsets(ends - starts).astype(np.int32)),
        pa.py_buffer(data[word_mask]),
    )
    return words, np.diff(np.searchsorted(starts, offsets))


def tokenize(text: Column | str) -> Column:
    """Split a text column into an array of words using :func:`split_words`."""

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        words, counts = split_words(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), words
        )

    return arrow_udf(tokenize_batch, "array<string>")(sanitize_text(text))


def lookup_word_ids(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
