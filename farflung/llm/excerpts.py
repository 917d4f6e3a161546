"""Split texts of any length into bounded-size chunks, for operations that need only local context."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_CHARS = 1 << 18
CONTEXT_CHARS = 1 << 12

# Safe split points: names and numbers never span these characters.
_CHUNK_DELIMITER = re.compile(r"[\n,;:!?]")


class TextChunks(NamedTuple):
    """Chunks of the texts at ``rows``, starting at code point ``origin``. Outside ``low:high`` is context only."""

    texts: pa.Array
    rows: np.ndarray
    origin: int = 0
    low: int = 0
    high: float = np.inf


def chunk_texts(
    texts: pa.Array, rows: np.ndarray, chunk_size: int = CHUNK_CHARS
) -> Iterator[TextChunks]:
    """Yield the short texts at ``rows`` as one batch, then each long text in chunks, split at delimiters if present."""
    is_long = pc.binary_length(texts).fill_null(0).to_numpy()[rows] > chunk_size
    yield TextChunks(texts.take(rows[~is_long]), rows[~is_long])
    for row in rows[is_long]:
        text, low = texts[row].as_py(), 0
        while low < len(text):
            delimiter = _CHUNK_DELIMITER.search(
                text, low + chunk_size, low + 2 * chunk_size
            )
            origin = max(low - CONTEXT_CHARS, 0)
            high = delimiter.end() if delimiter else low + chunk_size
            yield TextChunks(
                pa.array([text[origin : high + CONTEXT_CHARS]]),
                np.array([row]),
                origin,
                low,
                high,
            )
            low = high
