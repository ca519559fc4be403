"""Word hashes of many texts at once, with NumPy, for operators that run inside Spark tasks.

Words are runs of letters, marks, digits and underscores, compared in lower case. All texts of
a piece are laid out as one array of code points; one running sum of ``code * base**position``
then gives the hash of every word by a subtraction, so the cost per character is a few array
passes and no Python object is made per word. Memory is bounded by the piece size, not by the
batch or the longest text: texts longer than a piece are cut at white space.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Small enough for the arrays of a piece to stay in a core's cache.
PIECE_CHARS = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# The letter table covers the first two planes. The next two hold rare ideographs, each its own letter.
_TABLE_SIZE = 0x20000
_RARE_END = 0x40000


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """A random-looking code for each word character, the same for both cases; 0 for all others."""
    lower = np.zeros(_TABLE_SIZE, np.uint64)
    for i in range(_TABLE_SIZE):
        c = chr(i)
        if c == "_" or unicodedata.category(c)[0] in "LMN":
            lower[i] = ord(c.lower()[0])
    return np.where(lower > 0, mix(lower + np.uint64(1)) | np.uint64(1), np.uint64(0))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    """``base**0 .. base**(size-1)`` modulo 2**64."""
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def code_points(text: str) -> np.ndarray:
    """The text as an array of code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def word_bounds(is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], is_word.view(np.int8), [0]))))
    return edge[0::2], edge[1::2]


def from_table(points: np.ndarray, table: np.ndarray, rare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The entry of ``table`` for each code point; ``rare`` gives those of rare ideographs."""
    found = table[np.minimum(points, _TABLE_SIZE - 1)]
    beyond = np.flatnonzero(points >= _TABLE_SIZE)
    if len(beyond):
        high = points[beyond]
        found[beyond] = np.where(high < _RARE_END, rare(high), 0)
    return found


def words_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of one piece."""
    codes = from_table(
        code_points(text), letter_codes(), lambda high: mix(high.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
    )
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = 1 << max(18, int(len(codes) - 1).bit_length())
    starts, ends = word_bounds(codes != 0)
    sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, size)[: len(codes)]))
    )
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts]), starts


def cut(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters that end before white space."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and not text[end].isspace():
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words of each text."""
    if len(texts) == 1:
        found = [words_of(piece)[0] for piece in cut(texts[0])]
        hashes = np.concatenate(found)
        return hashes, np.array([len(hashes)])
    hashes, starts = words_of("\n".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def groups(texts: list[str], size: int = PIECE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` characters together; long ones stand alone."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, and the index of each one's text.

    A text of fewer words, but at least one, has one shorter shingle: all of it.
    """
    doc = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    powers = _powers(_BASE, width)[::-1]
    out = words * powers[0]
    for j in range(1, min(width, len(words))):
        out[:-j] += words[j:] * powers[j]
    keep = left >= width
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        end = counts[: i + 1].sum()
        start = end - counts[i]
        keep[start] = True
        out[start] = (words[start:end] * powers[: counts[i]]).sum(dtype=np.uint64)
    return mix(out[keep]), doc[keep]


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of words from ``starts`` to ``ends``, whatever stands before it."""
    size = 1 << max(12, len(words).bit_length())
    sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, size)[: len(words)]))
    )
    return (sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts]


def text_key() -> Column:
    """Identifies the content of the column ``text``; null for a null text."""
    return F.unhex(F.md5(F.col("text").cast("binary")))


def add_columns(
    df: DataFrame,
    make: Callable[[list[str]], dict[str, object]],
    fields: dict[str, str],
    text: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """``df`` with the columns that ``make`` works out from the texts of some rows at a time.

    ``make`` gets about a piece of text, null as the empty string, and returns one array for each
    of ``fields`` (name to Spark type). The text itself goes unless ``keep_text`` is set.
    """
    kept = [f for f in df.schema.fields if keep_text or f.name != text]
    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in fields.items()))
    types = {f.name: to_arrow_type(f.dataType) for f in added.fields}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for start, end in groups(texts):
                made = make(texts[start:end])
                rows = batch.slice(start, end - start)
                columns = {f.name: rows.column(f.name) for f in kept}
                columns |= {name: pa.array(made[name], kind) for name, kind in types.items()}
                yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, StructType([*kept, *added.fields]))
