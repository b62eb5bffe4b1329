"""Words and word n-grams of many documents at once, as NumPy arrays.

Tasks receive documents as Arrow batches. The functions here cut a batch into
pieces of a few megabytes and turn each piece into one array of 64-bit word
hashes with document offsets, so no Python code runs per word. A word is a
maximal run of bytes other than space and \\t \\n \\v \\f \\r.

All hashes are polynomials modulo 2**64 over fixed random codes, followed by a
mixing step. The polynomial of a slice comes from two prefix sums, so hashing
every n-gram costs the same for any n.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_BYTE_CODES = np.random.default_rng(20240304).integers(1, 1 << 63, 256).astype(np.uint64)
_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; the longest table so far is kept."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) <= 2 * BLOCK_BYTES:
            _tables[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every pair of bounds."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of blocks of about BLOCK_BYTES that never cut a word."""
    at = 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and not _IS_SPACE[data[end]]:
            ahead = np.flatnonzero(_IS_SPACE[data[end : end + BLOCK_BYTES]])
            end += int(ahead[0]) if len(ahead) else BLOCK_BYTES
        yield at, min(end, len(data))
        at = end


class Words:
    """Words of a list of texts.

    hashes: one 64-bit hash per word; offsets: text i holds the words
    offsets[i] to offsets[i + 1]. With `prefixes`, `prefix_hashes[n]` holds the
    hash of each word's first n bytes (of the whole word where it is shorter).
    With `strip`, those bytes are left out at both ends of each word, for both
    kinds of hash; a word of nothing else keeps its bytes."""

    def __init__(self, texts: list[bytes], prefixes: tuple[int, ...] = (), strip: bytes = b""):
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        text_starts = np.concatenate(([0], np.cumsum(lengths)))
        dropped = np.isin(np.arange(256), np.frombuffer(strip, np.uint8)) if strip else None
        found, hashes, parts = [], [], {n: [] for n in prefixes}
        for at, end in _blocks(data):
            block = data[at:end]
            edges = np.diff(np.concatenate(([True], _IS_SPACE[block], [True])).astype(np.int8))
            starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
            found.append(starts + at)
            if dropped is not None:
                starts, ends = _stripped(dropped[block], starts, ends)
            hashes.append(_slices(_BYTE_CODES[block], starts, ends))
            for n in prefixes:
                parts[n].append(_slices(_BYTE_CODES[block], starts, np.minimum(starts + n, ends)))
        self.hashes = _joined(hashes, np.uint64)
        self.prefix_hashes = {n: _joined(x, np.uint64) for n, x in parts.items()}
        self.offsets = np.searchsorted(_joined(found, np.int64), text_starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _stripped(drop: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word bounds without leading and trailing bytes marked in `drop`."""
    kept = np.flatnonzero(~drop)
    if not len(kept):
        return starts, ends
    first = kept[np.minimum(np.searchsorted(kept, starts), len(kept) - 1)]
    last = kept[np.maximum(np.searchsorted(kept, ends) - 1, 0)]
    some = (first >= starts) & (first < ends)
    return np.where(some, first, starts), np.where(some, last + 1, ends)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from every position; empty if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(count)
    return _slices(hashes, starts, starts + n)


def pieces(texts: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
    """Runs of a text or binary column that hold about PIECE_BYTES each (at least
    one row): start, end and texts. A null text comes as empty bytes."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + PIECE_BYTES, "right")))
        yield at, end, [x or b"" for x in texts.slice(at, end - at).cast(pa.binary()).to_pylist()]
        at = end


def per_text(function: Callable[[list[bytes]], np.ndarray], texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """Apply `function` to every piece of a column; it returns one value per text."""
    parts = [pa.array(function(values), kind) for _, _, values in pieces(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from.

    A null id has no fold and counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(True))
