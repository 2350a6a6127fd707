"""Utilities for vectorised text processing in Python inside Spark tasks.

A batch of texts is stored as a flat array of bytes, code points or word hashes, plus ``offsets``
such that text ``i`` spans ``offsets[i]:offsets[i + 1]``. Null texts are treated as empty.
"""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderbook.session import new_scratch_path
from ladderbook.sources.filesystem import FileSystem

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 1 << 20
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_contexts_with_library = weakref.WeakSet()


def configure_executors(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it without installing it.

    Also reduce the Arrow batch size unless the session already sets it, because the JVM and Python
    each hold several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    fs = FileSystem(spark, path)
    fs.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.absolute(path))
    _contexts_with_library.add(spark.sparkContext)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], dict],
    schema_ddl: str,
    text_col: str = "text",
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text_col`` as an Arrow UDF and return a struct column.

    ``func`` takes a slice of texts and returns a dict of columns matching ``schema_ddl``.
    """
    configure_executors(spark)
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        parts = (
            pa.record_batch(func(part), schema)
            for part in iter_slices(texts, slice_bytes)
        )
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        F.col(text_col).cast("string")
    )


def iter_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch at text boundaries, so memory use scales with ``slice_bytes`` or one text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    starts = flat_bytes(texts)[1][:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def flat_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a slice's bytes, and its offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_values(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from flat values of any width; the inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a slice, decoding invalid UTF-8 as U+FFFD."""
    strings = [text.decode(errors="replace") for text in texts.to_pylist()]
    characters = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return characters, sizes_to_offsets([len(string) for string in strings])


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the offsets of consecutive segments with the given ``sizes``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element of the flat array belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` per segment, returning zero for empty segments."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def is_space(values: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (values == 32) | ((values >= 9) & (values <= 13))


def find_runs(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of equal nonzero values, split at text boundaries."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    in_run = values.astype(bool, copy=False)
    return (
        np.flatnonzero(is_boundary[:-1] & in_run),
        np.flatnonzero(is_boundary[1:] & in_run) + 1,
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's 64-bit word hashes and their offsets. ``lower`` lowercases ASCII only."""
    data, offsets = flat_bytes(texts)
    starts, ends = find_runs(~is_space(data), offsets)
    padded = data.tobytes() + bytes(8)
    padded = padded.lower() if lower else padded
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix_bits(sizes.astype(np.uint64))
    pending = slice(None)
    for pos in range(0, _LONG_WORD_BYTES, 8):
        block = (
            u64_view[starts[pending] + pos]
            & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - pos, 8)]
        )
        hashes[pending] = mix_bits(hashes[pending] ^ block)
        pending = np.flatnonzero(sizes > pos + 8)
        if not len(pending):
            break
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh64_intdigest(
            padded[starts[word_idx] : ends[word_idx]]
        )
    return hashes, np.searchsorted(starts, offsets)


def window_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all sliding windows of ``width`` words, and their offsets.

    A text with at least one word but fewer than ``width`` produces a single window.
    """
    sizes = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(sizes))
    padded = np.zeros(len(words) + width * (len(sizes) + 1), np.uint64)
    padded[concat_ranges(starts, sizes)] = words
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift - width]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return mix_bits(hashes[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
