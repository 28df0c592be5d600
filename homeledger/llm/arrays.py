"""Moving between Arrow and NumPy inside tasks, in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the ``len(texts) + 1`` edges between them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def split_at_offsets(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The byte strings between neighbouring ``edges`` of ``data``, without copying it."""
    buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """The byte strings ``data[start:stop]``, which may overlap."""
    whole = data.tobytes()
    return pa.array(
        [whole[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The edges between consecutive runs of the given sizes, from 0 to their sum."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(edges: np.ndarray) -> np.ndarray:
    """For each position up to the last edge, the number of the run that it lies in."""
    return np.repeat(np.arange(len(edges) - 1), np.diff(edges))


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """True at the first row and wherever any column differs from the row before."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit values: the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def get_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list, or the bytes of each text. Null has size 0."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy().astype(np.int64)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type, width: int = 1
) -> np.ndarray:
    """Vectors as the rows of a matrix at least ``width`` wide. Shorter ones are filled up with zeros."""
    lengths = get_lengths(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut rows into consecutive slices that, without their last row, are smaller than ``limit``."""
    starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, limit: int
) -> Callable[[Column], Column]:
    """An Arrow UDF that hands ``function`` about ``limit`` bytes or list elements at a time.

    Workers outlive their jobs, so what a slice needed is handed back to the system straight away.
    """

    def by_slices(values: pa.Array) -> pa.Array:
        results = []
        for rows in slice_by_size(get_lengths(values), limit):
            results.append(function(values[rows]))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(by_slices, result_type)


def iter_shards(
    batches: Iterable[pa.RecordBatch], column: str, limit: int, key: str | None = None
) -> Iterator[pa.Table]:
    """Regroup a partition into tables of about ``limit`` bytes of ``column``, never inside a run of ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*held, batch])
        starts = np.array(
            [rows.start for rows in slice_by_size(get_lengths(table[column]), limit)]
        )
        if key:
            heads = np.flatnonzero(mark_run_starts(table[key].to_numpy()))
            starts = np.unique(heads[np.searchsorted(heads, starts, "right") - 1])
        for start, stop in zip(starts, starts[1:]):
            yield table.slice(start, stop - start)
        held = table.slice(starts[-1]).to_batches()
    if held:
        yield pa.Table.from_batches(held)
