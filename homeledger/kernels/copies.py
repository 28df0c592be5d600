"""Row deduplication within Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def thin_copies(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch independently on ``keys``, keeping the first row per key."""
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )["row_min"]
        yield batch.take(first_indices.combine_chunks())
