"""Exact substring deduplication with suffix arrays, following Lee et al., "Deduplicating Training Data" (2022).

A byte is a duplicate if it lies in a window (200 bytes by default) that also occurs at another position.

1. Anchor hashes filter out text that cannot be duplicated. The remaining text is grouped into passages.
2. Passages are partitioned into small shards, with similar passages colocated. Each shard finds its internal
   duplicates using suffix and LCP arrays, then exports each distinct window once, grouped into segments.
3. Segments from different shards that share an anchor are indexed in a merged suffix array. Binary search
   on that array resolves the windows that were unique within their own shard.

Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm.anchors import find_segments
from homeledger.llm.arrays import (
    sizes_to_offsets,
    extract_byte_ranges,
    flatten_to_bytes,
    offsets_to_run_ids,
    mark_run_starts,
    iter_shards,
    get_lengths,
    sliced_udf,
)
from homeledger.llm.frames import (
    ROW_KEY,
    ScratchTables,
    aggregate_by_key,
    row_key,
    scratch_tables,
    estimate_task_count,
    join_results,
)
from homeledger.llm.suffix_array import SuffixArray
from homeledger.runtime import Checkpoint, checkpoint

_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_SEGMENTS_TYPE = "array<struct<first: int, stop: int, anchor: bigint, times: int>>"
_PASSAGES_SCHEMA = "row_id bigint, row_tag bigint, start bigint, bytes binary, anchor bigint, times bigint"
_FINDINGS_SCHEMA = "row_id bigint, row_tag bigint, start bigint, stop bigint, shard bigint, anchor bigint, open boolean, bytes binary"
_SCAN_BATCH_BYTES = 2 << 20
_MAX_PASSAGE_LENGTH = 1 << 16
_MAX_COLOCATED_COPIES = 64
_SHARDS_PER_TASK = 16


def _segment_text(text: Column, window: int) -> Column:
    def segment_batch(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        segments = find_segments(data, offsets, window)
        first, stop = (
            (pos - offsets[segments.text]).astype(np.int32)
            for pos in (segments.first, segments.stop)
        )
        fields = {
            "first": first,
            "stop": stop,
            "anchor": segments.anchor,
            "times": segments.times.astype(np.int32),
        }
        list_offsets = sizes_to_offsets(
            np.bincount(segments.text, minlength=len(texts))
        )
        return pa.ListArray.from_arrays(
            list_offsets, pa.record_batch(fields).to_struct_array()
        )

    return sliced_udf(segment_batch, _SEGMENTS_TYPE, _SCAN_BATCH_BYTES)(text)


def _find_candidate_segments(
    texts_df: DataFrame, window: int, scratch: ScratchTables
) -> Checkpoint:
    """Collect each text's sorted ``segments`` whose anchor occurs more than once in the corpus."""
    segmented_df = scratch.save(
        texts_df.select(
            *ROW_KEY, _segment_text(F.col("text"), window).alias("segments")
        )
    ).frame
    segments_df = segmented_df.select(*ROW_KEY, F.inline("segments"))
    duplicate_anchors_df = aggregate_by_key(
        segments_df, ["anchor"], F.sum("times").alias("times")
    ).filter("times > 1")
    sorted_segments = F.sort_array(
        F.collect_set(F.struct("first", "stop", "anchor", "times"))
    ).alias("segments")
    candidates = (
        segments_df.drop("times").join(duplicate_anchors_df, "anchor").groupBy(*ROW_KEY)
    )
    return scratch.save(
        candidates.agg(sorted_segments, F.expr("sum(stop - first) AS windows")),
        windows=F.sum("windows"),
    )


def _build_passages(texts: pa.Table, window: int) -> pa.Table:
    """Merge adjacent segments into passages, each with its minimum anchor and that anchor's occurrence count."""
    data, offsets = flatten_to_bytes(texts["text"])
    segments = texts["segments"].combine_chunks()
    text_idx = offsets_to_run_ids(sizes_to_offsets(get_lengths(segments)))
    first, stop, anchor, counts = (
        field.to_numpy().astype(np.int64) for field in segments.flatten().flatten()
    )
    is_run_start = mark_run_starts(text_idx, first // _MAX_PASSAGE_LENGTH)
    is_run_start[1:] |= first[1:] != stop[:-1]
    run_starts = np.flatnonzero(is_run_start)
    min_anchor_idx = np.lexsort((anchor, np.cumsum(is_run_start)))[run_starts]
    base = offsets[text_idx[run_starts]]
    ends = np.maximum.reduceat(stop, run_starts) + window - 1
    passages = {
        "start": first[run_starts],
        "bytes": extract_byte_ranges(data, base + first[run_starts], base + ends),
    }
    keys = {name: texts[name].take(text_idx[run_starts]) for name in ROW_KEY}
    return pa.table(
        keys
        | passages
        | {"anchor": anchor[min_anchor_idx], "times": counts[min_anchor_idx]}
    )


def _find_covered_ranges(
    mask: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and covered byte range for each run of windows that ``mask`` selects within a text."""
    continues_run = np.concatenate([[False], mask[1:] & mask[:-1], [False]])
    continues_run[offsets] = False
    first = np.flatnonzero(mask & ~continues_run[:-1])
    last = np.flatnonzero(mask & ~continues_run[1:])
    text_idx = np.searchsorted(offsets, first, "right") - 1
    return text_idx, first - offsets[text_idx], last + window - offsets[text_idx]


def _search_shard(passages: pa.Table, shard_id: int, window: int) -> pa.Table:
    """Return the duplicate spans within a shard (with null ``bytes``) and the segments it exports.

    Segments are trimmed to the first occurrence of each window. A segment is ``open`` if any of its windows
    is unique within the shard.
    """
    data, offsets = flatten_to_bytes(passages["bytes"])
    is_duplicate, is_first = SuffixArray(data, offsets, window).repeats()

    def to_document_spans(
        passage_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> dict:
        passage_start = passages["start"].to_numpy()[passage_idx]
        keys = {name: passages[name].take(passage_idx) for name in ROW_KEY}
        return keys | {"start": passage_start + start, "stop": passage_start + stop}

    segments = find_segments(data, offsets, window)
    segment_idx, start, stop = _find_covered_ranges(is_first, segments.first, window)
    passage_idx, start, stop = (
        segments.text[segment_idx],
        segments.first[segment_idx] + start,
        segments.first[segment_idx] + stop,
    )
    unique_prefix_sum = sizes_to_offsets(~is_duplicate)
    exported = to_document_spans(
        passage_idx, start - offsets[passage_idx], stop - offsets[passage_idx]
    ) | {
        "shard": np.full(len(segment_idx), shard_id),
        "anchor": segments.anchor[segment_idx],
        "open": unique_prefix_sum[stop - window + 1] > unique_prefix_sum[start],
        "bytes": extract_byte_ranges(data, start, stop),
    }
    spans = to_document_spans(*_find_covered_ranges(is_duplicate, offsets, window))
    return pa.concat_tables(
        [pa.table(exported), pa.table(spans)], promote_options="default"
    )


def _search_shards(
    texts_df: DataFrame, candidates: Checkpoint, window: int, shard_bytes: int
) -> DataFrame:
    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_shards(batches, "text", _SCAN_BATCH_BYTES):
            yield from _build_passages(chunk, window).to_batches()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in enumerate(
            iter_shards(batches, "bytes", shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield from _search_shard(shard, shard_id, window).to_batches()

    passages_df = texts_df.join(candidates.frame.drop("windows"), ROW_KEY).mapInArrow(
        extract_passages, _PASSAGES_SCHEMA
    )
    num_tasks = estimate_task_count(
        texts_df.sparkSession,
        candidates.measured["windows"] or 0,
        _SHARDS_PER_TASK * shard_bytes,
    )
    salt = F.pmod(
        F.xxhash64(*ROW_KEY, "start"), F.ceil(F.col("times") / _MAX_COLOCATED_COPIES)
    )
    sharded_df = passages_df.repartition(
        num_tasks, "anchor", salt
    ).sortWithinPartitions("anchor")
    return sharded_df.mapInArrow(search_partition, _FINDINGS_SCHEMA)


def _find_cross_shard_segments(segments_df: DataFrame) -> DataFrame:
    """Return segments whose anchor is in multiple shards and open in at least one, with its ``load`` in bytes."""
    is_cross_shard = F.expr("max(open) AND min(shard) != max(shard) AS contested")
    anchors_df = aggregate_by_key(
        segments_df, ["anchor"], is_cross_shard, F.expr("sum(stop - start) AS load")
    )
    return segments_df.join(anchors_df.filter("contested").drop("contested"), "anchor")


def _explode_windows(segments_df: DataFrame, window: int) -> DataFrame:
    """Explode segments into one row per window, anchored by a hash of all its bytes, to spread skewed anchors."""
    exploded_df = segments_df.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.length("bytes") - window))
    )
    start = F.col("start") + F.col("shift")
    window_bytes = F.expr(f"substring(bytes, shift + 1, {window})")
    windows_df = exploded_df.withColumns(
        {"start": start, "stop": start + window, "bytes": window_bytes}
    )
    return windows_df.withColumn("anchor", F.xxhash64("bytes")).drop("shift", "load")


def _search_merged(segments: pa.Table, window: int) -> pa.Table:
    """Return the ranges of open segments that are duplicated in ``segments``, weighting each row by ``copies``."""
    data, offsets = flatten_to_bytes(segments["bytes"])
    is_open, copies = (
        np.repeat(segments[name].to_numpy(), np.diff(offsets))
        for name in ("open", "copies")
    )
    segment_idx, low, high = _find_covered_ranges(
        SuffixArray(data, offsets, window).occurrences(is_open, copies) > 1,
        offsets,
        window,
    )
    return pa.table(
        {"digest": segments["digest"].take(segment_idx), "low": low, "high": high}
    )


def _search_across_shards(
    exported_df: DataFrame, window: int, shard_bytes: int, scratch: ScratchTables
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "bytes", shard_bytes, key="anchor"):
            yield from _search_merged(shard, window).to_batches()

    is_skewed = F.col("load") > 2 * shard_bytes
    cross_shard = scratch.save(
        _find_cross_shard_segments(exported_df),
        bytes=F.expr("sum(stop - start)"),
        crowded=F.count_if(is_skewed),
    )
    segments_df = cross_shard.frame.filter(~is_skewed)
    if cross_shard.measured["crowded"]:
        exploded_df = _find_cross_shard_segments(
            _explode_windows(cross_shard.frame.filter(is_skewed), window)
        )
        segments_df = segments_df.unionByName(scratch.save(exploded_df).frame)

    digest = F.unhex(F.sha2("bytes", 256))
    distinct_df = segments_df.groupBy("anchor", "bytes").agg(
        F.count("*").alias("copies"), F.max("open").alias("open")
    )
    num_tasks = estimate_task_count(
        exported_df.sparkSession,
        cross_shard.measured["bytes"] or 0,
        _SHARDS_PER_TASK * shard_bytes,
    )
    merged_df = (
        distinct_df.repartition(num_tasks, "anchor")
        .sortWithinPartitions("anchor")
        .withColumn("digest", digest)
    )
    ranges_df = merged_df.mapInArrow(
        search_partition, "digest binary, low bigint, high bigint"
    )
    locations_df = segments_df.filter("open").select(
        *ROW_KEY, "start", digest.alias("digest")
    )
    return locations_df.join(ranges_df, "digest").selectExpr(
        *ROW_KEY, "start + low AS start", "start + high AS stop"
    )


def _merge_spans(lists: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each sorted list."""
    text_idx = offsets_to_run_ids(sizes_to_offsets(get_lengths(lists)))
    start, stop = (field.to_numpy() for field in lists.flatten().flatten())
    running_max_stop = np.maximum.accumulate(text_idx << 32 | stop)
    run_starts = np.flatnonzero(
        np.append(True, (text_idx << 32 | start)[1:] > running_max_stop[:-1])
    )
    merged = pa.record_batch(
        {"start": start[run_starts], "stop": np.maximum.reduceat(stop, run_starts)}
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_idx[run_starts], minlength=len(lists))),
        merged.to_struct_array(),
    )


def mark_repeats(
    documents: DataFrame, window: int = 200, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Add a ``spans`` column of duplicated UTF-8 byte ranges to ``documents`` (``doc_id``, ``text``).

    Spans are maximal, sorted, half-open ranges ``[start, stop)``. Every occurrence is marked, including
    overlapping ones and those within one document; windows never cross document boundaries. Null texts and
    texts shorter than a window have no spans. Each row is a separate document regardless of its id, even a
    null one, so identical rows count as duplicates of each other. All rows and columns are preserved, but
    an existing ``spans`` column is replaced. A task holds suffix arrays for about ``shard_bytes`` of text
    at a time, regardless of text length or frequency.
    """
    key = row_key("doc_id", "text")
    texts_df = documents.select(
        *key, F.col("text").cast("binary").alias("text")
    ).filter(F.length("text") >= window)
    with scratch_tables(documents.sparkSession) as scratch:
        findings_df = scratch.save(
            _search_shards(
                texts_df,
                _find_candidate_segments(texts_df, window, scratch),
                window,
                shard_bytes,
            )
        ).frame
        within_shard_df = findings_df.filter("shard IS NULL").select(
            *ROW_KEY, "start", "stop"
        )
        cross_shard_df = _search_across_shards(
            findings_df.filter("shard IS NOT NULL"), window, shard_bytes, scratch
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias(
            "spans"
        )
        unmerged_df = (
            within_shard_df.unionByName(cross_shard_df)
            .groupBy(*ROW_KEY)
            .agg(sorted_spans)
        )
        merge_udf = sliced_udf(_merge_spans, _SPANS_TYPE, _SCAN_BATCH_BYTES)
        spans_df = checkpoint(
            unmerged_df.withColumn("spans", merge_udf(F.col("spans")))
        ).frame
    return join_results(documents, key, spans_df).withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Concatenate the bytes of ``text`` outside ``spans``, or return null for a null text.

    A span can start or end inside a multibyte character. With ``whole_characters``, the rest of that
    character is also removed so that the result is valid UTF-8.
    """

    def strip_spans(data: bytes, row_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in row_spans for field in ("start", "stop")),
            len(data),
        ]
        parts = [data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = zip(texts, lists.to_pylist())
        return pa.array(
            (
                strip_spans(data.as_py(), row_spans) if row_spans else None
                for data, row_spans in rows
            ),
            pa.binary(),
        )

    data = text.cast("binary")
    return F.coalesce(strip_spans_udf(F.when(F.size(spans) > 0, data), spans), data)


def remove_repeats(documents: DataFrame, window: int = 200) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text`` and drop documents that become empty.

    Documents without duplicate spans, including null and empty ones, are unchanged, as are all other columns.
    """
    passthrough = F.struct("*").withField("text", F.lit("")).alias("rest")
    marked_df = mark_repeats(documents.select("doc_id", "text", passthrough), window)
    text = remove_spans(F.col("text"), F.col("spans"), whole_characters=True).cast(
        "string"
    )
    retained_text = F.filter(
        F.array(text), lambda x: (F.size("spans") == 0) | (x != "")
    )
    deduplicated_df = marked_df.select("rest", F.explode(retained_text).alias("text"))
    return deduplicated_df.select(
        F.col("rest").withField("text", F.col("text")).alias("document")
    ).select("document.*")
