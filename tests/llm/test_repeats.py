"""Tests for suffix arrays and repeated passage detection against brute-force references."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeledger.llm import suffix_array
from homeledger.llm.anchors import find_segments
from homeledger.llm.arrays import flatten_to_bytes
from homeledger.llm.queries import read_corpus_table, repeated_passages
from homeledger.llm.repeats import mark_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    random_prose,
    with_colliding_columns,
)
from tests.support import rows

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), max_size=60
).map(b"".join)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def sliding_windows(data: bytes, window: int) -> list[bytes]:
    return [data[start : start + window] for start in range(len(data) - window + 1)]


def expected_repeated_spans(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(ngram) for data in encoded for ngram in sliding_windows(data, window)
    )
    spans = []
    for data in encoded:
        mask = bytearray(len(data))
        for start, ngram in enumerate(sliding_windows(data, window)):
            if counts[hash(ngram)] > 1:
                mask[start : start + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def assert_spans_match(marked_df, texts: list, window: int) -> None:
    actual = Counter(
        (row.text, tuple(map(tuple, row.spans))) for row in marked_df.collect()
    )
    assert actual == Counter(
        zip(texts, map(tuple, expected_repeated_spans(texts, window)))
    )


@HYPOTHESIS_SETTINGS
@given(SMALL_ALPHABET_BYTES, st.sampled_from([4, 16, 64]))
def test_suffix_order_and_lcp_array_match_brute_force(data, depth):
    padded = data + bytes(depth + 9)
    order, tied = suffix_array.sort_suffixes(
        np.frombuffer(padded, np.uint8), len(data) + 1, depth
    )
    prefixes = [padded[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(data) + 1)) and prefixes == sorted(prefixes)
    lcp = suffix_array.compute_lcp_array(
        np.frombuffer(padded, np.uint8), order, tied, depth
    )
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=4), st.sampled_from([1, 5, 20])
)
def test_lcp_and_binary_search_window_counts_match_brute_force(texts, window):
    data, offsets = flatten_to_bytes(pa.array(texts))
    counts = Counter(ngram for text in texts for ngram in sliding_windows(text, window))
    expected = np.zeros(len(data), int)
    for offset, text in zip(offsets, texts):
        for start, ngram in enumerate(sliding_windows(text, window), offset):
            expected[start] = counts[ngram]
    index = suffix_array.SuffixArray(data, offsets, window)
    is_repeated, is_first = index.repeats()
    assert (is_repeated == (expected > 1)).all() and is_first.sum() == len(counts)
    assert (
        index.occurrences(np.ones(len(data), bool), np.ones(len(data), int)) == expected
    ).all()


def test_sorts_shard_too_large_for_packed_keys():
    data = np.random.default_rng(1).integers(0, 256, 1 << 21, np.uint8)
    data[-300:] = data[:300]
    is_repeated, _ = suffix_array.SuffixArray(
        data, np.array([0, len(data)]), 200
    ).repeats()
    assert np.flatnonzero(is_repeated).tolist() == [
        *range(101),
        *range(len(data) - 300, len(data) - 199),
    ]


@pytest.mark.parametrize("window", [1, 9, 200])
def test_duplicate_windows_share_an_anchor_counted_at_least_twice(window):
    base = random_prose(random.Random(1), 12_000).encode()
    texts = [base, b"", base[31_000:34_000], b"ab" * 150, base[:window], b"z" * 9000]
    data, offsets = flatten_to_bytes(pa.array(texts))
    segments = find_segments(data, offsets, window)
    anchors_by_ngram = {}
    anchor_counts = Counter()
    raw_bytes = data.tobytes()
    for _, first, stop, anchor, count in zip(*segments):
        anchor_counts[anchor] += count
        for start in range(first, stop):
            anchors_by_ngram.setdefault(raw_bytes[start : start + window], []).append(
                anchor
            )
    expected = Counter(
        ngram for text in texts for ngram in sliding_windows(text, window)
    )
    assert {
        ngram: len(anchors) for ngram, anchors in anchors_by_ngram.items()
    } == expected
    assert all(
        len(set(anchors)) == 1 and anchor_counts[anchors[0]] >= min(len(anchors), 2)
        for anchors in anchors_by_ngram.values()
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(200, 1 << 19), (200, 700), (16, 300)]
)
def test_finds_repeats_within_and_across_shards(spark, window, shard_bytes):
    rng = random.Random(window)
    source = random_prose(rng, 2000)
    shared_passage = random_prose(rng, 45)
    excerpts = [
        source[start : start + rng.randrange(150, 700)]
        for start in rng.sample(range(len(source)), 40)
    ]
    texts = [
        f"{random_prose(rng, 9)} {excerpt}|{random_prose(rng, 20)}"
        for excerpt in excerpts + [shared_passage] * 40
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x" * window,
        "y" * (window + 1),
        "ab " * 2000,
        shared_passage[:120],
        shared_passage[120:],
    ]
    assert_spans_match(
        mark_repeats(make_documents(spark, texts), window, shard_bytes), texts, window
    )


def test_handles_long_texts_duplicate_rows_null_ids_and_colliding_columns(spark):
    rng = random.Random(3)
    long_text = random_prose(rng, 60_000)
    duplicate_text = random_prose(rng, 50)
    other_text = random_prose(rng, 50)
    texts = [
        long_text + long_text[1000:150_000],
        duplicate_text,
        duplicate_text,
        other_text,
        random_prose(rng, 50),
        other_text[:250],
        None,
    ]
    marked_df = mark_repeats(
        with_colliding_columns(
            make_documents(spark, texts, [0, 1, 1, 1, None, None, 2])
        )
    )
    assert_spans_match(marked_df, texts, 200)
    assert_colliding_columns_preserved(marked_df, "spans")


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = random_prose(random.Random(4), 50)
    texts = [
        f"one é{passage}é end",
        f"two ©{passage}è stop",
        passage,
        "",
        None,
        "short",
    ]
    cleaned_df = remove_repeats(with_colliding_columns(make_documents(spark, texts)))
    assert rows(cleaned_df, "doc_id", "text") == [
        (0, "one  end"),
        (1, "two  stop"),
        (3, ""),
        (4, None),
        (5, "short"),
    ]
    assert_colliding_columns_preserved(cleaned_df)


def test_empty_input_has_no_repeats(spark):
    assert mark_repeats(make_documents(spark, [])).collect() == []


def test_repeated_passages_match_brute_force_on_sample_corpus(spark, sample_dir):
    doc_ids, texts = zip(
        *rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected = []
    for doc_id, text, spans in zip(doc_ids, texts, expected_repeated_spans(texts, 200)):
        data = (text or "").encode()
        bounds = [0, *(offset for span in spans for offset in span), len(data)]
        cleaned_bytes = b"".join(
            data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(cleaned_bytes),
                len(spans),
                hashlib.sha256(cleaned_bytes).hexdigest(),
            )
        )
    assert rows(repeated_passages(spark, sample_dir)) == expected
