"""Exact, byte-level substring deduplication across a corpus.

A corpus-wide suffix array cannot be distributed, so the corpus is partitioned first:

1. A window's anchor is its minimizer, the substring with the smallest hash, so equal windows have
   equal anchors. Consecutive windows that share an anchor form a segment. Only hashes are shuffled
   to find repeated anchors, and identical segments are deduplicated.
2. If an anchor has several distinct segments, their bytes are bucketed by anchor. Each shard of a
   bucket gets a Burrows-Wheeler transform, the transforms are merged by interleave refinement,
   and the intervals with a long common prefix identify the repeated windows.
3. Segments of skewed anchors (hot keys), such as those at boilerplate boundaries, are processed
   recursively with longer anchors. This terminates because a window-length anchor has one segment.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm import bwt
from starwright.llm.hashing import chain, sliding_uint64, hash_windows
from starwright.llm.ragged import Ragged, concat_ranges, mark_run_starts
from starwright.llm.tasks import ROW_KEY, Workspace, map_slices, row_key
from starwright.operators.joins import prepare_for_skew_join

# Target bucket size. A bucket may exceed it by the segment bytes of its most frequent anchor.
BUCKET_BYTES = 128 * 1024
# Number of shards that texts are hashed into. Each shard has its own BWT in every bucket.
SHARDS = 2

_SEGMENT_KEY = ["anchor", "digest"]
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, crowd: int = 2000
) -> DataFrame:
    """Remove from each `text` all bytes covered by a repeated substring of `window` bytes.

    All occurrences are removed, including the first; they may overlap or be in the same text.
    Returns the columns of `docs` plus the maximal removed `spans` (byte offsets, end exclusive) and
    the `kept` bytes, replacing existing columns with those names. Anchors with more than `crowd`
    segments are partitioned further, which bounds task memory without affecting the result.

    Null text is treated as empty, and text shorter than the window is unchanged. Returns one row per
    input row, including rows with a null id. Duplicate rows count as repeats of each other, and empty
    input gives empty output. Long texts are searched in segments like any other, but need about
    50 times their size in task memory.
    """
    if window < 8:
        raise ValueError("the window must be at least eight bytes long")
    spark = docs.sparkSession
    keyed = docs.select(*row_key(), F.struct("*").alias("doc"))
    text = F.coalesce("doc.text", F.lit("")).cast("binary")
    anchor_sizes = sorted(
        {max(size, 8) for size in (window // 3, window * 7 // 8, window)}
    )
    with Workspace(spark, "repeats-steps") as scratch:
        texts = keyed.select(*ROW_KEY, text.alias("text"))
        repeated_spans = _find_repeated_spans(
            texts, window, anchor_sizes, crowd, scratch
        )
        repeated_spans = Workspace(spark, "repeats").materialize(repeated_spans)

    no_repeats = F.col("spans").isNull()
    cleaned = F.arrow_udf(_remove_spans, f"spans {_SPANS_SCHEMA}, kept binary")(
        F.when(~no_repeats, text), "spans"
    )
    joined = keyed.join(
        repeated_spans.hint("shuffle_hash"), ROW_KEY, "left"
    ).withColumn("cut", cleaned)
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in ("spans", "kept")
    ]
    return joined.select(
        *(F.col("doc")[name].alias(name) for name in passthrough_columns),
        "cut.spans",
        F.when(no_repeats, text).otherwise(F.col("cut.kept")).alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    crowd: int,
    scratch: Workspace,
) -> DataFrame:
    """Return the repeated `spans` of each text that has any. Spans may overlap."""
    segments = _find_shared_anchor_segments(texts, window, anchor_sizes[0], scratch)
    distinct_segments = segments.groupBy(*_SEGMENT_KEY, "varied", "uses").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*ROW_KEY, "start", "end")).alias("example"),
    )
    # Null spans mean that the entire segment is repeated.
    null_spans = F.lit(None).cast(_SPANS_SCHEMA).alias("spans")
    repeats = distinct_segments.filter("copies > 1").select(*_SEGMENT_KEY, null_spans)

    if anchor_sizes[0] < window:
        variants = scratch.materialize(
            _with_segment_text(distinct_segments.filter("varied"), texts)
        )
        is_skewed = F.col("uses") > crowd
        has_skew, total_bytes = variants.agg(
            F.bool_or(is_skewed), F.sum(F.when(~is_skewed, F.length("text")))
        ).first()
        repeats = repeats.union(
            _search_buckets(variants.filter(~is_skewed), total_bytes or 0, window)
        )
        if has_skew:
            skewed_texts = (
                variants.filter(is_skewed)
                .select(*_SEGMENT_KEY, "text")
                .toDF(*ROW_KEY, "text")
            )
            skewed_repeats = _find_repeated_spans(
                skewed_texts, window, anchor_sizes[1:], crowd, scratch
            )
            repeats = repeats.union(skewed_repeats)

    full_span = F.array(
        F.struct(F.lit(0).alias("start"), (F.col("end") - F.col("start")).alias("end"))
    )
    segment_spans = segments.join(repeats, _SEGMENT_KEY).select(
        *ROW_KEY, "start", F.explode(F.coalesce("spans", full_span)).alias("span")
    )
    span = F.struct(
        *(
            (F.col("start") + F.col("span")[field]).alias(field)
            for field in ("start", "end")
        )
    )
    return segment_spans.groupBy(*ROW_KEY).agg(F.collect_set(span).alias("spans"))


def _find_shared_anchor_segments(
    texts: DataFrame, window: int, anchor_size: int, scratch: Workspace
) -> DataFrame:
    """Return segments that share an anchor, with their count (`uses`) and whether they differ (`varied`)."""
    key_ddl = texts.select(*ROW_KEY).schema.toDDL()
    schema = f"{key_ddl}, start int, end int, anchor long, digest long"
    segmented = map_slices(
        texts,
        partial(_split_into_segments, window=window, anchor_size=anchor_size),
        schema,
    )
    with Workspace(texts.sparkSession, "repeats-segments") as segment_scratch:
        segments = segment_scratch.materialize(segmented)
        anchors = segments.groupBy("anchor").agg(
            F.count("*").alias("uses"),
            (F.min("digest") < F.max("digest")).alias("varied"),
        )
        shared_anchors = prepare_for_skew_join(anchors.filter("uses > 1")).hint(
            "shuffle_hash"
        )
        return scratch.materialize(segments.join(shared_anchors, "anchor"))


def _split_into_segments(
    batch: pa.RecordBatch, window: int, anchor_size: int
) -> pa.RecordBatch:
    texts = Ragged.of_bytes(batch["text"])
    hashes = hash_windows(sliding_uint64(texts.values), anchor_size - 7, stride=8)
    windows = concat_ranges(texts.offsets[:-1], np.maximum(texts.sizes - window + 1, 0))
    anchors = _find_minimizers(hashes, window - anchor_size + 1)[windows]
    is_start = mark_run_starts(anchors)
    starts = windows[is_start]
    ends = windows[np.roll(is_start, -1)] + window
    anchors = anchors[is_start]
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    digests = (ends - starts).view(np.uint64)
    for offset in range(0, 2 * window - anchor_size, anchor_size):
        digests = chain(
            digests, hashes[np.minimum(starts + offset, ends - anchor_size)]
        )

    # A run of one character (e.g. dashes) repeats a segment at every byte. Merge later copies into the second.
    is_new = mark_run_starts(digests) | mark_run_starts(row_indices)
    keep_mask = is_new | np.roll(is_new, 1)
    row_offsets = texts.offsets[row_indices[keep_mask]]
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices[keep_mask]) for name in ROW_KEY},
            "start": (starts[keep_mask] - row_offsets).astype(np.int32),
            "end": (ends[np.roll(keep_mask, -1)] - row_offsets).astype(np.int32),
            "anchor": hashes[anchors[keep_mask]].view(np.int64),
            "digest": digests[keep_mask].view(np.int64),
        }
    )


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes, by the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each segment's `text` and `shard` from its `example` occurrence, reading each text once."""

    def extract_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        sources = Ragged.of_bytes(batch["text"])
        requested = batch["wanted"].flatten()
        row_offsets = np.repeat(
            sources.offsets[:-1], batch["wanted"].value_lengths().to_numpy()
        )
        starts = requested.field("start").to_numpy()
        ends = requested.field("end").to_numpy()
        data = sources.values[concat_ranges(row_offsets + starts, ends - starts)]
        columns = {
            name: requested.field(name) for name in (*_SEGMENT_KEY, "uses", "shard")
        }
        return pa.record_batch(
            columns | {"text": Ragged.of_sizes(data, ends - starts).to_binary()}
        )

    shard = F.pmod(F.hash(*ROW_KEY), F.lit(SHARDS)).alias("shard")
    request = F.struct(*_SEGMENT_KEY, "uses", shard, "start", "end")
    requests = segments.select("*", "example.*").groupBy(*ROW_KEY)
    requests = requests.agg(F.collect_list(request).alias("wanted")).hint(
        "shuffle_hash"
    )
    joined = texts.join(requests, ROW_KEY).select("text", "wanted")
    schema = "anchor long, digest long, uses long, shard int, text binary"
    # Duplicate input rows match the same request, so deduplicate the output.
    return map_slices(joined, extract_segments, schema).distinct()


def _search_buckets(variants: DataFrame, total_bytes: int, window: int) -> DataFrame:
    """Find the `spans` of each segment that also occur in another segment."""

    def search_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard").combine_chunks()
        texts = table["text"].chunk(0)
        text_bytes = Ragged.of_bytes(texts)
        bounds = [
            *np.flatnonzero(mark_run_starts(table["shard"].to_numpy())),
            len(texts),
        ]
        transforms = [
            bwt.transform(Ragged.of_bytes(texts[start:end]), text_bytes.offsets[start])
            for start, end in pairwise(bounds)
        ]
        starts = bwt.merge_transforms(transforms, window).repeated(window)
        spans = _mask_to_spans(
            text_bytes, _build_coverage_mask(text_bytes, starts, starts + window)
        )
        return table.select(_SEGMENT_KEY).append_column("spans", spans)

    bucket = F.pmod(F.xxhash64("anchor"), F.lit(total_bytes // BUCKET_BYTES + 1)).alias(
        "bucket"
    )
    buckets = variants.select(bucket, *_SEGMENT_KEY, "shard", "text").groupBy("bucket")
    segment_spans = buckets.applyInArrow(
        search_bucket, f"anchor long, digest long, spans {_SPANS_SCHEMA}"
    )
    return segment_spans.filter(F.size("spans") > 0)


def _build_coverage_mask(
    texts: Ragged, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the bytes covered by any `[start, end)` interval."""
    size = len(texts.values) + 1
    deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    return np.cumsum(deltas[:-1]) > 0


def _mask_to_spans(texts: Ragged, covered: np.ndarray) -> pa.Array:
    is_boundary = np.append(mark_run_starts(covered), True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, ends = (
        bound[covered[boundaries[:-1]]] for bound in (boundaries[:-1], boundaries[1:])
    )
    offsets = np.searchsorted(starts, texts.offsets)
    row_offsets = np.repeat(texts.offsets[:-1], np.diff(offsets))
    relative_bounds = [
        (bound - row_offsets).astype(np.int32) for bound in (starts, ends)
    ]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Ragged.of_bytes(text)
    row_offsets = np.repeat(
        texts.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        row_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    covered = _build_coverage_mask(texts, starts, ends)
    keep_indices = np.flatnonzero(~covered)
    remaining = Ragged(
        texts.values[keep_indices], np.searchsorted(keep_indices, texts.offsets)
    ).to_binary()
    return pa.StructArray.from_arrays(
        [_mask_to_spans(texts, covered), remaining], ["spans", "kept"]
    )
