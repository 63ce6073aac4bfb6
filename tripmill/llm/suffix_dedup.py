"""Remove repeated passages using a distributed suffix array and longest previous factors.

Suffixes are bucketed by an anchor (minimizer) that depends only on their first ``min_length``
bytes. Suffixes sharing a prefix of that length always land in the same bucket, so each bucket is a
small, independent suffix array. Three optimizations limit the number and size of buckets without
missing any matches:

* Anchors that occur only once cannot match, so their bytes are never read again.
* Segments are deduplicated by hash. Only the first is sorted; the rest are known duplicates.
* Buckets that are still oversized are split again using longer anchors. The longest anchor covers
  all ``min_length`` bytes, at which point all suffixes in a bucket are duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.corpus import broadcast_if_small, store, texts_by_id
from tripmill.llm.expressions import concat_bytes, let
from tripmill.llm.suffix_arrays import (
    REPEAT_SCHEMA,
    SEGMENT_SCHEMA,
    cut_segments,
    find_repeats,
)

MIN_LENGTH_BYTES = 200
BUCKET_SUFFIXES = 1 << 16

# Anchor length for each successive segmentation pass, as a fraction of the minimum match length.
ANCHOR_FRACTIONS = (0.5, 0.9, 1.0)


def _find_repeated_anchors(segments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return anchors that occur more than once, with ``extra_aggs`` computed over their segments."""
    occurrences = F.sum(1 + F.col("periodic").cast("int")).alias("occurrences")
    anchors = segments.groupBy("anchor").agg(occurrences, *extra_aggs)
    return store(anchors.filter("occurrences > 1").drop("occurrences"), "anchors")


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, min_length: int
) -> DataFrame:
    """Join segments to their source texts and extract each segment's bytes."""

    def extract_segments(text: Column) -> Column:
        def add_segment_text(segment: Column) -> Column:
            start = (segment.start - F.col("origin") + 1).cast("int")
            length = (segment.suffixes + min_length - 1).cast("int")
            return segment.withField("text", F.substring(text, start, length))

        return F.transform("segments", add_segment_text)

    segment = F.struct("start", "suffixes", "anchor", "bucket_suffixes")
    grouped = segments.groupBy("doc_id", "origin").agg(
        F.collect_list(segment).alias("segments")
    )
    joined = texts.join(grouped.hint("merge"), ["doc_id", "origin"])
    return joined.select("doc_id", F.inline(let(F.col("text"), extract_segments)))


def _find_repeated_suffixes(
    texts: DataFrame, min_length: int, keep_first: bool, bucket_suffixes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames covering all runs of suffixes whose first ``min_length`` bytes repeat."""
    texts = texts.withColumn("origin", F.lit(0).cast("long"))
    location = F.struct("doc_id", "start", "origin", "suffixes", "periodic")
    for fraction in ANCHOR_FRACTIONS:
        anchor_length = max(1, int(fraction * min_length))
        segment_fn = partial(cut_segments, min_length, anchor_length)
        segments = store(texts.mapInArrow(segment_fn, SEGMENT_SCHEMA), "segments")
        matched = store(
            segments.join(_find_repeated_anchors(segments), "anchor", "left_semi"),
            "shared",
        )

        by_content = matched.groupBy("anchor", "content")
        distinct = by_content.agg(
            F.min(location).alias("first"), F.count("*").alias("copies")
        )
        distinct = store(distinct, "distinct-segments")
        duplicates = matched.join(distinct.filter("copies > 1"), ["anchor", "content"])
        if keep_first:
            duplicates = duplicates.filter(location != F.col("first"))
        yield duplicates.select("doc_id", "start", "suffixes")

        deduplicated = distinct.select("anchor", "first.*")
        bucket_size = F.sum("suffixes").alias("bucket_suffixes")
        candidates = deduplicated.join(
            _find_repeated_anchors(deduplicated, bucket_size), "anchor"
        )
        candidates = store(
            _with_segment_bytes(candidates, texts, min_length), "rival-segments"
        )
        oversized = (F.col("bucket_suffixes") > bucket_suffixes) & F.lit(
            anchor_length < min_length
        )
        buckets = (
            candidates.filter(~oversized)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        search_fn = partial(find_repeats, min_length, keep_first)
        yield store(buckets.mapInArrow(search_fn, REPEAT_SCHEMA), "repeats")

        texts = candidates.filter(oversized).select(
            "doc_id", F.col("start").alias("origin"), "text"
        )
        if texts.isEmpty():
            return


def _merge_duplicate_spans(repeats: DataFrame, min_length: int) -> DataFrame:
    """Merge each document's overlapping or adjacent repeated byte ranges into sorted spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("end", F.col("start") + F.col("suffixes") + min_length - 1)
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    starts = F.concat(F.array(F.lit(0)), spans.end)
    return concat_bytes(
        F.zip_with(starts, F.concat(spans.start, F.array(F.length(text))), slice_text)
    )


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH_BYTES,
    keep_first: bool = True,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove repeated passages of at least ``min_length`` bytes.

    Returns one row per document with ``doc_id``, ``n_bytes``, the ``removed`` spans, ``kept_bytes``
    and ``text``. Spans have zero-based ``start`` and ``end`` byte offsets (end exclusive). ``text``
    is ``kept_bytes`` decoded as UTF-8, with U+FFFD wherever a removal split a character.

    A byte of the UTF-8 text is removed if it falls in a ``min_length``-byte substring that also
    occurs earlier, ordered by id and offset. If ``keep_first`` is false, the first occurrence is
    removed too. Matches are computed on the original input. They may overlap or occur within one
    document, but never cross document boundaries. Segments are treated as equal when their 64-bit
    anchor and content hashes both match; all other matches are found by comparing bytes.

    Texts are searched in full regardless of length, and null is treated as empty. Rows with a null
    id are dropped. Rows are first deduplicated by id, keeping the greatest text, so rows sharing an
    id do not count as repeats. Other columns are ignored, and an empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least one byte.")
    texts = texts_by_id(docs, id_col, text_col).withColumn(
        "text", F.col("text").cast("binary")
    )
    repeats = _find_repeated_suffixes(texts, min_length, keep_first, bucket_suffixes)
    spans = store(
        _merge_duplicate_spans(reduce(DataFrame.union, repeats), min_length),
        "removed-spans",
    )
    removed_spans = F.coalesce("removed", F.array())
    deduplicated = texts.join(broadcast_if_small(spans), "doc_id", "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        removed_spans.alias("removed"),
        let(F.col("text"), lambda text: _remove_spans(text, removed_spans)).alias(
            "kept_bytes"
        ),
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
