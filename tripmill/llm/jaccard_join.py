"""Exact Jaccard similarity self-join on word shingles, with near-duplicate clustering.

Pairs pass through four filters of increasing cost, none of which has false negatives:

1. Prefix filter: both documents share a *bucket*, the documents in one size band that have a given
   shingle among their rarest. Size bands alone would leave a quadratic number of pairs.
2. Positional filter: both sets have enough shingles remaining from that shingle onward. Buckets
   are compared in tiles of bounded size.
3. Bitmap filter: the Hamming distance between their bitmap signatures allows enough overlap.
4. Verification: the intersection of their sorted shingle arrays is large enough.

A shingle set contains a text's distinct n-grams of ``width`` words. Words are split on ASCII
whitespace with A to Z lowercased, and shingles are compared by 64-bit hash. A shorter text forms a
single shingle. A null or blank text has no shingles and matches nothing. Texts are never truncated,
and the threshold is inclusive. Documents with a null id are skipped, and for duplicate ids the
maximum text is used. Other columns are ignored, and an empty input yields no rows.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm import shingles
from tripmill.llm.components import connected_components, with_components
from tripmill.llm.corpus import (
    broadcast_if_small,
    filter_by_ids,
    store,
    texts_by_id,
    exclude_ids,
)
from tripmill.llm.vector_sums import sum_over_partitions

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_DOCUMENTS = 2048

# A band spans this many factors of the threshold, so a third of the sets also probe the band below.
BAND_SPAN = 3

# Number of rarer buckets tracked per tile member, used to skip pairs compared in another bucket.
MAX_TRACKED_BUCKETS = 8


def _fold_bitmap(bitmap: Column, num_words: Column) -> Column:
    """XOR-fold a bitmap into the equivalent signature of ``num_words`` 64-bit words."""

    def fold_word(word_idx: Column) -> Column:
        indices = F.sequence(word_idx, F.size(bitmap) - 1, num_words)
        zero = F.lit(0).cast("long")
        return F.aggregate(indices, zero, lambda acc, i: acc.bitwiseXOR(bitmap[i]))

    folded = F.transform(F.sequence(F.lit(0), num_words - 1), fold_word)
    return F.when(F.size(bitmap) == num_words, bitmap).otherwise(folded)


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two bitmap signatures, folded to the same width.

    Shared shingles cancel out, so this is a lower bound on the size of the symmetric difference.
    """
    num_words = F.least(F.size(left), F.size(right))
    differences = F.zip_with(
        _fold_bitmap(left, num_words),
        _fold_bitmap(right, num_words),
        lambda a, b: a.bitwiseXOR(b),
    )
    return F.aggregate(differences, F.lit(0), lambda acc, word: acc + F.bit_count(word))


def _rename_for_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    renames = {"doc_id": f"{side}_id"} | {
        column: f"{side}_{column}" for column in columns
    }
    return df.withColumnsRenamed(renames)


def _join_pair_documents(
    pairs: DataFrame, documents: DataFrame, *columns: str
) -> DataFrame:
    """Join the given columns of both documents onto each pair.

    The left side holds the hubs and is joined last. By then the rows have their full width, so
    Spark splits a hub's skewed partition based on its actual size.
    """
    for side in ("right", "left"):
        side_docs = _rename_for_side(
            documents.select("doc_id", *columns), side, *columns
        )
        pairs = pairs.join(side_docs, f"{side}_id")
    return pairs


class JaccardJoin:
    """Jaccard self-join of a corpus. Construction scans texts twice and materializes buckets."""

    def __init__(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        width: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        tile_documents: int = TILE_DOCUMENTS,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1."
            )
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._tile_documents = tile_documents
        self._texts = texts_by_id(docs, id_col, text_col)
        self._signatures = self._sign()
        self._copies = self._find_copies()
        self._members = self._fill_buckets()

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` for each document.

        ``class_id`` is the minimum id among documents with an identical shingle set.
        """
        return self._label(self._copies).withColumnRenamed("component_id", "class_id")

    def links(self) -> DataFrame:
        """Return all pairs of classes that meet the similarity threshold.

        Columns are ``left_id`` < ``right_id``, ``overlap`` and ``union_size``.
        """
        members = self._members.withColumns(
            {"component_id": F.col("doc_id"), "open": F.lit(True)}
        )
        return self._verify(self._tile_candidates(members))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the minimum id in the document's connected component.

        A near-duplicate cluster has quadratically many edges, but few are needed to connect it.
        Bucket members are therefore first compared only with the bucket's hub, and the tiled
        comparison then skips pairs that are already connected.
        """
        initial_components = connected_components(
            self._verify(self._hub_candidates())["left_id", "right_id"]
        )
        hubs = initial_components.toDF("hub_id", "hub_component")
        members = (
            with_components(
                self._members.filter("doc_id != hub_id"), initial_components
            )
            .join(hubs, "hub_id", "left")
            .withColumn(
                "open", F.col("component_id") != F.coalesce("hub_component", "hub_id")
            )
        )
        tile_edges = self._verify(self._tile_candidates(members))["left_id", "right_id"]
        return self._label(
            connected_components(
                tile_edges.union(initial_components).union(self._copies)
            )
        )

    def _label(self, components: DataFrame) -> DataFrame:
        sizes = self._signatures.select("doc_id", F.col("size").alias("n_shingles"))
        return with_components(sizes, components)

    def _sign(self) -> DataFrame:
        """Compute document signatures, ordering shingles by ascending estimated frequency.

        Any ordering gives the same matches, but rarest first keeps the buckets small.
        """
        count_fn = partial(shingles.count_cells, self._width)
        counts = sum_over_partitions(
            self._texts.select("text"), count_fn, 2 * shingles.SKETCH_CELLS
        )
        broadcast_counts = self._texts.sparkSession.sparkContext.broadcast(
            shingles.quantize_counts(counts)
        )
        signature_fn = partial(
            shingles.sign, self._width, self._threshold, broadcast_counts
        )
        signatures = store(
            self._texts.mapInArrow(signature_fn, shingles.SIGNATURE_SCHEMA),
            "signatures",
        )
        broadcast_counts.destroy()
        return signatures

    def _find_copies(self) -> DataFrame:
        """Map each duplicate to its representative, the minimum id with the same shingle set."""
        digests = self._signatures.filter("size > 0").select("doc_id", "digest")
        groups = digests.groupBy("digest").agg(F.min("doc_id"), F.count("*"))
        representatives = (
            groups.toDF("digest", "component_id", "copies")
            .filter("copies > 1")
            .drop("copies")
        )
        duplicates = digests.join(store(representatives, "classes"), "digest").filter(
            "doc_id > component_id"
        )
        return store(duplicates.drop("digest"), "copies")

    def _bands(self, size: Column) -> Column:
        """Return the size bands from that of the smallest possible match up to that of ``size``."""
        ratio = max(float(self._threshold) ** -BAND_SPAN, 1.1)
        min_match_size = F.ceil(
            size * self._threshold.numerator / self._threshold.denominator
        )
        return F.sequence(
            *(
                F.floor(F.log(bound) / math.log(ratio))
                for bound in (min_match_size, size)
            )
        )

    def _fill_buckets(self) -> DataFrame:
        """Assign documents to buckets, keeping only members that could have a match there.

        If the bucket's shingle is the rarest that a pair shares, only shingles from that position
        onward can overlap. ``reach`` is the maximum size of a matching set given that bound. The
        smaller set of a matching pair must have ``reach >= size``, which prunes most members of a
        group of heavily edited texts.

        Near duplicates share many shingles, so buckets with identical members are deduplicated,
        keeping the one with the rarest shingle. A bucket's hub is its most representative member,
        the one with the fewest rarer shingles.
        """
        distinct = self._signatures.join(
            broadcast_if_small(self._copies), "doc_id", "left_anti"
        )
        prefix = F.posexplode("prefix").alias("place", "shingle")
        entries = distinct.select("doc_id", "size", prefix)
        repeated = store(
            entries.groupBy("shingle").count().filter("count > 1"), "repeated-shingles"
        )
        shared = store(
            entries.join(repeated, "shingle", "left_semi"), "shared-shingles"
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        size = F.col("size")
        max_match_size = (
            F.floor((size - F.col("place")) * (denominator + numerator) / numerator)
            - size
        )
        banded = shared.withColumns(
            {"reach": max_match_size, "band": F.explode(self._bands(size))}
        )

        hub_sort_key = F.shiftleft(F.col("place").cast("long"), 32) + F.hash("doc_id")
        buckets = banded.groupBy("shingle", "band").agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.bit_xor(F.xxhash64("doc_id")).alias("members"),
            F.sum("place").alias("places"),
            F.min_by("doc_id", hub_sort_key).alias("hub_id"),
            F.min(F.when(F.col("reach") >= size, size)).alias("smallest"),
            F.max("reach").alias("largest"),
        )
        rarest = F.min(
            F.struct("places", "shingle", "band", "hub_id", "smallest", "largest")
        )
        unique_buckets = (
            buckets.filter("first_id < last_id")
            .groupBy("first_id", "last_id", "members")
            .agg(rarest.alias("rarest"))
            .select("rarest.*")
        )
        members = banded.join(store(unique_buckets, "buckets"), ["shingle", "band"])
        eligible = members.filter("reach >= smallest AND size <= largest")
        return store(
            eligible["shingle", "band", "hub_id", "doc_id", "size", "reach"], "members"
        )

    def _bits_allow_link(self) -> Column:
        """Return whether the bitmaps' upper bound on overlap meets the similarity threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        total_size = F.col("left_size") + F.col("right_size")
        max_overlap = F.shiftright(
            total_size - hamming_distance(F.col("left_bitmap"), F.col("right_bitmap")),
            1,
        )
        return max_overlap * (denominator + numerator) >= numerator * total_size

    def _hub_candidates(self) -> DataFrame:
        hub_pairs = (
            self._members.filter("doc_id != hub_id")
            .groupBy("hub_id", "doc_id")
            .max("reach")
        )
        pairs = hub_pairs.toDF("left_id", "right_id", "right_reach")
        pairs = _join_pair_documents(pairs, self._signatures, "size", "bitmap")
        return pairs.filter("left_size <= right_reach").filter(self._bits_allow_link())

    def _tile_candidates(self, members: DataFrame) -> DataFrame:
        """Pair each bucket's ``open`` members (tile rows) with all its members (tile columns).

        Similar documents share many buckets. A pair known to share a rarer bucket is skipped here
        and compared in that bucket, where its ``reach`` is greater.
        """

        def num_blocks(doc_count: Column) -> Column:
            return F.ceil(doc_count / self._tile_documents)

        def assign_block(count_col: str) -> Column:
            return F.pmod(F.xxhash64("doc_id"), count_col)

        def explode_blocks(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        grids = members.groupBy("shingle", "band").agg(
            F.count("*").alias("documents"),
            num_blocks(F.count_if("open")).alias("rows"),
            num_blocks(F.count("*")).alias("columns"),
        )
        grids = store(grids.filter("documents > 1 AND rows > 0"), "grids")
        rarity_window = Window.partitionBy("doc_id").orderBy(F.desc("reach"), "band")
        lookback_window = rarity_window.rowsBetween(-MAX_TRACKED_BUCKETS, -1)
        tile_members = (
            members.join(grids, ["shingle", "band"])
            .withColumn(
                "rarer",
                F.collect_list(F.xxhash64("shingle", "band")).over(lookback_window),
            )
            .join(self._signatures["doc_id", "bitmap"], "doc_id")
        )
        tile_members = store(tile_members, "tiles")

        join_keys = ["shingle", "band", "row", "column"]
        filter_cols = ["size", "reach", "rarer", "bitmap", "component_id", "open"]
        left = tile_members.filter("open").withColumns(
            {"row": assign_block("rows"), "column": explode_blocks("columns")}
        )
        right = tile_members.withColumns(
            {"row": explode_blocks("rows"), "column": assign_block("columns")}
        )
        pairs = _rename_for_side(
            left.select(*join_keys, "doc_id", *filter_cols), "left", *filter_cols
        ).join(
            _rename_for_side(
                right.select(*join_keys, "doc_id", *filter_cols), "right", *filter_cols
            ).hint("merge"),
            join_keys,
        )
        is_canonical_pair = (F.col("left_id") < F.col("right_id")) | ~F.col(
            "right_open"
        )
        components_differ = F.col("left_component_id") != F.col("right_component_id")
        sizes_compatible = F.expr(
            "left_size <= right_reach AND right_size <= left_reach"
        )
        is_new_pair = ~F.arrays_overlap("left_rarer", "right_rarer")
        return pairs.filter(
            is_canonical_pair
            & components_differ
            & sizes_compatible
            & is_new_pair
            & self._bits_allow_link()
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold.

        Shingle arrays are built and shuffled only for documents that appear in a candidate pair.
        """
        pairs = store(candidates.select("left_id", "right_id").distinct(), "candidates")
        texts = filter_by_ids(
            self._texts, pairs.select(F.explode(F.array("left_id", "right_id")))
        )
        sort_fn = partial(shingles.sort_shingles, self._width)
        shingle_sets = store(
            texts.mapInArrow(sort_fn, shingles.SET_SCHEMA), "shingle-sets"
        )
        pairs = _join_pair_documents(pairs, shingle_sets, "shingles")
        numerator, denominator = self._threshold.as_integer_ratio()
        overlaps = pairs.mapInArrow(shingles.intersect, shingles.OVERLAP_SCHEMA)
        return overlaps.filter(
            F.col("overlap") * denominator >= F.col("union_size") * numerator
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the minimum-id document of each near-duplicate cluster; retained rows are unchanged."""
    components = JaccardJoin(docs, id_col, text_col, width, threshold).components()
    return exclude_ids(
        docs, components.filter("doc_id != component_id").select("doc_id"), id_col
    )
