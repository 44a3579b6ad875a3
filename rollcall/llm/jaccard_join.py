"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Implements PPJoin+ (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Set elements are sorted by ascending frequency, and sets are joined on their prefixes with length
and positional filters. When many texts share a prefix, a bitmap filter (Sandes et al., 2020) prunes
most dissimilar pairs before the shuffle. Each remaining pair is suffix-filtered and verified once.

Text is split on ASCII whitespace and ASCII-lowercased. Its shingle set holds its distinct n-grams
of ``width`` words, compared by hash; a shorter text is a single shingle. Null or blank text has an
empty set and matches nothing, not even its duplicates. Every row is a document, so repeated rows
count as duplicates. Only ``doc_id`` and ``text`` are read.
"""

from functools import partial, reduce
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.batches import temp_column_name
from rollcall.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from rollcall.llm.set_index import (
    PARITY_WORDS,
    SetIndex,
    tiled_join,
    build_postings,
    text_digest,
)
from rollcall.llm.words import extend, tokenize_whitespace
from rollcall.operators.graph import connected_components
from rollcall.operators.skew import HotKeys, skew_aware_join
from rollcall.sources.folders import Folder
from rollcall.workspace import materialize, materialize_measured, temporary_workspace

_SUFFIX_DEPTH = 2
# Comparison budget per prefix n-gram for the first cross-group pass, and its growth factor per pass.
_WORK_BUDGET_FACTOR = 8


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Documents are linked if their Jaccard similarity is at least ``percent``. ``component_id`` is
    the smallest id in the connected component, with nulls last. Empty input returns an empty result.
    """
    components = _assign_components(docs, width, percent).select(
        "doc_id", "size", "first.doc_id"
    )
    return components.toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one full row per near-duplicate group, chosen by lowest id, then lowest digest."""
    key = temp_column_name()
    row_num = temp_column_name()
    representatives = _assign_components(docs, width, percent).where(
        F.col("first") == _dedup_sort_key()
    )
    keys_to_keep = representatives.select(_row_key(F.col("digest")).alias(key))
    rows = docs.withColumn(key, _row_key(text_digest())).join(
        keys_to_keep, key, "left_semi"
    )
    numbered = rows.withColumn(
        row_num, F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered.where(F.col(row_num) == 1).drop(key, row_num)


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and each exact duplicate's representative.

    The pairs have ``doc_a``, ``doc_b`` and ``jaccard``; the membership table has ``doc_id`` and
    ``representative``. The pair count is quadratic in the number of near-duplicates, so prefer
    `find_near_duplicate_groups` when only the groups are needed.
    """
    index = SetIndex.build(docs, partial(shingle_sets, width=width), percent)
    with temporary_workspace(docs.sparkSession) as scratch:
        join = _PrefixJoin(index, scratch)
        pairs, _ = join.pairs_across_groups(
            index.prefixes().withColumn("group", F.col("text_id"))
        )
        matches = join.verify(pairs).where(F.isnotnull("jaccard"))
        return materialize(index.as_documents(matches)), index.members()


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct word shingle hashes of each text."""
    words = tokenize_whitespace(texts).hashes
    padded = words.padded(0, width - 1)
    shingles = padded.values
    for offset in range(1, width):
        shingles = extend(shingles[:-1], padded.values[offset:])
    counts = np.maximum(words.sizes() - width + 1, words.sizes() > 0)
    return Ragged(
        shingles[concat_ranges(padded.offsets[:-1], counts)], sizes_to_offsets(counts)
    ).distinct()


class _PrefixJoin:
    """Generates candidate text pairs ``a < b`` from shared prefixes and verifies them."""

    def __init__(self, index: SetIndex, scratch: Folder):
        self.index, self.scratch = index, scratch
        self.verified: list[DataFrame] = []
        self.hot = HotKeys.find(
            build_postings(index.prefixes()), ["element"], index.prefix_count
        )

    def pairs_with_leaders(self) -> DataFrame:
        """Pair texts sharing a prefix n-gram only with its leader, the text that ranks it earliest.

        Among near-duplicates the leader has the fewest edits, so most of the others match it.
        """
        postings = build_postings(self.index.prefixes())
        posting = F.struct(
            (F.col("size") - F.col("rest")).alias("rank"), "text_id", "size", "rest"
        )
        leaders = postings.groupBy("element").agg(F.min(posting).alias("b"))
        pairs = self.hot.join(postings, leaders, ["text_id"]).withColumn("a", posting)
        return self._candidates(pairs.where("a.text_id != b.text_id"))

    def pairs_across_groups(
        self, prefixes: DataFrame, max_comparisons: float = inf
    ) -> tuple[DataFrame, bool]:
        """Return cross-group candidates sharing a prefix n-gram, and whether they are exhaustive.

        An n-gram's largest ``group`` is only probed, so its members are never paired together. If
        the join would still exceed ``max_comparisons``, only a hash-based sample of texts is probed.
        """
        postings = build_postings(prefixes)
        percent = self.index.percent
        group_stats = postings.groupBy("element", "group").agg(
            F.count("*"), F.min("size")
        )
        ngram_stats = group_stats.toDF("element", "group", "count", "size").groupBy(
            "element"
        )
        ngram_stats = ngram_stats.agg(
            F.sum("count").alias("holders"),
            (F.sum("count") - F.max("count")).alias("probers"),
            F.min("size").alias("least_size"),
            F.max(F.struct("count", "group"))["group"].alias("largest"),
        )
        can_match = (100 + percent) * F.col("rest") >= percent * F.expr(
            "size + least_size"
        )
        postings = self.hot.join(
            postings, ngram_stats.where("probers > 0"), ["text_id"]
        ).where(can_match)
        is_probe = F.col("group") != F.col("largest")
        postings, metrics = materialize_measured(
            postings.join(self.index.sketches(), "text_id"),
            self.scratch,
            work=F.sum(F.when(is_probe, F.col("holders").cast("double"))),
        )
        n_buckets = max(ceil((metrics["work"] or 0) / max_comparisons), 1)
        postings = postings.withColumn("holders", F.col("holders") / n_buckets)
        sampled = postings.where(
            F.pmod(F.xxhash64("text_id", F.lit(n_buckets)), F.lit(n_buckets)) == 0
        )
        pairs = tiled_join(postings.where(is_probe), sampled, ["element"])
        # Order the groups in an exhaustive pass, or two probe-side texts would be paired twice.
        cross_group = (
            "a.group != b.group"
            if n_buckets > 1
            else "b.group = b.largest OR a.group < b.group"
        )
        hamming_terms = (
            f"bit_count(a.parities[{n}] ^ b.parities[{n}])" for n in range(PARITY_WORDS)
        )
        max_overlap = F.expr(
            f"(a.shared_size + b.shared_size - {' - '.join(hamming_terms)}) div 2"
        )
        return self._candidates(pairs.where(cross_group), max_overlap), n_buckets == 1

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return previously unverified pairs with their ``jaccard``, null if below the threshold."""
        if self.verified:
            already_verified = reduce(DataFrame.union, self.verified)
            candidates = candidates.join(already_verified, ["a", "b"], "left_anti")
        candidates, metrics = materialize_measured(candidates, self.scratch)
        if not metrics["rows"]:
            return candidates.withColumn("jaccard", F.lit(None).cast("double"))
        self.verified.append(candidates)
        percent = self.index.percent

        @F.arrow_udf("double")
        def jaccard(
            a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array
        ) -> pa.Array:
            sets = (
                Ragged.from_lists(a),
                Ragged.from_lists(b),
                size_a.tolist(),
                size_b.tolist(),
            )
            return pa.array(
                [verify_jaccard(*pair, percent) for pair in zip(*sets)], pa.float64()
            )

        similarity = jaccard("shared_a", "shared_b", "size_a", "size_b").alias(
            "jaccard"
        )
        pairs = self.index.with_sets(candidates, metrics["rows"])
        return materialize(pairs.select("a", "b", similarity), self.scratch)

    def _candidates(self, pairs: DataFrame, *overlap_bounds: Column) -> DataFrame:
        """Return distinct pairs passing the length and positional filters and ``overlap_bounds``."""
        percent = self.index.percent
        total_size = F.col("a.size") + F.col("b.size")
        can_match = 100 * F.least("a.size", "b.size") >= percent * F.greatest(
            "a.size", "b.size"
        )
        # At a pair's first common n-gram, the remaining elements bound its total overlap.
        for max_overlap in F.least("a.rest", "b.rest"), *overlap_bounds:
            can_match &= (100 + percent) * max_overlap >= percent * total_size
        ordered_ids = F.least("a.text_id", "b.text_id"), F.greatest(
            "a.text_id", "b.text_id"
        )
        return pairs.where(can_match).select(*ordered_ids).toDF("a", "b").distinct()


def verify_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: int, size_b: int, percent: int
) -> float | None:
    """Compute Jaccard similarity from two sets' sorted shared elements; None if below threshold."""
    min_overlap = -(-percent * (size_a + size_b) // (100 + percent))
    if min(len(a), len(b)) < min_overlap:
        return None
    prefix_end = min(a[-min_overlap], b[-min_overlap])
    split_a = a.searchsorted(prefix_end, "right")
    split_b = b.searchsorted(prefix_end, "right")
    overlap = len(np.intersect1d(a[:split_a], b[:split_b], assume_unique=True))
    if overlap + suffix_overlap_bound(a[split_a:], b[split_b:]) < min_overlap:
        return None
    overlap += len(np.intersect1d(a[split_a:], b[split_b:], assume_unique=True))
    return overlap / (size_a + size_b - overlap) if overlap >= min_overlap else None


def suffix_overlap_bound(
    a: np.ndarray, b: np.ndarray, depth: int = _SUFFIX_DEPTH
) -> int:
    """Return an upper bound on two sorted sets' overlap by recursively splitting at a pivot."""
    if not (depth and len(a) and len(b)):
        return min(len(a), len(b))
    middle = len(a) // 2
    lower = b.searchsorted(a[middle], "left")
    upper = b.searchsorted(a[middle], "right")
    left_bound = suffix_overlap_bound(a[:middle], b[:lower], depth - 1)
    return (
        left_bound
        + int(upper - lower)
        + suffix_overlap_bound(a[middle + 1 :], b[upper:], depth - 1)
    )


def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``size`` and group representative (``first``).

    Edges within a group don't change the components, so cheap passes merge most near-duplicates
    first. The budget grows each pass until it covers all remaining cross-group pairs.
    """
    with temporary_workspace(docs.sparkSession) as scratch:
        index = SetIndex.build(
            docs, partial(shingle_sets, width=width), percent, scratch
        )
        join = _PrefixJoin(index, scratch)

        def merge_groups(texts: DataFrame, edges: DataFrame) -> DataFrame:
            roots = connected_components(edges, scratch).toDF("group", "root")
            joined = skew_aware_join(
                texts, roots, ["group"], ["text_id"], "left", index.text_count
            )
            regrouped = joined.withColumn("group", F.coalesce("root", "group")).drop(
                "root"
            )
            return materialize(regrouped, scratch)

        texts = index.sets.drop("shared", "parities").withColumn(
            "group", F.col("text_id")
        )
        texts = merge_groups(
            texts, join.verify(join.pairs_with_leaders()).where(F.isnotnull("jaccard"))
        )
        max_comparisons, is_exhaustive = index.prefix_count + 1, False
        while not is_exhaustive:
            groups, max_comparisons = (
                texts.select("text_id", "group"),
                max_comparisons * _WORK_BUDGET_FACTOR,
            )
            prefixes = index.prefixes().join(groups, "text_id")
            pairs, is_exhaustive = join.pairs_across_groups(prefixes, max_comparisons)
            matches = join.verify(pairs).where(F.isnotnull("jaccard"))
            if match_count := matches.count():
                texts = merge_groups(
                    texts, _cross_component_edges(matches, match_count, groups)
                )

        representatives = texts.groupBy("group").agg(
            F.min(_dedup_sort_key()).alias("first")
        )
        texts = skew_aware_join(
            texts, representatives, ["group"], ["text_id"], row_count=index.text_count
        )
        texts = materialize(texts.select("digest", "size", "first"))
    representative = F.when(F.col("size") > 0, F.col("first")).otherwise(
        _dedup_sort_key()
    )
    return index.per_document(texts).withColumn("first", representative)


def _cross_component_edges(
    edges: DataFrame, edge_count: int, groups: DataFrame
) -> DataFrame:
    for side, other_side in ("ab", "ba"):
        side_groups = groups.toDF(side, f"group_{side}")
        edges = skew_aware_join(
            edges, side_groups, [side], [other_side], row_count=edge_count
        )
    return edges.select("group_a", "group_b").toDF("a", "b").distinct()


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest")


def _row_key(digest: Column) -> Column:
    return F.concat_ws(":", F.hex(digest), F.col("doc_id").cast("long"))
