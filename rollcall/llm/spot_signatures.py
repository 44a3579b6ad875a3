"""Document fingerprints that capture prose and ignore menus and other boilerplate.

Implements SpotSigs (Theobald, Siddharth and Paepcke, 2008). A signature is a common word (the
anchor) plus the chain of content words that follows it. A fingerprint is a text's set of
signatures. Sets of very different lengths can't be similar, so they are partitioned by length, only
the same or adjacent partitions are compared, and a comparison exits early once the similarity
threshold is unreachable.

A text with too few anchored chains to represent it, such as a list or a text in another language
with a licence line, uses every word as an anchor. A text without words gets a single signature. A
null or empty text has the empty fingerprint, with similarity 1 to itself and 0 to any other.
"""

import base64
from collections.abc import Sequence
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import add_batch_columns, whole_text
from rollcall.llm.ragged import Ragged
from rollcall.llm.set_index import SetIndex, tiled_join, build_postings
from rollcall.llm.words import (
    STOP_WORDS,
    WordLists,
    Words,
    extend,
    hash_spans,
    tokenize_alphanumeric,
)
from rollcall.operators.skew import skew_aware_join
from rollcall.workspace import materialize, materialize_measured, temporary_workspace

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had
    der die das den dem ein eine ist sind war
    le la les un une est sont
    el los las una es son
""".split()
# Prose has an anchored chain about every ten words.
_MAX_WORDS_PER_CHAIN = 40
# A few lines of boilerplate alone can produce this many distinct chains.
_BOILERPLATE_CHAINS = 8
_COMPARISON_BATCH_SIZE = 256


class SpotSignatureExtractor:
    """Extracts chains of ``chain`` words from every ``distance``-th content word after anchors."""

    def __init__(
        self,
        anchors: Sequence[str] = ANCHORS,
        stop_words: Sequence[str] = STOP_WORDS,
        chain: int = 2,
        distance: int = 1,
    ):
        self._lists = WordLists(anchors, stop_words)
        self._chain = chain
        self._distance = distance

    def signatures(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct 64-bit signatures in ascending order."""
        tokens = tokenize_alphanumeric(texts)
        words = tokens.hashes
        list_ids = self._lists.find(words.values)
        is_anchor = list_ids == 1
        is_content = list_ids == 0
        chains = self._chains(words, is_anchor, is_content)
        if (
            use_fallback := np.repeat(
                _has_too_few_chains(chains, tokens, is_anchor, is_content),
                words.sizes(),
            )
        ).any():
            chains = self._chains(
                words, is_anchor | use_fallback, is_content | use_fallback
            )
        data = Ragged.from_bytes(texts)
        chainless = np.flatnonzero((chains.sizes() == 0) & (data.sizes() > 0))
        hashes = hash_spans(
            data.values, data.offsets[chainless], data.sizes()[chainless]
        )
        offsets = chains.offsets + chainless.searchsorted(
            np.arange(len(chains.offsets))
        )
        return Ragged(
            np.insert(chains.values, chains.offsets[chainless], hashes), offsets
        ).distinct()

    def _chains(
        self, words: Ragged, is_anchor: np.ndarray, is_content: np.ndarray
    ) -> Ragged:
        """Hash each anchor's chain. Chains truncated by the end of a text are kept unless empty."""
        anchors = words.where(is_anchor)
        content = words.where(is_content)
        start = np.cumsum(is_content)[is_anchor] + self._distance - 1
        end = content.offsets[1:][anchors.owners()]
        padded = np.append(content.values, np.uint64(0))
        hashes = anchors.values
        for step in range(self._chain):
            position = start + step * self._distance
            hashes = extend(hashes, padded[np.where(position < end, position, -1)])
        return Ragged(hashes, anchors.offsets).where(start < end)


def _has_too_few_chains(
    chains: Ragged, words: Words, is_anchor: np.ndarray, is_content: np.ndarray
) -> np.ndarray:
    """Flag texts with too few chains for their length, or with few chains and low coverage.

    Anchors that lead to the same content word count once. Coverage is low if the lines containing
    such anchors hold less than two thirds of the text's words.
    """
    offsets = words.hashes.offsets
    sizes = words.hashes.sizes()
    text_idx = words.hashes.owners()
    positions = np.flatnonzero(is_anchor | is_content)
    starts_chain = np.zeros_like(is_anchor)
    pos, next_pos = positions[:-1], positions[1:]
    starts_chain[pos] = (
        is_anchor[pos] & is_content[next_pos] & (text_idx[pos] == text_idx[next_pos])
    )
    chain_counts = np.minimum(words.hashes.where(starts_chain).sizes(), chains.sizes())
    line_breaks = words.starts.searchsorted(np.flatnonzero(words.data == ord("\n")))
    lines = Ragged(starts_chain, np.union1d(line_breaks, offsets))
    anchored_sizes = lines.sizes() * (lines.where(starts_chain).sizes() > 0)
    covered_words = Ragged(anchored_sizes, lines.offsets.searchsorted(offsets)).sums(
        anchored_sizes
    )
    boilerplate_only = (chains.distinct().sizes() <= _BOILERPLATE_CHAINS) & (
        3 * covered_words < 2 * sizes
    )
    return boilerplate_only | (_MAX_WORDS_PER_CHAIN * chain_counts < sizes)


def compare_texts(
    docs: DataFrame,
    other_columns: Sequence[str] = (),
    percent: int = 80,
    extractor: SpotSignatureExtractor | None = None,
) -> DataFrame:
    """Add the ``fingerprint`` and ``length_partition`` of each full ``text``.

    A fingerprint is the Base64 encoding of the sorted signatures. For each text column named in
    ``other_columns``, also add ``<name>_fingerprint``, the Jaccard similarity ``near_<name>``, and
    ``matches_<name>``, which is true if that similarity is at least ``percent``.

    Duplicate rows are preserved, existing columns pass through unless a new column has the same
    name, and empty input gives an empty result. Does not shuffle.
    """
    extractor = extractor or SpotSignatureExtractor()

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> list:
        signatures = extractor.signatures(texts)
        partitions = _length_partitions(signatures, percent)
        columns = [list(map(to_fingerprint, signatures)), partitions]
        for other in map(extractor.signatures, other_texts):
            length_mask = np.abs(_length_partitions(other, percent) - partitions) <= 1
            pairs = zip(length_mask.tolist(), signatures, other)
            matches = [
                is_candidate and pruned_jaccard(a, b, percent) > 0
                for is_candidate, a, b in pairs
            ]
            columns += [
                list(map(to_fingerprint, other)),
                list(map(pruned_jaccard, signatures, other)),
            ]
            columns.append(matches)
        return columns

    output_fields = ["fingerprint string, length_partition long"]
    output_fields += [
        f"{n}_fingerprint string, near_{n} double, matches_{n} boolean"
        for n in other_columns
    ]
    return add_batch_columns(
        docs,
        [whole_text(), *map(whole_text, other_columns)],
        compare_batch,
        ", ".join(output_fields),
    )


def find_matching_pairs(
    docs: DataFrame, extractor: SpotSignatureExtractor | None = None, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs of distinct texts whose fingerprints are at least ``percent`` similar.

    Return the links (``doc_a``, ``doc_b``, ``jaccard``) and the exact-duplicate mapping
    (``doc_id``, ``representative``). Each length partition has an inverted index of its sets'
    rarest signatures, and each set probes its own partition and the next longer one. Empty
    fingerprints never match here.
    """
    index = SetIndex.build(
        docs, (extractor or SpotSignatureExtractor()).signatures, percent
    )
    join_keys = ["part", "element"]
    part = F.col("part")
    length_partition = F.floor(F.log("size") / _partition_width(percent))
    postings = build_postings(index.prefixes()).withColumn("part", length_partition)
    probes = postings.withColumn("home", part).withColumn(
        "part", F.explode(F.array(part, part + 1))
    )

    @F.arrow_udf("double")
    def jaccard(
        a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array
    ) -> pa.Array:
        sets = zip(
            Ragged.from_lists(a), Ragged.from_lists(b), size_a.tolist(), size_b.tolist()
        )
        return pa.array(
            [pruned_jaccard(x, y, percent, m + n) for x, y, m, n in sets], pa.float64()
        )

    with temporary_workspace(docs.sparkSession) as workspace:
        counts = F.count("*").alias("probers"), F.count_if(F.col("home") == part).alias(
            "holders"
        )
        key_counts = materialize(
            probes.groupBy(*join_keys).agg(*counts).where("holders > 0"), workspace
        )
        sides = [
            skew_aware_join(side, key_counts, join_keys, ["text_id"])
            for side in (probes, postings)
        ]
        joined = tiled_join(*sides, join_keys).where(
            "a.home < part OR a.text_id < b.text_id"
        )
        total_size = F.col("a.size") + F.col("b.size")
        pruned = joined.where(
            (100 + percent) * F.least("a.rest", "b.rest") >= percent * total_size
        )
        candidates = pruned.select("a.text_id", "b.text_id").toDF("a", "b").distinct()
        candidates, metrics = materialize_measured(candidates, workspace)
        similarity = jaccard.asNondeterministic()(
            "shared_a", "shared_b", "size_a", "size_b"
        )
        pairs = index.with_sets(candidates, metrics["rows"]).withColumn(
            "jaccard", similarity
        )
        links = materialize(
            pairs.select("a", "b", "jaccard").where("jaccard > 0"), workspace
        )
        return materialize(index.as_documents(links)), index.members()


def _partition_width(percent: int) -> float:
    """Return a log-scale width such that sets two partitions apart can't be ``percent`` similar."""
    return log(101 / percent)


def _length_partitions(sets: Ragged, percent: int) -> np.ndarray:
    return (np.log(np.maximum(sets.sizes(), 1)) / _partition_width(percent)).astype(
        np.int64
    )


def pruned_jaccard(
    a: np.ndarray, b: np.ndarray, percent: int = 0, sizes: int | None = None
) -> float:
    """Return the Jaccard similarity of two sorted sets, or 0 as soon as it can't reach ``percent``.

    If elements that can't match were removed, pass the sum of the original set sizes as ``sizes``.
    """
    sizes = len(a) + len(b) if sizes is None else sizes
    shorter, longer = sorted((a, b), key=len)
    required_overlap = -(-percent * sizes // (100 + percent))
    max_overlap = len(shorter)
    for start in range(0, len(shorter), _COMPARISON_BATCH_SIZE):
        if max_overlap < required_overlap:
            break
        batch = shorter[start : start + _COMPARISON_BATCH_SIZE]
        max_overlap -= int(
            np.count_nonzero(longer[longer[:-1].searchsorted(batch)] != batch)
        )
    if max_overlap < required_overlap:
        return 0.0
    return max_overlap / (sizes - max_overlap) if sizes else 1.0


def to_fingerprint(signatures: np.ndarray) -> str:
    return base64.b64encode(signatures.astype("<u8", copy=False).tobytes()).decode()


def decode_fingerprint(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u8")
