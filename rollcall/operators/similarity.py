"""Similarity self-join for names within edit distance two, without an all-pairs comparison.

Split the shorter name of a pair into segments. Two edits affect at most two segments, so the
remaining prefix, middle and suffix also occur in the longer name, with the middle shifted by at
most one position. Names are joined on hashes of these signatures, and only the resulting candidate
pairs are compared.

There are no false negatives, regardless of how names are split. More segments mean more signatures
per name but fewer false positives, so the segment count grows with the block size until segments
are two characters long.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.skew import HotKeys, get_hot_key_threshold, skew_aware_join
from rollcall.session import get_shuffle_partitions
from rollcall.sources.folders import Folder
from rollcall.workspace import materialize

MAX_EDIT_DISTANCE = 2
_FEWEST_PIECES = 3
_MAX_SEGMENTS = 32


def find_similar_names(
    names: DataFrame,
    block: Sequence[str],
    row_count: int | None = None,
    workspace: Folder | None = None,
) -> DataFrame:
    """Return ``name_a``, ``name_b`` and their edit ``distance`` once per similar pair in a block.

    ``names`` must contain the blocking key columns (``block``) and ``name``, with no duplicate rows.
    """
    block_sizes = (
        names.groupBy(*block)
        .agg(F.count("*").alias("block_size"))
        .where("block_size > 1")
    )
    candidates = materialize(
        skew_aware_join(names, block_sizes, block, ["name"], row_count=row_count),
        workspace,
    )
    # The planner doesn't account for each name exploding into many rows. By default it would hash
    # them in too few tasks, and even broadcast the result.
    candidates = candidates.repartition(
        get_shuffle_partitions(names.sparkSession), *block, "name"
    )
    shorter_signatures = _hash_name_signatures(candidates, block, slack=0).select(
        "hash", F.col("name").alias("name_a"), *block
    )
    longer_signatures = _hash_name_signatures(candidates, block, slack=1).select(
        "hash", F.col("name").alias("name_b")
    )
    # Very short names share hashes, and the join cost is quadratic in the number of names per hash.
    hot_keys = HotKeys.find(
        longer_signatures,
        ["hash"],
        row_count,
        limit=isqrt(get_hot_key_threshold(names)),
    )
    return (
        hot_keys.join(longer_signatures, shorter_signatures.hint("merge"), ["name_b"])
        .where(
            (F.length("name_a") < F.length("name_b"))
            | (F.col("name_a") < F.col("name_b"))
        )
        .withColumn("distance", F.levenshtein("name_a", "name_b", MAX_EDIT_DISTANCE))
        .where(F.col("distance") > 0)
        .select(*block, "name_a", "name_b", "distance")
        .distinct()
    )


def _hash_name_signatures(
    names: DataFrame, block: Sequence[str], slack: int
) -> DataFrame:
    """Emit a signature hash for each way to omit two segments whose lengths may vary by ``slack``.

    The name is segmented as if it were ``extra`` characters shorter. The ``left`` segment accounts
    for ``shift`` of those characters, and the ``right`` segment for the rest.
    """
    name, num_segments, left, right, extra, shift = map(
        F.col, ("name", "pieces", "left", "right", "extra", "shift")
    )
    base_length = F.col("length") - extra
    target_segments = F.least(
        F.ceil(F.sqrt("block_size") / 8), F.floor(base_length / 2), F.lit(_MAX_SEGMENTS)
    )
    # Adjacent segments have no middle substring to shift, so one shift value is enough.
    min_shift = F.when(right > left + 1, extra - slack).otherwise(slack)

    def explode_range(first: Column | int, last: Column | int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    def segment_start(index: Column) -> Column:
        return F.floor(index * base_length / num_segments).cast("int")

    def slice_name(start: Column, end: Column) -> Column:
        return name.substr(start + 1, end - start)

    prefix = slice_name(F.lit(0), segment_start(left))
    middle = slice_name(segment_start(left + 1) + shift, segment_start(right) + shift)
    suffix = slice_name(segment_start(right + 1) + extra, F.col("length"))
    return (
        names.withColumns({"length": F.length(name), "block_hash": F.xxhash64(*block)})
        .withColumn("extra", explode_range(0, MAX_EDIT_DISTANCE * slack))
        .withColumn("pieces", F.greatest(target_segments, F.lit(_FEWEST_PIECES)))
        .withColumn("left", explode_range(0, num_segments - 2))
        .withColumn("right", explode_range(left + 1, num_segments - 1))
        .withColumn("shift", explode_range(min_shift, slack))
        .withColumn(
            "hash",
            F.xxhash64("block_hash", base_length, left, right, prefix, middle, suffix),
        )
    )
