"""Small lookup tables as column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup_number(mapping: Mapping[int, int], key: Column) -> Column:
    """Look up ``key`` in an integer mapping, returning null if it is missing.

    Spark map lookups are linear scans, so this indexes an array of hash buckets instead.
    The table is passed as two JSON strings, which Spark constant-folds. Building a literal for
    each entry would take thousands of JVM calls.
    """
    buckets: list[list[int]] = [[] for _ in range(len(mapping) + 1)]
    for map_key in mapping:
        buckets[map_key % len(buckets)].append(map_key)
    bucket_index = F.pmod(key, F.lit(len(buckets))).cast("int")
    keys, values = (
        F.get(
            F.from_json(F.lit(json.dumps(table)), "array<array<bigint>>"), bucket_index
        )
        for table in (
            buckets,
            [[mapping[map_key] for map_key in bucket] for bucket in buckets],
        )
    )
    return F.get(values, F.array_position(keys, key).cast("int") - 1)
