"""Id generation for events and stored documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET_BITS = 48


def event_id(secret: str, source_key: Column) -> Column:
    """Derive a deterministic version-4 UUID from a secret and the row's key.

    ``uuid()`` depends on row order, so a retried task could publish the same profile under a
    different id. With a random secret these ids are just as unpredictable, but stable on retry.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(secret), source_key.cast("string")), 256)
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        F.concat(F.lit("4"), digest.substr(14, 3)),
        F.concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )


def document_id() -> Column:
    """Pack partition and offset into one id, unique up to 32,768 partitions of 2^48 offsets."""
    return F.shiftleft("msg_partition", _OFFSET_BITS).bitwiseOR(F.col("msg_offset"))
