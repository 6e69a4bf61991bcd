"""Deterministic identifiers that are stable across task retries."""

from uuid import UUID

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_based_uuid(namespace: UUID, name: Column) -> Column:
    """Return the version 5 UUID of `name` (RFC 9562), matching Python's `uuid.uuid5`."""
    digest = F.sha1(F.concat(F.lit(namespace.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
