"""Column expressions for legs. A leg is the sender's or receiver's side of a transfer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txmetrics.schemas import SENT


def is_sent() -> Column:
    """Return whether the leg is the sender's. Filter on this to count each transfer once."""
    return F.col("direction") == SENT


def is_payment() -> Column:
    """Return whether the leg is the sender's side of a transfer between two different accounts."""
    return is_sent() & (F.col("user_id") != F.col("counterparty"))


def by_direction(sent_column: str, received_column: str) -> Column:
    """Select one of two columns based on the leg's direction."""
    return F.when(is_sent(), F.col(sent_column)).otherwise(F.col(received_column))


def user_bank() -> Column:
    """Return the user's bank as recorded on the leg."""
    return by_direction("send_entity", "receive_entity")
