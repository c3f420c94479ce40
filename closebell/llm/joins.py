"""Left join to a lookup table with unique keys, using a broadcast join if it is small and a salted join otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.storage import stored
from closebell.operators.skew import salted_join

BROADCAST_BYTES = 16 * 2**20


def lookup_join(rows: DataFrame, table: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Left join like ``salted_join``, but broadcast tables of up to ``BROADCAST_BYTES`` to avoid shuffling ``rows``."""
    table = stored(table)
    estimated_bytes = (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key_counts.columns[0], "left")
    return salted_join(rows, table, key_counts)
