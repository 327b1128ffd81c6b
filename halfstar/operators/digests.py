"""Content hashes for identifying tables."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from halfstar.operators.joins import union_with_label


def digest(**tables: DataFrame) -> str:
    """Return a short, order-independent hash of all rows in ``tables``, computed in one scan."""

    def hash_rows(table: DataFrame) -> DataFrame:
        null_flags = (table[name].isNull() for name in table.columns)
        return table.select(
            xxhash64(*null_flags, "*").cast("decimal(20)").alias("hash")
        )

    row_hashes = {name: hash_rows(table) for name, table in tables.items()}
    checksums = (
        union_with_label("table", row_hashes).groupBy("table").sum("hash").collect()
        if tables
        else []
    )
    return hashlib.sha256(repr(sorted(map(tuple, checksums))).encode()).hexdigest()[:16]
