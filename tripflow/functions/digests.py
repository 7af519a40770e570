"""Row hashes for detecting duplicates without shuffling or storing full records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

DIGEST_COLUMNS = ("digest_high", "digest_low")


def with_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null-safe 128-bit hash of ``columns`` as the two 64-bit :data:`DIGEST_COLUMNS`."""
    # Spark's hashes skip nulls, so add null flags to distinguish rows differing only in null position.
    hash_inputs = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return df.selectExpr(
        "*",
        *(
            f"xxhash64('{digest_col}', {hash_inputs}) AS {digest_col}"
            for digest_col in DIGEST_COLUMNS
        ),
    )
