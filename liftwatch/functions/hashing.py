"""Deterministic hash bucketing of user ids."""

# Spark's xxhash64 starts from seed 42 and uses each argument's hash as the seed for the next.
# This value hashes to zero, so the next argument is hashed with the standard seed 0.
_ZERO_HASH_PREIMAGE = -365884300664092260


def hash_bucket(column: str, num_buckets: int) -> str:
    """Return the unsigned XXH64 (seed 0) of an integer column's little-endian bytes, modulo ``num_buckets``.

    This matches ``xxHash64(id) % num_buckets`` in columnar databases. The hash depends on the integer width, so cast
    the column to ``int`` first if the database stores 32-bit ids.
    """
    if num_buckets < 1:
        raise ValueError("buckets must be at least 1")
    signed_hash = f"xxhash64({_ZERO_HASH_PREIMAGE}L, {column})"
    return f"int((pmod({signed_hash}, {num_buckets}) + IF({signed_hash} < 0, {2**64 % num_buckets}, 0)) % {num_buckets})"
