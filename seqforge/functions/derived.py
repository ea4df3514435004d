"""Derived columns of a protein row: sequence prefix, time-based id, bucket."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between the UUID epoch (1582-10-15 00:00 UTC) and the Unix epoch, in
# 100-nanosecond intervals.
UUID_EPOCH_OFFSET_100NS = 122192928000000000

# Default number of hash buckets per table; few buckets keep stream
# micro-batches from writing many small files.
DEFAULT_BUCKETS = 16

# Bucket parameters of the random draw: 1000 on the file path, 5 on the stream.
RANDOM_BUCKETS_FILES = 1000
RANDOM_BUCKETS_STREAM = 5


def sequence_prefix(amino: Column) -> Column:
    """The stored prefix ``firstaminos``.

    Six or more characters give the first six; one to five give all but the
    last (so one character gives ''); the empty sequence gives '-'.
    """
    n = F.length(amino)
    return (F.when(n >= 6, F.substring(amino, 1, 6))
            .when(n >= 1, F.substring(amino, F.lit(1), n - 1))
            .when(n == 0, F.lit("-")))


def _hex(value: Column, digits: int) -> Column:
    return F.lpad(F.lower(F.hex(value)), digits, "0")


def time_uuid(ts: Column, *identity: Column) -> Column:
    """A version-1 UUID whose time field is ``ts`` and whose clock-sequence and
    node bits come from an MD5 digest of ``identity``.

    The same timestamp and identity always give the same id, so replays
    reproduce it.  Rows of one timestamp differ in at most 62 digest bits, so
    the id is unique in practice but never used as a key.
    """
    ticks = F.unix_micros(ts) * F.lit(10) + F.lit(UUID_EPOCH_OFFSET_100NS)
    time_low = ticks.bitwiseAND(F.lit(0xFFFFFFFF))
    time_mid = F.shiftright(ticks, 32).bitwiseAND(F.lit(0xFFFF))
    time_hi = F.shiftright(ticks, 48).bitwiseAND(F.lit(0x0FFF)).bitwiseOR(F.lit(0x1000))
    digest = F.md5(F.concat_ws("\u0000", *[c.cast("string") for c in identity]))
    clock = F.conv(F.substring(digest, 1, 4), 16, 10).cast("long").bitwiseAND(F.lit(0x3FFF)).bitwiseOR(F.lit(0x8000))
    node = F.substring(digest, 5, 12)
    return F.concat_ws("-", _hex(time_low, 8), _hex(time_mid, 4), _hex(time_hi, 4), _hex(clock, 4), node)


def hash_bucket(amino: Column, n: int = DEFAULT_BUCKETS, first: int | None = None) -> Column:
    """Bucket from the first 8 hex digits of MD5(amino) modulo ``n``.

    Depends on the sequence only, so equal sequences share a bucket whatever
    their database, and a replay lands in the same bucket.

    For a table that has grown to ``n`` buckets from ``first``, each bucket beyond
    these holds half of one older bucket (linear hashing), so adding one moves the
    rows of one other bucket only.
    """
    return digest_bucket(F.md5(amino), n, first)


def digest_bucket(digest: Column, n: int, first: int | None = None) -> Column:
    """The bucket of a sequence, from its MD5 digest."""
    if n <= 0:
        raise ValueError("bucket count must be positive")
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    whole = full_round(n, first or n)
    if whole == n:
        return F.pmod(head, F.lit(n)).cast("int")
    split = F.pmod(head, F.lit(2 * whole))
    return F.when(split < n, split).otherwise(F.pmod(head, F.lit(whole))).cast("int")


def full_round(n: int, first: int) -> int:
    """The greatest of ``first``, twice that, four times that and so on that is not above ``n``."""
    return first << (n // first).bit_length() - 1


def random_bucket(n: int, seed: int | None = None) -> Column:
    """The original random draw: ``trunc(r * n - 1)`` for uniform ``r`` in [0, 1).

    Values lie in -1..n-2; bucket 0 gets twice the share of the others.  Not
    reproducible across runs, so a replayed record usually lands elsewhere.
    """
    r = F.rand(seed) if seed is not None else F.rand()
    return (r * F.lit(n) - F.lit(1)).cast("int")
