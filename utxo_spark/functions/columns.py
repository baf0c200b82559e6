"""Scalar column expressions used across the index.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from utxo_spark.config import MAX_U32, SATOSHI_PER_COIN

# A block hash or txid on the wire: exactly 64 hex digits, either case.
HASH_PATTERN = r"^[0-9a-fA-F]{64}\z"
# Raw bytes on the wire: hex of even length, either case.
EVEN_HEX_PATTERN = r"^([0-9a-fA-F]{2})*\z"
# A decimal integer as typed by a caller.
DECIMAL_INTEGER_PATTERN = r"^[0-9]+\z"

SAT = "decimal(30,0)"
SAT_SUM = "decimal(38,0)"
COIN = "decimal(30,8)"


def is_hash(c: Column) -> Column:
    """True when c is 64 hex digits; NULL input gives false."""
    return F.coalesce(c.rlike(HASH_PATTERN), F.lit(False))


def is_even_hex(c: Column) -> Column:
    """True when c is hex text of even length; NULL input gives false."""
    return F.coalesce(c.rlike(EVEN_HEX_PATTERN), F.lit(False))


def is_u32(c: Column) -> Column:
    """True when c is a non-NULL integer in 0..2^32-1."""
    return F.coalesce(c.between(0, MAX_U32), F.lit(False))


def to_satoshi(coins: Column) -> Column:
    """Exact coins-to-satoshi conversion; never passes through a double."""
    return (coins.cast(COIN) * F.lit(SATOSHI_PER_COIN)).cast(SAT)


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a zoneless UTC timestamp, independent of the session zone."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")
    )


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (blanks, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalise_hash_key(c: Column) -> Column:
    """A caller-typed hash: trimmed and lower-cased, NULL unless 64 hex digits."""
    k = F.lower(trim_space(c))
    return F.when(k.rlike(HASH_PATTERN), k)


def parse_height_key(c: Column) -> Column:
    """A caller-typed height: trimmed decimal digits as BIGINT, else NULL."""
    k = trim_space(c)
    return F.when(k.rlike(DECIMAL_INTEGER_PATTERN), k.try_cast("decimal(38,0)")).try_cast("bigint")


def pack_hash(c: Column) -> Column:
    """A hash as the 32 bytes its hex digits stand for: half the text's size in a shuffle.

    Any other text keeps its own bytes behind 33 zero bytes, so no two texts meet.
    """
    other = F.concat(F.unhex(F.lit("00" * 33)), F.encode(c, "UTF-8"))
    return F.when(c.rlike("^[0-9a-f]{64}\\z"), F.unhex(c)).otherwise(other)


def unpack_hash(c: Column) -> Column:
    """The text that pack_hash was given."""
    return F.when(F.length(c) == 32, F.lower(F.hex(c))).otherwise(F.substring(c, 34, 2_147_483_647).cast("string"))


def sat_sum(c: Column) -> Column:
    """Exact sum of satoshi values, 0 for an empty group, as decimal(38,0)."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(SAT_SUM)
