"""Constants shared by the index jobs."""

# Satoshi per coin: amounts on the wire are coins, the index stores satoshi.
SATOSHI_PER_COIN = 100_000_000

# Largest value of an unsigned 32-bit field (height, size, time, input vout).
MAX_U32 = 4_294_967_295

# Blocks this close to the tip are not indexed yet.
STABLE_DEPTH = 3

# Schema version the index records and checks.
SCHEMA_VERSION = 1

# Identity an index is written for.
DEFAULT_COIN = "bitcoin"
DEFAULT_CHAIN = "main"

# Width, in heights, of the slices a hot address's ledger is split into
# when rows are ranked; bounds the rows one task sorts for one address.
RANK_SLICE_HEIGHTS = 64
