"""utxo_spark: a Spark-native address index for Bitcoin-style block data.

Block documents land as JSON text. The library validates and decodes them,
chooses one block per height, flattens blocks into transactions, inputs and
outputs, links every spend to the output it consumes and derives the address
ledger, the unspent-output set and per-address statistics. Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole chain and the
work is partitioned and shuffled by Spark.
"""

from utxo_spark.config import SCHEMA_VERSION

__all__ = ["SCHEMA_VERSION"]
