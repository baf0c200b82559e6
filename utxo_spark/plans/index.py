"""The address index as one lazily built set of DataFrames.

``Ledger`` wires the operators together. Each table is built once per
``Ledger`` object and reused by every table that depends on it, so a query
that reads, say, both history and unspent shares the spend link's exchange
instead of planning it twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxo_spark.operators import canonical as can
from utxo_spark.operators import flatten as fl
from utxo_spark.operators import ledger as lg
from utxo_spark.sources import block_docs as bd
from utxo_spark.sources.store import cut_lineage


class Ledger:
    """All index tables derived from a set of decoded canonical blocks.

    Build it with :meth:`from_docs` (landed documents, quarantine and the
    canonical choice included) or :meth:`from_blocks` (blocks already decoded
    and chosen, for example a height range of another ledger).
    """

    def __init__(self, blocks: DataFrame, docs: DataFrame | None = None):
        self._blocks = blocks
        self.docs = docs

    @classmethod
    def from_docs(cls, docs: DataFrame) -> "Ledger":
        """The index of landed documents.

        The accepted deliveries and the canonical choice are narrow (one row
        per delivery, one per height) and feed every other table, so they are
        checkpointed once; each branch of a later plan then reads the same
        small table instead of re-deriving it from the documents.
        """
        headers = cut_lineage(bd.accepted_headers(docs))
        chosen = cut_lineage(can.canonical_blocks(headers))
        led = cls(can.canonical_content(docs, chosen), docs)
        led.__dict__["accepted"] = headers
        led.__dict__["canonical"] = chosen
        return led

    @classmethod
    def from_blocks(cls, blocks: DataFrame) -> "Ledger":
        return cls(blocks)

    def restrict(self, condition) -> "Ledger":
        """A ledger over the canonical blocks that satisfy a condition on height."""
        return Ledger(self.blocks_content.where(condition))

    # Landing and choice -------------------------------------------------
    @cached_property
    def accepted(self) -> DataFrame:
        if self.docs is None:
            raise ValueError("this ledger was built from decoded blocks, not documents")
        return bd.accepted_headers(self.docs)

    @cached_property
    def canonical(self) -> DataFrame:
        if self.docs is None:
            return self.blocks_content.select("height", "hash", "delivery_id", "landed_at")
        return can.canonical_blocks(self.accepted)

    @cached_property
    def blocks_content(self) -> DataFrame:
        return self._blocks

    # Flattened facts ---------------------------------------------------
    @cached_property
    def headers(self) -> DataFrame:
        return fl.block_headers(self.blocks_content)

    @cached_property
    def txs(self) -> DataFrame:
        return fl.flatten_transactions(self.blocks_content)

    @cached_property
    def tx_facts(self) -> DataFrame:
        return fl.transaction_facts(self.blocks_content)

    @cached_property
    def inputs_x(self) -> DataFrame:
        return fl.input_rows(self.blocks_content)

    @cached_property
    def outputs_x(self) -> DataFrame:
        return fl.output_rows(self.blocks_content)

    @cached_property
    def inputs(self) -> DataFrame:
        return self.inputs_x.select(*fl.INPUT_COLUMNS)

    @cached_property
    def outputs(self) -> DataFrame:
        return self.outputs_x.select(*fl.OUTPUT_COLUMNS)

    @cached_property
    def credits(self) -> DataFrame:
        return fl.explode_addresses(self.outputs_x)

    @cached_property
    def addresses(self) -> DataFrame:
        return self.credits.select("block_height", "txid", "vout", "address", "value")

    # Spend link and totals --------------------------------------------
    @cached_property
    def spends_x(self) -> DataFrame:
        return lg.link_spends(self.inputs_x, self.outputs)

    @cached_property
    def spends(self) -> DataFrame:
        return self.spends_x.select(*lg.SPEND_COLUMNS)

    @cached_property
    def resolved_x(self) -> DataFrame:
        return lg.resolve_inputs(self.spends_x)

    @cached_property
    def resolved(self) -> DataFrame:
        return self.resolved_x.drop("input_tx_index", "input_time")

    @cached_property
    def transactions(self) -> DataFrame:
        return lg.transaction_totals(self.txs, self.resolved)

    @cached_property
    def transactions_narrow(self) -> DataFrame:
        """transaction_totals without raw bytes, plus the raw length and a coinbase flag."""
        totals = lg.input_totals(self.resolved)
        return self.tx_facts.join(totals, ["block_height", "txid"], "left").withColumn(
            "inputs_total", F.coalesce("inputs_total", F.lit(0).cast("decimal(30,0)"))
        )

    @cached_property
    def blocks(self) -> DataFrame:
        return lg.block_totals(self.headers, self.transactions_narrow)

    # Address ledger ----------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        return lg.address_history(self.credits, self.resolved_x)

    @cached_property
    def unspent(self) -> DataFrame:
        return lg.address_unspent(self.spends)

    @cached_property
    def stats(self) -> DataFrame:
        return lg.address_stats(self.history, self.unspent)

    def tables(self) -> dict[str, DataFrame]:
        """The nine tables of a written index, by table name."""
        return {
            "blocks": self.blocks,
            "txs": self.txs,
            "inputs": self.inputs,
            "outputs": self.outputs,
            "transactions": self.transactions,
            "spends": self.spends,
            "history": self.history,
            "unspent": self.unspent,
            "stats": self.stats,
        }
