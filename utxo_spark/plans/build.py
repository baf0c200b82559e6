"""The whole batch job: landed documents to a written, audited address index.

Phases, each written before the next reads it so no plan carries the whole
lineage and a lost executor only recomputes its own phase:

1. identity check of the target (before anything is written)
2. decode and quarantine; quarantined rows are written with their reason
3. canonical choice, flatten into transactions, inputs and outputs
4. spend link
5. transaction and block totals, address history, unspent set
6. address stats
7. audits (chain links, unique keys, required columns, foreign keys)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxo_spark.operators import audit as au
from utxo_spark.operators import canonical as can
from utxo_spark.operators import chain as ch
from utxo_spark.operators import flatten as fl
from utxo_spark.operators import ledger as lg
from utxo_spark.sources import block_docs as bd
from utxo_spark.sources import store as st

INDEX_TABLES = ["blocks", "txs", "inputs", "outputs", "transactions", "spends", "history", "unspent", "stats"]


class ChainLinkFailure(RuntimeError):
    """Raised in strict mode when blocks other than the top lack a next hash."""


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a frame to path and read it back, cutting its lineage."""
    st.write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_ledger(
    spark: SparkSession, blocks: DataFrame, path: str, laid_out: bool = True, stored: bool = False
) -> dict[str, DataFrame]:
    """Write the nine index tables of decoded canonical blocks, phase by phase.

    Each phase reads what the previous one wrote, so the decode runs once and
    no plan carries more than one phase of lineage. Returns the written
    tables read back.

    ``laid_out=False`` builds a working copy (for example the index a
    maintenance job starts from): only the phases other tables are derived
    from are written (blocks, spends, history, stats), and
    the remaining tables are cheap projections and joins over them.

    ``stored=True`` says that ``blocks`` is read from a written table, which is not written again.
    """
    scratch = f"{path}/_stage"
    blocks = blocks if stored else stage(blocks, f"{scratch}/blocks")
    headers = fl.block_headers(blocks)
    txs = fl.flatten_transactions(blocks)
    inputs_x = fl.input_rows(blocks)
    outputs_x = fl.output_rows(blocks)
    outputs = outputs_x.select(*fl.OUTPUT_COLUMNS)
    spends_x = stage(lg.link_spends(inputs_x, outputs), f"{scratch if laid_out else path}/spends")
    spends = spends_x.select(*lg.SPEND_COLUMNS)
    resolved_x = lg.resolve_inputs(spends_x)
    resolved = resolved_x.drop("input_tx_index", "input_time")
    entries = lg.history_entries(fl.explode_addresses(outputs_x), resolved_x)
    unspent = lg.address_unspent(spends)

    # Dealt by ranges of the whole key, entries of one row meet in one task: summing them needs no shuffle of its own.
    history = lg.sum_entries(entries.repartitionByRange("address", "block_height", "id"))
    history = stage(history.sortWithinPartitions(*st.LAYOUT["history"]), f"{path}/history")

    if not laid_out:
        stats = stage(lg.address_stats(history, unspent), f"{path}/stats")
        transactions = lg.transaction_totals(txs, resolved)
        return {
            "blocks": lg.block_totals(headers, transactions),
            "txs": txs,
            "inputs": inputs_x.select(*fl.INPUT_COLUMNS),
            "outputs": outputs,
            "transactions": transactions,
            "spends": spends,
            "history": history,
            "unspent": unspent,
            "stats": stats,
        }

    st.write_table(inputs_x.select(*fl.INPUT_COLUMNS), path, "inputs")
    st.write_table(outputs, path, "outputs")
    st.write_table(spends, path, "spends")
    st.write_table(txs, path, "txs")
    st.write_table(lg.transaction_totals(txs, resolved), path, "transactions")
    st.write_table(lg.block_totals(headers, spark.read.parquet(f"{path}/transactions")), path, "blocks")
    st.write_table(unspent, path, "unspent")
    st.write_table(lg.address_stats(history, spark.read.parquet(f"{path}/unspent")), path, "stats")
    return st.read_index(spark, path, INDEX_TABLES)


def write_version(spark: SparkSession, blocks: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write all nine index tables as they are derived, not laid out by their keys: for readers of whole tables.

    ``blocks`` are decoded canonical blocks that are stored already. The
    transactions table has all columns of txs, so their raw bytes are stored once.
    """
    tables = write_ledger(spark, blocks, path, laid_out=False, stored=True)
    for name in ("inputs", "outputs", "transactions", "unspent"):
        tables[name] = stage(tables[name], f"{path}/{name}")
    tables["blocks"] = stage(lg.block_totals(fl.block_headers(blocks), tables["transactions"]), f"{path}/blocks")
    return tables | {"txs": txs_of(tables["transactions"])}


def txs_of(transactions: DataFrame) -> DataFrame:
    """The txs table, which is that of the transactions without their input totals."""
    return transactions.drop("inputs_total")


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write already derived index tables (for example after a rollback) and read them back."""
    for name in INDEX_TABLES:
        st.write_table(tables[name], path, name)
    return st.read_index(spark, path, INDEX_TABLES)


def build_index(
    spark: SparkSession,
    docs: DataFrame,
    targets: DataFrame | None,
    path: str,
    target: str,
    coin: str = "bitcoin",
    chain: str = "main",
    start_height: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Build and write the index of ``docs`` at ``path``; return (table_name, rows).

    targets, when given, is the table of existing index targets; the named
    target must be accepted by the identity check or the job fails before
    writing anything. In strict mode a failed chain link check fails the job
    after the audit has been written.
    """
    if targets is not None:
        verdict = ch.index_identity_check(targets, coin, chain, 1, start_height).where(F.col("target") == target)
        row = verdict.first()
        if row is None:
            raise st.IdentityMismatch(f"target {target} is not among the index targets")
        if not row["accepted"]:
            raise st.IdentityMismatch(f"target {target} refused: {row['reason']}")
    st.check_identity(spark, path, coin, chain, 1, start_height)
    scratch = f"{path}/_stage"

    verdicts = stage(bd.delivery_verdicts(docs), f"{scratch}/verdicts")
    quarantine = verdicts.where(F.col("reason").isNotNull()).select("delivery_id", "reason")
    quarantine.write.mode("overwrite").parquet(f"{path}/_quarantine")
    accepted = verdicts.where(F.col("reason").isNull()).select(
        "delivery_id", "landed_at", "peer", "height", "hash", "prev_hash"
    )
    canonical = can.canonical_blocks(accepted).where(F.col("height") >= start_height)
    write_ledger(spark, can.canonical_content(docs, canonical), path)

    written = st.read_index(spark, path, INDEX_TABLES)
    audit_tables = {k: written[k] for k in ["blocks", "transactions", "inputs", "outputs", "spends", "history", "unspent", "stats"]}
    link = au.chain_link_check(written["blocks"])
    link.write.mode("overwrite").parquet(f"{path}/_audit/chain_link_check")
    au.duplicate_keys(audit_tables).write.mode("overwrite").parquet(f"{path}/_audit/duplicate_keys")
    au.null_violations(audit_tables).write.mode("overwrite").parquet(f"{path}/_audit/null_violations")
    au.orphan_rows(audit_tables).write.mode("overwrite").parquet(f"{path}/_audit/orphan_rows")
    spark.createDataFrame(
        [(coin, chain, 1, None, start_height, "created")], st.IDENTITY_SCHEMA
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/_identity")
    if strict and not spark.read.parquet(f"{path}/_audit/chain_link_check").first()["ok"]:
        raise ChainLinkFailure(f"index at {path} has blocks without a next hash below the top")

    counts = [(name, spark.read.parquet(f"{path}/{name}").count()) for name in INDEX_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")
