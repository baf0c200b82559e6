"""Incremental maintenance of a built index: rollback of a suffix and append of
new blocks.

Both work on the nine tables of an index (blocks, txs, inputs, outputs,
transactions, spends, history, unspent, stats) and touch only the rows the
change reaches. The stats table is corrected with signed per-address deltas,
so a hot address costs one aggregated row, never a re-scan of its ledger.

One subtlety drives much of the code: a repeated txid lets one input match
outputs in several blocks. Removing or adding such an output changes the
inputs_total, block totals and history rows of a transaction that itself is
neither removed nor added, and those rows are recomputed from the kept facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxo_spark.functions.columns import SAT, pack_hash, unpack_hash
from utxo_spark.operators import flatten as fl
from utxo_spark.operators import ledger as lg
from utxo_spark.sources import store as st

TABLES = ["blocks", "txs", "inputs", "outputs", "transactions", "spends", "history", "unspent", "stats"]

OUT_COLS = ["output_block_height", "output_txid", "output_vout", "value", "addresses"]
IN_COLS = ["input_block_height", "input_txid", "input_vin", "coinbase"]
OUT_KEY = ["output_block_height", "output_txid", "output_vout"]
IN_KEY = ["input_block_height", "input_txid", "input_vin"]
HIST_KEY = ["address", "block_height", "txid"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _with_null_inputs(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select(
        *[F.col(c) if c in df.columns else F.lit(None).cast(like.schema[c].dataType).alias(c) for c in lg.SPEND_COLUMNS]
    )


def _spend_rows(df: DataFrame, like: DataFrame) -> DataFrame:
    return _with_null_inputs(df, like)


def _explode_out(df: DataFrame, height: str, txid: str) -> DataFrame:
    """Address rows of outputs: (address, block_height, txid, value) keyed by the given columns."""
    return df.select(
        F.explode("addresses").alias("address"),
        F.col(height).alias("block_height"),
        F.col(txid).alias("txid"),
        "value",
    )


def apply_stats_delta(
    stats: DataFrame,
    history_removed: DataFrame,
    history_added: DataFrame,
    unspent_removed: DataFrame,
    unspent_added: DataFrame,
) -> DataFrame:
    """Stats after removing and adding ledger and unspent rows.

    Every changed row becomes a signed per-address delta; deltas are summed
    (partially, before the shuffle) and merged with the stats rows. Addresses
    left without history rows disappear.
    """

    def hist(df: DataFrame, sign: int) -> DataFrame:
        conf = F.col("block_height").isNotNull()
        zero = F.lit(0).cast("decimal(38,0)")
        return df.select(
            "address",
            (F.when(conf, sign).otherwise(0)).alias("dhc"),
            (F.when(conf, 0).otherwise(sign)).alias("dhu"),
            F.lit(0).alias("duc"),
            F.lit(0).alias("duu"),
            F.when(conf, F.col("received") * sign).otherwise(zero).cast("decimal(38,0)").alias("drc"),
            F.when(conf, zero).otherwise(F.col("received") * sign).cast("decimal(38,0)").alias("dru"),
            F.when(conf, F.col("sent") * sign).otherwise(zero).cast("decimal(38,0)").alias("dsc"),
            F.when(conf, zero).otherwise(F.col("sent") * sign).cast("decimal(38,0)").alias("dsu"),
        )

    def uns(df: DataFrame, sign: int) -> DataFrame:
        conf = F.col("block_height").isNotNull()
        zero = F.lit(0).cast("decimal(38,0)")
        return df.select(
            "address",
            F.lit(0).alias("dhc"),
            F.lit(0).alias("dhu"),
            (F.when(conf, sign).otherwise(0)).alias("duc"),
            (F.when(conf, 0).otherwise(sign)).alias("duu"),
            zero.alias("drc"),
            zero.alias("dru"),
            zero.alias("dsc"),
            zero.alias("dsu"),
        )

    deltas = _union(
        [hist(history_removed, -1), hist(history_added, 1), uns(unspent_removed, -1), uns(unspent_added, 1)]
    )
    names = ["dhc", "dhu", "duc", "duu", "drc", "dru", "dsc", "dsu"]
    per = deltas.groupBy("address").agg(*[F.sum(c).alias(c) for c in names])
    pairs = {
        "count_history_confirmed": "dhc",
        "count_history_unconfirmed": "dhu",
        "count_unspent_confirmed": "duc",
        "count_unspent_unconfirmed": "duu",
        "received_confirmed": "drc",
        "received_unconfirmed": "dru",
        "sent_confirmed": "dsc",
        "sent_unconfirmed": "dsu",
    }
    merged = stats.join(per, "address", "full")
    cols = []
    for col, d in pairs.items():
        kind = "int" if col.startswith("count") else SAT
        cols.append((F.coalesce(F.col(col), F.lit(0)) + F.coalesce(F.col(d), F.lit(0))).cast(kind).alias(col))
    out = merged.select("address", *cols)
    return out.where((F.col("count_history_confirmed") + F.col("count_history_unconfirmed")) > 0)


def _recompute_history(keys: DataFrame, outputs: DataFrame, pairs: DataFrame, txs: DataFrame) -> DataFrame:
    """History rows for the given (address, block_height, txid) keys from scratch.

    Credits come from the outputs, debits from the spend pairs; tx_index and
    time come from the transaction. Keys without any entry give no row.
    """
    zero = F.lit(0).cast(SAT)
    credits = _explode_out(outputs, "block_height", "txid").select(
        *HIST_KEY, F.col("value").alias("received"), zero.alias("sent")
    )
    debits = _explode_out(pairs, "input_block_height", "input_txid").select(
        *HIST_KEY, zero.alias("received"), F.col("value").alias("sent")
    )
    entries = credits.unionByName(debits).join(keys, HIST_KEY, "left_semi")
    sums = entries.groupBy(*HIST_KEY).agg(
        F.sum("received").try_cast(SAT).alias("received"), F.sum("sent").try_cast(SAT).alias("sent")
    )
    own = txs.join(keys.select("block_height", "txid").distinct(), ["block_height", "txid"], "left_semi")
    meta = own.groupBy("block_height", "txid").agg(F.min("index").alias("tx_index"), F.min("time").alias("time"))
    return sums.join(meta, ["block_height", "txid"]).select(*lg.HISTORY_COLUMNS)


def _adjust_totals(transactions: DataFrame, blocks: DataFrame, change: DataFrame):
    """Add a per-input-transaction change of inputs_total (may be negative)."""
    per_tx = change.groupBy(F.col("input_block_height").alias("block_height"), F.col("input_txid").alias("txid")).agg(
        F.sum("value").alias("d")
    )
    listed = transactions.select("block_height", "txid").join(per_tx, ["block_height", "txid"])
    per_block = listed.groupBy(F.col("block_height").alias("height")).agg(F.sum("d").alias("d"))
    tx = transactions.join(per_tx, ["block_height", "txid"], "left").withColumn(
        "inputs_total", (F.col("inputs_total") + F.coalesce("d", F.lit(0))).cast(SAT)
    )
    bl = blocks.join(per_block, "height", "left").withColumn(
        "inputs_total", (F.col("inputs_total") + F.coalesce("d", F.lit(0))).cast(SAT)
    )
    return tx.select(*transactions.columns), bl.select(*blocks.columns)


def rollback_tables(t: dict[str, DataFrame], from_height: int) -> dict[str, DataFrame]:
    """Remove every block with height >= from_height and all rows those blocks made.

    The new top block loses its next_hash; outputs spent only by removed
    inputs are unspent again; inputs that only removed outputs resolved are
    lone again; stats are corrected by deltas. The result equals a batch
    build over the remaining blocks.
    """
    f = from_height
    s = t["spends"]
    in_present = F.col("input_txid").isNotNull()
    out_present = F.col("output_txid").isNotNull()
    in_gone = in_present & (F.col("input_block_height") >= f)
    out_gone = out_present & (F.col("output_block_height") >= f)

    kept_pairs = s.where(in_present & out_present & ~in_gone & ~out_gone)
    kept_unspent = s.where(~in_present & out_present & ~out_gone)
    kept_lone = s.where(in_present & ~out_present & ~in_gone)
    # Beyond the removed blocks little is reached. Stored, it is known to be little and sent to the tables, not they to it.
    reached = {
        "reopened": s.where(in_gone & out_present & ~out_gone).select(*OUT_COLS).distinct(),
        "lost": s.where(out_gone & in_present & ~in_gone),
    }
    reopened, lost = st.staged(s.sparkSession, reached, "rollback-reached").values()
    relone = lost.select(*IN_COLS).distinct()
    reopened = reopened.join(kept_pairs.select(*OUT_KEY).join(reopened, OUT_KEY, "left_semi"), OUT_KEY, "left_anti")
    relone = relone.join(kept_pairs.select(*IN_KEY).join(relone, IN_KEY, "left_semi"), IN_KEY, "left_anti")
    spends = _union([kept_pairs, kept_unspent, kept_lone, _spend_rows(reopened, s), _spend_rows(relone, s)])

    txs = t["txs"].where(F.col("block_height") < f)
    outputs = t["outputs"].where(F.col("block_height") < f)
    transactions = t["transactions"].where(F.col("block_height") < f)
    blocks = t["blocks"].where(F.col("height") < f)
    blocks = blocks.withColumn("next_hash", F.when(F.col("height") == f - 1, F.lit(None)).otherwise(F.col("next_hash")))
    negative = lost.select("input_block_height", "input_txid", (-F.col("value")).alias("value"))
    transactions, blocks = _adjust_totals(transactions, blocks, negative)

    history = t["history"]
    affected = _explode_out(lost, "input_block_height", "input_txid").select(*HIST_KEY).distinct()
    hist_kept = history.where(F.col("block_height") < f)
    recomputed = _recompute_history(affected, outputs, kept_pairs, txs)
    new_history = hist_kept.join(affected, HIST_KEY, "left_anti").unionByName(recomputed)
    history_removed = history.where(F.col("block_height") >= f).unionByName(
        hist_kept.join(affected, HIST_KEY, "left_semi")
    )

    unspent = t["unspent"]
    reopened_rows = lg.address_unspent(_spend_rows(reopened, s))
    new_unspent = unspent.where(F.col("block_height") < f).unionByName(reopened_rows)
    stats = apply_stats_delta(
        t["stats"], history_removed, recomputed, unspent.where(F.col("block_height") >= f), reopened_rows
    )
    return {
        "blocks": blocks,
        "txs": txs,
        "inputs": t["inputs"].where(F.col("block_height") < f),
        "outputs": outputs,
        "transactions": transactions,
        "spends": spends,
        "history": new_history,
        "unspent": new_unspent,
        "stats": stats,
    }


def append_tables(t: dict[str, DataFrame], new_blocks: DataFrame) -> dict[str, DataFrame]:
    """Extend an index by decoded blocks whose parents are already checked.

    New inputs are matched against the old and new outputs, and old inputs
    against the new outputs (a repeated txid can make an old input match a
    new output). Old unspent rows that a new input spends become pairs, and
    old lone inputs that a new output resolves stop being lone. The result
    equals a batch build over the old and new blocks together.
    """
    s = t["spends"]
    n_txs = fl.flatten_transactions(new_blocks)
    n_in = fl.input_rows(new_blocks)
    n_out = fl.flatten_outputs(new_blocks)
    n_headers = fl.block_headers(new_blocks)

    new_in = n_in.where(F.col("coinbase").isNull()).select(
        F.col("block_height").alias("input_block_height"),
        F.col("txid").alias("input_txid"),
        F.col("vin").alias("input_vin"),
        "coinbase",
        F.col("output_txid").alias("spent_txid"),
        F.col("output_vout").alias("spent_vout"),
        F.col("tx_index").alias("input_tx_index"),
        F.col("time").alias("input_time"),
    )
    old_in = t["inputs"].where(F.col("coinbase").isNull()).select(
        F.col("block_height").alias("input_block_height"),
        F.col("txid").alias("input_txid"),
        F.col("vin").alias("input_vin"),
        "coinbase",
        F.col("output_txid").alias("spent_txid"),
        F.col("output_vout").alias("spent_vout"),
    )
    new_out = n_out.select(
        F.col("block_height").alias("output_block_height"),
        F.col("txid").alias("output_txid"),
        F.col("vout").alias("output_vout"),
        "value",
        "addresses",
    )
    old_out = s.where(F.col("output_txid").isNotNull()).select(*OUT_COLS).distinct()

    def pairs(ins: DataFrame, outs: DataFrame) -> DataFrame:
        """Inputs with the outputs they spend; hashes are packed for the join."""
        extra = [c for c in ("input_tx_index", "input_time") if c in ins.columns]
        ins = ins.withColumns({c: pack_hash(F.col(c)) for c in ("input_txid", "spent_txid")})
        outs = outs.withColumn("output_txid", pack_hash(F.col("output_txid")))
        cond = (ins["spent_txid"] == outs["output_txid"]) & (ins["spent_vout"] == outs["output_vout"])
        both = ins.join(outs, cond).withColumns({c: unpack_hash(F.col(c)) for c in ("input_txid", "output_txid")})
        return both.select(*lg.SPEND_COLUMNS, *extra)

    # All updated tables follow from these pairs, whose number is that of the new links.
    found = {"new_old": pairs(new_in, old_out), "new_new": pairs(new_in, new_out), "old_new": pairs(old_in, new_out)}
    p_new_old, p_new_new, p_old_new = st.staged(new_blocks.sparkSession, found, "append-pairs").values()
    added_pairs = _union([p.select(*lg.SPEND_COLUMNS) for p in (p_new_old, p_new_new, p_old_new)])

    # A new output is spent, and a new input resolved, if and only if a pair holds it.
    spent_new = _union([p.select(*OUT_KEY) for p in (p_new_new, p_old_new)])
    new_unspent_out = new_out.join(spent_new, OUT_KEY, "left_anti")
    new_unspent_out = st.staged(new_blocks.sparkSession, {"unspent": new_unspent_out}, "append-unspent")["unspent"]
    resolved_in = _union([p.select(*IN_KEY) for p in (p_new_old, p_new_new)])
    new_lone = (
        new_in.join(resolved_in, IN_KEY, "left_anti")
        .select(*IN_COLS)
        .unionByName(
            n_in.where(F.col("coinbase").isNotNull()).select(
                F.col("block_height").alias("input_block_height"),
                F.col("txid").alias("input_txid"),
                F.col("vin").alias("input_vin"),
                "coinbase",
            )
        )
    )
    now_spent_old = p_new_old.select(*OUT_KEY).distinct()
    now_resolved_old = p_old_new.select(*IN_KEY).distinct()
    is_unspent = F.col("input_txid").isNull()
    is_lone = F.col("output_txid").isNull() & F.col("coinbase").isNull()
    kept_old = _union(
        [
            s.where(~is_unspent & ~is_lone),
            s.where(is_unspent).join(now_spent_old, OUT_KEY, "left_anti"),
            s.where(is_lone).join(now_resolved_old, IN_KEY, "left_anti"),
        ]
    )
    spends = _union(
        [kept_old, added_pairs, _spend_rows(new_unspent_out, s), _spend_rows(new_lone, s)]
    )

    # Totals: new transactions from their own pairs, old ones from pairs that
    # now resolve their inputs.
    resolved_new = _union([p_new_old, p_new_new]).select(
        F.col("input_block_height").alias("block_height"), F.col("input_txid").alias("txid"), "value"
    )
    n_transactions = lg.transaction_totals(n_txs, resolved_new)
    transactions, old_blocks = _adjust_totals(t["transactions"], t["blocks"], p_old_new)
    transactions = transactions.unionByName(n_transactions)
    n_block_rows = lg.block_totals(n_headers, n_transactions)
    all_blocks = old_blocks.unionByName(n_block_rows)
    links = lg.link_next_hash(all_blocks.select("height", "hash")).select("height", F.col("next_hash").alias("nh"))
    blocks = all_blocks.join(links, "height", "left").withColumn("next_hash", F.col("nh")).select(*t["blocks"].columns)

    # History: rows of new transactions, and the debits of old transactions whose
    # inputs now resolve through a new output, added to the rows these have.
    outputs = t["outputs"].unionByName(n_out)
    old_txs = t["txs"].select(
        F.col("block_height").alias("input_block_height"), F.col("txid").alias("input_txid"), "index", "time"
    )
    of_tx = ["input_block_height", "input_txid"]
    places = old_txs.join(p_old_new.select(*of_tx).distinct(), of_tx, "left_semi").groupBy(*of_tx).agg(
        F.min("index").alias("input_tx_index"), F.min("time").alias("input_time")
    )
    now_resolved = p_old_new.join(places, ["input_block_height", "input_txid"])
    resolved = lg.resolve_inputs(_union([p_new_old, p_new_new, now_resolved]))
    added = lg.address_history(fl.explode_addresses(fl.output_rows(new_blocks)), resolved)
    added = st.staged(new_blocks.sparkSession, {"history": added}, "append-history")["history"]
    touched = _explode_out(p_old_new, "input_block_height", "input_txid").select(*HIST_KEY).distinct()
    history = t["history"]
    old_touched = history.join(touched, HIST_KEY, "left_semi")
    # An amount out of range is NULL and stays so.
    sums = [F.when(F.every(F.col(c).isNotNull()), F.sum(c)).try_cast(SAT).alias(c) for c in ("received", "sent")]
    merged = added.join(touched, HIST_KEY, "left_semi").unionByName(old_touched).groupBy(*HIST_KEY).agg(
        F.min("tx_index").alias("tx_index"), F.min("time").alias("time"), *sums
    )
    recomputed = added.join(touched, HIST_KEY, "left_anti").unionByName(merged)
    new_history = history.join(touched, HIST_KEY, "left_anti").unionByName(recomputed)

    unspent = t["unspent"]
    gone_unspent = unspent.join(
        now_spent_old.select(
            F.col("output_block_height").alias("block_height"),
            F.col("output_txid").alias("txid"),
            F.col("output_vout").alias("vout"),
        ),
        ["block_height", "txid", "vout"],
        "left_semi",
    )
    added_unspent = lg.address_unspent(_spend_rows(new_unspent_out, s))
    new_unspent = unspent.join(
        now_spent_old.select(
            F.col("output_block_height").alias("block_height"),
            F.col("output_txid").alias("txid"),
            F.col("output_vout").alias("vout"),
        ),
        ["block_height", "txid", "vout"],
        "left_anti",
    ).unionByName(added_unspent)
    stats = apply_stats_delta(t["stats"], old_touched, recomputed, gone_unspent, added_unspent)
    return {
        "blocks": blocks,
        "txs": t["txs"].unionByName(n_txs),
        "inputs": t["inputs"].unionByName(n_in.select(*fl.INPUT_COLUMNS)),
        "outputs": outputs,
        "transactions": transactions,
        "spends": spends,
        "history": new_history,
        "unspent": new_unspent,
        "stats": stats,
    }


def append_outcomes(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Which offered blocks an index accepts, offered in height order.

    stored: (height, hash) of the existing index. offered: (height, hash,
    prev_hash), one block per height, all above the stored ones. A block is
    appended when the block one height down is stored (or appended) and its
    hash is the block's prev_hash; the first failure rejects every block
    above it as well, since a rejected block is never stored.
    """
    known = stored.select("height", "hash").unionByName(offered.select("height", "hash"))
    parent = known.select((F.col("height") + 1).alias("height"), F.col("hash").alias("parent_hash"))
    checked = offered.join(parent, "height", "left").withColumn(
        "fault",
        F.when(F.col("parent_hash").isNull(), F.lit("missing_parent")).when(
            ~F.col("parent_hash").eqNullSafe(F.col("prev_hash")), F.lit("wrong_parent")
        ),
    )
    first = checked.where(F.col("fault").isNotNull()).select(F.min("height")).scalar()
    return (
        checked.withColumn("first_fault", first)
        .select(
            F.col("height").cast("bigint").alias("height"),
            "hash",
            F.when(F.col("first_fault").isNull() | (F.col("height") < F.col("first_fault")), F.lit("appended"))
            .when(F.col("height") == F.col("first_fault"), F.col("fault"))
            .otherwise(F.lit("missing_parent"))
            .alias("outcome"),
        )
    )


def backfill_report(old_canonical: DataFrame, old_inputs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Heights a late delivery filled, with the inputs the gap had left unresolved.

    old_canonical and old_inputs describe the index before the late rows;
    tables is the index after them. A filled height is missing from the old
    canonical blocks (up to the old best height) and present now.
    resolved_inputs counts the spend pairs whose output lies in that block and
    whose input was already indexed.
    """
    old_best = old_canonical.select(F.max("height")).scalar()
    now = tables["blocks"].select(F.col("height").cast("bigint").alias("height"), "hash")
    filled = now.join(
        old_canonical.select(F.col("height").cast("bigint").alias("height")), "height", "left_anti"
    ).where(F.col("height") <= old_best)
    indexed = old_inputs.select(
        F.col("block_height").alias("input_block_height"),
        F.col("txid").alias("input_txid"),
        F.col("vin").alias("input_vin"),
    )
    pairs = tables["spends"].where(F.col("input_txid").isNotNull() & F.col("output_txid").isNotNull())
    counted = (
        pairs.join(indexed, IN_KEY, "left_semi")
        .groupBy(F.col("output_block_height").cast("bigint").alias("height"))
        .agg(F.count("*").alias("resolved_inputs"))
    )
    return filled.join(counted, "height", "left").select(
        "height",
        "hash",
        F.coalesce("resolved_inputs", F.lit(0)).cast("bigint").alias("resolved_inputs"),
    )


def reorg_report(accepted: DataFrame, canonical: DataFrame) -> DataFrame:
    """Heights whose first stored block was later replaced by the canonical one.

    Deliveries are replayed in (landed_at, delivery_id) order: the first
    arrival at a height is stored, and it is replaced when the canonical
    block's hash arrives, if that is a different hash.
    """
    first = accepted.groupBy("height").agg(F.min(F.struct("landed_at", "delivery_id", "hash")).alias("f"))
    canon_arrival = (
        accepted.join(canonical.select("height", "hash"), ["height", "hash"], "left_semi")
        .groupBy("height", "hash")
        .agg(F.min("landed_at").alias("replaced_at"))
    )
    return (
        first.join(canon_arrival, "height")
        .where(F.col("f.hash") != F.col("hash"))
        .select(
            F.col("height").cast("bigint").alias("height"),
            F.col("f.hash").alias("replaced_hash"),
            F.col("hash").alias("new_hash"),
            "replaced_at",
        )
    )


def reconcile_tables(
    t: dict[str, DataFrame], stored: DataFrame, blocks: DataFrame
) -> tuple[dict[str, DataFrame], int | None]:
    """Bring an index in line with a new canonical choice.

    stored is (height, hash) of the blocks the index holds; blocks is the
    decoded content of the new canonical blocks. Heights whose block changed
    are rolled back from the lowest one; every canonical block the index
    then lacks is appended, filled gaps included, and old inputs those blocks
    resolve are linked. Returns the tables, equal to a batch build of the new
    canonical blocks, and the height rolled back from (None when nothing was
    replaced).
    """
    new = blocks.select("height", F.col("hash").alias("new_hash"))
    changed = (
        stored.select("height", "hash")
        .join(new, "height")
        .where(F.col("hash") != F.col("new_hash"))
        .agg(F.min("height"))
        .first()[0]
    )
    kept = stored.select("height")
    if changed is not None:
        t = st.staged(blocks.sparkSession, rollback_tables(t, changed), "reconciled")
        kept = kept.where(F.col("height") < changed)
    # Heights are few; sent to the blocks, they spare a shuffle of all content for every table.
    missing = blocks.join(F.broadcast(kept), "height", "left_anti")
    return append_tables(t, missing), changed


def first_arrivals(accepted: DataFrame) -> DataFrame:
    """The first accepted delivery at each height, in (landed_at, delivery_id) order."""
    first = F.min(F.struct("landed_at", "delivery_id", "hash")).alias("f")
    return accepted.groupBy("height").agg(first).select(
        "height", F.col("f.hash").alias("hash"), F.col("f.delivery_id").alias("delivery_id")
    )
