"""Landed block documents: fixed-schema decode and quarantine.

A landed row is (delivery_id, landed_at, peer, doc) where doc is one verbose
block as JSON text. Each document is parsed twice with fixed schemas, never
inferred:

* a *raw* view whose leaves are strings and whose input and output items are
  kept as JSON text. It never fails on a type, so it is what the wire rules
  are checked against (key presence, repeated keys, quoted amounts).
* a *typed* view with integers and exact decimals. Spark reads JSON numbers
  into ``DecimalType`` from their text, so amounts never pass through a
  binary float. A field whose type does not match comes back NULL while the
  rest of the document still parses, which is how out-of-range integers are
  found.

Both stop at the end of the first object and round an amount to the decimals of
its type. Two narrow looks at the text itself find what they pass over: text after
the object, and amounts with more decimals than the typed view keeps.

Both parses run inside the scan's tasks; nothing here shuffles except the
final de-duplication of exact copy rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxo_spark.functions.columns import is_even_hex, is_hash, is_u32

BLOCK_DOCS_COLUMNS = ["delivery_id", "landed_at", "peer", "doc"]

RAW_DOC_SCHEMA = (
    "hash string, height string, previousblockhash string, nextblockhash string, "
    "size string, time string, "
    "tx array<struct<txid:string,hash:string,hex:string,vin:array<string>,vout:array<string>>>, "
    "_corrupt_record string"
)

TYPED_DOC_SCHEMA = (
    "hash string, height bigint, previousblockhash string, nextblockhash string, "
    "size bigint, time bigint, "
    "tx array<struct<txid:string,hash:string,hex:string,"
    "vin:array<struct<coinbase:string,txid:string,vout:bigint>>,"
    "vout:array<struct<value:decimal(38,16),scriptPubKey:struct<addresses:array<string>>>>>>"
)

# Schema of a decoded block, as the index jobs consume it.
BLOCK_TX_TYPE = (
    "array<struct<txid:string,hash:string,hex:string,"
    "vin:array<struct<coinbase:string,txid:string,vout:bigint>>,"
    "vout:array<struct<value:decimal(30,8),addresses:array<string>>>>>"
)
# The same with the narrower amounts that readers of single blocks expect.
READ_TX_TYPE = BLOCK_TX_TYPE.replace("decimal(30,8)", "decimal(16,8)")

# Keys an input item may carry; any other key breaks the 'input' rule.
INPUT_KEYS = ["coinbase", "txid", "vout", "sequence", "scriptSig", "txinwitness"]

# Wire rules in the order they are reported; a document gets the first it breaks.
REASONS = ["json", "missing", "input", "hash", "hex", "integer", "amount"]

_RAW_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record"}
# Numbers whose last digits the typed view may have rounded away.
_LONG_NUMBER = r"\.[0-9]{17}|[0-9][eE]-[0-9]"


def load_block_docs(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed documents table, pruned to the columns the index uses.

    JSON decoding is the most expensive step of the index, and a table stored
    as a few large row groups scans in a few tasks. When the scan yields fewer
    partitions than the session has cores, the rows are spread round-robin;
    a large table already scans in many splits and is left as it is.
    """
    docs = spark.read.parquet(path).select(*BLOCK_DOCS_COLUMNS)
    cores = spark.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < cores:
        docs = docs.repartition(cores)
    return docs


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _any(arr: Column, pred) -> Column:
    return _false_if_null(F.exists(arr, pred))


def one_object(doc: Column) -> Column:
    """True when a text is one JSON object alone, white space aside.

    The text is read as the first item of a list. An object put behind it is the
    second item only if nothing else ends the list or comes between.
    """
    items = F.from_json(F.concat(F.lit("["), doc, F.lit(",{}]")), "array<struct<hash:string>>")
    return doc.rlike(r"\A\s*\{") & F.coalesce(F.size(items) == 2, F.lit(False))


def _exact_values(doc: Column) -> Column:
    """The amounts of all outputs as they are written, for texts with long numbers; else NULL."""
    read = F.variant_get(F.try_parse_json(doc), "$.tx", "array<struct<vout:array<struct<value:string>>>>")
    values = F.flatten(F.transform(read, lambda tx: F.transform(tx["vout"], lambda o: o["value"])))
    return F.when(doc.rlike(_LONG_NUMBER), values)


def _parsed(docs: DataFrame) -> DataFrame:
    """Attach the raw and typed parses plus per-item facts used by the rules."""
    stage = docs.select(
        "delivery_id",
        "landed_at",
        "peer",
        F.from_json("doc", RAW_DOC_SCHEMA, _RAW_OPTIONS).alias("r"),
        F.from_json("doc", TYPED_DOC_SCHEMA).alias("t"),
        (~one_object(F.col("doc"))).alias("not_object"),
        F.json_object_keys("doc").alias("keys"),
        _exact_values(F.col("doc")).alias("exact"),
    )
    empty = F.array().cast("array<string>")
    # Every input and output item of the document, each parsed once here so the
    # rules below read fields instead of re-parsing the text.
    # The typed fields of an input item come from the typed parse at the same
    # position, so only its key list is read from the raw text.
    vins = F.flatten(
        F.transform(
            F.coalesce(F.col("r.tx"), F.array().cast(f"array<{_raw_tx_type()}>")),
            lambda tx, i: F.transform(
                F.coalesce(tx["vin"], empty),
                lambda e, j: F.struct(
                    F.json_object_keys(e).alias("k"),
                    F.try_element_at(
                        F.try_element_at(F.col("t.tx"), i + 1)["vin"], j + 1
                    ).alias("p"),
                ),
            ),
        )
    )
    vouts = F.flatten(
        F.transform(
            F.coalesce(F.col("r.tx"), F.array().cast(f"array<{_raw_tx_type()}>")),
            lambda tx: F.transform(
                F.coalesce(tx["vout"], empty),
                lambda e: F.struct(
                    F.json_object_keys(e).alias("k"),
                    F.from_json(e, "value double")["value"].alias("num"),
                ),
            ),
        )
    )
    values = F.flatten(
        F.transform(
            F.coalesce(F.col("t.tx"), F.array().cast(f"array<{_typed_tx_type()}>")),
            lambda tx: F.transform(
                F.coalesce(tx["vout"], F.array().cast(_typed_vout_type())),
                lambda o: o["value"],
            ),
        )
    )
    return stage.select("*", vins.alias("vins"), vouts.alias("vouts"), values.alias("values"))


def _raw_tx_type() -> str:
    return "struct<txid:string,hash:string,hex:string,vin:array<string>,vout:array<string>>"


def _typed_tx_type() -> str:
    return (
        "struct<txid:string,hash:string,hex:string,"
        "vin:array<struct<coinbase:string,txid:string,vout:bigint>>,"
        "vout:array<struct<value:decimal(38,16),scriptPubKey:struct<addresses:array<string>>>>>"
    )


def _typed_vout_type() -> str:
    return "array<struct<value:decimal(38,16),scriptPubKey:struct<addresses:array<string>>>>"


def _reason() -> Column:
    r, t = F.col("r"), F.col("t")
    allowed = F.array(*[F.lit(k) for k in INPUT_KEYS])

    def has(k: Column, key: str) -> Column:
        return _false_if_null(F.array_contains(k, key))

    json_bad = r.isNull() | r["_corrupt_record"].isNotNull() | F.col("not_object")

    missing = (
        r["hash"].isNull()
        | r["height"].isNull()
        | r["size"].isNull()
        | r["time"].isNull()
        | r["tx"].isNull()
        | _any(
            r["tx"],
            lambda tx: tx.isNull()
            | tx["hash"].isNull()
            | tx["hex"].isNull()
            | tx["vin"].isNull()
            | tx["vout"].isNull(),
        )
        | _any(
            F.col("vouts"),
            lambda o: o["k"].isNull() | ~has(o["k"], "value") | ~has(o["k"], "scriptPubKey"),
        )
    )

    def input_item_bad(x: Column) -> Column:
        k = x["k"]
        cb, tx, vo = has(k, "coinbase"), has(k, "txid"), has(k, "vout")
        return (
            k.isNull()
            | (cb == tx)
            | (tx & ~vo)
            | (F.size(F.array_except(k, allowed)) > 0)
            | (F.size(k) != F.size(F.array_distinct(k)))
        )

    input_bad = _any(F.col("vins"), input_item_bad)

    hash_bad = (
        ~is_hash(r["hash"])
        | (has(F.col("keys"), "previousblockhash") & ~is_hash(r["previousblockhash"]))
        | (has(F.col("keys"), "nextblockhash") & ~is_hash(r["nextblockhash"]))
        | _any(
            r["tx"],
            lambda tx: ~is_hash(tx["hash"]) | (tx["txid"].isNotNull() & ~is_hash(tx["txid"])),
        )
        | _any(F.col("vins"), lambda x: has(x["k"], "txid") & ~is_hash(x["p"]["txid"]))
    )

    hex_bad = _any(r["tx"], lambda tx: ~is_even_hex(tx["hex"])) | _any(
        F.col("vins"), lambda x: has(x["k"], "coinbase") & ~is_even_hex(x["p"]["coinbase"])
    )

    integer_bad = (
        ~is_u32(t["height"])
        | ~is_u32(t["size"])
        | ~is_u32(t["time"])
        | _any(F.col("vins"), lambda x: has(x["k"], "vout") & ~is_u32(x["p"]["vout"]))
    )

    amount_bad = _any(F.col("vouts"), lambda o: has(o["k"], "value") & o["num"].isNull()) | _any(
        F.col("values"),
        lambda v: v.isNull() | (v < 0) | (v != F.round(v, 8)),
    )
    # A number with an exponent is a double here: too small a one was rounded in the typed view.
    amount_bad = amount_bad | _any(
        F.col("exact"),
        lambda v: v.rlike(r"\A[^eE]*\.[0-9]{8}[0-9]*[1-9]\z")
        | (v.rlike("[eE]-") & (F.round(v.try_cast("decimal(38,16)"), 8).cast("double") != v.try_cast("double"))),
    )

    checks = [json_bad, missing, input_bad, hash_bad, hex_bad, integer_bad, amount_bad]
    out = None
    for name, cond in zip(REASONS, checks):
        cond = _false_if_null(cond)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def classify_block_docs(docs: DataFrame) -> DataFrame:
    """Per landed row: delivery facts, the first broken rule (NULL when clean)
    and the block's identity fields.

    Exact copy rows are not merged here, so callers de-duplicate on the
    narrow columns they keep.
    """
    return _parsed(docs).select(
        "delivery_id",
        "landed_at",
        "peer",
        _reason().alias("reason"),
        F.col("t.height").alias("height"),
        F.lower("t.hash").alias("hash"),
        F.lower("t.previousblockhash").alias("prev_hash"),
    )


def delivery_verdicts(docs: DataFrame) -> DataFrame:
    """One row per distinct delivery_id: delivery facts, reason and identity.

    Exact copy rows are merged by an aggregation on delivery_id over the
    narrow classified columns. Filtering on the aggregated reason, rather than
    on the per-row expression, keeps Catalyst from pushing the predicate below
    the decode and parsing every document twice.
    """
    facts = F.struct("landed_at", "peer", "reason", "height", "hash", "prev_hash")
    return (
        classify_block_docs(docs)
        .groupBy("delivery_id")
        .agg(F.max(facts).alias("f"))
        .select("delivery_id", "f.*")
    )


def quarantine_block_docs(docs: DataFrame) -> DataFrame:
    """One row per distinct faulty delivery_id with the first rule it breaks."""
    return delivery_verdicts(docs).where(F.col("reason").isNotNull()).select("delivery_id", "reason")


def accepted_headers(docs: DataFrame) -> DataFrame:
    """Identity of every accepted delivery, one row per delivery_id."""
    return (
        delivery_verdicts(docs)
        .where(F.col("reason").isNull())
        .select("delivery_id", "landed_at", "peer", "height", "hash", "prev_hash")
    )


def decode_typed(docs: DataFrame) -> DataFrame:
    """Typed decode of documents already known to be valid.

    Hashes and hex are lower-cased, a missing txid falls back to the hash and
    amounts become exact decimal(30,8) coins.
    """
    t = F.from_json("doc", TYPED_DOC_SCHEMA)
    return docs.select("delivery_id", "landed_at", t.alias("t")).select(
        "delivery_id",
        "landed_at",
        F.col("t.height").alias("height"),
        F.lower("t.hash").alias("hash"),
        F.lower("t.previousblockhash").alias("prev_hash"),
        F.lower("t.nextblockhash").alias("next_hash"),
        F.col("t.size").alias("size"),
        F.col("t.time").alias("time"),
        F.transform(
            "t.tx",
            lambda x: F.struct(
                F.lower(F.coalesce(x["txid"], x["hash"])).alias("txid"),
                F.lower(x["hash"]).alias("hash"),
                F.lower(x["hex"]).alias("hex"),
                F.transform(
                    x["vin"],
                    lambda i: F.struct(
                        F.lower(i["coinbase"]).alias("coinbase"),
                        F.lower(i["txid"]).alias("txid"),
                        i["vout"].alias("vout"),
                    ),
                ).alias("vin"),
                F.transform(
                    x["vout"],
                    lambda o: F.struct(
                        o["value"].cast("decimal(30,8)").alias("value"),
                        o["scriptPubKey"]["addresses"].alias("addresses"),
                    ),
                ).alias("vout"),
            ),
        ).alias("tx"),
    )


def read_block_docs(docs: DataFrame) -> DataFrame:
    """Every accepted document decoded into one typed nested row per delivery_id.

    Amounts are decimal(16,8) here; one of 10^8 coins or more, which the index
    tables hold exactly, is NULL in this view.
    """
    accepted = accepted_headers(docs).select("delivery_id")
    chosen = docs.join(accepted, "delivery_id", "left_semi").dropDuplicates(["delivery_id"])
    return decode_typed(chosen).withColumn("tx", F.col("tx").try_cast(READ_TX_TYPE))
