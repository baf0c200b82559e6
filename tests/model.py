"""A small row-by-row model of the index, written independently of Spark.

It reads documents with Python's json module (exact decimals, repeated keys
recorded) and applies the wire rules and ledger rules one row at a time. The
tests compare the Spark jobs with it on small tables.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import Decimal

HASH = re.compile(r"^[0-9a-fA-F]{64}\Z")
HEX = re.compile(r"^([0-9a-fA-F]{2})*\Z")
INPUT_KEYS = {"coinbase", "txid", "vout", "sequence", "scriptSig", "txinwitness"}
MAX_U32 = 2**32 - 1


class Obj(dict):
    """A JSON object that remembers whether a key was repeated."""

    repeated = False


def _hook(pairs):
    o = Obj(pairs)
    o.repeated = len(o) != len(pairs)
    return o


def parse(doc: str):
    try:
        v = json.loads(doc, object_pairs_hook=_hook, parse_float=Decimal)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _is_hash(v) -> bool:
    return isinstance(v, str) and bool(HASH.match(v))


def _is_hex(v) -> bool:
    return isinstance(v, str) and bool(HEX.match(v))


def _is_u32(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and 0 <= v <= MAX_U32


def _is_amount(v) -> bool:
    if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
        return False
    d = Decimal(v)
    return d >= 0 and (d * 10**8) % 1 == 0 and d < 10**22


def reason(doc: str) -> str | None:
    b = parse(doc)
    if b is None:
        return "json"
    txs = b.get("tx")
    if any(b.get(k) is None for k in ("hash", "height", "size", "time", "tx")) or not isinstance(txs, list):
        return "missing"
    for tx in txs:
        if not isinstance(tx, dict) or any(tx.get(k) is None for k in ("hash", "hex", "vin", "vout")):
            return "missing"
        for o in tx["vout"]:
            if not isinstance(o, dict) or "value" not in o or "scriptPubKey" not in o:
                return "missing"
    vins = [i for tx in txs for i in tx["vin"]]
    for i in vins:
        if not isinstance(i, dict):
            return "input"
        cb, tid = "coinbase" in i, "txid" in i
        if cb == tid or (tid and "vout" not in i) or set(i) - INPUT_KEYS or i.repeated:
            return "input"
    for k in ("previousblockhash", "nextblockhash"):
        if k in b and b[k] is None:
            return "hash"
        if k in b and not _is_hash(b[k]):
            return "hash"
    if not _is_hash(b["hash"]):
        return "hash"
    for tx in txs:
        if not _is_hash(tx["hash"]) or ("txid" in tx and tx["txid"] is not None and not _is_hash(tx["txid"])):
            return "hash"
    for i in vins:
        if "txid" in i and not _is_hash(i["txid"]):
            return "hash"
    for tx in txs:
        if not _is_hex(tx["hex"]):
            return "hex"
    for i in vins:
        if "coinbase" in i and not _is_hex(i["coinbase"]):
            return "hex"
    if not all(_is_u32(b[k]) for k in ("height", "size", "time")):
        return "integer"
    for i in vins:
        if "vout" in i and not _is_u32(i["vout"]):
            return "integer"
    for tx in txs:
        for o in tx["vout"]:
            if not _is_amount(o["value"]):
                return "amount"
    return None


def quarantine(rows) -> dict[int, str]:
    """delivery_id -> reason for faulty documents."""
    out = {}
    for r in rows:
        why = reason(r["doc"])
        if why is not None:
            out[r["delivery_id"]] = why
    return out


def accepted(rows) -> dict[int, dict]:
    """delivery_id -> {landed_at, peer, block} for clean documents."""
    out = {}
    for r in rows:
        if r["delivery_id"] in out or reason(r["doc"]) is not None:
            continue
        out[r["delivery_id"]] = {"landed_at": r["landed_at"], "peer": r["peer"], "block": parse(r["doc"])}
    return out


def lower(v):
    return v.lower() if isinstance(v, str) else v


def canonical(acc: dict[int, dict]) -> dict[int, tuple]:
    """height -> (hash, delivery_id, landed_at)."""
    per_hash = {}
    for did, a in acc.items():
        h = lower(a["block"]["hash"])
        key = (a["landed_at"], did)
        if h not in per_hash or key > per_hash[h][0]:
            per_hash[h] = (key, a["block"]["height"], lower(a["block"].get("previousblockhash")), did)
    named = {(prev, height - 1) for (_, height, prev, _) in per_hash.values() if prev is not None}
    best = {}
    for h, (key, height, prev, did) in per_hash.items():
        rank = ((h, height) in named, key[0], key[1])
        if height not in best or rank > best[height][0]:
            best[height] = (rank, h, did, key[0])
    return {height: (h, did, landed) for height, (_, h, did, landed) in best.items()}


def sat(v) -> int:
    return int(Decimal(v) * 10**8)


def build(blocks: list[dict]):
    """Index tables from decoded canonical blocks (as parsed by ``parse``)."""
    txs, inputs, outputs = [], [], []
    for b in blocks:
        height = b["height"]
        for index, tx in enumerate(b["tx"]):
            txid = lower(tx.get("txid") or tx["hash"])
            txs.append(
                {
                    "block_height": height,
                    "index": index,
                    "txid": txid,
                    "time": b["time"],
                    "inputs_count": len(tx["vin"]),
                    "outputs_count": len(tx["vout"]),
                    "outputs_total": sum(sat(o["value"]) for o in tx["vout"]),
                }
            )
            for vin, i in enumerate(tx["vin"]):
                inputs.append(
                    {
                        "block_height": height,
                        "txid": txid,
                        "vin": vin,
                        "tx_index": index,
                        "coinbase": lower(i.get("coinbase")),
                        "output_txid": lower(i.get("txid")),
                        "output_vout": i.get("vout"),
                    }
                )
            for vout, o in enumerate(tx["vout"]):
                outputs.append(
                    {
                        "block_height": height,
                        "txid": txid,
                        "vout": vout,
                        "tx_index": index,
                        "value": sat(o["value"]),
                        "addresses": (o["scriptPubKey"] or {}).get("addresses"),
                    }
                )
    by_outpoint = defaultdict(list)
    for o in outputs:
        by_outpoint[(o["txid"], o["vout"])].append(o)
    spends = []
    matched_outputs = set()
    for i in inputs:
        hits = [] if i["coinbase"] is not None else by_outpoint.get((i["output_txid"], i["output_vout"]), [])
        for o in hits:
            matched_outputs.add(id(o))
            spends.append((i, o))
        if not hits:
            spends.append((i, None))
    for o in outputs:
        if id(o) not in matched_outputs:
            spends.append((None, o))
    tx_meta = {(t["block_height"], t["txid"]): t for t in txs}
    inputs_total = defaultdict(int)
    history = {}

    def entry(address, height, txid):
        key = (address, height, txid)
        if key not in history:
            t = tx_meta[(height, txid)]
            history[key] = {"tx_index": t["index"], "time": t["time"], "received": 0, "sent": 0}
        return history[key]

    for o in outputs:
        for a in o["addresses"] or []:
            entry(a, o["block_height"], o["txid"])["received"] += o["value"]
    unspent = []
    for i, o in spends:
        if i is not None and o is not None:
            inputs_total[(i["block_height"], i["txid"])] += o["value"]
            for a in o["addresses"] or []:
                entry(a, i["block_height"], i["txid"])["sent"] += o["value"]
        if i is None:
            for a in o["addresses"] or []:
                unspent.append((a, o["block_height"], o["txid"], o["vout"], o["value"]))
    stats = defaultdict(lambda: [0, 0, 0, 0])
    for (a, _, _), h in history.items():
        s = stats[a]
        s[0] += 1
        s[2] += h["received"]
        s[3] += h["sent"]
    for u in unspent:
        stats[u[0]][1] += 1
    return {
        "txs": txs,
        "inputs": inputs,
        "outputs": outputs,
        "spends": spends,
        "inputs_total": inputs_total,
        "history": history,
        "unspent": unspent,
        "stats": dict(stats),
    }
