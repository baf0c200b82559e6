"""Secret scans that link the parts of a credential.

Some secrets show by themselves: a value assigned to a name like ``password``, a
cloud access identifier, a long hexadecimal string. Others are too common to
report alone: a login name, a bare random-looking token, the address of a
service. Such weak candidates are reported only when a complementary part of a
credential (who, secret, where) stands within ``SCOPE`` characters in the same
document.

The parts are found with regular expressions and joined as intervals: each part
is put into the bins of its surroundings, and a part meets only those in the bins
of its two ends. It is an existence test, so crowded places do not multiply rows. All of it
runs in Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxo_spark.llm.shared import stage

SCOPE = 200
_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@dataclass(frozen=True)
class Part:
    """A kind of span: its pattern, the group whose length counts and the least length, and its role in a credential."""

    kind: str
    pattern: str
    group: int
    least: int
    role: str
    weak: bool


PARTS = (
    Part("assign", r"((?i:password|passwd|secret|token|api_?key))" + _VALUE, 2, 8, "secret", False),
    Part("access", r"AKIA[A-Z0-9]+", 0, 16, "who", False),
    Part("hex", r"[0-9a-f]+", 0, 32, "secret", False),
    Part("login", r"\b((?i:user(?:name|_id)?|login|account|client_id))" + _VALUE, 2, 3, "who", True),
    Part("bare", r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}", 0, 32, "secret", True),
    Part("endpoint", r"\b[a-z][a-z0-9+]{1,12}://[A-Za-z0-9_.:@/-]+", 0, 12, "where", True),
)
# What must stand in every match of a pattern; texts without it are not searched further.
_HINTS = {"hex": r"[0-9a-f]{32}", "bare": r"[A-Za-z0-9+/]{32}", "access": "AKIA[A-Z0-9]{12}", "endpoint": "://"}


def _spans(text: Column, part: Part, rank: int) -> Column:
    """The part's matches in a text as (start, rank, kind, end), in characters, end exclusive."""
    pattern = F.lit(part.pattern)
    match = F.regexp_extract_all(text, pattern, F.lit(0))
    counted = F.regexp_extract_all(text, pattern, F.lit(part.group)) if part.group else match
    # The texts between the matches and the matches themselves take turns.
    sizes = F.arrays_zip(
        F.transform(F.split(text, part.pattern, -1), F.length).alias("gap"),
        F.transform(match, F.length).alias("size"),
        F.transform(counted, F.length).alias("counted"),
    )
    span = "struct<start:int,rank:int,kind:string,end:int>"
    none = F.array().cast(f"array<{span}>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(part.kind).alias("kind"), end.alias("end"))
        keep = F.coalesce(x["counted"] >= part.least, F.lit(False))
        return F.struct(
            end.alias("at"),
            F.when(keep, F.concat(state["found"], F.array(found.cast(span)))).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    found = F.aggregate(sizes, start.cast(f"struct<at:int,found:array<{span}>>"), step, lambda state: state["found"])
    return F.when(text.rlike(_HINTS.get(part.kind, part.pattern)), found).otherwise(none)


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(doc_id, key, certain, spans) per row of ``docs`` (doc_id, text).

    Both lists hold (start, rank, kind, end) by start, then by the order of PARTS;
    ``certain`` has the spans that count alone and ``spans`` also the linked ones.
    ``key`` is equal for rows with equal id and text. A null text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    lists = {False: [], True: []}
    for rank, part in enumerate(PARTS):
        lists[part.weak].append(_spans(text, part, rank))
    found = stage(
        docs.select(
            "doc_id",
            _key().alias("key"),
            F.sort_array(F.concat(*lists[False])).alias("certain"),
            F.concat(*lists[True]).alias("weak"),
        ),
        "secret-parts",
    )
    roles = F.array(*(F.lit(part.role) for part in PARTS))
    parts = (
        found.where(F.size("weak") > 0)
        .select("key", F.explode(F.concat("certain", "weak")).alias("span"))
        .withColumn("role", F.get(roles, F.col("span.rank")))
    )
    first, last = F.floor(F.col("span.start") / scope), F.floor(F.col("span.end") / scope)
    # Linked parts do not overlap, so one stands near the other's start or near its end.
    ends = F.explode(F.array_distinct(F.array(first, last)))
    weak = parts.where(F.col("span.rank").isin([i for i, part in enumerate(PARTS) if part.weak])).withColumn("bin", ends)
    # A part reaches ``scope`` characters beyond both ends.
    reach = F.sequence(F.greatest(first - 1, F.lit(0)), last + 1)
    near = parts.select("key", F.explode(reach).alias("bin"), F.col("span").alias("other"), F.col("role").alias("other_role"))
    close = (
        (weak["key"] == near["key"])
        & (weak["bin"] == near["bin"])
        & (F.col("role") != F.col("other_role"))
        # A service's address alone does not make a login name or the other way round.
        & ((F.col("role") == "secret") | (F.col("other_role") == "secret"))
        & (F.col("span.start") <= F.col("other.end") + scope)
        & (F.col("other.start") <= F.col("span.end") + scope)
        & ((F.col("span.start") >= F.col("other.end")) | (F.col("other.start") >= F.col("span.end")))
    )
    linked = weak.join(near, close, "left_semi").groupBy("key").agg(F.collect_set("span").alias("linked"))
    spans = F.when(F.col("linked").isNull(), F.col("certain")).otherwise(F.sort_array(F.concat("certain", "linked")))
    return found.join(linked, "key", "left").select("doc_id", "key", "certain", spans.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The rows of ``docs``, all columns, with every reported span of the text replaced by ``mask``."""
    suspect = F.lit(False)
    for part in PARTS:
        if not part.weak:
            suspect |= F.col("text").rlike(_HINTS.get(part.kind, part.pattern))
    # Weak parts are linked to a secret; bare tokens are the one weak kind of secret.
    suspect = F.coalesce(suspect | F.col("text").rlike(_HINTS["bare"]), F.lit(False))
    suspects = docs.where(suspect)
    found = find_secrets(suspects).where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])

    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        gap = F.substr(F.col("doc.text"), state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(new, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def rest(state: Column) -> Column:
        return F.concat(state["out"], F.substr(F.col("doc.text"), state["at"] + 1))

    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(F.aggregate("spans", start, step, rest))
    # Each row is kept whole, so that no name of its columns meets one of the join.
    masked = suspects.select(_key().alias("key"), F.struct("*").alias("doc")).join(found, "key", "left")
    columns = (text if name == "text" else F.col("doc").getField(name) for name in docs.columns)
    masked = masked.select(*(column.alias(name) for column, name in zip(columns, docs.columns, strict=True)))
    return docs.where(~suspect).unionByName(masked)
