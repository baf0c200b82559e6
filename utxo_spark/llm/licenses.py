"""Licence scans with a positional index of rare words.

Two things are found in each text: the names of licences, wherever their words
stand one after another, and licence notices, by templates.

For the notices, each template keeps its rarest words and where they stand in it.
A text is looked up by its own rarest licence words. Each place of such a word
says where a template would start; only starts on which all looked-up words of
the template agree are left, and there the template's key phrase must stand word
by word. Other words of the template may differ.

How rare a word is comes from the number of documents that hold it, counted over
all documents. All of it runs in Spark's own expressions, without a shuffle of texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxo_spark.llm.shared import let

# Letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names of licences and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Template:
    """A licence notice: its words, and the phrase among them that must be there."""

    label: str
    text: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_at(self) -> int:
        before, _, _ = f" {self.text} ".partition(f" {self.key} ")
        return len(before.split())


# Usual notices of common licences, in lower case without punctuation.
TEMPLATES = (
    Template("agpl-3.0", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that",
        "redistribution and use in source and binary forms",
    ),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
)

# Words kept per template, and words a text is looked up by.
INDEXED = 4
LOOKED_UP = 6
# No template is longer; keeps starts before a text's first word above zero.
LONGEST = 1000


def words(text: Column) -> Column:
    """The words of a text in lower case; null has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def document_frequencies(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, int]:
    """How many documents hold each word of the templates."""
    known = F.array(*[F.lit(word) for word in sorted({word for t in templates for word in t.words})])
    held = docs.select(F.explode(F.array_intersect(known, words(F.col("text")))).alias("word"))
    return {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}


def _stands(text: Column, phrase: list[str], at: Column) -> Column:
    """Whether the phrase stands in the text's words at a place."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.get(text, at + i) == word, F.lit(False)) for i, word in enumerate(phrase)])


def _rows(kind: str, rows: list[tuple]) -> Column:
    """A constant array of structs."""
    return F.array(*[F.struct(*map(F.lit, row)) for row in rows]).cast(f"array<struct<{kind}>>")


def _notices(text: Column, places: Column, templates: tuple[Template, ...], frequency: dict[str, int]) -> Column:
    """(template, share of its words in place) of each notice that stands in the text.

    ``places`` are the places of the indexed words.
    """
    indexed = [
        (word, t, at)
        for t, template in enumerate(templates)
        for word in sorted(set(template.words), key=lambda w: (frequency.get(w, 0), w))[:INDEXED]
        for at, other in enumerate(template.words)
        if other == word
    ]
    rank = {word: i for i, word in enumerate(sorted({x[0] for x in indexed}, key=lambda w: (frequency.get(w, 0), w)))}
    ranked = F.array(*[F.lit(word) for word in rank])
    postings = _rows("word:string,template:int,at:int", indexed)

    def looked_up(rare: Column) -> Column:
        def starts(place: Column) -> Column:
            own = F.filter(postings, lambda p: p["word"] == F.get(text, place))
            return F.transform(own, lambda p: (place - p["at"] + LONGEST) * len(templates) + p["template"])

        def agreed(code: Column) -> Column:
            template, start = code % len(templates), F.floor(code / len(templates)).cast("int") - LONGEST
            wanted = F.filter(postings, lambda p: (p["template"] == template) & F.array_contains(rare, p["word"]))
            key = F.lit(False)
            for i, t in enumerate(templates):
                key = F.when(template == i, _stands(text, t.key.split(), start + t.key_at)).otherwise(key)
            return F.forall(wanted, lambda p: F.coalesce(F.get(text, start + p["at"]) == p["word"], F.lit(False))) & key

        def scored(code: Column) -> Column:
            template, start = code % len(templates), F.floor(code / len(templates)).cast("int") - LONGEST
            whole = F.get(F.array(*[F.array(*map(F.lit, t.words)) for t in templates]), template)
            same = F.transform(whole, lambda word, i: F.when(F.get(text, start + i) == word, 1).otherwise(0))
            share = F.aggregate(same, F.lit(0), lambda a, b: a + b) / F.size(whole)
            return F.struct(F.get(F.array(*[F.lit(t.label) for t in templates]), template).alias("label"), share.alias("share"))

        own = F.filter(places, lambda place: F.array_contains(rare, F.get(text, place)))
        found = F.array_distinct(F.flatten(F.transform(own, starts)))
        return F.transform(F.filter(found, agreed), scored)

    # The constant array is in order of rarity, and an intersection keeps that order.
    held = F.array_intersect(ranked, F.transform(places, lambda place: F.get(text, place)))
    return let(F.slice(held, 1, LOOKED_UP), looked_up)


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """The licences named or given in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, names (array of place and label, one for each place of
    a licence's name), notices (array of label and share of the template's words in
    place) and score: 1 for a name, else the greatest share. Null and empty texts
    have no words and no licence. Repeated rows are scanned one by one.
    """
    rows = docs.select("doc_id", "text")
    frequency = document_frequencies(rows, templates)
    wanted = {word for template in templates for word in template.words} | {name.split()[0] for name in NAMES}
    rare = sorted(wanted, key=lambda word: (frequency.get(word, 0), word))
    kept = {name.split()[0] for name in NAMES}
    for template in templates:
        kept |= set([word for word in rare if word in template.words][:INDEXED])

    def scanned(text: Column) -> Column:
        def found(places: Column) -> Column:
            def label(place: Column) -> Column:
                out = F.lit(None).cast("string")
                for name, short in NAMES.items():
                    out = F.when(_stands(text, name.split(), place), short).otherwise(out)
                return out

            named = F.filter(
                F.transform(places, lambda place: F.struct(place.alias("place"), label(place).alias("label"))),
                lambda x: x["label"].isNotNull(),
            )
            return F.struct(
                F.size(text).cast("long").alias("n_words"),
                named.alias("names"),
                _notices(text, places, templates, frequency).alias("notices"),
            )

        places = F.filter(
            F.transform(text, lambda word, i: F.when(word.isin(*sorted(kept)), i)), lambda place: place.isNotNull()
        )
        return let(places, found)

    found = rows.select("doc_id", let(words(F.col("text")), scanned).alias("found")).select("doc_id", "found.*")
    share = F.array_max(F.transform("notices", lambda x: x["share"]))
    score = F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))
    return found.withColumn("score", score)
