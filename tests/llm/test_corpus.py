"""The corpus operators against plain Python versions, on small made-up texts with odd rows among them."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from utxo_spark.llm import contamination, language, mixing, near_duplicates, quality_rules, quality_votes
from utxo_spark.llm import repeated_passages, secrets, token_counts, toxicity
from utxo_spark.llm.labelled import held_out

SCHEMA = "doc_id long, text string, lang string, source string, size long, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [" ".join(_words(rng, rng.randint(1, 300))) for _ in range(40)]
    passage = " ".join(_words(rng, 60))
    for i in range(10):
        words = texts[i].split()
        words[len(words) // 2] = "changed"
        texts += [" ".join(words), f"{texts[i + 10]}\n{passage} {i}"]
    texts += [None, "", " \n\t", "one", "one", "A b c  d\x0be", texts[0], "x y " * 400, "w" * 100_000]
    rows = [(i, text, None, f"s{i % 3}" if i % 7 else None, 1, 0.5) for i, text in enumerate(texts)]
    return rows + [rows[0], (None, "no id", None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _sets(rows):
    out = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out[doc_id, text] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return out


def _groups_of_all_pairs(rows):
    """(doc_id, set size, smallest id of the group) per row, from comparing every two texts."""
    sets = _sets(rows)
    group = {key: {key} for key in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for key in group[b]:
                    group[key] = group[a]
    least = {key: min((i for i, _ in group[key] if i is not None), default=None) for key in sets}
    return Counter((key[0], len(sets[key]), least[key]) for key in ((r[0], r[1]) for r in rows))


def test_near_duplicates_equal_all_pairs(docs, rows):
    assert Counter(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == _groups_of_all_pairs(rows)


def test_near_duplicates_around_a_common_passage(spark):
    rng = random.Random(11)
    passage = _words(rng, 150)
    # Own words from too many for a link to few enough, before, after or around the passage.
    texts = []
    for i in range(90):
        own = _words(rng, rng.randint(5, 60))
        cut = rng.choice([0, len(own), len(own) // 2])
        texts.append(" ".join(own[:cut] + passage[rng.randint(0, 20) :] + own[cut:]))
    rows = list(enumerate(texts))
    expected = _groups_of_all_pairs(rows)
    assert 5 < len({least for _, _, least in expected}) < 85
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == expected


def test_missing_and_repeated_ids_lose_no_document(spark):
    rng = random.Random(3)
    copied, *own = (" ".join(_words(rng, 80)) for _ in range(6))
    rows = [(1, copied), (None, copied + " end"), (None, own[0]), (None, own[1]), (None, own[1]), (7, copied + " more"), (7, own[2])]
    rows += [(8, own[3]), (8, own[3] + " end"), (None, own[4]), (None, own[4] + " end"), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in near_duplicates.without_near_duplicates(docs).collect()]
    for texts in (own[3], own[4]):
        (one,) = [row for row in left if row[1] and row[1].startswith(texts)]
        left.remove(one)
    assert Counter(left) == Counter([(1, copied), (None, own[0]), (None, own[1]), (7, own[2]), (None, None), (9, "")])


def test_repeated_passages_equal_exact_windows(docs, rows):
    words = [WORD.findall(r[1] or "") for r in rows]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = Counter()
    for row, w in zip(rows, words, strict=True):
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[row[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    got = repeated_passages.without_repeated_passages(docs, sketch_bits=16)
    assert Counter(map(tuple, got.collect())) == expected


def test_changed_words_do_not_hide_a_test_item(spark):
    rng = random.Random(1)
    item, other = _words(rng, 40), _words(rng, 200)
    changed = [("new" if i % 9 == 4 else word.upper() + ",") for i, word in enumerate(item)]
    half = [("new" if i % 2 else word) for i, word in enumerate(item)]
    texts = [other + changed, other, other + half, item[:12] + other, item]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)] + [(9, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string")
    found = contamination.contaminated_passages(docs, items)
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found.collect()) == [(0, 5, 200), (4, 5, 0)]
    assert sorted(r.doc_id for r in contamination.without_contaminated(docs, items).collect()) == [1, 2, 3, 9]
    assert contamination.contaminated_passages(docs, items.limit(0)).count() == 0


def test_every_allowed_change_leaves_a_seed():
    for n, changed in ((5, 1), (6, 1), (7, 1), (8, 1), (9, 1), (10, 2), (14, 2), (15, 3), (19, 3), (20, 4)):
        seeds = [int(mask, 2) << at for mask in contamination.seeds_for(n) for at in range(n - len(mask) + 1)]
        for places in combinations(range(n), changed):
            gone = sum(1 << i for i in places)
            assert any(not seed & gone for seed in seeds), (n, places)


def test_short_items_are_found(spark):
    rng = random.Random(8)
    items = [[f"w{n}x{i}" for i in range(n)] for n in (1, 3, 7, 8, 12, 15, 20)]
    around = _words(rng, 30)
    rows = []
    for i, item in enumerate(items):
        # One word of every five may differ.
        changed = [("new" if j % 5 == 2 and j < len(item) // 5 * 5 else word) for j, word in enumerate(item)]
        rows.append((i, " ".join(around + changed + around + changed)))
    rows.append((99, " ".join(items[2][:5] + around + items[3][:6])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = contamination.contaminated_passages(docs, table).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(i, i, 30) for i in range(len(items))]


def test_passages_equal_a_comparison_at_every_offset(spark):
    """Every text against every item at every offset, with few different words so that texts repeat themselves."""
    rng = random.Random(12)
    items = [rng.choices("abc", k=rng.choice([1, 2, 4, 5, 7, 9, 14, 16, 23, 40])) for _ in range(25)]
    items += [["buy", "now"] * 12, ["buy", "now"] * 11 + ["or", "never"]]
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(30)]
    texts += [["buy", "now"] * 30, ["now"] + ["buy", "now"] * 8 + ["x"] + ["buy", "now"] * 9, items[9] + ["d"] + items[20]]
    expected = set()
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            least = min(contamination.MIN_WORDS, len(item))
            most = 0
            for offset in range(least - len(item), len(text) - least + 1):
                same = [0 <= offset + k < len(text) and text[offset + k] == word for k, word in enumerate(item)]
                inside = range(max(0, -offset), min(len(item), len(text) - offset) - least + 1)
                good = [k for k in inside if 100 * sum(same[k : k + least]) >= contamination.PERCENT * least]
                stretches = [[k for k in good if all(x in good for x in range(min(g, k), max(g, k)))] for g in good]
                longest = max(stretches, key=len, default=[])
                most = max(most, sum(same[longest[0] : longest[-1] + least]) if longest else 0)
            if most:
                expected.add((i, j, most))
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = contamination.contaminated_passages(docs, table).collect()
    assert len(expected) > 100
    assert {(r.doc_id, r.item_id, r.n_equal) for r in found} == expected


def test_a_million_repeated_words_are_compared_in_bounded_memory():
    items = contamination._Items([1, 2], ["buy now " * 50, "buy now " * 49 + "or never"])
    rows = pa.record_batch([pa.array(["buy now " * 500_000])], ["text"])
    assert contamination._found(items, rows, 20, 80) == [(0, 0, 0, 100, 100), (0, 1, 0, 98, 98)]


def test_short_answers_remove_no_document(spark):
    docs = spark.createDataFrame([(1, "well yes"), (2, "one two three four five six seven eight")], "doc_id long, text string")
    items = [(1, "Yes"), (2, "one two three four five six seven"), (3, "two three four five six seven eight!")]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated_passages(docs, table).collect()} == {(1, 1), (2, 2), (2, 3)}
    assert contamination.without_contaminated(docs, table).count() == 2
    assert [r.doc_id for r in contamination.without_contaminated(docs, table, 7).collect()] == [1]


def test_missing_and_repeated_ids_lose_no_clean_document(spark):
    rng = random.Random(6)
    item, *clean = (" ".join(_words(rng, 40)) for _ in range(4))
    rows = [(None, item), (None, clean[0]), (None, None), (3, f"{clean[1]} {item}"), (3, clean[1]), (4, clean[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = contamination.without_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert Counter(map(tuple, left.collect())) == Counter([rows[i] for i in (1, 2, 4, 5)])


def test_capitals_of_any_alphabet_do_not_hide_a_test_item(spark):
    item = "él señaló que Óscar cantó una canción más en el último año y después pidió café según él así llegó también Ángel a Málaga"
    docs = spark.createDataFrame([(1, item.upper()), (2, item), (3, "otra canción")], "doc_id long, text string")
    for text in (item, item.upper()):
        found = contamination.contaminated_passages(docs, spark.createDataFrame([(5, text)], "item_id long, text string"))
        assert sorted((r.doc_id, r.n_words, r.n_equal) for r in found.collect()) == [(1, 24, 24), (2, 24, 24)]


def test_mix_takes_its_targets(docs):
    mix = mixing.mixed(docs).select("doc.source", "size", "source_size", "target", "taken").toPandas()
    assert (mix.taken <= 3 * mix["size"]).all()
    by_source = mix.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by_source.taken - by_source.target) <= 1).all()
    assert by_source.target.sum() == pytest.approx(mix["size"].sum())


def test_mix_is_written_in_whole_documents(docs):
    mix = mixing.mixed(docs).where("taken > 0").select("doc.doc_id", "doc.text", "doc.source", "size", "taken").collect()
    assert any(r.taken % r.size for r in mix)
    written = mixing.repeated_documents(mixing.mixed(docs))
    assert written.columns == docs.columns
    expected = Counter()
    for r in mix:
        expected[r.doc_id, r.text] += r.taken // r.size + (2 * (r.taken % r.size) >= r.size)
    rows = written.select("doc_id", "text", "source", mixing.word_count().alias("n")).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == +expected
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        off = sum(r.n for r in rows if r.source == source) - sum(r.taken for r in own)
        assert 2 * abs(off) <= max(r.size for r in own if r.taken % r.size or not off)


def test_targets_share_out_what_full_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 90, 1.0), ("d", 0, 9.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.targets(sources).collect()}
    assert got == pytest.approx({"a": 30, "b": 170 * 2 / 3, "c": 170 / 3, "d": 0})


def test_quality_rules_count_exactly(docs, rows):
    got = {(r.doc_id, r.n_words): r for r in quality_rules.apply_quality_rules(docs).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        phrases = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {j for i in range(len(words) - 2) if phrases[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        row = got[doc_id, len(words)]
        assert (row.word_chars, row.n_repeat_words) == (sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_weak_parts_count_only_together(spark):
    # Credentials made up for this test.
    token = "Zk3" + "Q9xT" * 9
    texts = [
        f'é password = "abcdefgh1" login: bob then AKIA{"A1" * 8}',
        "login: bob",
        f"user=bob {token}",
        f"{token} https://example.org/x",
        f"login: bob{' word' * 200} {token}",
        "token: short",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(docs).select("doc_id", secrets.listed(secrets.F.col("spans")).alias("s")).collect()
    kinds = {r.doc_id: re.findall("[a-z]+", r.s) for r in found}
    assert kinds == {0: ["assign", "login", "access"], 1: [], 2: ["login", "bare"], 3: ["bare", "endpoint"], 4: [], 5: [], 6: []}
    clean = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    assert clean[0] == 'é [secret]" [secret] then [secret]'
    assert [clean[i] for i in (1, 4, 5, 6)] == [texts[i] for i in (1, 4, 5, 6)]


def test_long_parts_are_linked_at_both_ends(spark):
    # Credentials made up for this test.
    token = "Zk3" + "Q9xT" * 150
    texts = [f"{' ' * at}{text}" for at in range(0, 200, 40) for text in (f"{token} login: bob", f"login: bob {token}")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.text.strip() for r in secrets.redacted(docs).collect()} == {"[secret] [secret]"}


def test_token_counts_equal_whole_texts_and_are_kept(docs, rows, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    expected = Counter((r[0], len((r[1] or "").encode()), len(whole.encode(r[1] or "", add_special_tokens=False))) for r in rows)
    cache = f"{scratch_dir}/cache"
    for _ in range(2):
        got = token_counts.count_tokens(docs, token_counts.read_tokenizer(path), cache)
        assert Counter(map(tuple, got.collect())) == expected
        stored = docs.sparkSession.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count()


def test_quality_is_learned_in_a_task(spark, monkeypatch):
    # The driver can't decompose a matrix here; tasks run in processes of their own.
    monkeypatch.setattr(np.linalg, "eigh", None)
    docs = spark.createDataFrame([(i, "good words here" if i % 2 else "bad bad bad") for i in range(200)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as quality")
    found = quality_votes.quality_scores(docs, labels).collect()
    assert len(found) == 200
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in found)


def test_classifiers_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    out = docs.where(held_out()).select("doc_id", "lang").join(labels, "doc_id")
    found = language.identify_language(docs, docs.select("doc_id", "lang")).join(out, "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.99
    found = quality_votes.quality_scores(docs, labels).join(out, "doc_id").toPandas()
    assert ((found.score >= 0.3) == (found.quality == 1)).mean() > 0.97
    found = toxicity.toxicity_scores(docs, labels).join(out, "doc_id").toPandas()
    assert ((found.score >= 0.5) == (found.toxic == 1)).mean() > 0.95


def test_classifiers_without_labels_or_text(docs):
    empty = docs.sparkSession.createDataFrame([], "doc_id long, quality int, toxic int, lang string")
    assert {r.lang_pred for r in language.identify_language(docs, empty).collect()} == {"und"}
    assert {r.score for r in quality_votes.quality_scores(docs, empty).collect()} == {0.5}
    assert {r.score for r in toxicity.toxicity_scores(docs, empty).collect()} == {0.0}


def test_empty_tables(docs, scratch_dir):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (
        near_duplicates.near_duplicate_groups(none),
        repeated_passages.without_repeated_passages(none, sketch_bits=16),
        mixing.mixed(none),
        quality_rules.apply_quality_rules(none),
        secrets.find_secrets(none),
        token_counts.count_tokens(none, token_counts.read_tokenizer(path), f"{scratch_dir}/cache"),
    ):
        assert found.count() == 0


def test_row_filters_keep_columns_of_any_name(spark):
    # The credential is made up for this test.
    rng = random.Random(2)
    item, copied, clean = (" ".join(_words(rng, 40)) for _ in range(3))
    texts = [item, copied, copied, f"{clean} password = abcdefgh1", None]
    names = ["doc_id", "text", "_key", "key", "spans", "_spans", "a.b", "doc", "count", "quality", "label"]
    rows = [(i, text, *(f"{name}{i}" for name in names[2:])) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", *(f"`{name}` string" for name in names[1:])]))
    labels = spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int")
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    for of, gone, filtered in (
        (docs, set(), quality_votes.with_quality(docs, labels, 0.3)),
        (docs, {2}, near_duplicates.without_near_duplicates(docs)),
        (docs, {0}, contamination.without_contaminated(docs, table)),
        (docs.limit(0), {0, 1, 2, 3, 4}, contamination.without_contaminated(docs.limit(0), table)),
        (docs.limit(0), {0, 1, 2, 3, 4}, near_duplicates.without_near_duplicates(docs.limit(0))),
    ):
        assert filtered.columns == of.columns
        assert Counter(map(tuple, filtered.collect())) == Counter(row for row in rows if row[0] not in gone)
    masked = secrets.redacted(docs)
    assert masked.columns == names
    rows[3] = (3, f"{clean} [secret]", *rows[3][2:])
    assert Counter(map(tuple, masked.collect())) == Counter(rows)
    mix = mixing.repeated_documents(mixing.mixed(docs.withColumn("source", secrets.F.lit("web"))))
    assert mix.columns == [*names, "source"]
    assert {tuple(r)[:-1] for r in mix.collect()} <= set(map(tuple, docs.collect()))
