"""The alignment of two vocabularies against whole texts encoded and compared token by token."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from utxo_spark.llm import alignment
from utxo_spark.llm.perfect_hash import PerfectHash


def _definitions():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(texts, a, b):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, groups)."""
    first, second = Tokenizer.from_buffer(a), SentencePieceProcessor(model_proto=b)
    first.encode_special_tokens = True
    letters = alignment._byte_letters()
    docs = []
    for text in texts:
        raw = f" {text}".encode()
        ids_a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in ids_a]
        bytes_b = [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            for i in ids_b
        ]
        if b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
            ids_a = ids_b = []
        links, groups, i, j, at_a, at_b = [], [], 0, 0, 0, 0
        group_a, group_b = [], []
        while i < len(ids_a):
            links.append((ids_a[i], ids_b[j]))
            end_a, end_b = at_a + len(bytes_a[i]), at_b + len(bytes_b[j])
            if end_a <= end_b:
                group_a.append(str(ids_a[i]))
                i, at_a = i + 1, end_a
            if end_b <= end_a:
                group_b.append(str(ids_b[j]))
                j, at_b = j + 1, end_b
            if end_a == end_b:
                groups.append(f"{','.join(group_a)}|{','.join(group_b)}")
                group_a, group_b = [], []
        docs.append((len(ids_a), len(ids_b), groups, links))
    count = Counter(pair for *_, links in docs for pair in set(links))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    return [
        (n_a, n_b, len(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(map(count.get, links)), ";".join(groups))
        for n_a, n_b, groups, links in docs
    ]


def _texts():
    rng = random.Random(9)
    words = ["the", "naïve", "don't", "Straße", "12345", "<|endoftext|>", "<s>", "</s>", "[UNK]", "日本語", "🙂", "x" * 50, "ﬁ", "é", "▁", "a\x00b", "--", "..."]
    gaps = [" ", " ", " ", " ", "  ", "   ", "\n", " \n", "\n ", "\n  ", "\t", " ", "   ", "\r\n", "　 ", "\x1c ", "\x85 "]
    plain = [w for w in words if w != "▁"]
    texts = ["".join(rng.choice(plain if n % 5 else words) + rng.choice(gaps) for _ in range(rng.randint(1, 40))) for n in range(250)]
    return texts + ["", None, " ", "  ", "\n", " a", "a ", "a  ", "  a", "a", "a", texts[0], "word " * 3000, "w" * 5000]


def test_equals_whole_texts(spark, monkeypatch):
    texts, definitions = _texts(), _definitions()
    expected = sorted((i, *row) for i, row in enumerate(_plain(texts, *definitions)))
    assert sum(row[1] > 0 for row in expected) > 150
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)

    def found():
        rows = alignment.aligned(docs, *definitions).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
        return sorted(map(tuple, rows.collect()))

    assert found() == expected
    # The same in several parts, each with a few blocks.
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 60)
    monkeypatch.setattr(alignment, "MOST_PAIRS", 240)
    assert found() == expected
    assert alignment.aligned(docs.limit(0), *definitions).collect() == []


def test_pieces_are_encoded_together():
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **how):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **how)

    known = alignment.Pieces(*_definitions())
    known.a = Counted(known.a)
    numbers, _ = known.of([" ".join(f"w{i * n}" for i in range(1000)) for n in range(1, 6)])
    assert len(numbers) == 5000
    assert known.a.texts <= len(known.number) / 100


def test_numbers_are_minimal_and_perfect():
    for n in (0, 1, 2, 1000):
        keys = np.frombuffer(hashlib.shake_256(b"keys").digest(8 * n), np.int64)
        assert sorted(PerfectHash.of(keys).numbers(keys).tolist()) == list(range(n))
