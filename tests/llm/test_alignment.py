"""Token alignment against a plain walk over both token streams."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from rcflow.llm import alignment
from rcflow.llm.alignment import PieceEncoder, align_tokenizers

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def models():
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=FILES[1])


def ends(lengths):
    return np.cumsum(lengths).tolist()


def letters():
    """The byte behind each letter of a byte-level vocabulary, from the library's own pre-tokenizer alphabet."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain_alignment(texts, models):
    """Per text: the ids of both streams and the pairs that end together, or None without tokens."""
    first, second = models
    byte_of, rows = letters(), []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens]
        b = second.encode(text or "")
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [second.id_to_piece(i)]]
        raw = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            rows.append(None)
            continue
        both = sorted(set(ends([len(x) for x in a_bytes])) & set(ends([len(x) for x in b_bytes])))
        at_a = {e: i for i, e in enumerate(ends([len(x) for x in a_bytes]))}
        at_b = {e: i for i, e in enumerate(ends([len(x) for x in b_bytes]))}
        cuts = [(at_a[e], at_b[e]) for e in both]
        groups, i, j = [], 0, 0
        for x, y in cuts:
            groups.append(",".join(map(str, a.ids[i:x + 1])) + "|" + ",".join(map(str, b[j:y + 1])))
            i, j = x + 1, y + 1
        rows.append((len(a.ids), len(b), ";".join(groups), [(a.ids[x], b[y]) for x, y in cuts]))
    return rows


def expected(texts, models):
    rows = plain_alignment(texts, models)
    count = Counter(p for r in rows if r for p in r[3])
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(r[0], r[1], len(r[3]), len(r[3]), sum(count[p] == best[p[1]] for p in r[3]), sum(count[p] for p in r[3]),
             hashlib.sha256(r[2].encode()).hexdigest()) if r else (0, 0, 0, 0, 0, 0, "") for r in rows]


def made_up(rng):
    words = "The straße école niño <|endoftext|> </s> 🙂 x1y2 unbelievably , . ... don't \u3000 ﬁ tab\tbed ▁ \x00".split(" ")
    return "".join(rng.choice(words[:14]) + rng.choice(["", " ", " ", " ", "\n", "  ", "\r\n"]) for _ in range(rng.choice([1, 5, 400])))


@pytest.mark.parametrize("common", [1 << 17, 12])
def test_alignment_matches_a_plain_walk(spark, monkeypatch, models, odd_texts, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    rng = random.Random(5)
    texts = odd_texts + [made_up(rng) for _ in range(60)] + ["a▁b", "nul \x00 byte", "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs int").repartition(4)
    got = {r[0]: tuple(r[1:]) for r in align_tokenizers(docs, *FILES).collect()}
    assert got == dict(enumerate(expected(texts, models)))


def test_pieces_word_by_word(models):
    encoder, rng = PieceEncoder(FILES[1]), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("ab  \n\t.é🙂\u0301▁<s>\r", k=rng.randint(1, 12)))
        assert encoder.ids(text).tolist() == models[1].encode(text), repr(text)


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_links for r in align_tokenizers(docs, *FILES).collect()) == [0, 2]
    assert align_tokenizers(docs.limit(0), *FILES).collect() == []
