"""Encoding word by word, packing and token files, against the plain tokenizer and exact round trips."""

import glob
import io
import os
import random
import struct
from collections import defaultdict
from functools import lru_cache

import pytest
import zstandard
from tokenizers import Tokenizer

from rcflow.llm.packing import Windows, pack_documents, sequences
from rcflow.llm.token_files import read_tables, read_token_files, unpack_frame, write_file, write_token_files
from rcflow.llm.tokens import TextEncoder


@lru_cache
def whole(path, plain=False):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    return tokenizer


def plain_ids(path, text, plain=False):
    return whole(path, plain).encode(text or "", add_special_tokens=False).ids


def numbers(raw):
    return list(struct.unpack(f"<{len(raw) // 4}I", raw))


@pytest.mark.parametrize("plain", [False, True])
def test_words_encode_as_whole_texts(tokenizer, odd_texts, plain):
    encoder = TextEncoder(tokenizer, plain)
    for text in odd_texts + odd_texts[::-1]:
        assert numbers(encoder.ids(text)) == plain_ids(tokenizer, text, plain), repr(text)[:80]


def test_names_of_special_tokens(tokenizer):
    name = "<|endoftext|>"
    assert len(TextEncoder(tokenizer).ids(name)) == 4 < len(TextEncoder(tokenizer, plain=True).ids(name))


def test_random_words_encode_as_by_the_whole_tokenizer(tokenizer):
    rng, encoder = random.Random(6), TextEncoder(tokenizer)
    assert encoder._merges
    signs = "aAbeEsStTzß éÉñØĳŉİıǅΣςª²½Ⅷ_'’.,;!?|-3\n\u0301\u00ad\u2028"
    for _ in range(4000):
        text = "".join(rng.choices(signs, k=rng.randint(1, 12)))
        assert numbers(encoder.ids(text)) == plain_ids(tokenizer, text), repr(text)


def docs_of(spark, texts):
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash"), (3, "same id", "clash")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)


def test_packing_keeps_every_id_once(spark, tokenizer, odd_texts):
    rows, docs = docs_of(spark, odd_texts)
    pieces = pack_documents(docs, tokenizer, length=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id, p.doc_tokens].append((p.start, numbers(p.ids)))
        by_sequence[p.sequence_id].append((p.offset, len(p.ids) // 4))
    got = sorted((str(d), sum((ids for _, ids in sorted(parts)), [])) for (d, _), parts in by_doc.items())
    want = sorted((str(d), plain_ids(tokenizer, t) + [1]) for d, t, _ in rows)
    assert got == want
    short = 0
    for parts in by_sequence.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= 512
        short += end < 512
    assert short <= docs.rdd.getNumPartitions()
    assert pack_documents(docs.limit(0), tokenizer).collect() == []


def test_windows_take_the_level_of_least_squares():
    rng, length = random.Random(2), 40
    windows, levels = Windows(length), defaultdict(int)
    for k in range(3000):
        size = rng.randint(1, length - 1)

        def squares(level):
            new = dict(levels)
            if level:
                new[level] -= 1
            if level + size < length:
                new[level + size] = new.get(level + size, 0) + 1
            return sum(n * n for n in new.values())

        best = min(squares(h) for h in [0, *levels] if h == 0 or levels[h] and h + size <= length)
        windows.place((k, 0, b"", 0), size)
        levels = defaultdict(int, {h: int(n) for h, n in enumerate(windows.count) if n})
        assert sum(n * n for n in levels.values()) == best
    packed = 3000 * length / 2
    assert sum((length - h) * n for h, n in levels.items()) < 0.05 * packed  # before the open windows are joined


def test_long_documents_and_the_rest():
    docs = [("a", bytes(4 * 25)), ("b", bytes(4 * 10)), ("c", bytes(4 * 3))]
    assert [[(d, s, len(i) // 4) for d, s, i, _ in q] for q in sequences(iter(docs), 10)] == [
        [("a", 0, 10)], [("a", 10, 10)], [("b", 0, 10)], [("a", 20, 5), ("c", 0, 3)]]


def test_token_files_return_what_was_written(spark, tokenizer, odd_texts, tmp_path):
    rows, docs = docs_of(spark, odd_texts)
    folder = f"file://{tmp_path}/tokens"
    assert write_token_files(docs, folder, tokenizer) == len(rows)
    got = read_token_files(spark, folder).collect()
    want = sorted((-1 if d is None else d, plain_ids(tokenizer, t) + [1]) for d, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, numbers(r.ids)) for r in got) == want
    end = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == end
        end += len(r.ids) // 4
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids == [None, *sorted(i for i in ids if i is not None)]
    few = read_token_files(spark, folder, [6, 12, 999]).collect()
    assert sorted(map(tuple, few)) == sorted(tuple(r) for r in got if r.doc_id in (6, 12))
    assert read_token_files(spark, folder, []).collect() == []
    packed = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{tmp_path}/tokens/*.zst")))
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(packed), read_across_frames=True).read(1)


def test_empty_table_of_tokens(spark, tokenizer, tmp_path):
    folder = os.path.join(tmp_path, "none")
    assert write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer) == 0
    assert read_token_files(spark, folder).collect() == []


def test_damage_is_found():
    out = io.BytesIO()
    docs = [(i, os.urandom(40_000)) for i in range(30)]
    assert write_file(out, iter(docs)) == (30, 5)
    raw = out.getvalue()
    frames = read_tables(io.BytesIO(raw), len(raw))
    back = [d for f in frames.itertuples() for d in unpack_frame(raw[f.at:f.at + f.size], f.checksum)]
    assert back == docs
    f = frames.iloc[2]
    frame = bytearray(raw[f["at"]:f["at"] + f["size"]])
    frame[len(frame) // 2] ^= 1  # a byte spoilt on purpose
    with pytest.raises(ValueError, match="damaged"):
        unpack_frame(bytes(frame), f["checksum"])
    with pytest.raises(ValueError, match="seek table"):
        read_tables(io.BytesIO(raw[:-1]), len(raw) - 1)


def test_words_of_many_texts_are_encoded_once(tokenizer):
    encoder, seen = TextEncoder(tokenizer), []
    merge, whole_text = encoder._merge, encoder._whole
    encoder._merge = lambda word: seen.append(word) or merge(word)
    encoder._whole = lambda text: seen.append(text) or whole_text(text)
    texts = ["so quickly&&& they ran***", "they ran so quickly$$$", None, "", "they ran\nso"] * 50  # made up for the test
    assert [numbers(ids) for ids in encoder.each(texts)] == [plain_ids(tokenizer, t) for t in texts]
    assert len(seen) == len(set(seen)) < 12
    assert not any(word[-1:] in "&*$" and word[:1].isalpha() for word in seen)
