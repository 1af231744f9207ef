import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from terrace.llm import context_mixing
from terrace.llm.arrays import Words
from terrace.llm.context_mixing import (_evidence, _steps, ORDERS, SLOT_BITS, held_out, log_probabilities, new_code, new_mixer, score_texts,
                                        train)


def test_plain_score_and_counts(documents):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aAbé", k=rng.randint(1, 3)))
    rows = [(i, rng.choice([" ", "\n\t"]).join(word() for _ in range(rng.randint(0, 30)))) for i in range(120)]
    rows += [(500, None), (501, " "), (502, "unseenword")]
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
              for i, t in rows}
    apart = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, words in tokens.items() if not apart[i] for w in words)
    n, v = sum(counts.values()), len(counts)
    out = score_texts(documents(rows), held_out()).collect()
    assert len(out) == len(rows)
    for r in out:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            apart[r.doc_id], len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_odd_tables(documents):
    assert score_texts(documents([]), held_out()).count() == 0
    rows = score_texts(documents([(None, "a b"), (1, "a"), (1, "a b c")]), held_out()).collect()
    assert sorted((r.doc_id or 0, r.held_out, r.n_tokens) for r in rows) == [(0, True, 3), (1, False, 2), (1, False, 4)]


def test_learns_how_words_are_spelt():
    rng = random.Random(2)
    made = lambda: "".join(rng.choice(["ka", "to", "mi", "shu"]) for _ in range(4)).encode()
    counts, mixer = np.zeros((ORDERS << SLOT_BITS, 2), np.float32), new_mixer()
    train(mixer, [made() for _ in range(20_000)], counts)
    new, strange = [made() for _ in range(200)], [bytes(rng.choices(b"akotmishu", k=9)) for _ in range(200)]
    assert log_probabilities(new, counts, mixer).mean() > log_probabilities(strange, counts, mixer).mean() + 3


def test_word_order_changes_the_score(documents):
    rng = random.Random(4)
    pairs = [("red", "fox"), ("old", "house"), ("deep", "river"), ("cold", "wind")]
    rows = [(i, " ".join(word for _ in range(20) for word in rng.choice(pairs))) for i in range(200)]
    rows += [(900, "red fox deep river old house"), (901, "red river deep house old fox")]
    score = {r.doc_id: r.score for r in score_texts(documents(rows), F.col("doc_id") >= 900).collect()}
    assert score[900] > score[901] + 1


def test_codes_of_frequent_words_are_short_and_complete():
    rng = np.random.default_rng(3)
    times = np.sort(rng.integers(1, 10_000, 500))
    code = new_code(np.arange(1, 501, dtype=np.uint64), times, 40, np.zeros(256, np.int64))
    for codes, bits in ((code.words, code.word_bits), (code.bytes, code.byte_bits)):
        assert math.isclose((0.5 ** bits).sum(), 1) and len(set(codes.tolist())) == len(codes)
        assert all(value.bit_length() == width + 1 for value, width in zip(codes.tolist(), bits.tolist()))
    assert (np.diff(code.word_bits[:-1]) <= 0).all()


def test_long_texts_score_alike_in_pieces(monkeypatch):
    rng = random.Random(6)
    words = ["river", "stone", "é", "a", "lamp", "under"]
    made = lambda n: " ".join(rng.choice(words) for _ in range(n)).encode()
    texts = [made(40), b"", made(1), b" \n", made(333), "Ünseen  words".encode()]
    known = Words(pa.array(words[:4])).hashes
    code = new_code(np.append(known, np.uint64(0)), np.array([9, 8, 7, 6, 5]), 12, np.ones(256, np.int64))
    counts, mixer = np.zeros((ORDERS << SLOT_BITS, 2), np.float32), new_mixer()
    train(mixer, texts, counts, code)
    whole = log_probabilities(texts, counts, mixer, code)
    monkeypatch.setattr(context_mixing, "PIECE_WORDS", 5)
    assert np.allclose(log_probabilities(texts, counts, mixer, code), whole) and (whole < 0).all()


def test_three_decisions_take_one_lookup():
    words = ["river", "stone", "a", "lamp"]
    hashes = np.append(Words(pa.array(words)).hashes, np.uint64(0))
    code = new_code(hashes, np.array([900, 70, 30, 4, 1]), 0, np.zeros(256, np.int64))
    bits = dict(zip(code.hashes.tolist(), code.word_bits.tolist()))
    coded = [bits[h] for h in [*Words(pa.array(["river lamp a stone river"])).hashes.tolist(), 0]]
    steps = list(_steps([b"river Lamp a stone\nriver"], code))
    assert sum(len(s.bit) for s in steps) == sum(coded)
    assert sum(s.buckets.shape[1] for s in steps) == sum(math.ceil(n / 3) for n in coded) < sum(coded)


def test_odds_follow_the_counts_of_a_bucket():
    ends = np.random.default_rng(5).integers(0, 90, (4, 8)).astype(np.float32)
    for said, times in zip(_evidence(ends).view(np.int8).reshape(-1, 8), ends):
        for node in range(1, 8):
            depth = node.bit_length()
            zeros, ones = (sum(times[i] for i in range(8) if (i | 8) >> 3 - depth == node * 2 + bit) for bit in (0, 1))
            assert abs(said[node] / 8 - math.log((ones + 0.4) / (zeros + 0.4))) <= 1 / 16 + 1e-5


def test_codes_of_bytes_depend_on_the_byte_before():
    pairs = np.zeros((256, 256), np.int64)
    pairs[ord("q"), ord("u")] = 1000
    code = new_code(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, pairs.ravel())
    bits = code.byte_bits.reshape(256, 256)
    assert bits[ord("q"), ord("u")] == 1 and bits[ord("a"), ord("u")] == 8
    assert np.allclose((0.5 ** bits).sum(axis=1), 1)
