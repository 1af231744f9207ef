import os
import random
import time
import zlib

import numpy as np
from tokenizers import Tokenizer

from terrace.llm.packing import fill_bins, pack_documents, pack_pieces, packed_sequences, token_pieces


def test_pieces_match_the_tokenizer_and_fill_sequences(documents, tokenizers):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("aeiounstrAE ,.\n'é漢0", k=rng.randint(1, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.choice([0, 3, 80, 900])))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " "), (103, "<|endoftext|> it's"), (None, "a b"), (103, "twice")]
    pieces = token_pieces(documents(rows), os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    out = pack_pieces(pieces).collect()

    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = {}
    for doc, text in rows[:-2]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected[doc] = np.array(ids, np.uint32).tobytes()
    found = {}
    for row in sorted(out, key=lambda r: (r.doc_id or -1, r.piece)):
        assert row.length <= 1024 and len(row.ids) == 4 * row.length and (row.piece == 0 or row.length == 1024)
        if row.doc_id is not None and row.doc_id != 103:
            assert row.start * 4 == len(found.get(row.doc_id, b""))
            found[row.doc_id] = found.get(row.doc_id, b"") + bytes(row.ids)
    assert found == {doc: ids for doc, ids in expected.items() if doc != 103}

    places = {}
    for row in out:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
    assert pack_pieces(token_pieces(documents([]), os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))).count() == 0


def test_packed_documents_hold_their_tokens(documents, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    texts = {1: "a few words", 2: "and some more"}
    packed = {r.doc_id: np.frombuffer(r.ids, np.uint32).tolist() for r in pack_documents(documents(texts.items()), path).collect()}
    assert packed == {doc: tokenizer.encode(text, add_special_tokens=False).ids + [2] for doc, text in texts.items()}


def test_search_reaches_the_bound_where_best_fit_does_not():
    # Best fit opens a third bin for these; trading two for one saves it.
    lengths = [4, 4, 3, 3, 3, 3]
    bins = fill_bins(lengths, 10)
    assert len(bins) == 2
    rng = random.Random(3)
    for _ in range(30):
        lengths = [rng.randint(1, 60) for _ in range(rng.randint(1, 80))]
        bins = fill_bins(lengths, 60)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 60 for b in bins)
        assert len(bins) <= -(-sum(lengths) // 60) + max(2, sum(n > 30 for n in lengths))


def fewest_bins(lengths, capacity):
    """The true minimum, by trying every bin for every item."""
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for i in range(len(rooms)):
            if rooms[i] >= lengths[at]:
                place(at + 1, [*rooms[:i], rooms[i] - lengths[at], *rooms[i + 1:]])
        place(at + 1, [*rooms, capacity - lengths[at]])
    place(0, [])
    return best


def test_few_items_take_the_fewest_bins():
    rng = random.Random(11)
    extra = 0
    for _ in range(150):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        found = len(fill_bins(lengths, 20))
        extra += found - fewest_bins(lengths, 20)
    assert extra <= 1


def test_many_short_pieces_are_packed_at_once():
    rng = random.Random(4)
    for lengths in ([3] * 4096, [25] * 32_768, [rng.randint(20, 60) for _ in range(32_768)]):
        start = time.perf_counter()
        bins = fill_bins(lengths, 1024)
        assert time.perf_counter() - start < 20
        assert len(bins) <= 1.03 * sum(lengths) / 1024 + 1


def test_registered_packing_gives_checksums_of_its_pieces(spark, data_root):
    source = os.path.join(data_root, "odd")
    rows = packed_sequences(spark, source).collect()
    texts = dict(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    fills = {}
    for row in rows:
        fills[row.sequence_id] = fills.get(row.sequence_id, 0) + row.length
        if row.doc_id is not None and row.doc_id % 37 == 0:
            ids = np.array(tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
    assert len(fills) <= -(-sum(fills.values()) // 1024) + 4
