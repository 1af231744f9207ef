import base64
import os
import random
import struct

import tiktoken

from terrace.llm.byte_pairs import PATTERN, BytePairs, decode_ids, encode_texts


def own_encoding(path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(5)
    kinds = ["abcde", "aAbB'sst ", "éüßñçñ ", "漢字かな交じり", "0123 ", "\n\t   \x85\x1c\x1f​᠎", "😀🎉é", "!?.,'- "]
    texts = ["".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(1, 200))) for _ in range(300)]
    return texts + ["a" * 5000, "ab" * 3000, " " * 999, "x" + "\n" * 99, "<|endoftext|>", "it's we'll I'D"]


def test_same_ids_and_exact_round_trip(documents, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    texts = made_up_texts()
    rows = list(enumerate(texts)) + [(9000, None), (9001, ""), (9001, "again"), (None, "no id")]
    out = decode_ids(encode_texts(documents(rows), path), path).collect()
    assert len(out) == len(rows)
    reference = own_encoding(path)
    for row in out:
        if row.doc_id is not None and row.doc_id < len(texts):
            ids = reference.encode_ordinary(texts[row.doc_id])
            assert list(struct.unpack(f"<{len(ids)}I", row.ids)) == ids
            assert bytes(row.decoded).decode() == texts[row.doc_id]
    assert encode_texts(documents([]), path).count() == 0


def test_long_pre_token(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        coder = BytePairs(file.read())
    text = "".join(random.Random(1).choices("thequickbrownfox", k=200_000))
    ids = coder.encode(text)
    assert list(memoryview(ids).cast("I")) == own_encoding(path).encode_ordinary(text)
