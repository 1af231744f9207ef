import base64
import random

from terrace.llm.piece_counts import PieceCounter, count_pieces


def greedy(word, pieces):
    """Longest piece first, step by step; one unknown piece where none fits."""
    text, at, count = b" " + word, 0, 0
    while at < len(text):
        sizes = [n for n in range(len(text) - at, 0, -1) if text[at:at + n] in pieces]
        if not sizes:
            return 1
        at, count = at + sizes[0], count + 1
    return count


def test_matches_greedy_matching():
    rng = random.Random(8)
    text = lambda low, high: bytes(rng.choices(b"abc", k=rng.randint(low, high)))
    for _ in range(60):
        pieces = {text(1, 6) for _ in range(rng.randint(1, 12))} | {b" " + text(0, 4) for _ in range(4)}
        counter = PieceCounter(sorted(pieces))
        for _ in range(200):
            word = text(1, 12)
            assert counter[word] == greedy(word, pieces), (word, pieces)


def test_counts_per_document(documents, tmp_path):
    pieces = [b" ", b" a", b" ab", b"b", b"c"]
    path = tmp_path / "pieces"
    path.write_bytes(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    rows = [(1, "ab abc"), (2, None), (3, " \n"), (4, "xyz ab"), (None, "b"), (4, "a")]
    got = count_pieces(documents(rows), str(path)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_pieces) for r in got) == [
        (0, 1, 2), (1, 2, 3), (2, 0, 0), (3, 0, 0), (4, 1, 1), (4, 2, 2)]
    assert count_pieces(documents([]), str(path)).count() == 0
