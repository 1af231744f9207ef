"""Probability of texts under logistic mixing of hashed-context bit predictors.

A text is coded as running text, word by word, with an end after the last one. Every word that
holds at least a millionth of the corpus has a Huffman code; any other is an escape followed by
its bytes and a space, each with a Huffman code that depends on the byte before. So a text takes
a few binary decisions per word, and each is predicted. Six predictors count zeros and ones after their own context. For
words these are no context at all, the last one, two or three words, the word before the last,
and the two words before the last. For bytes they are the last one to four bytes, the word so
far, and the word so far together with the word before it. A gate, chosen by how much the second
and third have seen, selects the weights that mix the predictions in the logistic domain. A last
table maps the mixed probability to what really happened in such cases.

Up to three decisions in a row share a bucket per predictor. While learning, a bucket counts the
eight ways they can end; for predicting, it is one number of eight bytes, read once for all three.

For comparison, texts also get a plain score from word counts. Words so frequent that there
can only be a bounded number of them are broadcast, all others meet their count in a join. No
word holds a large share of the joined rows, and no vocabulary passes through the driver.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.arrays import _BASE, _BASE_INVERSE, LOWER, Words, _power_table, from_planes, mix, text_bytes, text_slices, to_planes
from terrace.session import new_workspace, ship_package

ORDERS = 6
SLOT_BITS = 20
BLOCK = 1 << 15
FREQUENT = 1 << 20
MIXER_BLOCK = (ORDERS << SLOT_BITS) * 2 // BLOCK  # comes after the blocks of counts
HELD_WORDS = 300_000
CODED_SHARE = 1 << 20  # words with at least one in so many occurrences have a code, so there are no more
STEP = 1 << 13
PART_BYTES = 1 << 18
PIECE_WORDS = 1 << 15
GATES = 128
STEPS = 33
NODES = 512
RATE = 0.02
PRIOR = 50
_HASH = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                  0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
BUCKET_BITS = SLOT_BITS - 2
_TO_LOWER = LOWER.tobytes()
_BEFORE = 4  # words that come before every piece of text; not coded themselves


class Code(NamedTuple):
    """Huffman codes of words (by ascending hash; the escape comes last) and of bytes.

    Bytes have one code, or one for every byte before them: 256 after another.
    """
    hashes: np.ndarray
    words: np.ndarray
    word_bits: np.ndarray
    bytes: np.ndarray
    byte_bits: np.ndarray


def _huffman(weights: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """Code of every symbol below a leading one, and its number of bits."""
    heap = [(int(weight), symbol) for symbol, weight in enumerate(weights)]
    symbols = len(heap)
    above = [0] * (2 * symbols - 1)
    heapq.heapify(heap)
    for joint in range(symbols, 2 * symbols - 1):
        zero = heapq.heappop(heap)
        one = heapq.heapreplace(heap, (zero[0] + heap[0][0], joint))
        above[zero[1]], above[one[1]] = joint * 2, joint * 2 + 1
    codes, bits = [1] * len(above), [0] * len(above)
    for node in range(len(above) - 2, -1, -1):
        codes[node] = codes[above[node] // 2] * 2 + above[node] % 2
        bits[node] = bits[above[node] // 2] + 1
    return np.array(codes[:symbols], np.int64), np.array(bits[:symbols], np.int64)


def new_code(hashes: np.ndarray, times: np.ndarray, others: int, letters: np.ndarray) -> Code:
    """Code for words by hash and occurrences, ``others`` occurrences of all other words, and their bytes.

    ``letters`` counts 256 bytes, or 256 pairs of bytes times 256.
    """
    order = np.argsort(hashes)
    rows = [_huffman(row) for row in (letters.reshape(-1, 256) + 1).tolist()]
    return Code(hashes[order], *_huffman([*times[order].tolist(), others + 1]), *map(np.concatenate, zip(*rows)))


SPELLED = new_code(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, np.zeros(256, np.int64))


class Mixer(NamedTuple):
    """Weights per gate and refined probabilities per bit position and mixed prediction."""
    weights: np.ndarray
    refined: np.ndarray


def new_mixer() -> Mixer:
    odds = (np.arange(STEPS) - STEPS // 2) / 2
    return Mixer(np.full((ORDERS, GATES), 0.3, np.float32), np.tile(1 / (1 + np.exp(-odds)), (NODES, 1)).astype(np.float32))


def _pieces(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[int]]]:
    """Words of many texts, each closed by a space or, at the end, a line feed; and whose they are.

    A long text makes several pieces. Each starts with the last words of the one before it.
    """
    lines, owners, held = [], [], 0
    for owner, text in enumerate(texts):
        words = [*[b"\n"] * _BEFORE, *(text.translate(_TO_LOWER).split())]
        for first in range(_BEFORE, len(words) + 1, PIECE_WORDS):
            before, own = words[first - _BEFORE:first], words[first:first + PIECE_WORDS]
            head = b"".join(word if word == b"\n" else word + b" " for word in before)
            last = first + PIECE_WORDS > len(words)
            lines.append(head + b" ".join([*own, b"\n" if last else b""]))
            owners.append(owner)
            held += len(own) + 1
            if held >= PIECE_WORDS:
                yield lines, owners
                lines, owners, held = [], [], 0
    if lines:
        yield lines, owners


def _coded(lines: list[bytes], code: Code):
    """Symbols to code, first words and then bytes: their line, code, bits and hashed contexts (one row per predictor)."""
    data = np.frombuffer(b"".join(lines), np.uint8)
    closes = np.flatnonzero((data == 32) | (data == 10))
    heads = np.r_[0, closes[:-1] + 1]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.add(data, 1, out=sums[1:], dtype=np.uint64)
    sums[1:] *= _power_table(_BASE, len(data) + 1)[:len(data)]
    np.cumsum(sums, out=sums)
    scale = _power_table(_BASE_INVERSE, len(data) + 1)[heads]
    word = mix((sums[closes] - sums[heads]) * scale)
    first = np.searchsorted(heads, np.cumsum([0, *map(len, lines)]))
    line = np.repeat(np.arange(len(lines)), np.diff(first))

    at = np.full(len(word), len(code.hashes))
    if len(code.hashes):
        near = np.searchsorted(code.hashes, word)
        np.copyto(at, near, where=code.hashes.take(near, mode="clip") == word)
    own = np.flatnonzero(np.arange(len(word)) - first.take(line) >= _BEFORE)
    one, two, three = (word[own - back] for back in (1, 2, 3))
    pair = mix(one + two * _HASH[0])
    yield line[own], code.words[at[own]], code.word_bits[at[own]], _buckets(
        [np.zeros(len(own), np.uint64), one, pair, pair + three * _HASH[1], two, two + three * _HASH[2]])

    spelled = own[at[own] == len(code.hashes)]
    if len(spelled):
        sizes = closes[spelled] + 1 - heads[spelled]
        word_of = np.repeat(spelled, sizes)
        spot = np.arange(len(word_of)) + np.repeat(heads[spelled] - np.cumsum(sizes) + sizes, sizes)
        recent = np.zeros(len(spot), np.uint64)
        contexts = []
        for back in range(1, _BEFORE + 1):
            recent |= data[spot - back].astype(np.uint64) << np.uint64(8 * (back - 1))
            contexts.append(recent.copy())
        so_far = (sums[spot] - sums[heads[word_of]]) * scale[word_of]
        # The first byte of a text follows a line feed, but has the code of any first byte of a word.
        pair = (np.maximum(data[spot - 1], 32).astype(np.int64) * 256 + data[spot]) % len(code.bytes)
        yield line[word_of], code.bytes[pair], code.byte_bits[pair], _buckets(
            [contexts[0], contexts[1], contexts[2], contexts[3], so_far, so_far + word[word_of - 1]])


def _buckets(contexts: list[np.ndarray]) -> np.ndarray:
    out = np.empty((ORDERS, len(contexts[0])), np.int64)
    for k, context in enumerate(contexts):
        np.right_shift(context * _HASH[k], np.uint64(64 - BUCKET_BITS), out=out[k].view(np.uint64))
    out += np.arange(ORDERS)[:, None] << BUCKET_BITS
    return out


class Steps(NamedTuple):
    """The next binary decisions of many symbols, up to three each: all first, then second, then third ones.

    ``sizes`` tells how many symbols have each. The text, the bucket per predictor and the three
    bits belong to symbols, ``node`` (of the Huffman tree) and ``bit`` to decisions.
    """
    sizes: list[int]
    owner: np.ndarray
    buckets: np.ndarray
    three: np.ndarray
    node: np.ndarray
    bit: np.ndarray
    spelled: int


def _each(sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values of symbols for all their decisions."""
    return np.concatenate([values[..., :size] for size in sizes], axis=-1)


def _steps(texts: list[bytes], code: Code) -> Iterator[Steps]:
    """Decisions of many symbols at once. A context and every third node of a path together name a bucket."""
    for lines, owners in _pieces(texts):
        owners = np.array(owners)
        for spelled, (line, codes, bits, contexts) in enumerate(_coded(lines, code)):
            for first in range(0, len(codes), STEP):
                left = bits[first:first + STEP]
                times = (left + 2) // 3
                symbol = np.repeat(np.arange(len(left)), times)
                rest = (left + (np.cumsum(times) - times) * 3).take(symbol) - np.arange(len(symbol)) * 3
                order = np.concatenate([np.flatnonzero(rest > 2), np.flatnonzero(rest == 2), np.flatnonzero(rest == 1)])
                symbol, rest = symbol.take(order) + first, rest.take(order)
                path = codes.take(symbol) << 2 >> rest - 1
                place = ((path >> 3).view(np.uint64) * _HASH[0] >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
                buckets = contexts.take(symbol, axis=1, mode="clip")
                buckets ^= place
                sizes = [len(rest), np.count_nonzero(rest > 1), np.count_nonzero(rest > 2)]
                path_to = np.concatenate([path >> 2, path[:sizes[1]] >> 1, path[:sizes[2]]])
                yield Steps(sizes, owners.take(line.take(symbol)), buckets, path & 7, path_to >> 1, path_to & 1, spelled)


def _evidence(counts: np.ndarray) -> np.ndarray:
    """What counts say, eight bytes per bucket: how much it has seen, then the odds at its seven nodes.

    Odds are logarithms in steps of an eighth.
    """
    out = np.empty((counts.size // 8, 8), np.int8)
    for first in range(0, len(out), STEP):
        three = counts.reshape(-1, 8)[first:first + STEP].T.copy()
        two = three[::2] + three[1::2]
        one = two[::2] + two[1::2]
        found = np.concatenate([one, two, three])
        found += np.float32(0.4)
        odds = np.log(found[1::2] / found[::2])
        odds *= 8
        np.clip(odds, -127, 127, out=odds)
        out[first:first + STEP, 1:] = np.rint(odds, out=odds).T
        out[first:first + STEP, 0] = np.minimum(np.log2(one[0] + one[1] + np.float32(1)) / 2, 7)
    return out.reshape(-1).view(np.int64)


def _mixed(weights: np.ndarray, evidence: np.ndarray, steps: Steps):
    """Inputs, gates, and the mixed odds that a bit is one, in steps of an eighth."""
    found = evidence.take(steps.buckets, mode="clip")
    gate = (found[1] & 7) * 8 + (found[2] & 7) + steps.spelled * 64
    some, two, three = steps.sizes
    inputs = np.empty((ORDERS, some + two + three), np.int8)
    inputs[:, :some] = found.view(np.int8)[:, 1::8]
    np.right_shift(found[:, :two], (steps.three[:two] >> 2) * 8 + 16, out=inputs[:, some:some + two], casting="unsafe")
    np.right_shift(found[:, :three], (steps.three[:three] >> 1) * 8 + 32, out=inputs[:, some + two:], casting="unsafe")
    inputs = inputs.astype(np.float32)
    mixed = _each(steps.sizes, weights.take(gate, axis=1, mode="clip"))
    mixed *= inputs
    return inputs, gate, np.add.reduce(mixed, axis=0)


def _cells(steps: Steps, odds: np.ndarray) -> np.ndarray:
    """Where the refinement table has a node, its mixed odds and the bit that came."""
    level = odds * np.float32(1 / 4)
    np.clip(level, -(STEPS // 2), STEPS // 2, out=level)
    level += np.float32(STEPS / 2)
    cell = np.minimum(steps.node, 255)
    cell *= STEPS
    cell += level.astype(np.int64)
    cell *= 2
    cell += steps.bit + steps.spelled * NODES * STEPS
    return cell


def log_probabilities(texts: list[bytes], counts: np.ndarray, mixer: Mixer, code: Code = SPELLED) -> np.ndarray:
    """Base-10 logarithm of each text's probability."""
    return _scores(texts, _evidence(counts), mixer, code)


def _scores(texts: list[bytes], evidence: np.ndarray, mixer: Mixer, code: Code) -> np.ndarray:
    out = np.zeros(len(texts))
    plain = 1 / (1 + np.exp(-(np.arange(STEPS) - STEPS // 2) / 2))
    one = np.clip((plain + mixer.refined) / 2, 1e-7, 1 - 1e-7)
    logs = np.log10(np.stack([1 - one, one], axis=-1)).ravel()
    for steps in _steps(texts, code):
        came = logs.take(_cells(steps, _mixed(mixer.weights, evidence, steps)[-1]), mode="clip")
        some, two, three = steps.sizes
        came[:two] += came[some:some + two]
        came[:three] += came[some + two:]
        out += np.bincount(steps.owner, came[:some], len(texts))
    return out


def train(mixer: Mixer, texts: list[bytes], counts: np.ndarray, code: Code = SPELLED) -> None:
    """One online pass: every bit is predicted from the text before, then learned."""
    _train(mixer, [texts], counts, code)


def _train(mixer: Mixer, parts: Iterable[list[bytes]], counts: np.ndarray, code: Code) -> None:
    """Counts grow by what came, weights and refinement move towards it.

    What the counts say is worked out anew whenever the text learned from has doubled.
    """
    cells, one = counts.reshape(-1), np.float32(1)
    came = np.zeros(NODES * STEPS * 2, np.int64)
    evidence, learned, due = None, 0, 1 << 13
    for steps in (steps for texts in parts for steps in _steps(texts, code)):
        np.add.at(cells, (steps.buckets * 8 + steps.three).ravel(), one)
        learned += len(steps.three)
        if evidence is not None:
            inputs, gate, odds = _mixed(mixer.weights, evidence, steps)
            some, two, three = steps.sizes
            np.add.at(came, _cells(steps, odds), 1)
            odds *= np.float32(-1 / 8)
            np.clip(odds, -20, 20, out=odds)
            inputs *= steps.bit.astype(np.float32) - 1 / (1 + np.exp(odds))
            inputs[:, :two] += inputs[:, some:some + two]
            inputs[:, :three] += inputs[:, some + two:]
            total = np.bincount(gate, minlength=GATES) * 8 + 1e-9
            for k in range(ORDERS):
                mixer.weights[k] += RATE * np.bincount(gate, inputs[k, :some], GATES) / total
        if learned >= due:
            evidence, due = _evidence(counts), learned * 4
    zeros, ones = came.reshape(NODES, STEPS, 2).transpose(2, 0, 1)
    mixer.refined[:] = (ones + mixer.refined * PRIOR) / (zeros + ones + PRIOR)


def held_out(folds: int = 10) -> Column:
    """One document in ``folds`` takes no part in learning; nor do rows without a ``doc_id``."""
    return F.coalesce(F.expr(f"crc32(cast(cast(doc_id as string) as binary)) % {folds} = 0"), F.lit(True))


def _word_counts(batches):
    """Partial vocabulary: occurrences in training texts and in all texts."""
    learned, apart = Counter(), Counter()

    def flush():
        for counter in (learned, apart):
            times = pa.array(counter.values(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(counter, pa.binary()), times if counter is learned else pa.array([0] * len(counter), pa.int64()),
                 times], names=["word", "learned", "total"])
            counter.clear()

    for batch in batches:
        for text, out in zip(_encoded(batch), batch["held_out"].to_pylist()):
            words = text.translate(_TO_LOWER).split()
            words.append(b"")
            (apart if out else learned).update(words)
            if len(learned) + len(apart) > HELD_WORDS:
                yield from flush()
    yield from flush()


def _encoded(part: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in part["text"].cast(pa.binary()).to_pylist()]


def _letters(batches):
    """How often each pair of bytes occurs in the learned words, with a space before and after each."""
    times = np.zeros(1 << 16)
    for batch in batches:
        data, offsets = text_bytes(batch["word"])
        learned = batch["learned"].to_numpy()
        spaced = np.insert(data, offsets[:-1], 32).astype(np.int64)
        after = np.append(spaced[1:], 32)
        times += np.bincount(spaced * 256 + after, np.repeat(learned, np.diff(offsets) + 1), 1 << 16)
    pairs = np.flatnonzero(times)
    yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int32()), pa.array(times[pairs].astype(np.int64))], names=["pair", "times"])


def _learn(code, batches):
    """A task's own model of its texts: bit counts in blocks of slots, then the mixer."""
    counts, mixer, seen = np.zeros((ORDERS << SLOT_BITS, 2), np.float32), new_mixer(), 0

    def parts():
        nonlocal seen
        for batch in batches:
            for part in text_slices(batch, "text", PART_BYTES):
                seen += part.num_rows
                yield _encoded(part)

    _train(mixer, parts(), counts, code.value)
    if seen:
        packed = [to_planes(block) for block in counts.reshape(-1, BLOCK)]
        packed.append(np.concatenate([[seen], *(values.ravel() for values in mixer)]).astype(np.float64).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(packed), dtype=np.int32)), pa.array(packed, pa.binary())], names=["block", "counts"])


def _add_blocks(table: pa.Table) -> pa.Table:
    if table["block"][0].as_py() == MIXER_BLOCK:
        found = np.stack([np.frombuffer(x.as_py(), np.float64) for x in table["counts"]])
        mean = np.average(found[:, 1:], axis=0, weights=found[:, 0]).astype(np.float32)
        return pa.table({"block": table["block"][:1], "counts": pa.array([mean.tobytes()], pa.binary())})
    total = np.zeros(BLOCK)
    for part in table["counts"]:
        total += from_planes(part.as_py(), np.float32)
    return pa.table({"block": table["block"][:1], "counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def _fit(docs: DataFrame, code):
    """What all bit counts say, as a broadcast, and the mixer, both of fixed size. Each task
    learns from its own texts; the counts of all tasks are added up and their mixers averaged."""
    counts, mixer = np.zeros((ORDERS << SLOT_BITS) * 2, np.float32), new_mixer()
    for row in docs.select("text").mapInArrow(partial(_learn, code), "block int, counts binary").groupBy("block").applyInArrow(
            _add_blocks, "block int, counts binary").collect():
        values = np.frombuffer(row.counts, np.float32)
        if row.block == MIXER_BLOCK:
            weights, refined = np.split(values, [GATES * ORDERS])
            mixer = Mixer(weights.reshape(ORDERS, GATES), refined.reshape(NODES, STEPS))
        else:
            counts[row.block * BLOCK:(row.block + 1) * BLOCK] = values
    return docs.sparkSession.sparkContext.broadcast(_evidence(counts)), mixer


def score_texts(docs: DataFrame, apart: Column) -> DataFrame:
    """Log10 probability of every text under the mixed model and under plain word counts.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; where ``apart`` is true, a text is
    scored but not learned from. Tokens are words (runs of characters other than ASCII white
    space, A-Z lower-cased) and one end per text; null counts as empty. The plain score adds
    log10((c + 0.1) / (N + 0.1 (V + 1))) over the tokens, for c occurrences among N learned
    tokens, V of them distinct.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that were learned), ``train_tokens`` (N), ``base_score`` and ``score``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       apart.alias("held_out"))
    place = new_workspace(spark, "word-counts")
    (docs.select("text", "held_out").mapInArrow(_word_counts, "word binary, learned long, total long")
     .groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("total").alias("total")).write.parquet(place))
    vocabulary = spark.read.parquet(place)
    n, v, all_ = (x or 0 for x in vocabulary.agg(
        F.sum("learned"), F.count_if(F.col("learned") > 0), F.sum("total")).first())

    def rate(batches):
        for batch in batches:
            learned = batch["learned"].to_numpy()
            words = batch["word"].to_pylist()
            # The end of a text has no word hash; zero stands for it.
            hashes = np.zeros(len(words), np.uint64)
            hashes[[i for i, word in enumerate(words) if word]] = Words(batch["word"]).hashes
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array((learned > 0).astype(np.int64)), batch["total"],
                 pa.array(np.log10((learned + 0.1) / (n + 0.1 * (v + 1)))), batch["learned"]],
                names=["hash", "known", "total", "base", "learned"])

    place = new_workspace(spark, "word-scores")
    vocabulary.mapInArrow(rate, "hash long, known long, total long, base double, learned long").write.parquet(place)
    scored = spark.read.parquet(place)
    coded = scored.where((F.col("learned") > 0) & (F.col("learned") * CODED_SHARE >= n)).select("hash", "learned").toArrow()
    times, letters = coded["learned"].to_numpy(), np.zeros(1 << 16, np.int64)
    for letter in (vocabulary.where(F.col("learned") * CODED_SHARE < n).mapInArrow(_letters, "pair int, times long")
                   .groupBy("pair").agg(F.sum("times").alias("times")).collect()):
        letters[letter.pair] = letter.times
    code = spark.sparkContext.broadcast(new_code(coded["hash"].to_numpy().view(np.uint64), times, n - int(times.sum()), letters))
    evidence, mixer = _fit(docs.where("not held_out"), code)

    # At most FREQUENT words can each hold that share of all tokens.
    often = F.col("total") * FREQUENT >= all_
    top = scored.where(often | (F.col("hash") == 0)).toArrow()
    order = np.argsort(top["hash"].to_numpy().view(np.uint64))
    table = spark.sparkContext.broadcast([top[c].to_numpy()[order] for c in ("hash", "known", "base")])

    parts = "row long, doc_id long, held_out boolean, tokens long, known long, base double, score double, hash long"
    rows = docs.mapInArrow(partial(_partial_scores, table, evidence, mixer, code), parts)
    rest = scored.where(~often).select(F.col("hash").alias("word"), F.col("known").alias("k"), F.col("base").alias("b"))
    total = lambda own, joined: F.sum(F.when(F.col("tokens").isNull(), F.col(joined)).otherwise(F.col(own)))
    return (rows.join(rest, F.col("hash") == F.col("word"), "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("tokens").alias("n_tokens"),
                 total("known", "k").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
                 total("base", "b").alias("base_score"), F.max("score").alias("score")).drop("row"))


def _partial_scores(table, evidence, mixer, code, batches):
    """One row per text with its score and the sums over its frequent words, and one per remaining word."""
    from pyspark import TaskContext

    hashes, known, base = table.value
    hashes = hashes.view(np.uint64)
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in text_slices(batch, "text", PART_BYTES):
            words = Words(part["text"], lower=True)
            n, owners = part.num_rows, words.owners()
            at = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
            often = hashes[at] == words.hashes
            total = lambda values: np.bincount(owners[often], values[at[often]], n) + values[0]
            numbers = np.arange(row, row + n)
            names = ["row", "doc_id", "held_out", "tokens", "known", "base", "score", "hash"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), part["doc_id"], part["held_out"], pa.array(words.counts + 1),
                 pa.array(total(known).astype(np.int64)), pa.array(total(base)),
                 pa.array(_scores(_encoded(part), evidence.value, mixer, code.value)),
                 pa.array(numbers)], names=names)
            rare = np.flatnonzero(~often)
            none = lambda kind: pa.nulls(len(rare), kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[owners[rare]]), none(pa.int64()), none(pa.bool_()), none(pa.int64()), none(pa.int64()),
                 none(pa.float64()), none(pa.float64()), pa.array(words.hashes[rare].view(np.int64))], names=names)
            row += n


def text_probabilities(spark, source_dir: str) -> DataFrame:
    """Score of every document, learned from the nine tenths that are not held out."""
    return score_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), held_out())
