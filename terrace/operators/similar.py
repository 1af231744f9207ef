"""Find texts that share most of their words.

Candidates come from Spark ML's MinHash: two sets agree in one hash as often as they are similar.
Hashes are taken in bands that must agree as a whole, so unrelated texts hardly ever meet, and in
so many bands that a similar pair rarely meets in none. Of the pairs that meet, a short bit pattern
of the words rules out most that differ too much. All others are compared exactly.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.sinks.writers import stored

BANDS, ROWS = 14, 5
PARTS = 4


def _word_bits(part: int) -> Column:
    """64 bits, set by the hashes of one ``PARTS``-th of the ``words``."""
    return F.expr(f"aggregate(transform(words, w -> xxhash64(w)), 0L, (bits, h) -> "
                  f"if(pmod(h, {PARTS}) = {part}, bits | shiftleft(1L, cast(shiftright(h, 8) & 63 as int)), bits))")


def similar_pairs(texts: DataFrame, least: float = 0.8, seed: int = 17) -> DataFrame:
    """Pairs of rows of ``texts`` (``id``, ``text`` and any others) whose distinct words agree.

    ``id`` is unique and ``text`` holds at least one word, joined by single spaces. Similarity is
    the number of distinct words in both over those in either. Returns the columns of both rows
    with the endings ``_a`` and ``_b`` (``id_a`` < ``id_b``) and a ``similarity`` of at least
    ``least``. At 0.8 about one pair in 260 is missed; pairs that are more alike are missed less
    often, and every returned pair is exact.
    """
    vectors = HashingTF(numFeatures=1 << 20, binary=True, inputCol="words", outputCol="vector").transform(
        texts.select("id", F.array_distinct(F.split("text", " ")).alias("words")))
    model = MinHashLSH(numHashTables=BANDS * ROWS, seed=seed, inputCol="vector", outputCol="hashes").fit(vectors)
    hashes = F.transform("hashes", lambda h: vector_to_array(h)[0])
    bits = [f"bits_{i}" for i in range(PARTS)]
    keys = F.array(*[F.xxhash64(F.slice("hashes", 1 + i * ROWS, ROWS)) for i in range(BANDS)])
    # The bits are made before the bands: once for each text.
    marked = model.transform(vectors).select("id", "words", hashes.alias("hashes")).select(
        "id", F.size("words").alias("n"), *[_word_bits(i).alias(name) for i, name in enumerate(bits)], keys.alias("keys"))
    banded = stored(marked.select("id", "n", *bits, F.posexplode("keys").alias("band", "key")), "hash-bands")
    fits = (F.col("x.band") == F.col("y.band")) & (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id"))
    sizes = F.least("x.n", "y.n") >= F.greatest("x.n", "y.n") * F.lit(least)
    # Similar texts differ in few words, and every bit that differs stands for one word or more.
    differing = sum(F.bit_count(F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}"))) for name in bits)
    near = differing <= (F.col("x.n") + F.col("y.n")) * F.lit((1 - least) / (1 + least) + 1e-9)
    met = banded.alias("x").join(banded.alias("y"), fits & sizes & near).select(
        F.col("x.id").alias("id_a"), F.col("y.id").alias("id_b"), (F.col("x.n") + F.col("y.n")).alias("both")).distinct()
    # Texts travel as they are: arrays of their words take several times the room.
    a, b = (texts.select(*[F.col(c).alias(f"{c}_{side}") for c in texts.columns]) for side in "ab")
    shared = F.size(F.array_intersect(F.split("text_a", " "), F.split("text_b", " ")))
    compared = met.join(a, "id_a").join(b, "id_b").withColumn("similarity", shared / (F.col("both") - shared)).drop("both")
    return compared.where(F.col("similarity") >= least)
