import random

from terrace.llm.vector_search import nearest_embeddings, search_nearest


def brute_force(rows, queries, k):
    out = {}
    for q, a in queries:
        found = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))
        out.update({(q, n + 1): (i, -s) for n, (s, i) in enumerate(found[:k])})
    return out


def test_matches_brute_force_with_ties(spark):
    rng = random.Random(6)
    rows = [(i * 3, [rng.randint(-3, 3) for _ in range(rng.choice([4, 4, 4, 2]))]) for i in range(300)]
    rows += [(2000, [2 ** 30, 1, 0, 0]), (2001, [2 ** 29 + 1, 1, 1, 0])]
    queries = [r for r in rows if r[0] % 20 == 0]
    schema = "vec_id long, vector array<long>"
    odd = [(None, [1, 2, 3, 4]), (7000, None), (7001, [1, None, 3, 4])]
    got = search_nearest(spark.createDataFrame(rows + odd, schema).repartition(5),
                         spark.createDataFrame(queries + odd, schema), 7).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == brute_force(rows, queries, 7)
    empty = spark.createDataFrame([], schema)
    assert search_nearest(empty, empty).count() == 0


def test_embeddings_become_whole_numbers(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (1, [0.25, 1.0]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, None), (5, [None, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = nearest_embeddings(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 512 * 256 - 2 * 1024)]


def test_copies_of_queries_are_not_gathered_for_a_broadcast(spark):
    rows = spark.range(400).selectExpr("id as vec_id", "array(id % 7, id % 11) as vector")
    found = search_nearest(rows, rows.where("vec_id % 100 = 0"), 3)
    assert found.count() == 12
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
