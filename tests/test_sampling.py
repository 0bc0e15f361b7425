from tessera.operators import sampling as sa


def test_split_is_complete_disjoint_and_partition_independent(spark):
    ids = spark.range(20000).withColumnRenamed("id", "k")
    a = sa.split_by_key(ids, "k", {"train": 0.75, "test": 0.25}, 42)
    b = sa.split_by_key(ids.repartition(13), "k", {"train": 0.75, "test": 0.25}, 42)
    ra = {r["k"]: r["split"] for r in a.collect()}
    rb = {r["k"]: r["split"] for r in b.collect()}
    assert ra == rb and len(ra) == 20000
    share = sum(1 for v in ra.values() if v == "test") / 20000
    assert abs(share - 0.25) < 5 * (0.25 * 0.75 / 20000) ** 0.5


def test_sample_differs_by_seed(spark):
    ids = spark.range(5000).withColumnRenamed("id", "k")
    s1 = {r["k"] for r in sa.sample_by_key(ids, "k", 0.1, 1).collect()}
    s2 = {r["k"] for r in sa.sample_by_key(ids, "k", 0.1, 2).collect()}
    assert s1 != s2 and abs(len(s1) - 500) < 5 * (5000 * 0.09) ** 0.5
