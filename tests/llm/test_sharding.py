from collections import defaultdict

from pyspark.sql import functions as F

from salesmart.llm import sharding
from tests.llm.common import EXTRA, ODD, documents


def _assigned(spark, rows, shards):
    df = spark.createDataFrame(rows, "doc_id long, text string, slot string").select(
        "*", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        sharding.group_key(F.xxhash64("text"), F.xxhash64("doc_id")).alias("key"))
    found = defaultdict(list)
    for r in sharding.assign(df, "key", "size", shards).collect():
        found[r["shard"]].append(r)
    return found


def test_sizes_are_near_equal_although_a_third_is_one_text(spark):
    rows = [(i, f"text {i} " * (i % 50 + 1) if i % 3 else "hot " * 60, "x") for i in range(3000)]
    found = _assigned(spark, rows, 5)
    sizes = [sum(r["size"] for r in shard) for shard in found.values()]
    assert sorted(found) == [0, 1, 2, 3, 4] and max(sizes) < 1.02 * min(sizes)
    assert sorted(r["doc_id"] for shard in found.values() for r in shard) == list(range(3000))
    for shard in found.values():
        assert sorted(r["slot"] for r in shard) == list(range(len(shard)))


def test_small_groups_stay_together(spark):
    found = _assigned(spark, [(i, f"text {i // 3}", "x") for i in range(6000)], 4)
    places = defaultdict(set)
    for number, shard in found.items():
        for r in shard:
            places[r["text"]].add(number)
    assert all(len(p) == 1 for p in places.values())


def test_only_large_groups_are_cut(spark):
    # Groups of 1 to 600 rows, of short and long texts.
    rows = [(i, f"{i % 97} " * (1 + i % 97 * 9), "x") for i in range(2_000)] + [(i, "large " * 200, "x") for i in range(600)]
    rows += [(i, f"{i}", "x") for i in range(9_000)]
    found = _assigned(spark, rows, 3)
    total, size, places = 0, defaultdict(int), defaultdict(set)
    for number, shard in found.items():
        for r in shard:
            total, size[r["text"]] = total + r["size"], size[r["text"]] + r["size"]
            places[r["text"]].add(number)
    cut = {size[t] for t, p in places.items() if len(p) > 1}
    assert size["large " * 200] in cut and min(cut) > 2 * total / (3 * sharding.RANGES_PER_SHARD)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "x"), (2, "y" * 100_000, None)]
    assert sum(map(len, _assigned(spark, rows, 3).values())) == 4
    assert not _assigned(spark, [], 3)


def test_other_columns_stay(spark):
    docs = documents(spark, ODD).withColumn("at", F.xxhash64("text")).withColumn("bytes", F.lit(9).cast("long"))
    found = sharding.assign(docs, "at", "bytes", 3).collect()
    assert len(found) == len(ODD) and all(r[name] == own for r in found for name, own in EXTRA.items())
