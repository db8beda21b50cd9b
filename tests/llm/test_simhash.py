import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import simhash as s
from salesmart.llm.graph import components
from tests.llm.common import ODD, documents


def _groups(values, distance):
    """Brute force: the smallest position that links reach from each value."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def _values(seed):
    """Made up: scattered values, near pairs, chains, and one dense cloud."""
    draw = random.Random(seed)
    values = [draw.getrandbits(64) for _ in range(60)]
    values += [v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for v in values[:30]]
    values += [v ^ 7 for v in values[:10]]
    cloud = draw.getrandbits(64)
    values += [cloud ^ 1 << a ^ 1 << b for a in range(20) for b in range(a)]
    return list(dict.fromkeys([0, 2**64 - 1, *values]))


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("bucket", [4, 10_000])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, distance, bucket):
    monkeypatch.setattr(s, "BUCKET", bucket)
    values = _values(distance)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    found = s.links(spark.createDataFrame([(v,) for v in signed], "simhash long"), distance).collect()
    assert all((a ^ b).bit_count() <= distance for a, b in ((x % 2**64, y % 2**64) for x, y in found))
    root = dict(components(spark.createDataFrame(found, "a long, b long")).collect()) if found else {}
    ours, right = {}, _groups(values, distance)
    for v, want in zip(signed, right, strict=True):
        ours.setdefault(root.get(v, v), set()).add(want)
    assert all(len(w) == 1 for w in ours.values()) and len(ours) == len(set(right))


def test_thresholds_cover_the_distance():
    for rows in (10, 10**6, 10**10):
        together = np.append(np.full((64, 64), rows / 4) + np.eye(64) * rows / 4, rows)
        together = np.append(together[:-1].ravel(), rows)
        for distance in (1, 2):
            assert sum(t + 1 for _, t in s.plan(together, distance)) == distance + 1


def test_one_document_of_each_group_stays(spark):
    base = " ".join(f"w{i}" for i in range(300))
    texts = [*ODD, base, base + " end", base, "quite another text here"]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r["component_id"] for r in s.near_duplicates(docs).collect()}
    assert found[10] == 9 and found[13] == 11 and found[14] == 14
    assert found[0] == found[1] == found[2] == found[3] == 0
    assert sorted(r["doc_id"] for r in s.one_of_each(docs).collect()) == sorted(set(found.values()))
    twice = docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") < 9, F.col("doc_id")))
    assert s.one_of_each(twice).count() == len(set(found.values()))
    assert s.one_of_each(twice).columns == docs.columns
    assert s.one_of_each(documents(spark, [])).count() == 0
