"""Star contraction against a plain union-find."""

import random

from colisten.operators.components import connected_components


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_shuffled_chain_star_and_random_links(spark):
    rng = random.Random(3)
    names = list(range(300))
    rng.shuffle(names)
    links = list(zip(names, names[1:]))
    links += [(1000, 1000 + i) for i in range(1, 200)]
    links += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(250)]
    links = [(a, b) for a, b in links if a != b]
    df = spark.createDataFrame(links + [(5000, 5000), (None, 7), (links[0][1], links[0][0])], "x long, y long")
    got = {r["node"]: r["component"] for r in connected_components(df, "x", "y").collect()}
    assert got == union_find(links)


def test_no_links(spark):
    df = spark.createDataFrame([], "x string, y string")
    assert connected_components(df, "x", "y").collect() == []
