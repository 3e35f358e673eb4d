"""Connected components against a plain search, and long chains in few rounds."""

from __future__ import annotations

import random

import pytest

from minutely.llm import components


def _groups(rows) -> set[frozenset]:
    groups: dict[int, set] = {}
    for node, root in rows:
        groups.setdefault(root, set()).add(node)
    assert all(root in members for root, members in groups.items())
    return {frozenset(g) for g in groups.values()}


def test_components_equal_a_plain_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000, 1000)] + [(2000, k) for k in range(2001, 2400)]
    root: dict[int, int] = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(links * 2, "a long, b long")).collect()
    assert len(found) == len(root) and _groups(found) == _groups(root.items())


@pytest.mark.parametrize("order", ["descending", "random"])
def test_long_chains_take_few_rounds(spark, monkeypatch, order):
    nodes = list(range(2000, 0, -1))
    if order == "random":
        random.Random(4).shuffle(nodes)
    folders = []
    monkeypatch.setattr(components, "job_area", lambda s, job, area=components.job_area: folders.append(area(s, job)) or folders[-1])
    found = components.connected_components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")).collect()
    assert _groups(found) == {frozenset(nodes)}
    path = spark._jvm.org.apache.hadoop.fs.Path(folders[0])
    made = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    assert sum(f.getPath().getName().startswith("mergers-") for f in made) <= 25


def test_no_links_give_no_nodes(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
