"""Components of link tables against a plain search."""

import random

from litmine.llm.components import connected_components, to_smallest


def plain_components(edges):
    """Smallest reachable node of every node with a link, by flooding."""
    near = {}
    for a, b in edges:
        if a != b and a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start] if start not in out else []
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = start
                todo += near[x]
    return out


def test_components(spark):
    rnd = random.Random(4)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)]
    edges += [(1000 + i, 1001 + i) for i in range(60)]  # a long chain
    edges += [(2000, 2000 + i) for i in range(50)]  # a hub
    edges += [(5, 5), (None, 3), (2001, 2000), (2001, 2000)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.id for r in got})
    assert {r.id: r.component for r in got} == plain_components(edges)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_of_a_hub_are_split(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        links = spark.range(0, 60000, 1, 8).selectExpr("if(id % 3 = 0, id, 7) as a", "id as b")
        joined = to_smallest(links, "hub")
        assert len(joined.collect()) == 60000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
