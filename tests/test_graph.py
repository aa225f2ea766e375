from txscreen.operators import graph
from txscreen.operators.graph import connected_components
from txscreen.plans.inputs import store_numbered


def _union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in vertices}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {v: (comp[v], sizes[comp[v]]) for v in vertices}


def test_components_match_union_find(spark):
    # A long chain, a star, a cycle, a self loop and an isolated vertex.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    star = [("s0", f"s{i}") for i in range(1, 30)]
    cycle = [("y1", "y2"), ("y2", "y3"), ("y3", "y1"), ("y3", "y1")]
    # A vertex that joins two smaller vertices, which are otherwise apart.
    bridge = [("m1", "m9"), ("m2", "m9")]
    edges = chain + star + cycle + bridge + [("lonely", "lonely"), ("z9", "c030")]
    vertices = {v for e in edges for v in e}
    want = _union_find([e for e in edges if e[0] != e[1]], vertices)
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in vertices], "vertex string")
    got = {r["vertex"]: (r["component"], r["size"]) for r in connected_components(e, v).collect()}
    assert got == want


def test_numbers_stand_for_parties_and_lead_back(spark, scratch):
    rows = [("a", "b"), ("b", "a"), ("0a", "a"), ("a", "b"), ("c", "c")]
    paid, numbers = store_numbered(spark.createDataFrame(rows, "from_party_id string, to_party_id string"), scratch)
    assert [t for _, t in paid.dtypes] == ["bigint", "bigint"] and numbers.count() == 4
    back = graph.with_party_ids(paid, numbers, *graph.SIDES).select(*graph.SIDES).collect()
    assert sorted(map(tuple, back)) == sorted(set(rows))
