"""Graph walks against brute-force answers on small made-up graphs."""

from widthwise.operators.graph import ancestors, connected_components, follow_links


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n, a in edges:
        parent[find(("n", n))] = find(("a", a))
    groups = {}
    for n, _ in edges:
        groups.setdefault(find(("n", n)), set()).add(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components(spark):
    # made-up members and shared attributes: a chain, a star, a loner with an unshared attribute
    edges = [("m3", "s1"), ("m2", "s1"), ("m2", "x9"), ("m5", "x9"), ("m7", "s2"), ("m8", "s2"), ("m9", "s2"), ("m4", "s3")]
    df = spark.createDataFrame(edges, "node string, attr string")
    got = {r["node"]: r["cluster_id"] for r in connected_components(df, "node", "attr").collect()}
    assert got == _brute_components(edges)


def test_follow_links_with_chain_and_cycle(spark):
    links = [("a", "b"), ("b", "c"), ("x", "y"), ("y", "z"), ("z", "y"), ("w", "x")]
    df = spark.createDataFrame(links, "node string, parent string")
    got = {r["node"]: (r["top"], r["chain_length"], r["cycle"]) for r in follow_links(df).collect()}
    assert got == {
        "a": ("c", 2, False),
        "b": ("c", 1, False),
        "x": ("y", 3, True),  # x -> y -> z -> y
        "y": ("y", 2, True),  # y -> z -> y
        "z": ("y", 2, True),  # z -> y -> z
        "w": ("y", 4, True),
    }


def test_ancestors_stop_at_cycles(spark):
    links = [("T", "c", "b"), ("T", "b", "a"), ("T", "p", "q"), ("T", "q", "p"), ("U", "c", "z")]
    df = spark.createDataFrame(links, "t string, code string, parent string")
    got = {tuple(r) for r in ancestors(df, "t", "code", "parent").collect()}
    assert got == {
        ("T", "c", "b", 1),
        ("T", "c", "a", 2),
        ("T", "b", "a", 1),
        ("T", "p", "q", 1),
        ("T", "q", "p", 1),
        ("U", "c", "z", 1),
    }
