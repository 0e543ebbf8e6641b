"""Reply-graph jobs: SQL where it can state them, direct computation otherwise."""

import pytest

from mentionlab.plans import analytics, graph
from tests.oracle import assert_same_bag, sql_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replies_received(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_bag(graph.replies_received_job(spark, tables), tables, graph.REPLIES_RECEIVED_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reply_depth(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_bag(graph.reply_depth_job(spark, tables), tables, graph.REPLY_DEPTH_SQL)


def _author_edges(tables):
    rows = sql_rows(tables, f"""
        WITH cur AS ({analytics.RECRAWL_UPSERT_SQL})
        SELECT c.author, par.author FROM cur c JOIN cur par ON c.parent_id = 't1_' || par.id
        WHERE c.id <> par.id AND c.author IS NOT NULL AND par.author IS NOT NULL
          AND c.author <> '[deleted]' AND par.author <> '[deleted]' AND c.author <> par.author""")
    nodes = sql_rows(tables, f"""
        WITH cur AS ({analytics.RECRAWL_UPSERT_SQL})
        SELECT DISTINCT author FROM cur WHERE author IS NOT NULL AND author <> '[deleted]'""")
    return rows, [n[0] for n in nodes]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(spark, request, which):
    tables = request.getfixturevalue(which)
    edges, nodes = _author_edges(tables)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r["author"]: (r["component"], r["size"])
           for r in graph.author_reply_components_job(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rank_is_stationary(spark, request, which):
    tables = request.getfixturevalue(which)
    edges, _ = _author_edges(tables)
    w = {}
    for a, b in edges:
        w[(a, b)] = w.get((a, b), 0) + 1
    nodes = sorted({x for e in w for x in e})
    n = len(nodes)
    out = {}
    for (a, _), c in w.items():
        out[a] = out.get(a, 0) + c
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        d = sum(rank[v] for v in nodes if v not in out)
        new = {v: 0.15 / n + 0.85 * d / n for v in nodes}
        for (a, b), c in w.items():
            new[b] += 0.85 * rank[a] * c / out[a]
        delta = sum(abs(new[v] - rank[v]) for v in nodes)
        rank = new
        if delta < 1e-14:
            break
    got = {r["author"]: r["rank"] for r in graph.author_reply_rank_job(spark, tables).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[v]) <= 1e-9 + 1e-6 * rank[v]
