"""Thread depth and author components against plain-Python walks."""

from __future__ import annotations

import uuid

from impactlens.operators import graphs
from impactlens.plans import activity
from impactlens.sources import tables
from impactlens.workspace import run_folder

REPLY_COLS = "id string, link_id string, parent_id string, retrieved_on bigint, author string"


def python_depths(rows):
    parent = {r["id"]: r["parent_id"] for r in rows}

    def depth(i, seen=()):
        p = parent[i]
        if p is None:
            return None
        if p.startswith("t3_"):
            return 1
        if p.startswith("t1_") and p[3:] in parent and p[3:] not in seen and p[3:] != i:
            d = depth(p[3:], seen + (i,))
            return None if d is None else d + 1
        return None

    return {i: depth(i) for i in parent}


def test_depth_with_loops_and_missing_parents(spark):
    rows = [
        ("r1", "t3_p", "t3_p", 1, "u1"), ("r2", "t3_p", "t1_r1", 1, "u2"), ("r3", "t3_p", "t1_r2", 1, "u3"),
        ("r4", "t3_p", "t1_r3", 1, "u1"), ("r5", "t3_p", "t1_gone", 1, "u2"), ("r6", "t3_p", "t1_r5", 1, "u3"),
        ("l1", "t3_p", "t1_l2", 1, "u4"), ("l2", "t3_p", "t1_l1", 1, "u5"), ("l3", "t3_p", "t1_l1", 1, "u5"),
        ("s1", "t3_p", "t1_s1", 1, "u6"), ("n1", "t3_p", None, 1, "u7"), ("x1", "t3_p", "zz_r1", 1, "u7"),
        ("r1", "t3_p", "t3_p", 0, "u1"),
    ]
    df = spark.createDataFrame(rows, REPLY_COLS)
    work = run_folder(spark, f"test-depth-{uuid.uuid4().hex[:6]}")
    got = {r["id"]: (r["depth"], r["broken"]) for r in graphs.thread_depth(df, work).collect()}
    want = python_depths([{"id": r[0], "parent_id": r[2]} for r in rows])
    assert got == {i: (d, d is None) for i, d in want.items()}
    assert got["r4"] == (4, False)


def test_depth_matches_walk_on_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r["id"]: r["depth"] for r in activity.comment_thread_depth(spark, root).collect()}
    latest = {}
    for r in tables.replies(spark, root).select("id", "parent_id", "retrieved_on").collect():
        if r["id"] is None:
            continue
        old = latest.get(r["id"])
        if old is None or (r["retrieved_on"] or -1) > (old["retrieved_on"] or -1):
            latest[r["id"]] = r
    assert got == python_depths(list(latest.values()))


def union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    posts = tables.posts(spark, root).select("id", "author").collect()
    replies = tables.replies(spark, root).select("id", "author", "parent_id").collect()

    def real(a):
        return a is not None and a != "[deleted]"

    nodes = {r["author"] for r in posts + replies if real(r["author"])}
    post_authors, reply_authors = {}, {}
    for r in posts:
        if r["id"] is not None and real(r["author"]):
            post_authors.setdefault(r["id"], set()).add(r["author"])
    for r in replies:
        if r["id"] is not None and real(r["author"]):
            reply_authors.setdefault(r["id"], set()).add(r["author"])
    edges = []
    for r in replies:
        p = r["parent_id"]
        if not real(r["author"]) or p is None:
            continue
        targets = post_authors.get(p[3:], ()) if p.startswith("t3_") else reply_authors.get(p[3:], ()) if p.startswith("t1_") else ()
        edges += [(r["author"], t) for t in targets]
    want = union_find_components(nodes, edges)
    got = {r["author"]: r["component"] for r in activity.author_reply_components(spark, root).collect()}
    assert got == want


def test_most_authors_in_one_component(spark):
    """One made-up author answers nearly everyone; a chain of others hangs on one of them."""
    posts = [(f"p{i}", f"fan{i:04}") for i in range(600)]
    replies = [(f"r{i}", f"t3_p{i}", "zed") for i in range(600)] + [("c0", "t3_p7", "chain0")]
    replies += [(f"c{i}", f"t1_c{i - 1}", f"chain{i}") for i in range(1, 40)] + [("x", "t3_none", "alone")]
    got = graphs.author_components(
        spark.createDataFrame(posts, "id string, author string"),
        spark.createDataFrame(replies, "id string, parent_id string, author string"),
    )
    sizes = {row.component: row["count"] for row in got.groupBy("component").count().collect()}
    assert sizes == {"alone": 1, "chain0": 641}
