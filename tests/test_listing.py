"""Path expressions and the department walk, against plain Python."""

from __future__ import annotations

import os

from quarry.functions import paths as P
from quarry.operators.graph import resolve_roots


def test_ancestors_and_dirs(spark):
    paths = ["/a/b/c.txt", "/x", "rel/y.txt", "/a//b", "/with blank/é.txt"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: (r.anc, r.dir, r.top) for r in df.select(
        "path", P.ancestors("path").alias("anc"), P.parent_dir("path").alias("dir"), P.top_directory("path").alias("top")
    ).collect()}

    def ancestors(p):
        out = ["/"]
        for i, ch in enumerate(p):
            if ch == "/" and i > 0 and p[:i] not in out:
                out.append(p[:i])
        return out

    for p in paths:
        anc, d, _ = got[p]
        assert sorted(anc) == sorted(ancestors(p)), p
        assert d == (p[: p.rfind("/")] if "/" in p else ""), p
    assert got["/a/b/c.txt"][2] == "/a"


def test_size_bits(spark):
    df = spark.createDataFrame([(n,) for n in [0, 1, 2, 3, 1023, 1024, 2047, 2048]], "n long")
    got = [r.b for r in df.select(P.size_bits("n").alias("b")).collect()]
    assert got == [0, 1, 2, 2, 10, 11, 11, 12]


def test_hierarchy_brute_force(spark):
    # Departments made up for the check, with a cycle and a dangling parent.
    rows = [("A", None), ("B", "A"), ("C", "B"), ("D", "Z"), ("E", "F"), ("F", "E"), ("G", "E"), ("H", "C")]
    df = spark.createDataFrame(rows, "dept_code string, parent_code string")
    got = {r.dept_code: (r.root, r.depth) for r in resolve_roots(df, "dept_code", "parent_code").collect()}
    parent = dict(rows)
    for code in parent:
        seen, cur, steps = set(), code, 0
        while True:
            if cur in seen:
                want = (None, None)
                break
            seen.add(cur)
            p = parent[cur]
            if p is None or p not in parent:
                want = (cur, steps)
                break
            cur, steps = p, steps + 1
        assert got[code] == want, code


def test_department_hierarchy_on_table(spark, data_root):
    from quarry.plans.staff import department_hierarchy

    rows = department_hierarchy(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == 25 and all(r.depth is None or r.depth >= 0 for r in rows)
