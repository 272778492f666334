import math
from functools import cache

import pytest
from folders import tables
from oracle import assert_same

from feedline.plans import builds as B
from feedline.sources.schemas import MODEL_NODES, RUN_RESULTS
from feedline.sources.tables import read_table


def chains(results, depends):
    """The same by following every chain of each build."""
    found = {}
    for build in {r[0] for r in results}:
        seconds = {node: t if t > 0 and math.isfinite(t) else 0.0 for b, node, t in results if b == build}
        before = {n: {d for d in depends.get(n, ()) if d in seconds} for n in seconds}
        done = {}
        while more := [n for n in seconds if n not in done and before[n] <= done.keys()]:
            done |= {n: seconds[n] + max((done[d] for d in before[n]), default=0) for n in more}
        after = {n: [m for m in done if n in before[m]] for n in done}

        @cache
        def tail(n):
            return max((seconds[m] + tail(m) for m in after[n]), default=0)

        found |= {(build, n): (seconds[n], done[n], done[n] + tail(n), max(done.values())) for n in done}
    return found


def assert_chains(spark, results, nodes):
    want = chains({tuple(r) for r in results.select("invocation_id", "node_id", "execution_time").collect()},
                  {r["node_id"]: r["depends_on"] for r in nodes.collect()})
    got = {(r[0], r[1]): tuple(r[2:]) for r in B.build_chains(results, nodes).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    return got


def test_chains_of_stored_builds(spark):
    assert assert_chains(spark, read_table(spark, tables("odd"), "run_results"), read_table(spark, tables("odd"), "model_nodes"))


def test_cycles_and_odd_times(spark):
    # made-up nodes: c and d wait for each other, e waits for d, g for a node that did not run
    depends = {"a": [], "b": ["a", "a", "?"], "c": ["b", "d"], "d": ["c"], "e": ["d", "a"], "f": ["b", "a"], "g": ["x"], "x": ["f"]}
    times = {"a": 2.0, "b": -1.0, "c": 1.0, "d": 1.0, "e": 1.0, "f": float("nan"), "g": 1.5, "unknown": 0.5}
    empty = dict.fromkeys(MODEL_NODES.fieldNames())
    nodes = spark.createDataFrame([empty | {"node_id": n, "depends_on": d} for n, d in depends.items()], MODEL_NODES)
    empty = dict.fromkeys(RUN_RESULTS.fieldNames())
    rows = [empty | {"invocation_id": "1", "node_id": n, "execution_time": t} for n, t in times.items()]
    got = assert_chains(spark, spark.createDataFrame(rows + rows[:2], RUN_RESULTS), nodes)
    assert {node for _, node in got} == {"a", "b", "f", "g", "unknown"}
    assert B.build_chains(spark.createDataFrame([], RUN_RESULTS), nodes).count() == 0


@pytest.mark.parametrize("tables_set", ["sf0.001", "odd", "sf0.01"])
def test_pages_equal_sql(spark, tables_set):
    d = tables(tables_set)
    assert assert_same(B.model_docs_build(spark, d), d, B.MODEL_DOCS_SQL) > 0
