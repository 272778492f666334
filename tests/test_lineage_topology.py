"""A small feed pipeline's topology, as tables made up for the test."""

from pyspark.sql import functions as F

from feedline.operators import catalog as K
from feedline.operators import graph as G
from feedline.operators import lineage as L
from feedline.operators.ordering import with_sequence
from feedline.sources.schemas import DAG_TASKS, MODEL_NODES

ARTICLE_COLS = [(c, "STRING", None) for c in ["uid", "title", "username", "url", "redirect_url", "published_at"]]
RAW_COLS = [(c, "STRING", None) for c in ["guid", "title", "author", "link", "published"]]


def node(node_id, kind, name, layer=None, depends=(), columns=(), schema=None, tags=()):
    return (node_id, kind, "nb", name, layer, "view" if kind == "model" else None, "proj", schema, None, None,
            "prod", "nb", None, f"models/{name}.sql", list(depends), [tuple(c) for c in columns], list(tags))


def manifest(spark):
    rows = [
        node("source.nb.raw.frontpage_items", "source", "frontpage_items", schema="nb_raw", columns=RAW_COLS),
        node("source.nb.raw.newest_items", "source", "newest_items", schema="nb_raw", columns=RAW_COLS),
        node("model.nb.stg_hot_articles", "model", "stg_hot_articles", "staging", ["source.nb.raw.frontpage_items"], ARTICLE_COLS),
        node("model.nb.stg_newest_articles", "model", "stg_newest_articles", "staging", ["source.nb.raw.newest_items"], ARTICLE_COLS),
        node("model.nb.dim_articles", "model", "dim_articles", "core", ["model.nb.stg_hot_articles", "model.nb.stg_newest_articles"], ARTICLE_COLS),
        node("test.nb.unique_dim_uid", "test", "unique_dim_uid", None, ["model.nb.dim_articles"]),
    ]
    return spark.createDataFrame(rows, MODEL_NODES)


def test_stages_of_three_one_three_give_six_task_edges(spark):
    ups = {"a": [], "b": [], "c": [], "d": ["a", "b", "c"], "e": ["d"], "f": ["d"], "g": ["d", "missing"]}
    tasks = spark.createDataFrame([("dag", t, "op", u, None, ["x"]) for t, u in ups.items()], DAG_TASKS)
    edges = L.task_edges(tasks)
    assert edges.count() == 6
    assert edges.filter(F.col("src_urn").contains("missing")).count() == 0


def test_article_models_give_four_table_and_twentyfour_column_edges(spark):
    nodes = manifest(spark)
    assert L.table_lineage(nodes).count() == 4
    cols = L.column_lineage(nodes)
    assert cols.count() == 24
    origins = cols.select(F.col("dst_urn").alias("src"), F.col("src_urn").alias("dst"))
    dim = "urn:li:dataset:(urn:li:dataPlatform:bigquery,proj.nb.dim_articles,PROD)"
    e = cols.select(F.struct(F.col("dst_urn").alias("u"), F.col("dst_column").alias("c")).alias("src"),
                    F.struct(F.col("src_urn").alias("u"), F.col("src_column").alias("c")).alias("dst"))
    seeds = spark.createDataFrame([((dim, "uid"),), ((dim, "url"),)], "seed struct<u:string,c:string>").withColumn("node", F.col("seed"))
    reached = {(r["seed"]["c"], r["node"]["c"], r["depth"]) for r in G.reachable(e, seeds).collect() if "items" in r["node"]["u"]}
    assert reached == {("uid", "guid", 2), ("url", "guid", 2)}
    assert origins.count() == 24


def test_reachability_with_cycle_and_diamond(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("e", "d"), ("x", "x")], "src string, dst string")
    seeds = spark.createDataFrame([("a", "a"), ("x", "x")], "seed string, node string")
    got = {(r["seed"], r["node"], r["depth"]) for r in G.reachable(edges, seeds).collect()}
    assert got == {("a", "b", 1), ("a", "c", 1), ("a", "d", 2), ("a", "e", 3), ("x", "x", 1)}
    cycles = {(r["node"], r["cycle_size"]) for r in G.cycle_members(edges).collect()}
    assert cycles == {("d", 2), ("e", 2), ("x", 1)}


def test_sample_dataset_names_leave_every_outlet_and_source_unmatched(spark):
    outlets = [f"urn:li:dataset:(urn:li:dataPlatform:bigquery,p.newsboard_rss.{t}_items,PROD)" for t in ["frontpage", "newest", "newcomments", "jobs"]]
    sources = [f"urn:li:dataset:(urn:li:dataPlatform:bigquery,p.newsboard_rss_raw.{t}_items,PROD)" for t in ["frontpage", "newest", "newcomments"]]
    obs = spark.createDataFrame([(u, "sync") for u in outlets] + [(u, "model_source") for u in sources], "urn string, origin string")
    assert K.sibling_gaps(obs).count() == 7
    same = spark.createDataFrame([(u, "sync") for u in outlets] + [(u.replace("newsboard_rss_raw", "newsboard_rss"), "model_source") for u in sources], "urn string, origin string")
    gaps = K.sibling_gaps(same).collect()
    assert [(g["urn"].split(".")[-1], g["gap"]) for g in gaps] == [("jobs_items,PROD)", "unmodelled_outlet")]


def test_sequence_is_dense_ordered_and_distinct(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"), F.lit("x").alias("v")).repartition(5)
    seq = with_sequence(df, [F.col("k")]).collect()
    assert sorted(r["seq"] for r in seq) == list(range(1, 1001))
    assert all(r["seq"] == r["k"] + 1 for r in seq)


def test_graph_nodes_list_each_urn_once_with_its_tools(spark):
    edges = spark.createDataFrame([
        ("job:task", "job:sync", "consumes"), ("job:sync", "ds:raw", "produces"), ("ds:raw", "ds:stg", "table"),
        ("job:a", "job:task", "task"), ("ds:raw", "ds:stg", "table"),
    ], "src_urn string, dst_urn string, edge_type string")
    nodes = {r["urn"]: r["origins"] for r in L.graph_nodes(L.merge_edges(edges)).collect()}
    assert nodes == {"job:task": ["orchestrator", "sync"], "job:sync": ["sync"], "ds:raw": ["model", "sync"],
                     "ds:stg": ["model"], "job:a": ["orchestrator"]}
    # a table that a sync writes and a model source declares, though no model reads it
    declared = spark.createDataFrame([("ds:unread", "model"), ("ds:raw", "model")], "urn string, origin string")
    unread = edges.unionByName(spark.createDataFrame([("job:sync", "ds:unread", "produces")], edges.schema))
    assert {r["urn"]: r["origins"] for r in L.graph_nodes(unread, declared).collect()} == nodes | {"ds:unread": ["model", "sync"]}


def test_components_match_a_brute_force_closure(spark):
    import random

    rnd = random.Random(5)
    # a random graph made up for the test: chains, a few back edges, self-loops
    pairs = {(f"n{rnd.randrange(40):02d}", f"n{rnd.randrange(40):02d}") for _ in range(70)}
    edges = spark.createDataFrame(sorted(pairs), "src string, dst string")
    reach = {a: set() for a, _ in pairs} | {b: set() for _, b in pairs}
    for a, b in pairs:
        reach[a].add(b)
    changed = True
    while changed:
        changed = False
        for a in reach:
            new = set().union(*[reach[b] for b in reach[a]]) - reach[a]
            if new:
                reach[a] |= new
                changed = True
    want = {a: sum(1 for b in reach if (b in reach[a] and a in reach[b])) for a in reach if a in reach[a]}
    got = {r["node"]: r["cycle_size"] for r in G.cycle_members(edges).collect()}
    assert got == want
