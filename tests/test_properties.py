"""Properties: order independence, idempotence and commutativity."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from feedline.operators import articles as A
from feedline.operators import changes as CH
from feedline.operators import runs as R
from feedline.sources.schemas import CHANGE_LOG, DAG_RUN_EVENTS

small_text = st.one_of(st.none(), st.sampled_from(["", "a", "A", " a", "é", "x y"]))
article = st.tuples(*[small_text] * 6)
ART = "uid string, title string, username string, url string, redirect_url string, published_at string"


@settings(max_examples=15, deadline=None)
@given(hot=st.lists(article, max_size=8), newest=st.lists(article, max_size=8))
def test_dimension_is_commutative_and_idempotent(spark, hot, newest):
    h, n = spark.createDataFrame(hot, ART), spark.createDataFrame(newest, ART)
    dim = Counter(A.dim_articles(h, n).collect())
    assert dim == Counter(A.dim_articles(n, h).collect())
    d = A.dim_articles(h, n)
    assert dim == Counter(A.dim_articles(d, d).collect())
    assert all(c == 1 for c in dim.values())


T0 = dt.datetime(2026, 1, 5)
record = st.tuples(
    st.integers(0, 3),                      # log_offset
    st.integers(0, 1),                      # log_partition
    st.sampled_from(["u1", "u2"]),          # entity_urn
    st.sampled_from(["a1", "a2"]),          # aspect
    st.sampled_from(["UPSERT", "DELETE"]),
    st.integers(0, 3),                      # minutes after T0
)


def _log(spark, recs):
    rows = [(o, p, u, "dataset", a, c, None if c == "DELETE" else f"{{\"v\": {o}}}", T0 + dt.timedelta(minutes=m), "r", "e")
            for o, p, u, a, c, m in recs]
    return spark.createDataFrame(rows, CHANGE_LOG)


@settings(max_examples=15, deadline=None)
@given(recs=st.lists(record, max_size=12, unique_by=lambda r: (r[0], r[1])), data=st.data())
def test_current_aspects_ignore_order_and_redelivery(spark, recs, data):
    shuffled = data.draw(st.permutations(recs))
    redelivered = shuffled + data.draw(st.lists(st.sampled_from(recs), max_size=4)) if recs else shuffled
    a = Counter(CH.current_aspects(_log(spark, recs)).collect())
    b = Counter(CH.current_aspects(_log(spark, redelivered)).collect())
    assert a == b


event = st.tuples(
    st.integers(1, 6),                                      # event_id
    st.sampled_from(["d1", "d2", "", None]),                # dag_id
    st.sampled_from(["r1", "r2"]),                          # run_id
    st.sampled_from([None, "t1"]),                          # task_id
    st.sampled_from(["queued", "running", "success", "failed"]),
    st.integers(1, 2),                                      # try_number
    st.integers(0, 3),                                      # minutes after T0
)


def _events(spark, evs, delay):
    rows = [(i, d, r, t, s, n, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + delay)) for i, d, r, t, s, n, m in evs]
    return spark.createDataFrame(rows, DAG_RUN_EVENTS)


@settings(max_examples=15, deadline=None)
@given(evs=st.lists(event, max_size=10, unique_by=lambda e: e[0]), data=st.data())
def test_run_folds_ignore_order_and_redelivery(spark, evs, data):
    again = data.draw(st.permutations(evs)) + (evs[:2] if evs else [])
    base, shuffled = _events(spark, evs, 0), _events(spark, again, 0)
    assert Counter(R.run_instances(base).collect()) == Counter(R.run_instances(shuffled).collect())
    assert Counter(R.run_completed(base).collect()) == Counter(R.run_completed(shuffled).collect())
    assert Counter(R.run_started(base).collect()) == Counter(R.run_started(shuffled).collect())
