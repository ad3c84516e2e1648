"""Keeping the newest version: idempotent, independent of row order and partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.versions import latest_per_key, number_versions

SCHEMA = "k bigint, v string, cat string, _batched_at timestamp_ntz"

rows = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", None]), st.sampled_from(["X", "Y", None]),
              st.sampled_from([dt.datetime(2021, 1, d) for d in (1, 2, 3)])),
    min_size=1, max_size=25)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@settings(max_examples=15, deadline=None)
@given(rows, st.randoms(use_true_random=False))
def test_latest_is_order_independent_and_idempotent(spark, data, rnd):
    shuffled = list(data)
    rnd.shuffle(shuffled)
    a = latest_per_key(spark.createDataFrame(data, SCHEMA), ["k"], first_tie="cat")
    b = latest_per_key(spark.createDataFrame(shuffled, SCHEMA).repartition(3), ["k"], first_tie="cat")
    assert _sorted(a) == _sorted(b)
    assert _sorted(latest_per_key(a, ["k"], first_tie="cat")) == _sorted(a)
    newest = {}
    for k, v, cat, t in data:
        best = newest.get(k)
        cand = (-t.toordinal(), cat is None, cat or "", v is None, v or "")
        if best is None or cand < best[0]:
            newest[k] = (cand, (k, v, cat, t))
    assert _sorted(a) == sorted((r for _, r in newest.values()), key=str)


def test_numbering_keeps_every_row(spark):
    data = [(1, "a", "X", dt.datetime(2021, 1, 1)), (1, "a", "X", dt.datetime(2021, 1, 1)),
            (1, "b", None, dt.datetime(2021, 1, 2)), (2, None, None, dt.datetime(2021, 1, 1))]
    out = number_versions(spark.createDataFrame(data, SCHEMA), ["k"], first_tie="cat").collect()
    assert len(out) == 4
    assert sorted((r.k, r.row_num, r.v) for r in out) == [(1, 1, "b"), (1, 2, "a"), (1, 3, "a"), (2, 1, None)]


@settings(max_examples=10, deadline=None)
@given(rows, st.integers(1, 7))
def test_spread_numbering_equals_plain_numbering(spark, data, partitions):
    from ledgerline.operators.versions import number_versions_spread
    df = spark.createDataFrame(data, SCHEMA)
    plain = number_versions(df, ["k"], first_tie="cat")
    spread = number_versions_spread(df, ["k"], partitions, first_tie="cat")
    assert _sorted(plain) == _sorted(spread)


def test_spread_numbering_of_one_hot_key(spark):
    from ledgerline.operators.versions import number_versions_spread
    # Made-up rows for the test: one key holds almost every row.
    data = [(0, f"v{i % 37}", None, dt.datetime(2021, 1, 1 + i % 28)) for i in range(3000)] + [(1, "x", "X", dt.datetime(2021, 1, 1))]
    df = spark.createDataFrame(data, SCHEMA)
    spread = number_versions_spread(df, ["k"], 8, first_tie="cat")
    assert _sorted(number_versions(df, ["k"], first_tie="cat")) == _sorted(spread)
    assert sorted(r.row_num for r in spread.where("k = 0").collect()) == list(range(1, 3001))


@settings(max_examples=10, deadline=None)
@given(rows)
def test_compaction_of_duplicated_keys_only(spark, data):
    from ledgerline.operators.versions import compact_versions
    df = spark.createDataFrame(data, SCHEMA)
    assert _sorted(compact_versions(df, ["k"], first_tie="cat")) == _sorted(
        latest_per_key(df, ["k"], first_tie="cat"))
