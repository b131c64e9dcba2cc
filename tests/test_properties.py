"""Property tests against small dict models: change sequences and paging."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quiver.functions.segments import key_hash
from quiver.operators import writes as W
from quiver.operators.paging import first_keys_after

KEYS = st.sampled_from(["a", "b", "c", "A", " a", "d"])
T0 = dt.datetime(2026, 3, 1)

# a change is (kind, key, minute): kind 1 = put, 2 = delete
CHANGES = st.lists(st.tuples(st.sampled_from([1, 2]), KEYS, st.integers(0, 5)), max_size=12)


def model(stored_keys, changes):
    state = {k: None for k in stored_keys}
    order = sorted(range(len(changes)), key=lambda i: (changes[i][2], changes[i][0], i))
    for i in order:
        kind, key, _ = changes[i]
        if kind == 1:
            state[key] = i
        else:
            state.pop(key, None)
    return state


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored_keys=st.sets(KEYS, max_size=4), changes=CHANGES)
def test_replay_matches_dict_model(spark, stored_keys, changes):
    stored = spark.createDataFrame([("c", k, T0 - dt.timedelta(days=1)) for k in sorted(stored_keys)],
                                   "collection string, key string, written_at timestamp")
    puts = spark.createDataFrame(
        [("c", k, i, T0 + dt.timedelta(minutes=m), i, 0) for i, (kind, k, m) in enumerate(changes) if kind == 1],
        "collection string, key string, put_id bigint, received_at timestamp, request_id bigint, position int")
    deletes = spark.createDataFrame(
        [("c", k, T0 + dt.timedelta(minutes=m), i) for i, (kind, k, m) in enumerate(changes) if kind == 2],
        "collection string, key string, requested_at timestamp, request_id bigint")
    got = {r.key: r.put_id for r in W.replay(stored, puts, deletes).collect()}
    assert got == model(stored_keys, changes)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.sets(st.text(alphabet="abcXYZ é-", min_size=1, max_size=4), min_size=1, max_size=40),
       page=st.integers(1, 7), segments=st.integers(1, 4))
def test_pages_cover_every_key_once(spark, keys, page, segments):
    rows = spark.createDataFrame([("c", k) for k in keys], "collection string, key string").select(
        "collection", "key", key_hash("key").alias("seg_hash"))
    seen = []
    for seg in range(segments):
        token = None
        while True:
            q = spark.createDataFrame([(1, "c", page, token, segments, seg)],
                                      "rid bigint, collection string, m bigint, token string, seg_n bigint, seg_id bigint")
            got = [r.key for r in first_keys_after(q, rows).orderBy("rank").collect()]
            seen += got
            if len(got) < page:
                break
            token = got[-1]
    assert sorted(seen) == sorted(keys)
    assert len(seen) == len(set(seen))
