import datetime as dt

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.operators.changes import (
    CONFLICT_MESSAGE,
    apply_changes,
    capture_changes,
    net_changes,
    replay_changes,
    state_as_of,
)
from cartwheel.operators.clean import DEFAULT_AS_OF, clean_order_items, clean_orders
from cartwheel.plans.staging import ITEM_KEYS, ITEM_VALUES, ORDER_KEYS, ORDER_VALUES, staged_items
from cartwheel.sources.tables import read_table
from merge_model import Conflict, replay

KV_SCHEMA = "k int, v int"
CHANGE_SCHEMA = "k int, v int, _action string, _is_update boolean, _version bigint"


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def valid(rows):
    """The cleaning rule of the edge-case table: a value is NULL or >= 0."""
    return [r for r in rows if r[1] is None or r[1] >= 0]


# key, target value, change rows (value, action, is_update)
EDGE_CASES_TARGET = [(1, 10), (2, 20), (3, 30), (4, 40), (5, 50), (8, 80), (10, 100), (12, 120)]
EDGE_CASES_CHANGES = [
    (1, 10, "DELETE", False),
    (2, 20, "DELETE", True),
    (2, 21, "INSERT", True),
    (3, 30, "DELETE", True),
    (3, -1, "INSERT", True),
    (4, 41, "INSERT", False),
    (6, 60, "INSERT", False),
    (7, -7, "DELETE", True),
    (7, 70, "INSERT", True),
    (8, 80, "DELETE", False),
    (8, 80, "INSERT", False),
    (9, 90, "INSERT", False),
    (9, 91, "INSERT", False),
    (10, 100, "DELETE", True),
    (11, 100, "INSERT", True),
    (12, 120, "DELETE", True),
    (12, None, "INSERT", True),
    (13, 1, "DELETE", False),
]
EDGE_CASES_RESULT = sorted(
    [(2, 21), (3, 30), (4, 40), (5, 50), (6, 60), (7, 70), (9, 90), (9, 91), (10, 100), (11, 100), (12, None)],
    key=repr,
)


def test_apply_changes_edge_cases(spark):
    target = spark.createDataFrame(EDGE_CASES_TARGET, KV_SCHEMA)
    changes = spark.createDataFrame([(*c, 2) for c in valid(EDGE_CASES_CHANGES)], CHANGE_SCHEMA)
    out = apply_changes(target, changes, ["k"], ["v"])
    assert rows_of(out, ["k", "v"]) == EDGE_CASES_RESULT


def test_replay_edge_cases(spark):
    first = [(k, v, "INSERT", False, 1) for k, v in EDGE_CASES_TARGET]
    log = spark.createDataFrame(first + [(*c, 2) for c in valid(EDGE_CASES_CHANGES)], CHANGE_SCHEMA)
    assert rows_of(replay_changes(log, ["k"], ["v"]), ["k", "v"]) == EDGE_CASES_RESULT
    assert rows_of(replay_changes(log, ["k"], ["v"], upto_version=1), ["k", "v"]) == sorted(EDGE_CASES_TARGET, key=repr)


@pytest.mark.parametrize(
    "changes",
    [
        [(1, 11, "INSERT", True), (1, 12, "INSERT", True)],
        [(1, 11, "INSERT", True), (1, 10, "DELETE", False)],
    ],
)
def test_conflicting_changes_fail(spark, changes):
    target = spark.createDataFrame([(1, 10)], KV_SCHEMA)
    batch = spark.createDataFrame([(*c, 2) for c in changes], CHANGE_SCHEMA)
    with pytest.raises(Exception, match=CONFLICT_MESSAGE):
        apply_changes(target, batch, ["k"], ["v"]).collect()
    log = spark.createDataFrame([(1, 10, "INSERT", False, 1)] + [(*c, 2) for c in changes], CHANGE_SCHEMA)
    with pytest.raises(Exception, match=CONFLICT_MESSAGE):
        replay_changes(log, ["k"], ["v"]).collect()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.deferred(lambda: st.lists(change_row, min_size=1, max_size=14)))
@example([(1, 10, "INSERT", False, 1), (1, 20, "INSERT", False, 1), (1, 11, "INSERT", True, 2), (1, 21, "INSERT", True, 2)])
@example([(1, 10, "INSERT", False, 1), (1, 20, "INSERT", False, 1), (1, 11, "INSERT", True, 2), (1, 20, "DELETE", False, 2)])
def test_clashing_changes_of_repeated_keys_apply(spark, changes):
    dicts = [dict(zip(["k", "v", "_action", "_is_update", "_version"], c)) for c in changes]
    log = spark.createDataFrame(changes, CHANGE_SCHEMA)
    expected = sorted(((r["k"], r["v"]) for r in replay(dicts, ["k"], ["v"], clashes_fail=False)), key=repr)
    assert rows_of(replay_changes(log, ["k"], ["v"], clashes_fail=False), ["k", "v"]) == expected
    table = spark.createDataFrame([], KV_SCHEMA)
    for version in sorted({c[4] for c in changes}):
        table = apply_changes(table, log.where(F.col("_version") == version), ["k"], ["v"], clashes_fail=False)
    assert rows_of(table, ["k", "v"]) == expected


def test_staged_items_of_an_order_that_lists_a_product_twice(spark, tmp_path):
    # Made up for the test: both lines of the product are corrected in version 2.
    lines = [("O1", "P1", 1, 1, "INSERT", False, 1, 1), ("O1", "P1", 2, 1, "INSERT", False, 1, 2)]
    lines += [("O1", "P1", 3, 1, "INSERT", True, 2, 1), ("O1", "P1", 4, 1, "INSERT", True, 2, 2)]
    schema = "order_id string, product_id string, quantity bigint, unit_price int, _action string, _is_update boolean, _version bigint, _row_id bigint"
    spark.createDataFrame(lines, schema).write.parquet(f"{tmp_path}/line_changes.parquet")
    assert [r["quantity"] for r in staged_items(spark, str(tmp_path)).collect()] == [4, 4]


def test_two_deletes_of_one_row_do_not_conflict(spark):
    target = spark.createDataFrame([(1, 10)], KV_SCHEMA)
    batch = spark.createDataFrame([(1, 10, "DELETE", False, 2), (1, 10, "DELETE", False, 2)], CHANGE_SCHEMA)
    assert apply_changes(target, batch, ["k"], ["v"]).count() == 0


def _as_dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_matches_sequential_model_on_logs(spark, request, folder):
    root = request.getfixturevalue(folder)
    orders = clean_orders(read_table(spark, root, "order_changes"), DEFAULT_AS_OF)
    items = clean_order_items(read_table(spark, root, "line_changes"))
    for log, keys, values in ((orders, ORDER_KEYS, ORDER_VALUES), (items, ITEM_KEYS, ITEM_VALUES)):
        expected = sorted((tuple(r[c] for c in keys + values) for r in replay(_as_dicts(log), keys, values)), key=repr)
        for upto in (None, 11):
            got = rows_of(replay_changes(log, keys, values, upto), keys + values)
            want = (
                expected
                if upto is None
                else sorted(
                    (tuple(r[c] for c in keys + values) for r in replay(_as_dicts(log), keys, values, upto)),
                    key=repr,
                )
            )
            assert got == want


def test_batch_loop_matches_replay(spark, tiny):
    log = clean_orders(read_table(spark, tiny, "order_changes"), DEFAULT_AS_OF).cache()
    versions = sorted(r[0] for r in log.select("_version").distinct().collect())
    table = spark.createDataFrame([], "order_id string, customer_id string, order_date timestamp_ntz, status string, total_amount decimal(38,2)")
    for v in versions:
        table = apply_changes(table, log.where(F.col("_version") == v), ORDER_KEYS, ORDER_VALUES).checkpoint()
    cols = ORDER_KEYS + ORDER_VALUES
    assert rows_of(table, cols) == rows_of(replay_changes(log, ORDER_KEYS, ORDER_VALUES), cols)


change_row = st.tuples(
    st.integers(0, 3),
    st.one_of(st.none(), st.integers(0, 3)),
    st.sampled_from(["INSERT", "DELETE"]),
    st.booleans(),
    st.integers(1, 4),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change_row, min_size=1, max_size=14))
def test_replay_matches_model_on_random_logs(spark, changes):
    dicts = [dict(zip(["k", "v", "_action", "_is_update", "_version"], c)) for c in changes]
    log = spark.createDataFrame(changes, CHANGE_SCHEMA)
    try:
        expected = sorted(((r["k"], r["v"]) for r in replay(dicts, ["k"], ["v"])), key=repr)
    except Conflict:
        with pytest.raises(Exception, match=CONFLICT_MESSAGE):
            replay_changes(log, ["k"], ["v"]).collect()
        return
    assert rows_of(replay_changes(log, ["k"], ["v"]), ["k", "v"]) == expected


LOG_SCHEMA = (
    "order_id string, status string, _action string, _is_update boolean, _version bigint, "
    "_committed_at timestamp_ntz, _row_id bigint"
)


def _log(spark, rows):
    base = dt.datetime(2026, 10, 1)
    return spark.createDataFrame(
        [(o, s, a, u, v, base + dt.timedelta(minutes=5 * (v - 1)), rid) for o, s, a, u, v, rid in rows], LOG_SCHEMA
    )


def test_state_as_of_and_capture(spark):
    log = _log(
        spark,
        [
            ("O1", "PAID", "INSERT", False, 1, 1),
            ("O2", "PAID", "INSERT", False, 1, 2),
            ("O3", "PAID", "INSERT", False, 1, 3),
            ("O1", "PAID", "DELETE", True, 2, 1),
            ("O1", "SHIPPED", "INSERT", True, 2, 1),
            ("O2", "PAID", "DELETE", False, 2, 2),
            ("O4", "NEW", "INSERT", False, 2, 4),
            ("O4", "NEW", "DELETE", False, 3, 4),
            ("O5", None, "INSERT", False, 3, 5),
            ("O9", "X", "DELETE", False, 3, 9),
        ],
    )
    payload = ["order_id", "status"]
    t1 = dt.datetime(2026, 10, 1)
    t3 = dt.datetime(2026, 10, 1, 0, 10)
    before = state_as_of(log, t1, payload)
    after = state_as_of(log, t3, payload)
    assert rows_of(after, ["_row_id", "order_id", "status"]) == [(1, "O1", "SHIPPED"), (3, "O3", "PAID"), (5, "O5", None)]
    diff = capture_changes(before, after, ["_row_id"], payload)
    assert rows_of(diff, ["_row_id", "_action", "_is_update", "status"]) == sorted(
        [(1, "DELETE", True, "PAID"), (1, "INSERT", True, "SHIPPED"), (2, "DELETE", False, "PAID"), (5, "INSERT", False, None)],
        key=repr,
    )
    net = net_changes(log, payload, after_version=1)
    # Equal to the snapshot diff, except the delete of a row never inserted.
    assert rows_of(net.where(F.col("_row_id") != 9), ["_row_id", "_action", "_is_update", "status"]) == rows_of(
        diff, ["_row_id", "_action", "_is_update", "status"]
    )
    assert net.where(F.col("_row_id") == 9).count() == 1


def test_replay_onto_equals_batches(spark, sf001):
    from cartwheel.operators.changes import replay_onto

    log = clean_orders(read_table(spark, sf001, "order_changes"), DEFAULT_AS_OF)
    cols = ORDER_KEYS + ORDER_VALUES
    first = replay_changes(log, ORDER_KEYS, ORDER_VALUES, upto_version=9).checkpoint()
    later = log.where(F.col("_version") > 9)
    assert rows_of(replay_onto(first, later, ORDER_KEYS, ORDER_VALUES), cols) == rows_of(
        replay_changes(log, ORDER_KEYS, ORDER_VALUES), cols
    )


kv_row = st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 3)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(kv_row, max_size=6), st.lists(change_row, min_size=1, max_size=8))
def test_apply_changes_matches_model_on_random_batches(spark, target_rows, changes):
    from merge_model import merge_batch

    batch = [(k, v, a, u, 2) for k, v, a, u, _ in changes]
    target = spark.createDataFrame(target_rows, KV_SCHEMA)
    log = spark.createDataFrame(batch, CHANGE_SCHEMA)
    dicts = [dict(zip(["k", "v", "_action", "_is_update", "_version"], c)) for c in batch]
    try:
        expected = sorted(((r["k"], r["v"]) for r in merge_batch([{"k": k, "v": v} for k, v in target_rows], dicts, ["k"], ["v"])), key=repr)
    except Conflict:
        with pytest.raises(Exception, match=CONFLICT_MESSAGE):
            apply_changes(target, log, ["k"], ["v"]).collect()
        return
    assert rows_of(apply_changes(target, log, ["k"], ["v"]), ["k", "v"]) == expected
