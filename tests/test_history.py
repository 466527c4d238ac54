"""Versions of order states, training features as of a purchase, and groups of linked values."""

import datetime as dt

import pytest

from strata.operators.components import connected
from strata.operators.ordering import positions
from strata.plans import changes, history
from tests.compare import assert_same_rows

DAY = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("source", ["sf_dir", "odd_dir"])
def test_order_status_history(spark, request, source):
    folder = request.getfixturevalue(source)
    got = history.order_status_history(spark, folder)
    assert_same_rows(got, history.ORDER_STATUS_HISTORY_SQL, folder)
    current = got.where("is_current").select("order_id", "order_status")
    applied = changes.cdc_apply_orders(spark, folder).select("order_id", "order_status")
    assert sorted(map(str, current.collect())) == sorted(map(str, applied.collect()))


def test_history_of_a_deleted_and_returning_order(spark):
    # Made-up orders: a comes and goes, b is known only by its deletion, c repeats a log row.
    orders = spark.createDataFrame([("a", " New ", DAY), ("c", "new", DAY)], "order_id string, order_status string, order_purchase_timestamp timestamp_ntz")
    log = [(1, "UPDATE", "a", "NEW"), (2, "delete ", "a", None), (3, "DELETE", "a", None), (4, "READ", "a", None), (5, "odd", "a", None),
           (6, "UPDATE", "a", "paid"), (7, "DELETE", "b", None), (8, "UPDATE", "c", "sent"), (8, "UPDATE", "c", "sent")]
    rows = [(seq, op, o, st, None, None, DAY + dt.timedelta(days=seq)) for seq, op, o, st in log]
    frame = spark.createDataFrame(rows, "change_seq long, op string, order_id string, order_status string, order_total double, "
                                        "changed_at timestamp_ntz, captured_at timestamp_ntz")
    day = lambda n: DAY + dt.timedelta(days=n)
    assert sorted(map(tuple, history.build_order_status_history(frame, orders).collect())) == [
        ("a", 1, "new", None, day(2), False), ("a", 2, None, day(4), day(6), False), ("a", 3, "paid", day(6), None, True),
        ("c", 1, "new", None, day(8), False), ("c", 2, "sent", day(8), None, True)]


def test_one_busy_key_is_numbered_by_several_tasks(spark):
    rows = spark.range(6000).selectExpr("if(id % 3 = 0, 'hot', cast(id as string)) as key", "id", "1L as one", "2L as two")
    got = positions(rows, ["key"], ["id"], value=["one", "two"]).where("key = 'hot'").collect()
    assert sorted(r._pos for r in got) == list(range(1, 2001))
    assert all(r._cum_one == r._pos and r._cum_two == 2 * r._pos and r.id == 3 * (r._pos - 1) for r in got)
    spread = rows.repartitionByRange(8, "key", "id").where("key = 'hot'").selectExpr("spark_partition_id() as p").distinct()
    assert spread.count() > 1


def test_long_chains_are_one_group(spark):
    links = [(f"{(i * 37) % 300:03}", f"{((i + 1) * 37) % 300:03}") for i in range(299)] + [("x", "y"), ("y", "x"), ("z", "z")]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()}
    assert got == {f"{i:03}": "000" for i in range(300)} | {"x": "x", "y": "x"}
    assert connected(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
