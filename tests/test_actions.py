"""Funnels and cart outcomes on small made-up action messages."""

import datetime as dt
import json

from feedworks.plans.actions import purchase_funnel, timed_actions
from feedworks.streaming.carts import follow_carts
from feedworks.streaming.runner import stream_folder

LINE = "line string"
DAY = dt.datetime(2026, 6, 1)


def action(user, kind, clock, day="2026-06-01"):
    return (json.dumps({"eventTime": f"{day} {clock}", "eventType": kind, "userID": user}),)


def at(clock, days=0):
    return dt.datetime.combine(DAY.date(), dt.time.fromisoformat(clock)) + dt.timedelta(days=days)


def test_funnel_follows_the_order_of_steps(spark):
    lines = [
        *[action("same second", k, "10:00:00") for k in ("order", "cart", "click", "browse")],
        action("late browse", "click", "09:00:00"), action("late browse", "browse", "10:00:00"),
        action("again", "browse", "08:00:00"), action("again", "CLICK", "07:00:00"),
        action("again", "click", "09:00:00"), action("again", "order", "10:00:00"),
        action("again", "browse", "11:00:00"),
        action("next day", "browse", "23:59:59"), action("next day", "click", "00:00:00", "2026-06-02"),
        action(7, "browse", "12:00:00"), action(None, "browse", "12:00:00"), action("x", "browse", "25:00:00"),
        ("{}",), ("not json",), (None,), (action("y", "browse", "10:00:00")[0] + "}",)]
    found = purchase_funnel(timed_actions(spark.createDataFrame(lines * 2, LINE).repartition(3))).collect()
    assert [tuple(r) for r in found] == [(DAY.date(), 5, 2, 1, 1)]


def test_carts_are_answered_whatever_the_order_of_arrival(spark, tmp_path):
    arriving = [
        [action("a", "order", "10:29:59"), action("b", "cart", "10:00:00"), action("c", "cart", "23:50:00")],
        [action("a", "cart", "10:00:00"), action("b", "order", "10:30:00"),
         action("c", "order", "00:10:00", "2026-06-02"), action("d", "cart", "10:00:00")],
        [action("c", "order", "23:55:00"), action("a", "cart", "10:00:00"), action("a", "cart", "10:29:59"),
         action("d", "order", "10:00:00"), action("d", "Order", "10:05:00")]]
    expected = [
        {("b", at("10:00")): None, ("c", at("23:50")): None},
        {("a", at("10:00")): at("10:29:59"), ("b", at("10:00")): None, ("c", at("23:50")): at("00:10", 1),
         ("d", at("10:00")): None},
        {("a", at("10:00")): at("10:29:59"), ("a", at("10:29:59")): at("10:29:59"), ("b", at("10:00")): None,
         ("c", at("23:50")): at("23:55"), ("d", at("10:00")): at("10:00")}]
    folder, table, checkpoint = (str(tmp_path / n) for n in ("in", "table", "checkpoint"))
    for lines, outcomes in zip(arriving, expected):
        spark.createDataFrame(lines, LINE).coalesce(1).write.mode("append").text(folder)
        stream = stream_folder(spark, folder, "value string", fmt="text").withColumnRenamed("value", "line")
        found = follow_carts(stream, table, checkpoint).collect()
        assert {(r.user_id, r.cart_time): r.order_time for r in found} == outcomes
        assert len(found) == len(outcomes)
