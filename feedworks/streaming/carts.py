"""What becomes of filled carts, followed in the action stream with state of our own."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from feedworks.plans.actions import TIMED_ACTIONS_SQL, timed_actions
from feedworks.session import run_dir
from feedworks.sinks.keyed import read_keyed_table, upsert_sink
from feedworks.streaming.runner import run_once, stream_table

ANSWER_SECONDS = 30 * 60
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
OUTCOMES = "user_id string, cart_time timestamp, order_time timestamp"


def first_answer(cart: int, orders: list[int], within: int) -> int | None:
    """The earliest of the sorted ``orders`` at or after ``cart`` and less than ``within`` later."""
    at = bisect_left(orders, cart)
    return orders[at] if at < len(orders) and orders[at] < cart + within else None


class CartFollower(StatefulProcessor):
    """Keeps the carts of one user and time slot, and the orders that can answer them.

    Both are kept for good, since an order may arrive before its cart or long after it.  A cart is
    put out when it is new and whenever an earlier answer turns up.
    """

    def __init__(self, within: int):
        self.within = within

    def init(self, handle) -> None:
        self.state = handle.getValueState("times", "carts array<bigint>, orders array<bigint>")

    def handleInputRows(self, key, rows, timerValues):
        carts, orders = self.state.get() if self.state.exists() else ([], [])
        known, before = set(carts), sorted(orders)
        seen = {"cart": set(carts), "order": set(orders)}
        for row in rows:
            seen[row.event_type].add(row.seconds)
        carts, orders = sorted(seen["cart"]), sorted(seen["order"])
        if len(carts) == len(known) and len(orders) == len(before):
            return
        self.state.update((carts, orders))
        for cart in carts:
            answer = first_answer(cart, orders, self.within)
            if cart not in known or answer != first_answer(cart, before, self.within):
                yield Row(user_id=key[0], cart=cart, answer=answer)

    def close(self) -> None:
        pass


def cart_outcomes(actions: DataFrame, within: int = ANSWER_SECONDS) -> DataFrame:
    """(user_id, cart_time, order_time) of every new cart and every cart with a new answer.

    Time is cut into slots of ``within`` seconds.  A cart belongs to its slot and an order to each
    slot whose carts it can answer, at most two.  So the state of a key stays small, and a busy
    user's slots are spread over the tasks.
    """
    seconds = F.unix_timestamp("event_time")
    slots = F.when(F.col("event_type") == "cart", F.array(F.floor(seconds / within))).otherwise(
        F.array_distinct(F.array(F.floor(seconds / within), F.floor((seconds - within + 1) / within))))
    placed = (actions.where(F.col("event_type").isin("cart", "order"))
              .select("user_id", "event_type", seconds.alias("seconds"), F.explode(slots).alias("slot")))
    found = placed.groupBy("user_id", "slot").transformWithState(
        CartFollower(within), "user_id string, cart bigint, answer bigint", "Update", "None")
    return found.select("user_id", F.timestamp_seconds("cart").alias("cart_time"),
                        F.timestamp_seconds("answer").alias("order_time"))


def follow_carts(lines: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Bring the outcomes of all carts up to date with the action lines that have arrived.

    The same ``checkpoint`` takes up where the last run stopped.
    """
    run_once(cart_outcomes(timed_actions(lines)), checkpoint, "update", sink=upsert_sink(path),
             settings=STATE_STORE)
    return read_keyed_table(lines.sparkSession, path, ["user_id", "cart_time"], OUTCOMES)


def run_stream_cart_outcomes(spark, folder):
    root = run_dir(spark, "stream_cart_outcomes")
    return follow_carts(stream_table(spark, folder, "user_actions"), f"{root}/table", f"{root}/checkpoint")


# Expected-result SQL (DuckDB) over the tables, for testing.
STREAM_CART_OUTCOMES_SQL = TIMED_ACTIONS_SQL + r"""
SELECT c.user_id, c.event_time AS cart_time, min(o.event_time) AS order_time
FROM a AS c LEFT JOIN a AS o
  ON o.user_id = c.user_id AND o.event_type = 'order' AND o.event_time >= c.event_time
     AND o.event_time < c.event_time + INTERVAL 30 MINUTE
WHERE c.event_type = 'cart' GROUP BY c.user_id, c.event_time
"""
