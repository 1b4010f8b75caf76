"""Carts and scoreboards kept in Spark's state store instead of a state table.

The contents of every cart or board live in a ``MapState`` of ``transformWithStateInPandas``.
A micro-batch touches only what it names, so work per batch grows with the batch, not with
the number of carts or boards; the state store (RocksDB) holds the rest. Each state access
crosses from the Python worker to the JVM, so for small or densely updated states the
versioned state tables of :mod:`logweave.streaming.jobs` are faster; these variants suit
very many carts or boards with few touched per batch.
"""

from __future__ import annotations

import heapq
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from logweave.operators import keyed_state as ks
from logweave.session import keep_state_on_disk
from logweave.streaming import sinks

CHANGE_SCHEMA = "cart string, item string, qty bigint, removed boolean"
LEADERS_SCHEMA = "board string, rank int, member string, score double"


class CartContents(StatefulProcessor):
    """Folds one cart's commands of a micro-batch into its item map.

    Emits ``(cart, item, qty, removed)`` for every item the batch changed;
    a cart DEL clears the map and emits every item that the batch doesn't set again as removed.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.items = handle.getMapState("items", "item string", "qty bigint, known boolean")

    def _stored(self, item):
        if self.items.containsKey((item,)):
            qty, known = self.items.getValue((item,))
            return True, qty, known
        return False, 0, True

    def handleInputRows(self, key, rows, timerValues):
        cart = key[0]
        ev = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        out = {}  # the last word on every changed item
        dels = ev[ev["op"] == "DEL"]
        if len(dels):
            for (item,) in list(self.items.keys()):
                out[item] = (None, True)
            self.items.clear()
            ev = ev[ev["seq"] > dels["seq"].max()]
        for item, g in ev[ev["item"].notna()].groupby("item", sort=False):
            resets = g[g["op"].isin(["HSET", "HDEL"])]
            incr = g[g["op"] == "HINCRBY"]
            if len(resets):
                last = resets.iloc[-1]
                incr = incr[incr["seq"] > last["seq"]]
                if last["op"] == "HDEL":
                    present, base, known = False, 0, True
                else:
                    present, base, known = True, last["n"], not pd.isna(last["n"])
            else:
                present, base, known = self._stored(item)
            if len(incr):
                if not present:
                    present, base, known = True, 0, True
                if known:
                    base = int(base) + int(incr["n"].sum())
            if present:
                qty = int(base) if known else None
                self.items.updateValue((item,), (qty, known))
                out[item] = (qty, False)
            else:
                if self.items.containsKey((item,)):
                    self.items.removeKey((item,))
                out[item] = (None, True)
        if out:
            yield pd.DataFrame([(cart, item, *change) for item, change in out.items()],
                               columns=["cart", "item", "qty", "removed"])

    def close(self) -> None:
        pass


class BoardLeaders(StatefulProcessor):
    """Adds one board's score changes of a micro-batch and keeps its best ``k`` members.

    Members outside the best ``k`` can't rank above the last of these. So the new best are
    among the old ones and the changed members, unless scores fell so far that the last
    place is now lower than before; only then are all members of the board read.
    Emits one row for each of the ``k`` places, with a null member where a place is free.
    """

    def __init__(self, k: int):
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.scores = handle.getMapState("scores", "member string", "score double")
        self.best = handle.getMapState("best", "place int", "member string, score double")

    def handleInputRows(self, key, rows, timerValues):
        ev = pd.concat(list(rows), ignore_index=True)
        dels = ev[ev["op"] == "DEL"]
        if len(dels):
            self.scores.clear()
            self.best.clear()
            ev = ev[ev["seq"] > dels["seq"].max()]
        before = [(score, member) for _, (member, score) in self.best.iterator()]
        now = {member: score for score, member in before}
        for member, added in ev[ev["op"] == "ZINCRBY"].groupby("member", sort=False)["delta"].sum().items():
            old = self.scores.getValue((member,))[0] if self.scores.containsKey((member,)) else 0.0
            now[member] = old + float(added)
            self.scores.updateValue((member,), (now[member],))
        best = self._first((score, member) for member, score in now.items())
        if len(before) == self.k and best[-1] < min(before):
            best = self._first((score, member) for (member,), (score,) in self.scores.iterator())
        for place, (score, member) in enumerate(best):
            self.best.updateValue((place,), (member, score))
        free = [(None, None)] * (self.k - len(best))
        yield pd.DataFrame([(key[0], place, member, score) for place, (score, member) in enumerate([*best, *free])],
                           columns=["board", "rank", "member", "score"])

    def _first(self, members) -> list[tuple[float, str]]:
        return heapq.nlargest(self.k, members)

    def close(self) -> None:
        pass


def _prepare(spark: SparkSession) -> None:
    """Select the RocksDB state store, and ship the processor classes by value, so Python
    workers need not have this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keep_state_on_disk(spark)


def start_live_boards(cmds: DataFrame, target: str, checkpoint: str, k: int = 5,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keeps every board's scores in the state store and writes the best ``k`` members of the
    boards that a batch touches to a changelog at ``target`` (read with :func:`live_boards_table`).

    The state store provider is set to RocksDB for the session.
    """
    _prepare(cmds.sparkSession)
    changes = ks.score_events(cmds).groupBy("board").transformWithStateInPandas(
        BoardLeaders(k), LEADERS_SCHEMA, "Update", "None")
    return sinks.start_changelog(changes, target, checkpoint, "update", trigger)


def live_boards_table(spark: SparkSession, target: str) -> DataFrame:
    """Current ``(board, rank, member, score)`` of all boards, ranks from 0."""
    latest = sinks.latest_rows(spark, target, ["board", "rank"], ["member", "score"])
    return latest.where(latest["member"].isNotNull())


def start_cart_state_in_store(cmds: DataFrame, target: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keeps carts in the state store and writes each batch's changed items
    to a changelog at ``target`` (read with :func:`cart_store_table`).

    The state store provider is set to RocksDB for the session.
    """
    _prepare(cmds.sparkSession)
    changes = ks.cart_events(cmds).groupBy("cart").transformWithStateInPandas(
        CartContents(), CHANGE_SCHEMA, "Update", "None")
    return sinks.start_changelog(changes, target, checkpoint, "update", trigger)


def cart_store_table(spark, target: str) -> DataFrame:
    """Current ``(cart, item, qty)`` from the changelog of the state-store fold."""
    latest = sinks.latest_rows(spark, target, ["cart", "item"], ["qty", "removed"])
    return latest.where(~latest["removed"]).select("cart", "item", "qty")
