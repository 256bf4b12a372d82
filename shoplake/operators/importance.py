"""How central items are among items that share groups: a random walk that restarts now and then.

The walk steps from an item to another one of the same group, more often the more groups they share.
Pairs are never formed: what an item receives from its groups is each group's total minus its own part.

Groups lie in blocks and items in places, both a few million rows large. A step of the walk sends one array
from each place to each block that has items of it, and one back, so its cost does not lie in single rows.
A group too large for a block stays with the places of its items, which add up their shares of its total.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources.workspace import stored

# Workers get these functions with each task, so they need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLLOWED = 0.85
#: Largest relative error of an item's importance.
TOLERANCE = 5e-4
#: Memberships in a block of groups or a place of items.
BLOCK_ROWS = 2_000_000
#: Items of a group that still fits a block.
GROUP_ITEMS = 1_000_000

# Numbers in the column ``block`` that name no block: a place's own row, and the first large group (others are below).
OWN, LARGE = -1, -2
SENT = "place int, block int, data binary, total double, moved double, weight double"


def _by_place(items: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the items by place, and the places with the first position of each."""
    place = (pd.util.hash_array(items) % np.uint64(places)).astype("i4")
    order = np.argsort(place, kind="stable")
    return order, *np.unique(place[order], return_index=True)


def _filed(places: int, kind: pa.DataType):
    """Make one block of each partition of groups: its members by number, and the items of each place in that order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [batch.column("items") for batch in batches if batch.num_rows]
        if not lists:
            return
        block = TaskContext.get().partitionId()
        sizes = np.concatenate([part.value_lengths().to_numpy(zero_copy_only=False) for part in lists])
        items = np.concatenate([part.flatten().to_numpy(zero_copy_only=False) for part in lists])
        names, number = np.unique(items, return_inverse=True)
        others = np.repeat(sizes - 1, sizes)
        links = np.bincount(number, weights=others)
        out = []
        # Items without a link in this block take no part in its steps.
        for linked in (True, False):
            chosen = np.flatnonzero((links > 0) == linked)
            order, found, starts = _by_place(names[chosen], places)
            chosen = chosen[order]
            for place, part in zip(found, np.split(chosen, starts[1:])):
                out.append((int(place), block if linked else OWN, names[part], links[part].tobytes(), None))
            if linked and len(chosen):
                rank = np.zeros(len(names), "i4")
                rank[chosen] = np.arange(len(chosen), dtype="i4")
                out.append((None, block, None, rank[number[others > 0]].tobytes(), sizes[sizes > 1].astype("i4").tobytes()))
        yield _batch(out, kind)

    return rows


def _filed_large(places: int, kind: pa.DataType):
    """Deal the items of large groups to their places."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, others, items = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("large", "others", "item"))
            out = []
            for one in np.unique(group):
                own = np.flatnonzero(group == one)
                order, found, starts = _by_place(items[own], places)
                for place, part in zip(found, np.split(own[order], starts[1:])):
                    out.append((int(place), int(one), items[part], others[part].astype("f8").tobytes(), None))
            yield _batch(out, kind)

    return rows


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = {"place": pa.int32(), "block": pa.int32(), "items": pa.list_(kind), "data": pa.binary(), "sizes": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types.values())], names=list(types))


def _numbered(filed: pd.DataFrame) -> pd.DataFrame:
    """The items of one place with their links, and for each block or large group the numbers of its items among them."""
    names = np.unique(np.concatenate(list(filed["items"])))
    links, out = np.zeros(len(names)), []
    for block, items, data in zip(filed["block"], filed["items"], filed["data"]):
        at = np.searchsorted(names, items).astype("i4")
        links[at] += np.frombuffer(data)
        if block != OWN:
            out.append((block, None, at.tobytes(), 0, 0, 0.0))
    out.append((OWN, names, links.tobytes(), len(names), int((links == 0).sum()), links.sum()))
    table = pd.DataFrame(out, columns=["block", "items", "data", "n", "lonely", "total"])
    table.insert(0, "place", filed["place"].iloc[0])
    return table


def _shared(block: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
    """What the items of one block receive from its groups, by place."""
    sent = sent.sort_values("place")
    parts = [np.frombuffer(data, "f4") for data in sent["data"]]
    members, sizes = np.frombuffer(block["data"].iloc[0], "i4"), np.frombuffer(block["sizes"].iloc[0], "i4")
    own = np.concatenate(parts).astype("f8")[members]
    totals = np.add.reduceat(own, np.cumsum(sizes) - sizes)
    received = np.bincount(members, weights=np.repeat(totals, sizes) - own).astype("f4")
    back = np.split(received, np.cumsum([len(p) for p in parts])[:-1])
    return pd.DataFrame({"place": sent["place"], "block": sent["block"], "data": [b.tobytes() for b in back]})


def _moved(least: float, start: float, totals: dict[int, float] | None, steps: int):
    """Take one step for the items of a place, or place them at the start where there are no ``totals`` yet.

    After the first step only changes are sent, whose rounding matters less and less.
    """

    def rows(routes: pd.DataFrame, came: pd.DataFrame) -> pd.DataFrame:
        at = {OWN: []}
        for block, data in zip(routes["block"], routes["data"]):
            at.setdefault(block, []).append(np.frombuffer(data, "f8" if block == OWN else "i4"))
        links = at.pop(OWN)[0]
        linked = links > 0
        if totals is None:
            value = change = least + start * links
        else:
            data = dict(zip(came["block"], came["data"]))
            value, before = np.frombuffer(data.pop(OWN)).reshape(2, -1)
            received = np.zeros(len(links))
            for block, part in data.items():
                received[at[block][0]] += np.frombuffer(part, "f4")
            sent = np.divide(before, links, out=np.zeros(len(links)), where=linked).astype("f4")
            for group in (g for g in at if g <= LARGE):
                for part in at[group]:
                    received[part] += totals[group] - sent[part]
            change = FOLLOWED * received + (least - value if steps == 1 else 0.0)
            value = value + change
        parts = np.divide(change, links, out=np.zeros(len(links)), where=linked).astype("f4")
        moved = np.abs(parts).max(initial=0.0)
        weight = (links / value).max(initial=0.0)
        out = [(OWN, np.stack([value, change]).tobytes(), 0.0, moved, weight)]
        for block, numbers in at.items():
            for part in numbers:
                if block <= LARGE:
                    out.append((block, None, parts[part].sum(dtype="f8"), 0.0, 0.0))
                else:
                    out.append((block, parts[part].tobytes(), 0.0, 0.0, 0.0))
        table = pd.DataFrame(out, columns=["block", "data", "total", "moved", "weight"])
        table.insert(0, "place", routes["place"].iloc[0])
        return table

    return rows


def _named(items: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """One row per item of a place with its value."""
    value = np.frombuffer(state["data"].iloc[0]).reshape(2, -1)[0]
    return pd.DataFrame({"item": items["items"].iloc[0], "value": value})


def item_importance(
    memberships: DataFrame, group_cols: Sequence[str], item_col: str, block_rows: int = BLOCK_ROWS, group_items: int = GROUP_ITEMS
) -> DataFrame:
    """Long-run share of visits of the walk to each item: the item and importance, adding up to 1.

    ``memberships`` have no NULL in the named columns; repeated rows count once. The walk follows a
    link with chance ``FOLLOWED`` and otherwise, or where an item has no link, starts at any item.
    """
    group_cols = list(group_cols)
    members = stored(memberships.select(*group_cols, F.col(item_col).alias("item")).distinct())
    kind = members.schema["item"].dataType.simpleString()
    arrow = members.select("item").limit(0).toArrow().schema.field("item").type
    blocks = max(1, -(-members.count() // block_rows))
    sizes = members.groupBy(*group_cols).agg((F.count(F.lit(1)) - 1).alias("others")).where(F.col("others") >= group_items)
    # There is at most one large group for every ``group_items`` rows.
    large = F.broadcast(stored(sizes.withColumn("large", (F.lit(LARGE + 1) - F.row_number().over(Window.orderBy(*group_cols))).cast("int"))))
    shape = f"place int, block int, items array<{kind}>, data binary, sizes binary"
    groups = members.join(large, group_cols, "left_anti").repartition(blocks, *group_cols).groupBy(*group_cols)
    filed = groups.agg(F.collect_list("item").alias("items")).select("items").mapInArrow(_filed(blocks, arrow), shape)
    dealt = members.join(large, group_cols).select("large", "others", "item").mapInArrow(_filed_large(blocks, arrow), shape)
    filed = stored(filed.unionByName(dealt))
    # Both stay where they are dealt to, so that a step moves only what is sent.
    held = filed.where(F.col("place").isNull()).select("block", "data", "sizes").repartition(blocks, "block").persist(StorageLevel.DISK_ONLY)
    places = filed.where(F.col("place").isNotNull()).select("place", "block", "items", "data").groupBy("place")
    numbered = stored(places.applyInPandas(_numbered, f"place int, block int, items array<{kind}>, data binary, n long, lonely long, total double"))
    routes = numbered.select("place", "block", "data").repartition(blocks, "place").persist(StorageLevel.DISK_ONLY)
    n, lonely, total = numbered.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "lonely", "total")]).first()
    # Items without links receive only restarts and each other's weight, which settles at this value.
    least, start = (1 - FOLLOWED) / max(n - FOLLOWED * lonely, 1), FOLLOWED / max(total, 1)
    came, totals, steps = numbered.select("place", "block", "data").limit(0), None, 0
    while True:
        state = stored(routes.groupBy("place").cogroup(came.groupBy("place")).applyInPandas(_moved(least, start, totals, steps), SENT))
        found = state.where(F.col("block") < 0).groupBy("block").agg(F.sum("total"), F.max("moved"), F.max("weight")).collect()
        totals = {block: own for block, own, _, _ in found}
        moved, weight = next(((m, w) for block, _, m, w in found if block == OWN), (0.0, 0.0))
        own = state.where(F.col("block") == OWN).select("place", "block", "data")
        # A step shrinks the largest error for each link by FOLLOWED, which bounds what is left of it.
        if steps and moved * FOLLOWED / (1 - FOLLOWED) * weight <= TOLERANCE or not found:
            break
        sent = state.where(F.col("block") >= 0).select("place", "block", "data")
        back = held.groupBy("block").cogroup(sent.groupBy("block")).applyInPandas(_shared, "place int, block int, data binary")
        came, steps = back.unionByName(own), steps + 1
    names = numbered.where(F.col("block") == OWN).select("place", "items")
    ranked = names.groupBy("place").cogroup(own.groupBy("place")).applyInPandas(_named, f"item {kind}, value double")
    held.unpersist()
    routes.unpersist()
    return ranked.select(F.col("item").alias(item_col), F.col("value").alias("importance"))
