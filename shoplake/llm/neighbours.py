"""Near-duplicate vectors through a neighbour graph that descends to each vector's closest others.

Vectors are told apart by short signatures: their sides of random hyperplanes. Each one starts with
neighbours from sorted signatures. Then everyone who lists a vector meets all that it lists, and
keeps the closest. Listed pairs that are alike enough are links. A list may be full of links, so the
next pass looks for neighbours beyond the groups joined so far. An audit compares a sample with all
vectors and asks for more passes while too many links are missing. Every link lies inside a group,
so counting there is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import cut_lineage
from shoplake.llm.components import connected_components
from shoplake.llm.vectors import block_pairs, blocks, matrix, usable

#: Bits of a signature, and neighbours that a list holds.
SIGNATURE, LIST = 128, 4
#: Orders of signatures that lists start from, and vectors in a row that are compared with one another.
TABLES, CHUNK = 2, 512
#: Descents in each pass, vectors that an audit compares with all, and the recall it asks for.
ROUNDS, AUDITED, RECALL = 1, 2000, 0.99
NODE = ["id", "label", "component", "left", "right"]
EDGE = [*("id", "component", "left", "right"), *("other_id", "other_component", "other_left", "other_right"), "bits", "reach", "place"]
EDGES = ", ".join(f"{c} long" for c in EDGE)


def _points(vectors: DataFrame) -> DataFrame:
    """One row for each distinct usable vector of a label: id, label, copies, unit (64-bit floats)."""

    def unit(batches):
        for batch in batches:
            lengths = np.array(batch.column(3).value_lengths(), dtype=np.int64)
            rows = matrix(batch.column(3), int(lengths.max(initial=1)))
            size = np.abs(rows).max(1, initial=0)
            good = size > 0
            rows = rows[good] / size[good, None]  # first by the largest component, so that squares stay finite
            rows /= np.sqrt((rows**2).sum(1))[:, None]
            kept = batch.filter(pa.array(good))
            units = pa.array([r[:n].tobytes() for r, n in zip(rows, lengths[good])], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept.columns[:3], units], ["id", "label", "copies", "unit"])

    distinct = vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    # Vectors of different lengths are never compared: the length is part of the label.
    label = F.xxhash64("label", F.size("embedding")).alias("label")
    return distinct.select("id", label, "copies", F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        unit, "id long, label long, copies long, unit binary"
    )


def _rows(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x) for x in column.to_pylist()]


def _signed(points: DataFrame) -> DataFrame:
    """id, label, component (the id itself) and a signature of each point: its side of 128 random hyperplanes."""

    def sign(batches):
        for batch in batches:
            units = _rows(batch.column(2))
            widths = np.array([len(u) for u in units])
            words = np.zeros((len(units), 2), np.int64)
            for width in np.unique(widths).tolist():
                own = np.flatnonzero(widths == width)
                planes = np.random.default_rng(width).normal(size=(width, SIGNATURE))
                words[own] = np.packbits(np.stack([units[k] for k in own]) @ planes > 0, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(0), pa.array(words[:, 0]), pa.array(words[:, 1])], NODE)

    return points.select("id", "label", "unit").mapInArrow(sign, ", ".join(f"{c} long" for c in NODE))


def _columns(batches, key: str | None = None, most: int = 1 << 16) -> Iterator[dict[str, np.ndarray]]:
    """Columns of several batches at once. Rows of one ``key``, which are neighbours, stay together up to ``most``."""
    held: dict[str, np.ndarray] = {}
    for batch in chain(batches, [None]):
        if batch is not None:
            new = {name: batch.column(k).to_numpy() for k, name in enumerate(batch.schema.names)}
            held = {name: np.concatenate([held[name], new[name]]) for name in new} if held else new
        n = len(next(iter(held.values()))) if held else 0
        whole = n
        if batch is not None and key and n < 2 * most:
            whole = int(np.searchsorted(held[key], held[key][-1])) if n >= most else 0
        if whole:
            yield {name: values[:whole] for name, values in held.items()}
            held = {name: values[whole:] for name, values in held.items()}


def _edges(nodes: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
    """The closest ``LIST`` of the offers ``b`` to each of the nodes ``a``, as rows of EDGE."""
    ids, others = nodes["id"][a], nodes["id"][b]
    order = np.lexsort((others, bits, ids))
    order = order[np.append(True, (ids[order][1:] != ids[order][:-1]) | (others[order][1:] != others[order][:-1]))[: len(order)]]
    place = np.arange(len(order)) - np.searchsorted(ids[order], ids[order])
    order, place = order[place < LIST], place[place < LIST]
    a, b, bits = a[order], b[order], bits[order]
    # A list that isn't full takes anyone.
    last = np.append(ids[order][1:] != ids[order][:-1], True)[: len(order)]
    worst = np.where(place[last] == LIST - 1, bits[last], SIGNATURE + 1)
    reach = np.repeat(worst, np.diff(np.append(-1, np.flatnonzero(last))))
    columns = [nodes[c][k] for k in (a, b) for c in ("id", "component", "left", "right")] + [bits, reach, place]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], EDGE)


def _apart(nodes: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits the signatures of nodes differ; too many for two of one component."""
    left, right = (np.bitwise_count((nodes[c][a] ^ nodes[c][b]).view(np.uint64)) for c in ("left", "right"))
    bits = left + right  # at most 128, which a byte holds
    bits[nodes["component"][a] == nodes["component"][b]] = SIGNATURE + 1
    return bits


def first_lists(nodes: DataFrame, seed: int) -> DataFrame:
    """Neighbours found among ``CHUNK`` nodes that follow one another when sorted by some bits of their signatures."""

    def filed(batches):
        for nodes in _columns(batches):
            signs = np.unpackbits(np.stack([nodes["left"], nodes["right"]], 1).view(np.uint8), axis=1)
            for table in range(TABLES):
                chosen = np.random.default_rng([seed, table]).permutation(SIGNATURE)[:62]
                code = signs[:, chosen].astype(np.int64) @ (1 << np.arange(62))
                columns = [np.full(len(code), table), code, *(nodes[c] for c in NODE)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["table", "code", *NODE])

    def compared(batches):
        for rows in _columns(batches):
            group = np.append(False, (rows["label"][1:] != rows["label"][:-1]) | (rows["table"][1:] != rows["table"][:-1]))
            for part in np.split(np.arange(len(group)), np.flatnonzero(group)):
                for own in np.array_split(part, max(1, -(-len(part) // CHUNK))):
                    bits = _apart(rows, own[:, None], own)
                    near = np.argpartition(bits, min(LIST, len(own) - 1), axis=1)[:, :LIST] if len(own) else bits
                    a = np.repeat(np.arange(len(own)), near.shape[1])
                    b = near.ravel()
                    good = bits[a, b] <= SIGNATURE
                    yield _edges(rows, own[a[good]], own[b[good]], bits[a, b][good])

    order = ["table", "label", "code", "id"]
    tables = nodes.mapInArrow(filed, ", ".join(f"{c} long" for c in ("table", "code", *NODE)))
    return tables.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compared, EDGES)


def _closest(edges: DataFrame) -> DataFrame:
    """The ``LIST`` closest neighbours of every node among those offered."""

    def kept(batches):
        for rows in _columns(batches, "id"):
            n = len(rows["id"])
            both = {c: np.concatenate([rows[c], rows[f"other_{c}"]]) for c in ("id", "component", "left", "right")}
            yield _edges(both, np.arange(n), np.arange(n, 2 * n), rows["bits"])

    return edges.repartition("id").sortWithinPartitions("id").mapInArrow(kept, EDGES)


def descend(lists: DataFrame) -> DataFrame:
    """Neighbour lists improved by neighbours' neighbours: whoever lists a node meets all that it lists."""
    own = [F.col(c) for c in ("id", "component", "left", "right")]
    other = [F.col(f"other_{c}").alias(c) for c in ("id", "component", "left", "right")]
    to = lambda node, who, reach: F.struct(F.col(node).alias("node"), *who, reach.cast("long").alias("reach"))
    guests = F.array(
        to("other_id", own, F.col("reach")),
        to("id", other, F.lit(0)),
        F.when(F.col("place") == 0, to("id", own, F.col("reach"))),
    )

    def meet(batches):
        for rows in _columns(batches, "node"):
            node, found, step = rows["node"], [], 1
            left = np.arange(len(node) - 1)
            while len(left):
                left = left[left + step < len(node)]
                left = left[node[left] == node[left + step]]
                bits = _apart(rows, left, left + step)
                for a, b in ((left, left + step), (left + step, left)):
                    closer = bits < rows["reach"][a]
                    found.append((a[closer], b[closer], bits[closer]))
                step += 1
            if found:
                yield _edges(rows, *map(np.concatenate, zip(*found)))

    met = lists.select(F.explode(F.array_compact(guests)).alias("guest")).select("guest.*")
    return _closest(lists.unionAll(met.repartition("node").sortWithinPartitions("node").mapInArrow(meet, EDGES)))


def _links(points: DataFrame, lists: DataFrame, least: float) -> DataFrame:
    """Listed pairs (a, b) whose vectors are ``least`` alike. Only pairs with close signatures are looked at."""

    def alike(batches):
        for batch in batches:
            left, right = _rows(batch.column(2)), _rows(batch.column(3))
            near = np.array([x @ y >= least for x, y in zip(left, right)], dtype=bool)
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(near)) for k in (0, 1)], ["a", "b"])

    pairs = lists.where(F.col("bits") <= most_bits(least)).select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
    a, b = (points.select(F.col("id").alias(x), F.col("unit").alias(f"unit_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "unit_a", "unit_b").mapInArrow(alike, "a long, b long")


def most_bits(least: float) -> int:
    """Signature bits in which two vectors that are ``least`` alike differ at most, but for one pair in 30,000."""
    share = math.acos(min(max(least, -1.0), 1.0)) / math.pi
    return math.ceil(SIGNATURE * share + 4 * math.sqrt(SIGNATURE * share * (1 - share)))


def missed_links(points: DataFrame, nodes: DataFrame, least: float, seed: int) -> tuple[DataFrame, float]:
    """Compare about ``AUDITED`` points with all: links between different components, and the recall.

    Recall is the share of the sampled components with links that have none to another component, so
    that a large group counts once.
    """
    placed = points.join(nodes.select("id", "component"), "id").select("id", "label", "component", "unit")
    share = min(1.0, AUDITED / max(points.count(), 1))
    drawn = placed.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) < F.lit(int(share * (1 << 40)))).collect()
    by_label: dict[int, tuple[list, list, list]] = {}
    for r in drawn:
        for known, value in zip(by_label.setdefault(r["label"], ([], [], [])), (r["id"], r["component"], np.frombuffer(r["unit"]))):
            known.append(value)
    sample = points.sparkSession.sparkContext.broadcast({k: tuple(map(np.array, v)) for k, v in by_label.items()})

    def compare(batches):
        for batch in batches:
            ids, labels, components = (batch.column(k).to_numpy() for k in range(3))
            units = _rows(batch.column(3))
            for label in np.unique(labels).tolist():
                if label not in sample.value:
                    continue
                names, groups, known = sample.value[label]
                own = np.flatnonzero(labels == label)
                i, j = np.nonzero(known @ np.stack([units[k] for k in own]).T >= least)
                other = names[i] != ids[own[j]]
                i, j = i[other], own[j[other]]
                # One link tells that two components belong together.
                _, first = np.unique(np.stack([groups[i], components[j]], 1), axis=0, return_index=True)
                i, j = i[first], j[first]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[i], ids[j], groups[i], components[j])], ["a", "b", "of_a", "of_b"])

    found = cut_lineage(placed.mapInArrow(compare, "a long, b long, of_a long, of_b long"))
    missed = found.groupBy("of_a").agg(F.max(F.col("of_a") != F.col("of_b")).alias("missed"))
    total, lost = missed.agg(F.count("*"), F.count_if("missed")).first()
    return found.where(F.col("of_a") != F.col("of_b")).select("a", "b"), 1 - lost / max(total, 1)


def linked_groups(points: DataFrame, least: float) -> DataFrame:
    """Groups of points of one label joined by pairs at least ``least`` alike: node, component.

    Each pass builds lists anew that leave out a point's own group. A list full of links is thereby
    enlarged by what lies beyond them. The search ends when no list is full and an
    audit finds the recall high enough.
    """
    signed = cut_lineage(_signed(points))
    nodes, groups = signed, None
    for seed in count():
        lists = _closest(first_lists(nodes, seed))
        for _ in range(ROUNDS):
            lists = descend(cut_lineage(lists))
        lists = cut_lineage(lists)
        links = cut_lineage(_links(points, lists, least))
        groups = connected_components(links if groups is None else links.unionAll(groups.select("node", "component")))
        nodes = _regrouped(signed, groups)
        missed, recall = missed_links(points, nodes, least, seed)
        # A list full of links may hide more behind them.
        ends = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").count()
        settled = ends.where(F.col("count") >= LIST).isEmpty()
        if recall < 1:
            groups = connected_components(missed.unionAll(groups.select("node", "component")))
            nodes = _regrouped(signed, groups)
        if recall >= RECALL and settled:
            return groups


def _regrouped(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    known = groups.select(F.col("node").alias("id"), F.col("component").alias("found"))
    return cut_lineage(nodes.join(known, "id", "left").withColumn("component", F.coalesce("found", "component")).select(NODE))


def _counted(points: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """id and n: how many vectors, copies and itself included, are at least ``least`` alike."""

    def compare(batches):
        for batch in batches:
            for ids, rows, copies, others in zip(*(c.to_pylist() for c in batch.columns)):
                ids, copies = np.frombuffer(ids, np.int64), np.frombuffer(copies)
                alike = np.frombuffer(rows).reshape(len(ids), -1) @ np.frombuffer(others).reshape(len(copies), -1).T
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(((alike >= least) @ copies).astype(np.int64))], ["id", "n"])

    members = points.join(groups, points["id"] == groups["node"]).select(
        F.col("component").alias("group"), F.lit(0.0).alias("key"), "id", F.col("copies").cast("double").alias("extra"), F.col("unit").alias("vector")
    )
    pairs = block_pairs(cut_lineage(blocks(members, 256))).select("left.ids", "left.matrix", "right.extra", F.col("right.matrix").alias("others"))
    return pairs.mapInArrow(compare, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    ``vectors`` has vec_id (long), label and embedding (array of numbers). Returns for each row
    vec_id, n_links (other rows linked directly, exact copies included), component_id (smallest
    vec_id that links reach) and kept (whether that is the row itself). Rows without a label or an id, and
    vectors that are NULL, zero, or hold NULL or non-finite components link with nothing. Vectors
    of different lengths are not compared. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    points = cut_lineage(_points(vectors))
    groups = cut_lineage(linked_groups(points, least))
    counts = _counted(points, groups, least)
    told = groups.join(counts, groups["node"] == counts["id"]).select("id", "component", "n")
    # Every row finds its distinct vector again by value; links count the row's copies but not itself.
    copies = vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    nonzero = F.exists("embedding", lambda x: x != 0)
    linked = copies.where(nonzero).join(told, "id", "left")
    by_value = linked.select(
        "label", "embedding", F.coalesce("component", "id").alias("component"), (F.coalesce("n", "copies") - 1).alias("n_links")
    )
    component = F.coalesce("component", "vec_id")
    # Rows without an id find no value, as NULL labels join with nothing.
    label = F.when(F.col("vec_id").isNotNull(), F.col("label")).alias("label")
    return vectors.select("vec_id", label, "embedding").join(by_value, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
