"""Language identification by prediction with partial matching.

Every language gets a tree of byte contexts of length 0 to 3. A byte seen after a context costs
its share of what followed there; an unseen byte pays the context's escape probability and is
predicted by the next shorter context, renormalised over the bytes that are still possible. The
statistics are frozen after training, so the tree unrolls into one table: each three-byte history
names its longest known context, and a context row holds the code length of every next byte in
every language. A text goes to the language that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import segment_sums, text_chunks

UNDETERMINED = "und"
#: Bytes put before every text, in training and scoring, so that its first bytes have a history.
LEAD = 3


@dataclass
class ContextTrees:
    """Frozen statistics of all languages."""

    languages: list[str]
    symbols: int
    symbol: np.ndarray  # byte -> symbol; capital ASCII letters share the small letters' symbols
    row: np.ndarray  # three-symbol history -> context row
    bits: np.ndarray  # (context row * symbols + next symbol, language) -> code length


def _led(data: np.ndarray, offsets: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols with a lead before each text, which positions hold text, and the texts' new offsets."""
    rows = len(offsets) - 1
    place = np.arange(len(data)) + LEAD * (np.repeat(np.arange(rows), np.diff(offsets)) + 1)
    out = np.full(len(data) + LEAD * rows, symbol[10], dtype=np.int64)
    out[place] = symbol[data]
    return out, place, offsets + LEAD * np.arange(rows + 1)


def train(samples: dict[str, list[str]]) -> ContextTrees:
    """Context trees from texts by language."""
    languages = sorted(samples)
    joined = {k: np.frombuffer("".join(samples[k]).encode(), dtype=np.uint8) for k in languages}
    fold = np.arange(256)
    fold[65:91] += 32
    seen = np.unique(np.concatenate([fold[[10]], *(fold[x] for x in joined.values())]))
    symbol = np.zeros(256, dtype=np.int64)  # symbol 0 stands for every byte that training never saw
    symbol[seen] = np.arange(1, len(seen) + 1)
    symbol = symbol[fold]
    size = len(seen) + 1

    counts = []  # by language and order: {context code: next-symbol counts}
    for k in languages:
        sizes = np.array([len(x.encode()) for x in samples[k]], dtype=np.int64)
        text, place, _ = _led(joined[k], np.concatenate([[0], np.cumsum(sizes)]), symbol)
        orders = []
        for order in range(LEAD + 1):
            code = np.zeros(len(place), dtype=np.int64)
            for back in range(order, 0, -1):
                code = code * size + text[place - back]
            keys, n = np.unique(code * size + text[place], return_counts=True)
            orders.append((keys // size, keys % size, n))
        counts.append(orders)

    table = np.full((1, size, len(languages)), 1 / size)  # before any context all symbols are alike
    row = np.zeros(1, dtype=np.int32)  # history of this many symbols -> row of its longest known suffix
    for order in range(LEAD + 1):
        known = np.unique(np.concatenate([c[order][0] for c in counts])) if order else np.zeros(1, np.int64)
        shorter = table[row[known % size ** max(order - 1, 0)]]
        grown = np.empty_like(shorter)
        for i, orders in enumerate(counts):
            context, following, n = orders[order]
            c = np.zeros((len(known), size))
            c[np.searchsorted(known, context), following] = n
            rest = np.where(c > 0, 0, shorter[:, :, i])  # symbols that only an escape reaches
            room = rest.sum(1, keepdims=True)
            escape = np.where(room > 0, (c > 0).sum(1, keepdims=True), 0)
            chance = (c + escape * rest / np.where(room > 0, room, 1)) / np.maximum(c.sum(1, keepdims=True) + escape, 1)
            grown[:, :, i] = np.where(c.sum(1, keepdims=True) > 0, chance, shorter[:, :, i])
        row = np.tile(row, size) if order else row.copy()
        row[known] = len(table) + np.arange(len(known))
        table = np.concatenate([table, grown])
    return ContextTrees(languages, size, symbol, row, -np.log2(table).astype(np.float32).reshape(-1, len(languages)))


def code_lengths(trees: ContextTrees, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each text; one row a text."""
    size = trees.symbols
    text, place, led = _led(data, offsets, trees.symbol)
    history = (text[:-3] * size + text[1:-2]) * size + text[2:-1] if len(text) > LEAD else np.zeros(0, np.int64)
    cost = np.zeros((len(text), len(trees.languages)), dtype=np.float32)
    if len(place):
        cost[place] = trees.bits[trees.row[history[place - LEAD]].astype(np.int64) * size + text[place]]
    return segment_sums(cost.astype(np.float64), led)


def labelled_sample(docs: DataFrame, rows_per_language: int) -> dict[str, list[str]]:
    """About ``rows_per_language`` texts of each language, picked by a hash of the id."""
    known = docs.where(F.col("lang").isNotNull())
    share = known.groupBy("lang").agg(F.least(F.lit(1.0), rows_per_language / F.count("*")).alias("share"))
    shares = {r["lang"]: r["share"] for r in share.collect()}
    if not shares:
        return {}
    wanted = F.create_map(*[x for k, v in shares.items() for x in (F.lit(k), F.lit(v))])[F.col("lang")]
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < wanted * 1_000_000)
    out: dict[str, list[str]] = {}
    for r in drawn.where(F.col("text").rlike(r"\p{L}")).select("lang", "text").collect():
        out.setdefault(r["lang"], []).append(r["text"])
    return out


def language_of(spark: SparkSession, samples: dict[str, list[str]]) -> Callable[[Column], Column]:
    """A column function from text to (lang_pred, score), trained on texts by language."""
    trained = spark.sparkContext.broadcast(vars(train(samples)) if samples else None)

    @F.arrow_udf("lang_pred string, score double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = ContextTrees(**trained.value) if trained.value else None
        for texts in parts:
            names, chances = [], []
            for batch, data, offsets in text_chunks([pa.RecordBatch.from_arrays([texts], ["text"])], column=0):
                if trees is None:
                    names += [UNDETERMINED] * len(batch)
                    chances.append(np.zeros(len(batch)))
                    continue
                bits = code_lengths(trees, data, offsets)
                names += [trees.languages[k] for k in bits.argmin(1)]
                chances.append(1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1))
            score = np.concatenate(chances) if chances else np.zeros(0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return lambda text: F.when(text.rlike(r"\p{L}"), score(text)).otherwise(nothing)


def identify_language(docs: DataFrame, training: DataFrame, rows_per_language: int = 400) -> DataFrame:
    """The most likely language of every text: doc_id, lang_pred, score.

    ``training`` holds labelled rows (doc_id, lang, text); the trees learn from about
    ``rows_per_language`` of them in each language, and every text of ``docs`` is scored whole.
    ``score`` is the language's probability given equal priors. NULL text, text without a letter,
    and every text when nothing is labelled give ``und`` with score 0. Equal code lengths go to
    the first language in alphabetical order. Repeated rows are told each. Other columns of ``docs`` are ignored.
    """
    told = language_of(docs.sparkSession, labelled_sample(training, rows_per_language))(F.col("text"))
    return docs.select("doc_id", told.alias("told")).select("doc_id", "told.lang_pred", "told.score")
