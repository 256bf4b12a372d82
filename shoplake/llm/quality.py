"""Text quality scores from a factorisation machine.

A text is described by its hashed words, by statistics of its structure and by numeric metadata,
the latter two put into bins. The machine adds a weight for each of these and an interaction for
each pair of them. Interactions are products of short vectors, and half the difference between the
square of their sum and the sum of their squares gives all pairs in linear time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import segment_sums, text_chunks

WORD_BUCKETS = 1 << 14
#: Bins of shares between 0 and 1, and how many bins each statistic and each metadata column has.
SHARES = np.array([0.001, 0.005, 0.01, 0.02, 0.04, 0.07, 0.12, 0.2, 0.3, 0.45, 0.65, 0.85])
BINS = 32
STATISTICS = 9
FACTORS = 4

KIND = np.zeros(256, dtype=np.uint8)  # 1 white space, 2 symbols, 3 digits, 4 capitals
KIND[[9, 10, 11, 12, 13, 32]] = 1
KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2
KIND[48:58] = 3
KIND[65:91] = 4
POWERS = np.multiply.accumulate(np.full(64, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _share_bin(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.searchsorted(SHARES, part / np.maximum(whole, 1), side="right")


def _size_bin(size: np.ndarray) -> np.ndarray:
    return np.clip(np.log2(np.maximum(size, 0) + 1).astype(int), 0, BINS - 2)


def features(data: np.ndarray, offsets: np.ndarray, metadata: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) of everything that describes each text.

    Words count with the root of their share of the text, so that long and short texts weigh alike.
    Missing metadata (NaN) has a bin of its own.
    """
    texts, size = len(offsets) - 1, np.diff(offsets)
    kind = KIND[data]
    solid = kind != 1
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    first = solid & (np.append(True, ~solid[:-1])[: len(data)] | edge[:-1])
    starts = np.flatnonzero(first)
    word = np.cumsum(first)[solid] - 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    place = np.flatnonzero(solid) - starts[word]
    codes = (data[solid].astype(np.uint64) + np.uint64(131)) * POWERS[place & 63]
    begins = np.searchsorted(word, np.arange(len(starts) + 1))
    hashes = segment_sums(codes ^ codes >> np.uint64(31), begins)
    hashes ^= hashes >> np.uint64(29)
    keys, counts = np.unique(text * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    words = np.bincount(text, minlength=texts)
    repeated = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))[: len(starts)]
    bare = segment_sums((kind[solid] != 2).astype(np.int64), begins) == 0  # words of symbols alone

    def count(flags: np.ndarray) -> np.ndarray:
        return segment_sums(flags.astype(np.int64), offsets)

    distinct = np.bincount(keys // WORD_BUCKETS, minlength=texts)
    bins = [
        _size_bin(size),
        np.clip((size / np.maximum(words, 1)).astype(int), 0, BINS - 1),
        _share_bin(count(kind == 2), size),
        _share_bin(count(kind == 3), size),
        _share_bin(count(kind == 4), size),
        _share_bin(count(data == 10), words),
        _share_bin(np.bincount(text[repeated], minlength=texts), words),
        _share_bin(np.bincount(text[bare], minlength=texts), words),
        _share_bin(distinct, words),
    ]
    for column in metadata:
        missing = ~np.isfinite(column)
        bins.append(np.where(missing, BINS - 1, _size_bin(np.where(missing, 0, column))))
    owner = np.concatenate([keys // WORD_BUCKETS, *[np.arange(texts)] * len(bins)])
    feature = np.concatenate([keys % WORD_BUCKETS, *(WORD_BUCKETS + k * BINS + b for k, b in enumerate(bins))])
    value = np.concatenate([np.sqrt(counts / np.maximum(words[keys // WORD_BUCKETS], 1)), np.full(texts * len(bins), 0.5)])
    order = np.argsort(owner, kind="stable")
    return owner[order], feature[order], value[order]


def decisions(model: dict, owner: np.ndarray, feature: np.ndarray, value: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of label 1 for each text, and the summed factors that they come from."""
    ends = np.searchsorted(owner, np.arange(texts + 1))
    scaled = model["factors"][feature] * value[:, None]
    total = segment_sums(scaled, ends)
    pairs = 0.5 * (total**2 - segment_sums(scaled**2, ends)).sum(1)
    return model["bias"] + segment_sums(model["weights"][feature] * value, ends) + pairs, total


def train(parts: tuple[np.ndarray, np.ndarray, np.ndarray], labels: np.ndarray, size: int, steps: int = 60, penalty: float = 2e-4) -> dict:
    """Fit the machine by Adam on the mean log loss of all samples."""
    owner, feature, value = parts
    n, y = len(labels), labels.astype(float)
    rng = np.random.default_rng(7)
    share = np.clip(y.mean() if n else 0.5, 0.01, 0.99)
    model = {"bias": np.array(np.log(share / (1 - share))), "weights": np.zeros(size), "factors": rng.normal(0, 0.05, (size, FACTORS))}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    for step in range(1, steps + 1 if n else 1):
        score, total = decisions(model, owner, feature, value, n)
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) / n
        pull = error[owner] * value
        slopes = {"bias": np.array(error.sum()), "weights": np.bincount(feature, weights=pull, minlength=size) + penalty * model["weights"]}
        inner = (total[owner] - model["factors"][feature] * value[:, None]) * pull[:, None]
        slopes["factors"] = np.stack([np.bincount(feature, weights=inner[:, k], minlength=size) for k in range(FACTORS)], axis=1) + penalty * model["factors"]
        for k, slope in slopes.items():
            m, v = moments[k]
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            model[k] = model[k] - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, training: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), training_rows: int = 2000) -> DataFrame:
    """How likely every whole text has label 1: doc_id, score from 0 to 1.

    ``training`` (doc_id, text and the numeric columns ``metadata``) and ``labels`` (doc_id, label
    0 or 1) give about ``training_rows`` labelled texts, picked by a hash of the id. NULL text
    counts as empty; NULL metadata is a value of its own. Without any label every score is 0.5.
    Repeated rows are scored each. Other columns are ignored.
    """
    known = labels.where(F.col("label").isNotNull())
    share = min(1.0, training_rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("doc_id", "label")
    columns = [F.coalesce("text", F.lit("")).alias("text"), *(F.col(c).cast("double").alias(f"meta{k}") for k, c in enumerate(metadata))]
    rows = training.select("doc_id", *columns).join(drawn, "doc_id").drop("doc_id").toPandas()
    raw = [t.encode() for t in rows["text"]]
    ends = np.append(0, np.cumsum([len(r) for r in raw])).astype(np.int64)
    known_meta = [rows[f"meta{k}"].to_numpy(float) for k in range(len(metadata))]
    parts = features(np.frombuffer(b"".join(raw), dtype=np.uint8), ends, known_meta)
    size = WORD_BUCKETS + (STATISTICS + len(metadata)) * BINS
    trained = docs.sparkSession.sparkContext.broadcast(train(parts, rows["label"].to_numpy(float), size))

    def score(batches):
        for batch, data, offsets in text_chunks(batches):
            meta = [c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[2:]]
            odds, _ = decisions(trained.value, *features(data, offsets, meta), len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", *columns).mapInArrow(score, f"doc_id {kind}, score double")
