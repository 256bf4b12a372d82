"""Toxicity scores from a support vector machine over gapped character subsequences.

Two words are alike when they share subsequences of four characters, even with other characters in
between; wider ones count less. The kernel is a product of explicit subsequence weights, so the
trained machine, a sum over landmark words in Nyström coordinates, folds into one weight for each
subsequence. A sentence says what its most telling word says, and a document is judged by its strongest
words. Punctuation inside words is skipped, and letters spelled out one by one are read together,
so neither hides an insult.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import segment_sums, text_chunks

GAP_WEIGHT = 0.6
MOST_SPAN = 5
SYMBOLS = 64
#: Subsequences are hashed to this many bits.
HASH_BITS = 20
#: A document's strongest words that its score looks at.
STRONGEST = 6
#: Clean words that join the training in each round.
NEGATIVES, ROUNDS = 3000, 3
#: A text holds hundreds of words, so a clean word taken for an insult costs more than one missed.
CLEAN_WEIGHT = 5
#: Labelled texts taken apart at once, which bounds the driver's memory.
TRAINED_TOGETHER = 50


def _symbols() -> np.ndarray:
    """Symbol of each byte: 0 is skipped, 1 is white space; capitals and look-alike digits are folded."""
    table = np.zeros(256, dtype=np.int32)
    table[[9, 10, 11, 12, 13, 32]] = 1
    table[97:123] = np.arange(2, 28)
    table[65:91] = table[97:123]
    for digit, letter in zip("0134578", "oieastb"):
        table[ord(digit)] = table[ord(letter)]
    table[0x80:0xC0] = 28 + np.arange(64) % 36  # the last bytes of letters beyond ASCII
    return table


SYMBOL = _symbols()
#: Distances of the second, third and last character from the first, and the weight that they give.
STEPS = [(a, b, c, GAP_WEIGHT ** (c - 3)) for c in range(3, MOST_SPAN + 1) for b in range(2, c) for a in range(1, b)]


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all words with white space around each, where words start, and each text's first word."""
    symbol = SYMBOL[data]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    kept = symbol > 0
    symbol, text = symbol[kept], text[kept]
    letter = symbol > 1
    new_text = np.append(True, text[1:] != text[:-1])[: len(text)]
    first = letter & (np.append(True, ~letter[:-1])[: len(text)] | new_text)
    starts = np.flatnonzero(first)
    word = np.cumsum(first)[letter] - 1
    sizes = np.bincount(word, minlength=len(starts))
    owner = text[starts]
    # Single letters in a row are one word.
    single = sizes == 1
    joined = np.append(False, single[1:] & single[:-1] & (owner[1:] == owner[:-1]))[: len(starts)]
    word = (np.cumsum(~joined) - 1)[word]
    owner = owner[~joined]
    sizes = np.bincount(word, minlength=len(owner))
    begin = np.cumsum(sizes + 2) - sizes - 2
    chars = np.ones(int((sizes + 2).sum()), dtype=np.int32)
    chars[np.arange(len(word)) + 2 * word + 1] = symbol[letter]
    return chars, begin, np.searchsorted(owner, np.arange(len(offsets)))


def _lengths(begin: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.append(begin, total))


def self_weight(lengths: np.ndarray) -> np.ndarray:
    """Root of the summed squares of a word's subsequence weights, by its length."""
    squares = sum(w * w * np.maximum(lengths - c, 0) for _, _, c, w in STEPS)
    return np.sqrt(np.maximum(squares, 1e-9))


def subsequences(chars: np.ndarray, begin: np.ndarray):
    """For each allowed gap: which positions start a subsequence inside their word, its hash, its weight."""
    left = np.repeat(begin + _lengths(begin, len(chars)) - 1, _lengths(begin, len(chars))) - np.arange(len(chars))
    chars = chars.astype(np.uint32)
    for a, b, c, weight in STEPS:
        n = len(chars) - c
        if n > 0:
            code = ((chars[:n] * SYMBOLS + chars[a : a + n]) * SYMBOLS + chars[b : b + n]) * SYMBOLS + chars[c:]
            yield left[:n] >= c, (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS), weight


def decisions(chars: np.ndarray, begin: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """The machine's decision for every word."""
    total = np.zeros(len(chars), dtype=np.float32)
    for inside, code, weight in subsequences(chars, begin):
        total[: len(code)] += weights[code] * (inside * np.float32(weight))
    return segment_sums(total, np.append(begin, len(chars))) / self_weight(_lengths(begin, len(chars))) + bias


def strongest(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The ``STRONGEST`` highest decisions of each text, highest first; missing words count as -2."""
    out = np.full((len(firsts) - 1, STRONGEST), -2.0)
    for k, (i, j) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
        own = values[i:j]
        if len(own) > STRONGEST:
            own = own[np.argpartition(own, len(own) - STRONGEST)[-STRONGEST:]]
        out[k, : len(own)] = -np.sort(-own)
    return np.clip(out, -2, 2)


@dataclass
class ToxicityModel:
    """Subsequence weights with their bias, and the logistic layer over a text's strongest words."""

    weights: np.ndarray
    bias: float
    layer: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        chars, begin, firsts = words_of(data, offsets)
        top = strongest(decisions(chars, begin, self.weights, self.bias), firsts)
        return 1 / (1 + np.exp(-(top @ self.layer[:-1] + self.layer[-1])))


def _flat(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), dtype=np.uint8), np.append(0, np.cumsum([len(r) for r in raw])).astype(np.int64)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 60) -> np.ndarray:
    """Weights and intercept of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + ridge, x.T @ (y - p) - ridge @ w)
        w += change
        if np.abs(change).max() < 1e-8:
            break
    return w


def _squared_hinge(x: np.ndarray, side: np.ndarray, mass: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by damped Newton steps."""

    def loss(w: np.ndarray) -> float:
        return mass @ np.maximum(1 - side * (x @ w), 0) ** 2 + w @ ridge @ w

    w = np.zeros(x.shape[1])
    for _ in range(100):
        inside = side * (x @ w) < 1
        xi = x[inside] * mass[inside, None]
        step = np.linalg.solve(xi.T @ x[inside] + ridge, xi.T @ side[inside]) - w
        size, now = 1.0, loss(w)
        while loss(w + size * step) > now and size > 1e-6:
            size /= 2
        w = w + size * step
        if now - loss(w) < 1e-9:
            break
    return w


def train(texts: list[str], toxic: list[int], landmarks: int = 256, penalty: float = 1e-5) -> ToxicityModel:
    """Fit the machine to labelled texts.

    Sentences of clean texts are clean throughout. A toxic text need not be toxic in every
    sentence, so its witnesses are the words that toxic texts hold far more often than clean ones.
    """
    y = np.array(toxic, dtype=float)
    seen: dict[bytes, list[int]] = {}  # word -> clean and toxic texts that hold it
    for first in range(0, len(texts), TRAINED_TOGETHER):
        chars, begin, firsts = words_of(*_flat(texts[first : first + TRAINED_TOGETHER]))
        raw, ends = chars.astype(np.uint8).tobytes(), np.append(begin, len(chars)).tolist()
        for k, (i, j) in enumerate(zip(firsts.tolist(), firsts[1:].tolist()), first):
            for word in {raw[ends[w] : ends[w + 1]] for w in range(i, j)}:
                seen.setdefault(word, [0, 0])[int(y[k])] += 1
    names = np.empty(len(seen), dtype=object)
    names[:] = sorted(seen)
    in_clean, in_toxic = np.array([seen[k] for k in names], dtype=float).reshape(-1, 2).T
    odds = np.log((in_toxic + 0.5) / (y.sum() + 1)) - np.log((in_clean + 0.5) / ((1 - y).sum() + 1))
    # Among so many words, some lean to the toxic side by chance; a witness has to lean further.
    witness = in_toxic * odds > 1.5 * np.log(len(names) + 1)
    positive = np.flatnonzero(witness)[np.argsort(-(in_toxic * odds)[witness], kind="stable")]
    negative = np.flatnonzero(in_clean > 0)[np.argsort(-in_clean[in_clean > 0], kind="stable")]
    if not len(positive) or not len(negative):
        share = y.mean() if len(y) else 0.0
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), 0.0, np.append(np.zeros(STRONGEST), np.log((share + 1e-3) / (1.001 - share))))

    # Landmarks: the most telling and the most common words. Features: each word's subsequence weights.
    chosen = np.concatenate([positive[: landmarks // 2], negative[: landmarks // 2]])
    positive = positive[:2000]

    def features(own: np.ndarray):
        sizes = np.array([len(names[k]) for k in own])
        flat = np.frombuffer(b"".join(names[own]), dtype=np.uint8).astype(np.int32)
        return flat, np.cumsum(sizes) - sizes, self_weight(sizes)

    flat, starts, norms = features(chosen)
    line = np.repeat(np.arange(len(chosen)), _lengths(starts, len(flat)))
    parts = [(code[inside], line[: len(code)][inside], weight) for inside, code, weight in subsequences(flat, starts)]
    codes = np.unique(np.concatenate([p[0] for p in parts]))
    row = np.zeros(1 << HASH_BITS, dtype=np.int32)  # row 0: subsequences that no landmark has
    row[codes] = np.arange(1, len(codes) + 1)
    table = np.zeros((len(codes) + 1, len(chosen)), dtype=np.float32)
    for code, landmark, weight in parts:
        np.add.at(table, (row[code], landmark), weight)
    table /= norms.astype(np.float32)

    def kernel(own: np.ndarray) -> np.ndarray:
        out = np.zeros((len(own), len(chosen)), dtype=np.float32)
        for first in range(0, len(own), 500):
            part = own[first : first + 500]
            flat, starts, norms = features(part)
            line = np.repeat(np.arange(len(part)), _lengths(starts, len(flat)))
            for inside, code, weight in subsequences(flat, starts):
                at = line[: len(code)][inside]
                out[first : first + len(part)] += segment_sums(table[row[code[inside]]] * np.float32(weight), np.searchsorted(at, np.arange(len(part) + 1)))
            out[first : first + len(part)] /= norms[:, None]
        return out

    values, vectors = np.linalg.eigh(kernel(chosen).astype(float))
    good = values > 1e-4 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    ridge = penalty * np.eye(root.shape[1] + 1)
    flat, starts, _ = features(negative)
    hard = negative[:: max(1, len(negative) // NEGATIVES)]
    x_positive = kernel(positive) @ root
    # Clean words that the last machine took for telling ones join the next one's training.
    for _ in range(ROUNDS):
        x = np.column_stack([np.concatenate([x_positive, kernel(hard) @ root]), np.ones(len(positive) + len(hard))])
        side = np.where(np.arange(len(x)) < len(positive), 1.0, -1.0)
        mass = np.concatenate([in_toxic[positive] / y.sum(), CLEAN_WEIGHT * in_clean[hard] / (1 - y).sum()])
        w = _squared_hinge(x, side, mass, ridge)
        weights, bias = (table @ (root @ w[:-1]).astype(np.float32))[row], float(w[-1])
        worst = np.argsort(-decisions(flat, starts, weights, bias), kind="stable")[:NEGATIVES]
        hard = np.union1d(hard, negative[worst])
    top = []
    for first in range(0, len(texts), TRAINED_TOGETHER):
        chars, begin, firsts = words_of(*_flat(texts[first : first + TRAINED_TOGETHER]))
        top.append(strongest(decisions(chars, begin, weights, bias), firsts))
    return ToxicityModel(weights, bias, _logistic(np.concatenate(top), y, penalty=1.0))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> list:
    """About ``rows`` labelled texts, picked by a hash of the id."""
    known = labels.where(F.col("label").isNotNull())
    share = min(1.0, rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("doc_id", "label")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(drawn, "doc_id").select("text", "label").collect()


def score_toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame, training_rows: int = 4000) -> DataFrame:
    """How likely every whole text is toxic: doc_id, score from 0 to 1.

    ``training`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1) give about ``training_rows``
    labelled texts. NULL text counts as empty; an empty text gets the score of one without any
    telling word. Without labels of both kinds, every text gets about the same score. Repeated rows are scored
    each. Other columns are ignored.
    """
    rows = labelled_sample(training, labels, training_rows)
    trained = docs.sparkSession.sparkContext.broadcast(vars(train([r["text"] for r in rows], [int(r["label"]) for r in rows])))

    def score(batches):
        model = ToxicityModel(**trained.value)
        for batch, data, offsets in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(data, offsets), pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
