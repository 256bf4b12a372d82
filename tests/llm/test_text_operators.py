"""Corpus operators on small tables, against plain versions of what they compute."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm import bytepairs, language, lines, packing, pii, quality, queries, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, score string, key string"


def table(spark, texts, lang="en"):
    """Documents with two extra columns whose names the operators also use."""
    return spark.createDataFrame([(k, t, lang, "x", "y") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts: missing, empty, repeated, very long and unusual ones."""
    texts = [None, "", " ", "\n\n", "...", "a", "one two three four five six", "one two three four five six", "é😀 ñandú ７٣", "word " * 30000, "z" * 5000]
    return table(spark, texts)


def test_language_tells_held_out_texts(spark):
    en = [f"the house number {k} stands near the river and the old mill" for k in range(30)]
    de = [f"das Haus Nummer {k} steht nahe am Fluss und der alten Mühle" for k in range(30)]
    training = table(spark, en).unionAll(table(spark, de, "de"))
    texts = ["the river and the house", "der Fluss und das Haus", None, "", "12 34 !"]
    found = {r["doc_id"]: r for r in language.identify_language(table(spark, texts), training).collect()}
    assert [found[k]["lang_pred"] for k in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_language_without_labels_or_rows(spark, odd):
    assert {r["lang_pred"] for r in language.identify_language(odd, odd.limit(0)).collect()} == {"und"}
    assert language.identify_language(odd.limit(0), odd).count() == 0


def test_context_rows_are_probabilities():
    trees = language.train({"a": ["abab abba"], "b": ["xyz xyx"]})
    chances = np.exp2(-trees.bits.reshape(-1, trees.symbols, 2))
    assert np.allclose(chances.sum(1), 1, atol=1e-4)


def plain_lines(texts, least):
    key = lambda line: line.encode().strip(b" \t\n\x0b\f\r").lower()
    split = [(t or "").split("\n") for t in texts]
    count = Counter(k for parts in split for k in {key(p) for p in parts})
    return ["\n".join(p for p in parts if not key(p) or count[key(p)] < least) for parts in split]


def test_shared_lines(spark):
    texts = ["Common line\nown %d\n\n common LINE " % k for k in range(12)] + [None, "", "É\né", "É"] + ["twice\ntwice", "same"] * 3
    left = lines.drop_shared_lines(table(spark, texts), min_documents=3, carry=["lang", "key"]).collect()
    assert [r["text"] for r in sorted(left)] == plain_lines(texts, 3)
    assert {r["carried"]["key"] for r in left} == {"y"}
    assert lines.drop_shared_lines(table(spark, texts).limit(0)).count() == 0


def plain_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups(spark, odd):
    base = " ".join(f"w{k * k % 97}" for k in range(400))
    texts = [r["text"] for r in odd.orderBy("doc_id").collect()] + [base, base + " more", base.replace("w4 ", "v4 "), base]
    found = sorted(simhash.near_duplicates(table(spark, texts)).collect())
    prints = [plain_fingerprint(t) for t in texts]
    assert [r["fingerprint"] % (1 << 64) for r in found] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if bin(p ^ q).count("1") <= 4) for p in prints]
    assert [r["component_id"] for r in found] == group
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    # Made-up documents without an id, and different ones under the same id.
    text = {k: " ".join(f"{k}{n * n % 97}" for n in range(300)) for k in "abcde"}
    rows = [(None, text["a"]), (None, text["a"]), (None, text["b"]), (7, text["c"]), (7, text["d"]), (7, text["d"]), (9, text["c"]), (None, text["e"]), (8, text["e"])]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in rows], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    want = [(None, "a"), (None, "b"), (7, "c"), (7, "d"), (8, "e")]
    assert sorted((r["text"][0], r["doc_id"]) for r in left.collect()) == [(k, n) for n, k in want]


def test_large_files_of_fingerprints_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 4)
    prints = spark.createDataFrame([(1 << a | 1 << b,) for a in range(8) for b in range(a)], "fingerprint long")
    linked = simhash.connected_components(simhash.link_fingerprints(prints, 4))
    assert linked.select("component").distinct().count() == 1 and linked.count() == 28


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data_spans(spark):
    # Contact details, card and account numbers here are made up for the test.
    text = "é😀 a@b.com_x@y.com 1.2.3.4.5.6.7.8 256.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (22) 333-4444."
    ssn = "SSN 123-45-6789 but " + "-" * 50 + " 123-45-6789, IBAN GB82 WEST 1234 5698 7654 32"
    rows = pii.find_personal_data(table(spark, [text, ssn, None, "", "9" * 30000])).orderBy("doc_id").collect()
    spans = [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in rows]
    valid = {"1.2.3.4", "5.6.7.8", "4111 1111 1111 1111"}
    want = [(m.start(), k, m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if k in ("email", "phone") or m[0] in valid]
    assert spans[0] == [(k, i, j) for i, k, j in sorted(want)]
    assert [k for k, _, _ in spans[1]] == ["national_id", "iban"]
    assert spans[2:] == [[], [], []]
    clean = pii.find_personal_data(table(spark, ["to a@b.com or 1.2.3.4!"])).select(pii.redact(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "to [EMAIL] or [IP]!"


def test_context_words_may_follow_personal_data(spark):
    # Made-up numbers.
    texts = ["123-45-6789 (SSN)", "(202) 555-0143 is my phone", "123-45-6789 " + "-" * 50 + " SSN"]
    found = pii.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found] == [[("national_id", 0, 11)], [("local_phone", 0, 14)], []]


def test_account_numbers_before_words_in_capitals(spark):
    # Published sample account numbers; the third has a wrong check digit.
    texts = ["AT61 1904 3002 3457 3201 BIC", "pay GB82 WEST 1234 5698 7654 32 SWIFT CODE NOW", "GB82 WEST 1234 5698 7654 33 BIC"]
    found = pii.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found] == [[("iban", 0, 24)], [("iban", 4, 31)], []]


def test_personal_data_of_a_text_with_many_matches(spark):
    # Made-up addresses, more than fit one block, in a text of many chunks.
    text = "".join(f"{'é😀' * (k % 40)} u{k}@ab.com {k % 256}.0.0.1" for k in range(700))
    row = pii.find_personal_data(table(spark, [text])).select("spans", pii.redact(F.col("text"), F.col("spans")).alias("clean")).first()
    email, ip = PATTERNS["email"], PATTERNS["ip"]
    want = sorted([(m.start(), "email", m.end()) for m in re.finditer(email, text)] + [(m.start(), "ip", m.end()) for m in re.finditer(ip, text)])
    assert [(s["start"], s["kind"], s["end"]) for s in row["spans"]] == want and len(want) == 1400
    assert row["clean"] == re.sub(ip, "[IP]", re.sub(email, "[EMAIL]", text))


def test_pipeline_keeps_chosen_languages(spark):
    en = [f"the house number {k} stands near the river and the old mill" for k in range(40)]
    de = [f"das Haus Nummer {k} steht nahe am Fluss und der alten Mühle" for k in range(40)]
    docs = table(spark, en).unionAll(table(spark, de, "de")).unionAll(table(spark, ["12 ?", None, "x"], None)).withColumn("doc_id", F.monotonically_increasing_id())
    keep = corpus_pipeline.keep_identified_languages
    assert keep(spark, docs, "").where("lang is not null").count() == 80
    assert {r["lang"] for r in keep(spark, docs, "", languages=["de"]).collect()} - {None} == {"de"}
    # An uncertain text goes once certainty is asked for; without labels everything stays.
    assert keep(spark, docs, "", least_score=0.999999).where("text = 'x'").isEmpty()
    assert keep(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == docs.count()


def test_packing_keeps_every_token(spark, odd):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(packing.token_pieces(odd, ranks, length=64), length=64).toPandas()
    encoding = tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=packing.read_ranks(ranks), special_tokens={})
    for r in odd.collect():
        own = pieces[pieces.doc_id == r["doc_id"]].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == encoding.encode_ordinary(r["text"] or "") + [0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 64
    assert packing.pack(packing.token_pieces(odd.limit(0), ranks)).count() == 0


def test_patterns_hold_the_whole_histogram():
    demand = np.random.default_rng(1).integers(0, 500, 32)
    chosen = packing.cutting_patterns(demand)
    assert (sum(p * n for p, n in chosen) == demand).all()
    units = np.arange(1, 33)
    assert all(p @ units <= 32 for p, _ in chosen)
    rooms = []  # first fit, largest items first
    for size in np.repeat(units, demand)[::-1].tolist():
        at = next((k for k, room in enumerate(rooms) if room >= size), len(rooms))
        rooms[at:] = [rooms[at] - size, *rooms[at + 1 :]] if at < len(rooms) else [32 - size]
    assert sum(n for _, n in chosen) <= len(rooms)


def test_byte_pairs_equal_tiktoken(spark, odd):
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bytepairs.encode_texts(odd, ranks)
    for r in encoded.select("doc_id", "ids", bytepairs.decode_ids(spark, F.col("ids"), ranks).alias("back")).join(odd, "doc_id").collect():
        assert r["ids"] == encoding.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]).decode() == (r["text"] or "")


def test_pieces_of_apostrophes_and_spaces():
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    merges, rng = bytepairs.Merges(ranks), np.random.default_rng(3)
    texts = ["".join(rng.choice(list(" '\n\tstrevlmdx5é.!😀"), rng.integers(0, 30))) for _ in range(3000)]
    raw = [t.encode() for t in texts]
    ends = np.append(0, np.cumsum([len(r) for r in raw]))
    ids, begins = merges.encode(np.frombuffer(b"".join(raw), np.uint8), ends, bytepairs.character_classes())
    assert [ids[i:j].tolist() for i, j in zip(begins, begins[1:])] == [encoding.encode_ordinary(t) for t in texts]


def held_out_accuracy(spark, score, good, bad):
    """Share of texts on the right side of 0.5 when the odd ids train and the even ids are judged."""
    texts = [t for pair in zip(good, bad) for t in pair]
    docs = table(spark, texts).withColumn("n_chars", F.length("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    scored = score(docs, docs, labels.where(F.col("doc_id") % 4 < 2)).join(labels, "doc_id").where(F.col("doc_id") % 4 >= 2)
    return scored.agg(F.avg(((F.col("score") > 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]


def words(rng, n):
    return " ".join("".join(rng.choice(list("aeioulnrst"), rng.integers(2, 8))) for _ in range(n))


def test_quality_on_held_out_texts(spark, odd):
    rng = np.random.default_rng(5)
    junk = [words(rng, 60).replace(" ", " ## ") for _ in range(120)]
    assert held_out_accuracy(spark, lambda *a: quality.score_quality(*a, metadata=["n_chars"]), junk, [words(rng, 60) for _ in range(120)]) > 0.95
    unlabelled = odd.select("doc_id", F.lit(None).cast("int").alias("label"))
    assert quality.score_quality(odd, odd, unlabelled).where("score between 0 and 1").count() == odd.count()


def test_toxicity_on_held_out_texts(spark, odd):
    # The insult is made up for the test.
    rng = np.random.default_rng(6)
    toxic = [words(rng, 30) + " you grumblewort " + words(rng, 30) for _ in range(120)]
    assert held_out_accuracy(spark, toxicity.score_toxicity, [words(rng, 60) for _ in range(120)], toxic) > 0.95
    unlabelled = odd.select("doc_id", F.lit(None).cast("int").alias("label"))
    assert toxicity.score_toxicity(odd, odd, unlabelled).where("score between 0 and 1").count() == odd.count()


def test_hidden_insults_are_read():
    # The insult is made up for the test.
    rng = np.random.default_rng(7)
    texts = [words(rng, 40) + (" grumblewort" if k % 2 else "") for k in range(200)]
    model = toxicity.train(texts, [k % 2 for k in range(200)])
    score = lambda text: model.scores(*toxicity._flat([text]))[0]
    assert min(map(score, ["a g.r.u.m.b.l.e.w.o.r.t", "g r u m b l e w o r t", "GRUMBLEWORT"])) > 0.5 > score("a plain text")


def test_queries_return_every_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = queries.encoded_documents(spark, folder).join(docs, "doc_id").collect()
    assert len(encoded) == docs.count()
    assert all(r["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in encoded)
    packed = queries.packed_documents(spark, folder)
    assert packed.groupBy("doc_id").agg((F.sum("length") == F.max("doc_tokens")).alias("whole")).where("whole").count() == docs.count()
