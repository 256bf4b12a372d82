"""Piece encoding and decoding against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoplake.llm import sentencepieces

LETTERS = "  \t\nab eé́😀▁Ａx'0123\x00<s>ﬁ…the ing"


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_spans_and_decoded_texts(spark, model):
    # Made-up texts of awkward characters, with missing, empty, repeated and very long ones.
    draw = random.Random(4)
    texts = ["".join(draw.choices(LETTERS, k=draw.randrange(40))) for _ in range(1500)]
    texts += [None, "", " ", " " * 3000, "z" * 40000, "same", "same", "Ａ", "word " * 20000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = sentencepieces.encode_pieces(docs, model)
    found = encoded.withColumn("decoded", sentencepieces.decode_pieces(spark, F.col("ids"), model)).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert len(found) == len(texts)
    for row, text in zip(found, texts):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert row["decoded"] == library.decode(ids)
        ends = np.frombuffer(row["ends"], "<u4").tolist()
        assert ends == [0, *(p.end for p in library.encode(text or "", return_type="proto").pieces), len((text or "").encode())]
    assert sentencepieces.encode_pieces(docs.limit(0), model).count() == 0


def test_compiled_character_map_replaces_longest_prefixes():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    pieces = sentencepieces.Normaliser(library.serialized_model_proto())
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(LETTERS + "ﬀ½①㌀ｶﾞ가áẹ́ 　", k=draw.randrange(20)))
        plain, source = pieces.normalise(text)
        want, places = library.normalize(text, with_offsets=True)
        assert plain == want
        if want:  # where nothing ends is open
            assert source.tolist() == list(places)
