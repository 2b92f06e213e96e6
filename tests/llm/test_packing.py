import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm.packing import pack, planned_slots, tokenized_pieces
from tributary.llm.tokens import MARKERS

# Texts made up to try every rule on white space, marker strings and long words.
ODD_TEXTS = [None, "", " ", "a  b", "a \n b", "end \n", "x  y", "<|endoftext|> z", "a <|endoftext|>b c <|endoftext|>", "naïve  café\t\n\n ok ", "w" * 9000, "it's 12,5 €!"]


@pytest.fixture(scope="module")
def docs(spark):
    random.seed(1)
    texts = ODD_TEXTS + [" ".join(random.choice("the of and\nto in's 42 ...".split(" ")) for _ in range(n)) for n in range(0, 900, 30)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "a  b", "repeated"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)


@pytest.mark.parametrize("markers", [None, MARKERS])
def test_pieces_hold_exactly_the_tokens_of_their_document(spark, docs, markers):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = markers is None
    pieces = {}
    for r in tokenized_pieces(docs.where("doc_id <> 3"), capacity=64, markers=markers).orderBy("piece").collect():
        before = pieces.setdefault(r.doc_id, [])
        ids = [int.from_bytes(r.ids[i : i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert r.start == sum(map(len, before)) and r.length == len(ids) <= 64
        before.append(ids)
    texts = {r.doc_id: r.text for r in docs.where("doc_id <> 3").collect()}
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        assert sum(pieces[doc], []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(len(p) == 64 for p in pieces[doc][1:])


def test_sequences_are_gapless_and_few(spark, docs):
    packed = pack(tokenized_pieces(docs, capacity=64), capacity=64)
    rows = packed.collect()
    assert len(rows) == tokenized_pieces(docs, capacity=64).count()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for slots in sequences.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= sum(r.length for r in rows) / 64 * 1.1 + 1


def test_plan_equals_best_fit_one_by_one():
    random.seed(2)
    for _ in range(50):
        counts = {n: random.randint(0, 6) for n in range(1, 21)}
        room, opened = [], 0
        for length in sorted((n for n in counts for _ in range(counts[n])), reverse=True):
            fitting = [r for r in room if r >= length]
            if fitting:
                room.remove(min(fitting))
            else:
                opened += 1
            room.append((min(fitting) if fitting else 20) - length)
        runs = planned_slots(counts, 20)
        assert max((f + (b - a - 1) // k + 1 for _, a, b, f, k, _ in runs), default=0) == opened


def test_no_documents(spark, docs):
    assert pack(tokenized_pieces(docs.where("false"))).count() == 0


def test_packing_again_replaces_the_old_places(spark):
    pieces = spark.createDataFrame([(i, 5, 7, 7) for i in range(10)], "doc_id long, length long, offset long, sequence_id long")
    got = pack(pieces, 10)
    assert sorted(got.columns) == sorted(pieces.columns)
    assert sorted((r.sequence_id, r.offset) for r in got.collect()) == [(s, o) for s in range(5) for o in (0, 5)]
