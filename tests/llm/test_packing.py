"""Packed sequences against whole texts encoded by the tokenizers library."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD, frame, prose
from tideline.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


# Made up to try where words may be parted: punctuation, combining accents, other white space and control marks.
TEXTS = ["It's 3.5, isn't it?.. ÉTÉ, eté. ΣΑΣ. x≮y", "a b\x1cc\x0bd\te\r\nf", "end.<|endoftext|>.,next", "İI.̇", "..,", "x.,"]


def mixed(spark, n=120):
    docs = [(i, None if i % 11 == 5 else f"s{i % 3 % 2}", prose(i, 17 * i % 400)) for i in range(n)]
    docs += [(n + i, "odd", t) for i, t in enumerate(ODD + TEXTS)] + [(n, "odd", "repeated row")] * 2
    return spark.createDataFrame(docs, "doc_id bigint, source string, text string").repartition(5), docs


@pytest.mark.parametrize("weights", [None, {"s0": 3, "s1": 1}, {None: 1.0, "absent": 5}])
def test_every_token_is_packed_once(spark, tokenizer, weights):
    docs, rows = mixed(spark)
    pieces = packing.pack_documents(docs, weights, window=256).collect()
    expected = sorted((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, _, t in rows)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = tuple(np.frombuffer(p.ids, "<u4").tolist())
        assert len(ids) == p.length > 0
        by_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, len(ids)))
    for i, ids in {i: ids for i, ids in expected if i != 120}.items():
        found = sorted(by_doc[i])
        assert [start for start, _, _ in found] == np.cumsum([0] + [len(x) for _, x, _ in found])[:-1].tolist()
        assert sum((x for _, x, _ in found), ()) == ids and {n for _, _, n in found} == {len(ids)}
    sizes = []
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        sizes.append(at)
    assert sum(sizes) == sum(len(ids) for _, ids in expected)
    assert all(n == 256 or n & (n - 1) == 0 for n in sizes)
    assert sorted(by_sequence) == list(range(len(by_sequence)))


def test_each_window_mirrors_the_target(spark):
    docs, rows = mixed(spark)
    source = {i: s for i, s, _ in rows}
    for weights, share in ((None, None), ({"s0": 3, "s1": 1}, 0.75)):
        tokens = defaultdict(lambda: defaultdict(int))
        for p in packing.pack_documents(docs, weights, window=512).collect():
            tokens[p.sequence_id][source[p.doc_id]] += p.length
        if share is None:
            every = sum(sum(t.values()) for t in tokens.values())
            share = sum(t["s0"] for t in tokens.values()) / every
        for n in range(5):  # while no source has run out
            assert abs(tokens[n]["s0"] - share * 512) <= 1


def test_queues_are_paid_to_within_a_token():
    tokens, weights = [997, 40_001, 12_345, 90_000], [3, 400, 123, 900]
    before = [0] * 4
    phases = packing.schedule(tokens, weights, 100)
    for phase, following in zip(phases, [*phases[1:], None]):
        n = following.first - phase.first if following else 1
        for i in range(n + 1):
            served = [phase.served(q, i) for q in range(4)]
            assert sum(served) == i * phase.size
            assert all(a <= b for a, b in zip(before, served)) or i == 0
            assert all(abs(s - i * phase.size * (b - a) / phase.edges[-1]) < 1
                       for s, a, b in zip(served, phase.edges, phase.edges[1:]))
            before = served
        before = [0] * 4
    last = phases[-1]
    assert [b + last.served(q, 1) for q, b in enumerate(last.before)] == tokens


def test_sequences_join_the_pieces(spark):
    pieces = packing.pack_documents(mixed(spark)[0], window=256)
    whole = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(pieces).collect()}
    assert sum(whole.values()) == pieces.agg({"length": "sum"}).first()[0] and whole[0] == 256


def test_no_rows_and_clashing_names(spark):
    assert packing.pack_documents(frame(spark, [])).collect() == []
    clash = frame(spark, ["one text"]).selectExpr("doc_id as part", "source as queue", "text as ids")
    found = packing.pack_documents(clash, doc_id="part", source="queue", text="ids").collect()
    assert {p.doc_id for p in found} == {0}
