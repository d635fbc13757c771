"""Operators that compare documents, sources, pages or conversations."""

import gzip
import os
import random
import re

import pytest
import xxhash

from tests.llm.rows import ODD, frame, prose
from tideline.llm import token_counts
from tideline.llm.chat import canonical_turns, format_turns, read_turns
from tideline.llm.components import connected_components
from tideline.llm.main_text import article_probabilities, extract_main_text, labels_of, train
from tideline.llm.mixing import mix_sources
from tideline.llm.near_duplicates import fingerprint, group_near_duplicates
from tideline.llm.page_samples import sample_pages
from tideline.llm.page_tree import parse
from tideline.llm.warc import look_up, read_records, write_archives, write_index
from tideline.llm.storage import new_folder


def components_of(nodes, edges):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(0, 90)] + [(200, i) for i in range(201, 260)] + [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame([*edges, (None, 5)], "a bigint, b bigint")).collect()}
    linked = {x for e in edges if e[0] != e[1] for x in e}
    want = components_of(linked, edges)
    assert set(got) == linked
    assert len({(got[n], want[n]) for n in linked}) == len(set(want.values())) == len(set(got.values()))


def test_fingerprint():
    text = "The café of WORDS, the café of words again"
    w = [x.encode() for x in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))]
    h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(len(w) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    assert fingerprint(text.encode()) % 2**64 == want
    assert fingerprint(None) == fingerprint(b" ") == 0


@pytest.mark.parametrize("few, most_bits", [(32, 2), (0, 2), (0, 1), (2, 1), (0, 0)])
def test_near_duplicates(spark, monkeypatch, few, most_bits):
    monkeypatch.setattr("tideline.llm.near_duplicates.FEW", few)
    rng, texts = random.Random(2), [*ODD, *ODD]
    for g in range(12):
        base = prose(g, 300).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    got = {r.doc_id: r for r in group_near_duplicates(frame(spark, texts), most_bits=most_bits).collect()}
    prints = [fingerprint((t or "").encode()) % 2**64 for t in texts]
    want = components_of(range(len(texts)), [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= most_bits])
    assert {i: r.component_id for i, r in got.items()} == want
    assert sum(r.first for r in got.values()) == len(set(want.values()))


def test_mixing(spark):
    texts = [prose(i, 20) for i in range(4000)]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 4 = 0, 'small', if(doc_id % 4 = 1, null, 'large')) as source")
    got = [r.source for r in mix_sources(docs, {"small": 3.0, "large": 1.0}).collect()]
    assert set(got) == {"small", "large"}
    assert 0.7 < got.count("small") / len(got) < 0.8 and 3700 < len(got) < 4300
    assert len({s for s in got[:20]}) == 2
    again = [r.source for r in mix_sources(docs, {"small": 3.0, "large": 1.0}).collect()]
    assert sorted(again) == sorted(got)
    assert mix_sources(docs.limit(0)).count() == 0


def test_archives_round_trip(spark):
    html = ["<p>" + "long enough to be shared " * 9 + "</p>", "<p>short</p>", None, "é" * 200]
    pages = [(i, f"http://{'www.' if i % 2 else ''}Host{i % 5}.example.org/{i // 10}?q=\n{i % 3}#top", html[i % 4]) for i in range(2500)] + [(9000, None, "x")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    archives, indexes = new_folder(spark, "archives"), new_folder(spark, "index")
    index = write_index(write_archives(df, archives), indexes)
    got = {r.page_id: r for r in read_records(look_up(df, "url", index, indexes), archives).collect()}
    assert len(got) == len(pages)
    first = {}
    for i, url, text in pages:
        payload, r = (text or "").encode(), got[i]
        original = first.setdefault(payload, i) if len(payload) >= 100 else i
        assert (r.url, r.record_type, r.payload_bytes) == (url, "response" if original == i else "revisit", len(payload))
        assert r.refers_to == (None if original == i else original)
        assert r.payload == (payload if original == i else None)
    one = look_up(spark.createDataFrame([("HTTP://host0.example.org:80/0?q=\n0",), ("http://nowhere.org/",)], "url string"), "url", index, indexes)
    assert {r.page_id for r in one.collect()} == {0}
    assert gzip.open(os.path.join(archives.removeprefix("file://"), one.first().file)).read(8) == b"WARC/1.1"


def test_main_text_on_unseen_pages():
    model = train(sample_pages(400, seed=1))
    right = total = 0
    for page in sample_pages(150, seed=2):
        blocks = parse(page)
        for block, label, p in zip(blocks, labels_of(blocks), article_probabilities(blocks, model), strict=True):
            if block.chars:
                total += 1
                right += (p >= 0.5) == label
    assert right / total > 0.97


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
            "<p>one<b>two</b>\n three<br>four<p>caf&eacute; &lt;x&gt; in a longer sentence</article><div class=\"comments\"><p>First!</p></div><footer>&copy; me</footer>")
    got = extract_main_text(spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<")], "page_id int, html string")).collect()
    assert [r.text for r in got][:3] == ["A & B onetwo three four café <x> in a longer sentence", "", ""]
    assert got[0].n_chars == len(got[0].text)


def test_token_counts_follow_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    mark = token_counts.MARK
    pieces = [(mark, -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), (mark + "a", -3.0), ("c", -4.0), ("bc", -4.5)]
    for vocabulary in (pieces, token_counts.vocabulary(token_counts.model_bytes())):
        bytes_ = [(f"<0x{i:02X}>", -1e6) for i in range(256)]
        reference = tokenizers.Tokenizer(tokenizers.models.Unigram([("<unk>", 0.0), *vocabulary, *bytes_], unk_id=0, byte_fallback=True))
        reference.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace(prepend_scheme="always")
        count = token_counts.counter(vocabulary)
        for text in [*filter(None, ODD), "abab  abba\nabc  ", " ab é中 ab", prose(3, 200), "aba" * 9, mark + "a" + mark]:
            assert count(text) == len(reference.encode(text, add_special_tokens=False).ids), text[:50]


# Chat turns made up for the test; some imitate control strings.
def test_chat_layouts_round_trip(spark):
    tricky = ["<|end|>\n", "\\", "\\\\<|user|>\n", "a<|", "|>\n", "<", ""]
    rows = [(1, "Hi", None, "yo", None), (2, None, None, None, [("human", t) for t in tricky] + [("gpt", t) for t in tricky]),
            (3, None, None, None, None), (4, "p", "s", None, None)]
    records = spark.createDataFrame(rows, "conv_id int, prompt string, system string, response string, conversations array<struct<from:string,value:string>>")
    turns = canonical_turns(records)
    got = {r.conv_id: r for r in turns.collect()}
    assert [got[i].layout for i in (1, 2, 3, 4)] == ["prompt", "conversations", None, "prompt"]
    assert [tuple(t) for t in got[4].turns] == [("system", "s"), ("user", "p")]
    back = {r.conv_id: r for r in read_turns(format_turns(turns)).collect()}
    assert {i: r.turns for i, r in back.items()} == {i: r.turns for i, r in got.items()}
    assert back[2].learned == tricky and back[1].learned == ["yo"]
