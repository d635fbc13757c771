"""Operators on single texts against plain definitions."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.llm.rows import ODD, frame, prose
from tideline.llm.decontamination import contaminated_by
from tideline.llm.licenses import PHRASES, scan_licenses
from tideline.llm.private_data import entities, sanitise
from tideline.llm.quality import document_quality, judge_quality

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_license_phrases(spark):
    texts = [*ODD, "CC BY, cc-by; CC BY-NC 4.0", "GNU General Public\nLicense, version 3", "All rights  reserved.", "all rights",
             prose(1, 50) + " Released under the MIT License. " + prose(2, 50)]
    got = rows(scan_licenses(frame(spark, texts)))
    for i, text in enumerate(texts):
        w = words(text)
        places = [(s, label) for phrase, label in PHRASES.items() for s in range(len(w)) if w[s:s + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(w), len(places))
        assert (r.first_word, r.last_word) == (min(p[0] for p in places), max(p[0] for p in places)) if places else r.first_word is None
        assert r.base_labels == ",".join(sorted({p[1] for p in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert r.source == "kept as it is"
    assert got[len(texts) - 1].labels == "mit" and got[len(texts) - 1].score == 1.0


@pytest.mark.parametrize("per_pass", [20, 500_000])
def test_benchmark_windows(spark, monkeypatch, per_pass):
    monkeypatch.setattr("tideline.llm.decontamination.WORDS_PER_PASS", per_pass)
    items = [("a", prose(5, 40)), ("b", prose(6, 13)), ("c", "Two Words"), ("d", None), ("e", " "), ("b", prose(6, 13)), (None, prose(7, 20))]
    texts = [*ODD, prose(8, 30) + " " + prose(5, 40), " ".join(prose(5, 40).split()[3:18]) + prose(9, 400), prose(6, 13) * 2,
             prose(10, 300) + " two words", prose(7, 20)]
    got = rows(contaminated_by(frame(spark, texts), spark.createDataFrame(items, "item_id string, text string")))
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, t in items:
            x = words(t)
            n = min(13, len(x))
            for s in range(len(x) - n + 1) if x else ():
                for k in range(len(w) - n + 1):
                    if w[k:k + n] == x[s:s + n]:
                        hit.update(range(k, k + n))
                        found.add(item)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found - {None}))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_no_benchmark(spark):
    got = contaminated_by(frame(spark, ["some text"]), spark.createDataFrame([], "item_id string, text string")).first()
    assert (got.n_words, got.n_hit, got.contaminated) == (2, 0, False)


def test_quality_counts(spark):
    line = "one two three four"
    texts = [*ODD, "\n".join([line, "x $5 & <b>", line, "", "", line]), prose(3, 500), (prose(4, 20) + "\n") * 30]
    got = rows(judge_quality(frame(spark, texts)))
    for i, text in enumerate(texts):
        text = text or ""
        w = SPACED.findall(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        assert tuple(got[i])[3:8] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert got[i].base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (got[i].kept and got[i].base_failed)
    assert got[len(texts) - 2].kept and not got[len(texts) - 1].kept


def test_quality_agrees_with_labels(spark):
    """Most texts labelled as junk go and nearly all good ones stay; the labels are used nowhere else."""
    folder = os.path.join(data_root(), "sf0.1")
    judged = document_quality(spark, folder).where("not base_failed").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.1 and kept[1] > 0.98


# All names, numbers and addresses below are made up for the test.
PERSONAL = ["Write to a@b.com_x@y.org, or c@d", "1.2.3.4.5.6.7.8 and 999.1.1.1 and 001.002.003.004", "+1 (555) 010-9999 or +49 30 1234567.",
            "é 4111 1111 1111 1111, 4111111111111112 and 123", "+123 4567", "a.b+c@x-y.z0.org. 12-34--56"]
KINDS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    double = [sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and sum(double) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_entities(spark):
    texts = [*ODD, *PERSONAL, " ".join(PERSONAL * 60)]
    df = frame(spark, texts)
    got = rows(df.select("doc_id", entities(df.text).alias("found")))
    for i, text in enumerate(texts):
        want = sorted((m.start(), n, m.end(), k, m.group()) for n, (k, p) in enumerate(KINDS.items())
                      for m in re.finditer(p, text or "") if valid(k, m.group()))
        assert [tuple(e) for e in got[i].found] == want


def test_sanitised_terms(spark):
    """A name that only ever stands beside one address is taken out with it; other words stay."""
    texts = [f"{prose(i, 6)} Zorbanek zorb@example.org {prose(i + 50, 6)}" for i in range(6)] + [prose(i, 60) for i in range(100, 160)] + [None, ""]
    df = frame(spark, texts)
    clean = rows(sanitise(df))
    assert len(clean) == len(texts) and clean[0].n_words == -1
    for i in range(6):
        assert clean[i].text.split() == [*prose(i, 6).split(), "[email]", *prose(i + 50, 6).split()]
    assert [clean[i].text for i in range(6, len(texts))] == texts[6:]


def test_sanitised_distant_terms(spark):
    """A name goes wherever it stands in a document with its number, however far away; copied documents prove nothing."""
    # The names and numbers are made up for the test.
    texts = [f"Zorbanek {prose(i, 40)} +1 (555) 010-9999 {prose(i + 50, 40)} ZORBANEK {prose(i, 3)}" for i in range(3)]
    texts += [f"{prose(9, 40)} Quandelo +1 (555) 777-1234 {prose(10, 40)}"] * 4 + [prose(i, 60) for i in range(100, 300)]
    clean = rows(sanitise(frame(spark, texts)))
    for i in range(3):
        assert clean[i].text.split() == [*prose(i, 40).split(), "[phone]", *prose(i + 50, 40).split(), *prose(i, 3).split()]
    for i in range(3, 7):
        assert clean[i].text == texts[i].replace("+1 (555) 777-1234", "[phone]")


def test_sanitised_single_document(spark):
    """A name that one document repeats and no other has goes with the number that only this document holds."""
    # The names and numbers are made up for the test.
    texts = ["Zorbanek lives at home, call +1 (555) 010-9999, says Zorbanek", f"Quandelo and Quandelo {prose(1, 20)}",
             f"{prose(2, 90)} u@example.org", *[prose(i, 60) for i in range(100, 160)], "lives at home, says call"]
    clean = rows(sanitise(frame(spark, texts)))
    assert clean[0].text == " lives at home, call [phone], says "
    assert clean[2].text == texts[2].replace("u@example.org", "[email]")
    assert [clean[i].text for i in (1, *range(3, len(texts)))] == [texts[1], *texts[3:]]
    alone = rows(sanitise(frame(spark, [f"{prose(3, 60)} u@example.org", None])))
    assert alone[0].text == f"{prose(3, 60)} [email]"
    assert sanitise(frame(spark, texts).limit(0)).count() == 0


def test_sanitised_mail_domain(spark):
    """A name found only with addresses of one domain gives the domain away, though no address repeats."""
    # The names and addresses are made up for the test.
    texts = [f"Zorbanek {prose(i, 40)} u{i}@zorb.example.org {prose(i + 50, 9)}" for i in range(4)] + [prose(i, 60) for i in range(100, 300)]
    clean = rows(sanitise(frame(spark, texts)))
    for i in range(4):
        assert clean[i].text.split() == [*prose(i, 40).split(), "[email]", *prose(i + 50, 9).split()]
