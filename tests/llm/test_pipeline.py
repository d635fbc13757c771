"""The stages of the corpus pipeline on small corpora with odd rows and clashing column names."""

import pytest

import corpus_pipeline
from tests.llm.rows import ODD, prose

ADDED = ["kept", "script", "first", "fingerprint", "items", "n_words", "entities", "terms", "_row"]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [("a", prose(900, 30)), ("b", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, texts):
    extra = [f"own {c}" for c in ADDED]
    rows = [(i, t, "ba", f"s{i % 2}", len(t or ""), *extra) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id bigint, text string, lang string, source string, n_chars bigint",
                                                  *(f"`{c}` string" for c in ADDED)]))


def run(spark, tables, name, texts):
    docs = documents(spark, texts)
    made = STAGES[name](spark, docs, tables)
    rows = made.collect()
    assert made.columns == docs.columns
    assert all(r[c] == f"own {c}" for r in rows for c in ADDED)
    assert STAGES[name](spark, docs.limit(0), tables).count() == 0
    return {r.doc_id: r for r in rows}


def test_junk_goes(spark, tables):
    good = [prose(i, 200) for i in range(30)]
    junk = ["### $$$ " * 60, "menu | home | " * 40, "a " * 400]
    assert set(run(spark, tables, "quality rules", [*good, *junk, *ODD])) == set(range(30))


def test_one_of_each_group_stays(spark, tables):
    texts = [prose(1, 200), prose(2, 200), prose(1, 200), None, "", prose(2, 200).replace("b", "B")]
    assert set(run(spark, tables, "near duplicates", texts)) == {0, 1, 3}


def test_benchmark_passages_go(spark, tables):
    texts = [prose(1, 200), f"{prose(2, 100)} {prose(900, 30)} {prose(3, 100)}", f"{prose(2, 900)} {prose(900, 13)}", *ODD]
    assert set(run(spark, tables, "benchmark decontamination", texts)) == {0, *range(2, 3 + len(ODD))}


def test_private_data_leaves_texts(spark, tables):
    # The address is made up for the test.
    got = run(spark, tables, "private data", ["write to u@example.org", *ODD])
    assert got[0].text == "write to [email]" and got[0].n_chars == 16
    assert [got[i + 1].text for i in range(len(ODD))] == ODD


def test_sources_are_mixed(spark, tables):
    texts = [prose(i, 30) for i in range(40)]
    assert all(r.text == texts[i] for i, r in run(spark, tables, "source mix", texts).items())
