"""Small documents made up for the tests, odd ones included."""

import random

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu é ß 中".split()


def prose(seed: int, n: int, words: int = 400) -> str:
    rng = random.Random(seed)
    vocabulary = ["".join(random.Random(i).choices(SYLLABLES, k=3)) for i in range(words)]
    return " ".join(rng.choices(vocabulary, k=n))


ODD = [None, "", " \n\t ", "A", "two words", "same same same same same same", "x" * 30_000, " nbsp line", "é" * 70]


def frame(spark, texts):
    """doc_id, text and columns whose names clash with those the operators add."""
    rows = [(i, t, "kept as it is", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words bigint")
