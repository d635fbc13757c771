"""Main text of web pages by a tree-structured graphical model.

Every block of a page is a variable: article or not.  Its features give a potential,
and each pair of parent and child another.  Messages passed up the tree and down again
(sum-product) give the exact probability of each block, in time proportional to the
page.  The potentials are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.page_samples import sample_pages
from tideline.llm.page_tree import Block, features, parse
from tideline.llm.texts import with_text_columns

# Labelled pages composed for training, and the seed they are drawn with.
TRAINING_PAGES, TRAINING_SEED = 600, 5
LABEL = re.compile(r"data-main=([01])")


class Model(NamedTuple):
    """odds: how much likelier a feature is in article blocks; follows[a][b]: chance of b below a parent a."""
    odds: dict[str, float]
    follows: tuple[tuple[float, float], tuple[float, float]]


def labels_of(blocks: list[Block]) -> list[int]:
    """Labels of a training page, handed down from the nearest element that has one."""
    out: list[int] = []
    for b in blocks:
        found = LABEL.search(b.attributes)
        out.append(int(found[1]) if found else out[b.parent] if b.parent >= 0 else 0)
    return out


def train(pages: list[str]) -> Model:
    """Count the potentials on labelled pages, with one observation added to each count."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    totals, pairs = [0, 0], [[1, 1], [1, 1]]
    for page in pages:
        blocks = parse(page)
        labels = labels_of(blocks)
        for block, found, label in zip(blocks, features(blocks), labels, strict=True):
            seen[label].update(found)
            totals[label] += 1
            if block.parent >= 0:
                pairs[labels[block.parent]][label] += 1
    odds = {f: math.log((seen[1][f] + 1) / (totals[1] + 2)) - math.log((seen[0][f] + 1) / (totals[0] + 2))
            for f in seen[0] | seen[1]}
    return Model(odds, tuple(tuple(n / sum(row) for n in row) for row in pairs))


def article_probabilities(blocks: list[Block], model: Model) -> list[float]:
    """The probability of each block to belong to the article, given the whole page."""
    (stay_out, enter), (leave, stay_in) = model.follows
    n = len(blocks)
    no, yes = [1.0] * n, [1.0] * n  # own potential times the messages from below, scaled to sum to 1
    for i, found in enumerate(features(blocks)):
        score = sum(model.odds.get(f, 0.0) for f in found)
        yes[i] = 1 / (1 + math.exp(-max(-30.0, min(30.0, score))))
        no[i] = 1 - yes[i] or 1e-13
    up_no, up_yes = [1.0] * n, [1.0] * n
    for i in range(n - 1, -1, -1):
        total = no[i] + yes[i]
        no[i], yes[i] = no[i] / total, yes[i] / total
        if i:
            p = blocks[i].parent
            up_no[i], up_yes[i] = stay_out * no[i] + enter * yes[i], leave * no[i] + stay_in * yes[i]
            no[p], yes[p] = no[p] * up_no[i], yes[p] * up_yes[i]
            if (total := no[p] + yes[p]) < 1e-100:
                no[p], yes[p] = no[p] / total, yes[p] / total
    for i in range(1, n):
        p = blocks[i].parent
        above_no, above_yes = no[p] / up_no[i], yes[p] / up_yes[i]
        a, b = no[i] * (above_no * stay_out + above_yes * leave), yes[i] * (above_no * enter + above_yes * stay_in)
        no[i], yes[i] = a / (a + b), b / (a + b)
    return yes


def main_text(html: str, model: Model) -> str:
    """The article's blocks in page order, joined by single spaces."""
    blocks = parse(html)
    kept = [(place, i, text) for i, (b, p) in enumerate(zip(blocks, article_probabilities(blocks, model), strict=True))
            if p >= 0.5 for place, text in b.texts]
    kept.sort()
    out, last = [], 0
    for _, i, text in kept:
        if i != last:
            out.append(" ")
        out.append(text)
        last = i
    return " ".join("".join(out).split())


def _extractor(model):
    return lambda texts: [(t := main_text((x or b"").decode(), model), len(t)) for x in texts]


def extract_main_text(pages: DataFrame, html: str = "html", labelled: list[str] | None = None) -> DataFrame:
    """Add text and n_chars (code points) of every page's article.

    Null and empty pages, and pages without an article, have an empty text.  The model is
    trained on `labelled` pages, or on TRAINING_PAGES composed ones.  Existing columns of
    these names are replaced.
    """
    model = train(labelled or sample_pages(TRAINING_PAGES, TRAINING_SEED))
    return with_text_columns(pages, html, partial(_extractor, model), "text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.col("n_chars"))
