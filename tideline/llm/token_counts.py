"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character.
Going left to right, each position keeps only the best score so far and how many tokens
it takes.  Rules of the tokenizer: text is cut at spaces and each part starts with the
mark "▁"; of equally good spellings the one with the longest last piece wins; a
character that is no piece itself costs the lowest score less 10 and is written as its
UTF-8 bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tideline.llm.texts import with_text_columns
from tideline.llm.tokenizers import model_bytes

MARK = "▁"
UNKNOWN_PENALTY = 10.0
WORDS_KEPT = 500_000


def vocabulary(model: bytes) -> list[tuple[str, float]]:
    """Pieces and log-probabilities of a SentencePiece model.

    Merge vocabularies hold ranks instead of probabilities; Zipf's law turns a rank into
    one.  Scores are rounded to 2^-20, so that sums are exact in any order.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        norm = math.log(sum(1 / (k + 1) for k in range(len(ids))))
        scores = [-math.log(1 - s) - norm for s in scores]
    return [(model.id_to_piece(i), round(s * 2**20) / 2**20) for i, s in zip(ids, scores, strict=True)]


def counter(pieces: list[tuple[str, float]]) -> Callable[[str], int]:
    """A function that counts the tokens of a whole text."""
    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
    splits_lines = not any("\n" in piece for piece, _ in pieces)
    known: dict[str, int] = {}

    def spell(part: str) -> int:
        best, tokens, done = [0.0] + [-math.inf] * len(part), [0] * (len(part) + 1), 0
        single = [False] * len(part)

        def unknowns(until: int) -> None:  # a single character comes last among the pieces that end with it
            nonlocal done
            while done < until:
                score = best[done] + unknown
                if not single[done] and score > best[done + 1]:
                    best[done + 1], tokens[done + 1] = score, tokens[done] + len(part[done].encode())
                done += 1

        for last, (length, score) in automaton.iter(part):
            if done < last:
                unknowns(last)
            start = last + 1 - length
            if length == 1:
                single[last] = True
            if (score := best[start] + score) > best[last + 1]:
                best[last + 1], tokens[last + 1] = score, tokens[start] + 1
        unknowns(len(part))
        return tokens[-1]

    def remembered(part: str) -> int:
        n = known.get(part)
        if n is None:
            if len(known) > WORDS_KEPT:
                known.clear()
            n = known[part] = spell(part)
        return n

    def count(text: str) -> int:
        if not text:
            return 0
        text = MARK + text.replace(MARK, " ").removeprefix(" ").replace(" ", " " + MARK)
        if splits_lines:  # no piece holds a line break, so it stands alone as one byte
            text = text.replace("\n", " \n ")
        return sum(map(remembered, filter(None, text.split(" "))))

    return count


def _rows(model):
    count = counter(vocabulary(model))
    return lambda texts: [(len(t := (text or b"").decode()), count(t)) for text in texts]


def count_tokens(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Add n_chars (code points) and n_tokens of each text; both are 0 for null and empty texts.

    Existing columns of these names are replaced.
    """
    return with_text_columns(docs, text, partial(_rows, model_bytes(tokenizer)), "n_chars bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters and tokens of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs).drop("text")
