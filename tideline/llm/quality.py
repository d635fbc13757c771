"""Quality rules: surface counts, and tokeniser fertility judged by what is usual in the corpus.

A public vocabulary spells ordinary text in few, varied pieces.  Junk needs many pieces
per character, falls back to bytes, or repeats the same few pieces.  Wide bands per script
hold for any corpus; within them, a text is compared with all texts of its language and length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.storage import stored
from tideline.llm.texts import spaced_words, with_text_columns
from tideline.llm.tokenizers import model_bytes

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50


class Band(NamedTuple):
    """Limits of ordinary text: characters per token, share of byte tokens, bits of entropy per token."""
    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


# First bytes of a script's characters in UTF-8, and the band of its texts.
SCRIPTS = {
    "latin": ([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)], Band(1.3, 12.0, 0.2, 5.2)),
    "greek": ([0xCE, 0xCF], Band(0.7, 8.0, 0.5, 4.5)),
    "cyrillic": ([*range(0xD0, 0xD4)], Band(0.9, 10.0, 0.3, 5.0)),
    "hebrew": ([0xD6, 0xD7], Band(0.5, 8.0, 0.7, 4.0)),
    "arabic": ([*range(0xD8, 0xDC)], Band(0.5, 8.0, 0.7, 4.0)),
    "indic": ([0xE0], Band(0.25, 8.0, 1.0, 3.5)),
    "east asian": ([*range(0xE3, 0xEE)], Band(0.3, 6.0, 0.95, 4.5)),
}
OTHER = Band(0.2, 20.0, 1.0, 3.0)
# A text of n tokens cannot reach log2(n) bits; this share of it is asked for at most.
OF_POSSIBLE_ENTROPY = 0.75
# What is usual for a language and length counts as much as what is usual for the script and length once it
# rests on so many texts; that in turn is weighed in the same way against a usual spread of both measures.
BORROWED = 10
USUAL_SPREAD = 0.3
# Standard deviations below the usual, over both measures together, from which a text is junk.
TOO_FAR = 3.0
# Words whose pieces a task remembers before it starts afresh.
WORDS_KEPT = 300_000

_SCRIPT_OF = np.zeros((256, len(SCRIPTS)), np.int64)
for _i, (_first, _) in enumerate(SCRIPTS.values()):
    _SCRIPT_OF[_first, _i] = 1


def repeated_words(ids: np.ndarray, distinct: int) -> int:
    """Words that stand in a window of three words found more than once, all of its places included."""
    if len(ids) < 4:
        return 0
    pairs = ids[:-2] * distinct + ids[1:-1]
    if distinct > 1 << 20:  # keep three ids within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs * distinct + ids[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    hit = np.zeros(len(ids), bool)
    for k in range(3):
        hit[k:len(ids) - 2 + k] |= again
    return int(hit.sum())


def _judge(model: bytes) -> Callable:
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    is_byte = np.array([tokenizer.is_byte(i) for i in range(tokenizer.get_piece_size())])
    spelled: dict[bytes, bytes] = {}

    def pieces(words: list[bytes]) -> list[bytes]:
        if len(spelled) > WORDS_KEPT:
            spelled.clear()
        if new := [w for w in words if w not in spelled]:
            ids = tokenizer.encode([w.decode() for w in new], num_threads=1)
            spelled.update((w, np.array(x, np.int32).tobytes()) for w, x in zip(new, ids, strict=True))
        return [spelled[w] for w in words]

    def row(text: bytes | None) -> tuple:
        text = text or b""
        words = spaced_words(text)
        octets = np.bincount(np.frombuffer(b"".join(words), np.uint8), minlength=256)
        chars = int(octets.sum() - octets[0x80:0xC0].sum())
        lines = [x for x in text.split(b"\n") if x.strip()]
        number: dict[bytes, int] = {}
        ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
        repeated = repeated_words(ids, len(number))
        counts = (len(words), chars, int(octets[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated)
        base_failed = len(words) < LEAST_WORDS or 100 * repeated > 50 * len(words)
        if not words:
            return *counts, True, None, None, None, None, False
        spellings = pieces(list(number))
        times = np.repeat(np.bincount(ids), [len(x) // 4 for x in spellings])
        tokens = np.bincount(np.frombuffer(b"".join(spellings), np.int32), times, len(is_byte))
        total = max(1.0, tokens.sum())
        share = tokens[tokens > 0] / total
        entropy = float(-(share * np.log2(share)).sum())
        by_script = octets @ _SCRIPT_OF
        script = list(SCRIPTS)[int(by_script.argmax())] if by_script.any() else "other"
        band = SCRIPTS[script][1] if by_script.any() else OTHER
        fertility, fallback = chars / total, float(tokens[is_byte].sum() / total)
        good = band.least_chars <= fertility <= band.most_chars and fallback <= band.most_bytes \
            and entropy >= min(band.least_entropy, OF_POSSIBLE_ENTROPY * np.log2(total))
        return *counts, base_failed, script, fertility, fallback, entropy, bool(good and not base_failed)

    return lambda texts: [row(t) for t in texts]


def _usual(measured: DataFrame, near: list[str], wide: list[str], measures: tuple[str, ...]) -> DataFrame:
    """Median and variance of each measure per group of like texts; small groups borrow from the wider group."""
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75]).alias(m) for m in measures]
    groups = measured.groupBy(*near).agg(F.count("*").alias("n"), *quartiles)
    wider = measured.groupBy(*wide).agg(F.count("*").alias("_n"), *[q.alias(f"_{m}") for q, m in zip(quartiles, measures)])
    variance = lambda m: F.pow((F.col(m)[2] - F.col(m)[0]) / 1.349, 2)  # of a normal distribution with these quartiles
    blend = lambda n, own, other: (F.col(n) * own + BORROWED * other) / (F.col(n) + BORROWED)
    return groups.join(wider, wide).select(
        *near, *[blend("n", F.col(m)[1], F.col(f"_{m}")[1]).alias(f"_{m}_middle") for m in measures],
        *[blend("n", variance(m), blend("_n", variance(f"_{m}"), F.lit(USUAL_SPREAD ** 2))).alias(f"_{m}_variance") for m in measures])


def judge_quality(docs: DataFrame, text: str = "text", tokenizer: str | None = None, language: str = "lang",
                  keep_text: bool = True) -> DataFrame:
    """Add quality measures and the verdict `kept` to every document.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (non-blank lines
    equal to an earlier one), n_repeat_words; base_failed: fewer than 50 words, or over
    half of them in repeated three-word windows; script, chars_per_token, byte_share and
    token_entropy under the tokenizer; kept: none of the rules objects.  Characters per
    token and entropy are judged together against all texts of the same language, script
    and length, and the fewer these are, the more against the same script and length in
    all languages; without a language column, only the latter.  A text that is
    null, empty or blank has no words, null token measures and is not kept.  Existing
    columns of these names are replaced; without keep_text the text column is left out.
    """
    measured = with_text_columns(docs, text, partial(_judge, model_bytes(tokenizer)),
                                 "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                                 "n_repeat_words bigint, base_failed boolean, script string, chars_per_token double, "
                                 "byte_share double, token_entropy double, kept boolean")
    measured = stored(measured if keep_text else measured.drop(text), "quality-measures")
    names = measured.columns
    alike = {"_language": F.coalesce(F.col(language).cast("string"), F.lit("")) if language in names else F.lit(""),
             "_script": F.coalesce("script", F.lit("")),
             "_length": F.coalesce(F.round(F.log2(F.col("word_chars") / F.col("chars_per_token"))), F.lit(-1.0))}
    measured = measured.withColumns(alike)
    measures = ("chars_per_token", "token_entropy")
    usual = stored(_usual(measured.where("not base_failed"), list(alike), ["_script", "_length"], measures), "usual-measures")
    below = sum((F.col(f"_{m}_middle") - F.col(m)) / F.sqrt(f"_{m}_variance") for m in measures)
    far = below / len(measures) ** 0.5 > TOO_FAR
    return measured.join(usual, list(alike), "left").withColumn("kept", F.col("kept") & ~F.coalesce(far, F.lit(False))).select(*names)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge_quality(docs, keep_text=False).drop("lang")
