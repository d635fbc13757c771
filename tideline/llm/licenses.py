"""Licence scan: a positional index of rare words over licence notices.

Every notice is indexed under its rarest key word, judged by how many documents of
the corpus hold that word.  A document looks up the rare licence words it contains;
each posting proposes a start for one notice by relative position, the mandatory key
phrase is verified there word by word, and the rest of the notice is intersected by
position to give a score.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tideline.llm.texts import document_frequency, plain_words, with_text_columns

# Phrases that are counted wherever their words stand consecutively, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices by label: (usual wording, phrase of it that has to be present).
NOTICES = {
    "agpl": ("licensed under the gnu affero general public license version 3", "affero general public license"),
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2 0"),
    "artistic-2.0": ("released under the artistic license 2 0", "artistic license 2 0"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",
            "redistribution and use in source and binary forms"),
    "bsl-1.0": ("distributed under the boost software license version 1 0", "boost software license"),
    "cc-by-nc": ("licensed under cc by nc 4 0", "cc by nc"),
    "cc-by-nd": ("licensed under cc by nd 4 0", "cc by nd"),
    "cc-by-sa": ("licensed under cc by sa 4 0", "cc by sa"),
    "cc0": ("dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
    "creative-commons": ("licensed under a creative commons attribution 4 0 international license",
                         "creative commons attribution"),
    "epl": ("made available under the terms of the eclipse public license", "eclipse public license"),
    "gpl-2.0": ("licensed under the gnu general public license version 2", "general public license version 2"),
    "gpl-3.0": ("licensed under the gnu general public license version 3", "general public license version 3"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
            "permission to use copy modify and or distribute this software"),
    "lgpl": ("licensed under the gnu lesser general public license", "lesser general public license"),
    "mit": ("released under the mit license", "mit license"),
    "mit-text": ("permission is hereby granted free of charge to any person obtaining a copy of this software",
                 "permission is hereby granted free of charge to any person obtaining a copy"),
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    "unlicense": ("this is free and unencumbered software released into the public domain", "free and unencumbered software"),
}


def _templates(notices: dict[str, tuple[str, str]]) -> list[tuple[str, list[bytes], int, int, bool]]:
    """(label, words, start and length of the mandatory phrase, whether its places are counted)."""
    out = [(label, phrase.encode().split(), 0, len(phrase.split()), True) for phrase, label in PHRASES.items()]
    for label, (wording, key) in notices.items():
        words, must = wording.encode().split(), key.encode().split()
        at = next(i for i in range(len(words)) if words[i:i + len(must)] == must)
        out.append((label, words, at, len(must), False))
    return out


def rare_word_index(notices: dict[str, tuple[str, str]], counts: dict[bytes, int]) -> dict[bytes, list[tuple]]:
    """Postings of each notice under the rarest word of its mandatory phrase."""
    total = counts.get(b"", 0)
    rarity = lambda w: math.log((1 + total) / (1 + counts.get(w, 0)))
    index: dict[bytes, list[tuple]] = defaultdict(list)
    for label, words, at, n, counted in _templates(notices):
        offset = max(range(at, at + n), key=lambda i: (rarity(words[i]), -i))
        index[words[offset]].append((offset, label, words, at, n, counted))
    return dict(index)


def _scan(text: bytes | None, index: dict[bytes, list[tuple]]) -> tuple:
    words = plain_words(text)
    places, base, labels, score = [], set(), set(), 0.0
    if not index.keys().isdisjoint(words):
        for i, w in enumerate(words):
            for offset, label, notice, at, n, counted in index.get(w, ()):
                start = i - offset
                if start + at < 0 or words[start + at:start + at + n] != notice[at:at + n]:
                    continue
                labels.add(label)
                agreed = sum(start + k >= 0 and words[start + k:start + k + 1] == [x] for k, x in enumerate(notice))
                score = max(score, agreed / len(notice))
                if counted:
                    base.add(label)
                    places.append(start)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


def _scanner(index):
    return lambda texts: [_scan(t, index) for t in texts]


def scan_licenses(docs: DataFrame, text: str = "text", notices: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add what each text says about its licence.

    n_words; n_base, first_word, last_word: number and first and last word position
    (from 0) of the places of PHRASES, the positions null where there are none;
    base_labels, labels: comma-joined labels of PHRASES and of all notices; score:
    the largest share of a notice's words found in place, from 0 to 1.
    A null or empty text has no words and no labels.  Repeated rows are judged alike.
    """
    notices = NOTICES if notices is None else notices
    vocabulary = {w for t in _templates(notices) for w in t[1]}
    index = rare_word_index(notices, document_frequency(docs, text, vocabulary))
    return with_text_columns(docs, text, partial(_scanner, index),
                             "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                             "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
