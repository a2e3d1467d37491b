"""Licence notices in documents, found by the rarest words of their key phrases.

Each notice has a key phrase that must stand in the text. The phrase's two rarest words over the
whole corpus are looked up first. Where both stand at the right distance from each other, the key
phrase is compared word by word, and then the rest of the notice around it.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: a letter, a digit or anything beyond ASCII
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
SYMBOLS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


class Notice(NamedTuple):
    label: str
    words: str
    key: str


#: short notices whose places are counted
PHRASES = [
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
]

#: wordings in common use; the key phrase is the part that names the licence
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "in source and binary forms with or without modification"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]


def _split(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased; several times faster than a pattern for words."""
    plain = F.translate(text, ascii_uppercase + SYMBOLS, ascii_lowercase + " " * len(SYMBOLS))
    return F.array_remove(F.split(plain, " "), "")


def _any_word(words: set[str]) -> str:
    return f"(?i)(?<!{WORD})(?:{'|'.join(sorted(words))})(?!{WORD})"


def document_frequency(docs: DataFrame, text: str, words: set[str]) -> dict[str, int]:
    """How many texts hold each of the given words."""
    found = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(f"({_any_word(words)})"), F.lit(1)), F.lower))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(words, 0) | {r["word"]: r["count"] for r in counts}


def _places(notice: Notice, words: Column, frequency: dict[str, int]) -> Column:
    """Where the key phrase stands: starts of the whole notice, which may lie before the text."""
    key, parts = notice.key.split(), notice.words.split()
    before = next(i for i in range(len(parts)) if parts[i : i + len(key)] == key)
    rarest = sorted(set(key), key=lambda w: (frequency[w], w))[:2]

    def starts(word: str) -> Column:
        offset = key.index(word)
        return F.filter(F.transform(words, lambda w, i: F.when(w == word, i - offset)), lambda i: i >= 0)

    both = reduce(F.array_intersect, map(starts, rarest))
    exact = F.filter(both, lambda i: F.slice(words, i + 1, len(key)) == F.array(*map(F.lit, key)))
    return F.transform(exact, lambda i: i - before)


def _likeness(notice: Notice, words: Column, places: Column) -> Column:
    """The largest share of the notice's words that stand in place; 0 if it is nowhere."""
    parts = notice.words.split()

    def share(start: Column) -> Column:
        return reduce(add, [F.coalesce((F.get(words, start + i) == w).cast("int"), F.lit(0)) for i, w in enumerate(parts)]) / len(parts)

    return F.coalesce(F.array_max(F.transform(places, share)), F.lit(0.0))


def _once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """`rows` with new columns that are worked out once, however often later steps use them.

    The optimiser copies an expression into each of its uses, but not across an explode.
    """
    packed = F.explode(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))
    return rows.select("*", packed.alias("_made")).select(*rows.columns, "_made.*")


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the licence notices of each whole text.

    New columns: `n_words`; `places`, the first words of all phrases of PHRASES, sorted;
    `base_labels` and `labels`, the sorted labels of those phrases and of all notices; `score`, the
    best share of a notice's words found in place, from 0 to 1. Words are counted from 0. Null and
    empty texts have no words and no labels. Input columns named like the new ones are replaced.
    """
    notices = PHRASES + NOTICES
    frequency = document_frequency(docs, text, {w for n in notices for w in n.key.split()})
    rare = {min(n.key.split(), key=lambda w: (frequency[w], w)) for n in notices}
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = docs.drop(*[c for c in ("n_words", "places", "base_labels", "labels", "score") if c != text])
    # only texts that hold one of the rare words are looked at word by word
    cut = _once(kept, {"_all": _split(whole), "_some": whole.rlike(_any_word(rare))})
    words = F.when(F.col("_some"), F.col("_all")).otherwise(F.array().cast("array<string>"))
    found = cut.withColumn("n_words", F.size("_all").cast("long")).withColumn("_words", words).drop("_all", "_some")
    names = [f"_places{i}" for i in range(len(notices))]
    found = _once(found, {name: _places(n, F.col("_words"), frequency) for name, n in zip(names, notices, strict=True)})

    def labels(some: list[tuple[str, Notice]]) -> Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(F.size(name) > 0, n.label) for name, n in some]))))

    every = list(zip(names, notices, strict=True))
    return found.withColumns(
        {
            "places": F.array_sort(F.concat(*names[: len(PHRASES)])).cast("array<long>"),
            "base_labels": labels(every[: len(PHRASES)]),
            "labels": labels(every),
            "score": F.greatest(*[_likeness(n, F.col("_words"), F.col(name)) for name, n in every]),
        }
    ).drop("_words", *names)


def licence_report(docs: DataFrame) -> DataFrame:
    """One row per document: words, phrase places, labels and score."""
    return scan_licences(docs.select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.concat_ws(",", "base_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )
