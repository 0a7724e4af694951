"""Licence notices in documents, by a positional index of rare words.

Every wording of a notice has phrases that it must hold. The number of documents
that hold each word of these phrases gives its rarity. In a document, the places
of a phrase's rarest word are intersected with those of its other words. Around
each phrase found like this, the notice's other phrases and words are compared. So
rarity only decides where to look first, and every notice of a text is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that mark a licence wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices by label: wordings of the notice and the phrases that each must hold.
TEMPLATES = {
    "apache-2.0": [("licensed under the apache license version 2 0", ("apache license", "2 0")),
                   ("spdx license identifier apache 2 0", ("identifier apache 2 0",))],
    "mit": [("released under the mit license", ("mit license",)), ("the mit license mit copyright c", ("mit license mit",)),
            ("mit license copyright c", ("mit license copyright",)), ("spdx license identifier mit", ("identifier mit",)),
            ("mit license permission is hereby granted", ("mit license", "hereby granted"))],
    "mit-text": [("permission is hereby granted free of charge to any person obtaining a copy", ("hereby granted free of charge",))],
    "bsd": [("redistribution and use in source and binary forms with or without modification are permitted", ("source and binary forms",)),
            ("released under the bsd license", ("bsd license",)), ("spdx license identifier bsd 3 clause", ("identifier bsd",))],
    "gpl-2.0": [("terms of the gnu general public license as published by the free software foundation either version 2 of the license",
                 ("gnu general public license", "either version 2")),
                ("under the gnu general public license version 2", ("gnu general public license", "version 2")),
                ("spdx license identifier gpl 2 0", ("identifier gpl 2 0",))],
    "gpl-3.0": [("terms of the gnu general public license as published by the free software foundation either version 3 of the license",
                 ("gnu general public license", "either version 3")),
                ("this work is licensed under the gnu general public license version 3", ("gnu general public license", "version 3")),
                ("spdx license identifier gpl 3 0", ("identifier gpl 3 0",))],
    "agpl-3.0": [("under the terms of the gnu affero general public license", ("affero general public license",))],
    "lgpl": [("under the terms of the gnu lesser general public license", ("lesser general public license",)),
             ("spdx license identifier lgpl", ("identifier lgpl",))],
    "mpl-2.0": [("subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
                ("mozilla public license 2 0", ("mozilla public license",))],
    "cc-by-nc": [("cc by nc 4 0", ("cc by nc",)),
                 ("creative commons attribution noncommercial 4 0", ("creative commons attribution noncommercial",))],
    "cc-by-sa": [("cc by sa 4 0", ("cc by sa",)),
                 ("creative commons attribution sharealike 4 0", ("creative commons attribution sharealike",))],
    "public-domain": [("dedicated to the public domain under cc0", ("to the public domain",)), ("released into the public domain", ("into the public domain",)),
                      ("this work is in the public domain", ("is in the public domain",))],
}
NOTICES = [(label, *notice) for label, notices in TEMPLATES.items() for notice in notices]

_APART = "".join(chr(c) for c in [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_UPPER = "".join(map(chr, range(65, 91)))


def _quoted(words: list[str]) -> str:
    return f"array({', '.join(repr(w) for w in words)})"


def _words(text: Column) -> Column:
    cleaned = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER + _APART,
                          _UPPER.lower() + " " * len(_APART))
    return F.array_remove(F.split(cleaned, " "), "")


def _starts(phrase: str) -> str:
    """Places of ``words`` where a phrase begins, found from its first word."""
    first, *rest = phrase.split()
    there = " and ".join(f"get(words, i + {k + 1}) = '{w}'" for k, w in enumerate(rest))
    return (f"case when array_contains(words, '{rest[0]}') and array_contains(words, '{first}') then "
            f"filter(sequence(0, size(words) - 1), i -> words[i] = '{first}' and {there}) "
            f"else cast(array() as array<int>) end")


def _document_counts(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How many documents hold each word of the vocabulary; one row for each word."""
    held = docs.select(F.explode(F.expr(f"array_intersect(words, {_quoted(vocabulary)})")).alias("word"))
    return dict(map(tuple, held.groupBy("word").count().collect()))


def _anchor(phrases: tuple[str, ...], counts: dict[str, int]) -> tuple[str, int]:
    """The mandatory phrase of a notice that holds the rarest word, and the place of that word in it."""
    return min(((phrase, k) for phrase in phrases for k in range(len(phrase.split()))),
               key=lambda x: (counts.get(x[0].split()[x[1]], 0), x))


def _matches(notice: str, phrases: tuple[str, ...], counts: dict[str, int]) -> str:
    """Share of a notice's words in place at its best position, 0 where it isn't verified.

    At a verified position every mandatory phrase is there, and so is half of the notice
    as far as the document reaches: ``MIT license plate`` is no notice.
    """
    words, (phrase, at) = notice.split(), _anchor(phrases, counts)
    own = phrase.split()
    there = " and ".join(f"get(words, p.place + {k - at}) = '{w}'" for k, w in enumerate(own) if k != at)
    starts = f"transform(filter(places, p -> p.word = '{own[at]}' and {there}), p -> p.place - {at})"
    # All places where the notice could begin and hold the phrase.
    begins = f"sequence(q - {len(words) - len(own)}, q)"
    passage = f"concat(' ', array_join(slice(words, greatest(e, 0) + 1, {len(words)}), ' '), ' ')"
    verified = " and ".join(f"contains({passage}, ' {p} ')" for p in phrases)
    in_place = " + ".join(f"if(get(words, e + {k}) = '{w}', 1, 0)" for k, w in enumerate(words))
    inside = f"(least(e + {len(words)}, size(words)) - greatest(e, 0))"
    best = f"array_max(transform({begins}, e -> if(2 * ({in_place}) >= {inside} and {verified}, double({in_place}) / {len(words)}, 0d)))"
    return (f"case when exists(places, p -> p.word = '{own[at]}') then "
            f"coalesce(array_max(transform({starts}, q -> {best})), 0d) else 0d end")


def licence_scan(docs: DataFrame) -> DataFrame:
    """Find licence notices in every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of digits, letters and non-ASCII characters, A-Z lower-cased. Returns
    for each row ``doc_id``, ``n_words``, ``n_base`` (places of PHRASES),
    ``first_word`` and ``last_word`` (the first and last of these places, null
    without any), ``base_labels``, ``labels`` (with those of the templates found)
    and ``score`` (1 with a phrase, else the share of a found template's words in
    place, 0 without any). A null or empty text has no words and no labels.
    """
    worded = docs.select("doc_id", _words(F.col("text")).alias("words"))
    vocabulary = sorted({w for _, _, phrases in NOTICES for p in phrases for w in p.split()})
    counts = _document_counts(worded, vocabulary)
    rare = sorted({phrase.split()[at] for phrase, at in (_anchor(phrases, counts) for _, _, phrases in NOTICES)})
    places = (f"case when arrays_overlap(words, {_quoted(rare)}) then "
              f"filter(transform(words, (w, i) -> struct(w as word, i as place)), p -> p.word in "
              f"({', '.join(repr(w) for w in rare)})) else cast(array() as array<struct<word:string,place:int>>) end")
    base = worded.select("doc_id", "words", F.expr(places).alias("places"),
                         *[F.expr(_starts(p)).alias(label) for p, label in PHRASES.items()])
    found = base.select(
        "doc_id", F.size("words").alias("n_words"), F.concat(*[F.col(f"`{x}`") for x in PHRASES.values()]).alias("starts"),
        F.array_compact(F.array(*[F.when(F.size(f"`{x}`") > 0, F.lit(x)) for x in PHRASES.values()])).alias("own"),
        F.array(*[F.struct(F.lit(label).alias("label"), F.expr(_matches(notice, phrases, counts)).alias("share"))
                  for label, notice, phrases in NOTICES]).alias("templates"))
    more = F.expr("array_distinct(transform(filter(templates, t -> t.share > 0), t -> t.label))")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
        F.array_join(F.sort_array("own"), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("own", more)), ",").alias("labels"),
        F.when(F.size("own") > 0, 1.0).otherwise(
            F.array_max(F.transform("templates", lambda t: t["share"]))).alias("score"))


def licence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    return licence_scan(spark.read.parquet(f"{folder}/documents.parquet"))
