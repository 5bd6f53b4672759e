"""Licence notices in documents, found through a positional index of rare licence words.

The notices of known licences are indexed by word and position. How rare each of their
words is, is counted over all documents. The rarest words of every notice are looked up in each
document; where several of them stand at the same distance from each other as in a
notice, the notice is there if all phrases it can't lack, such as its version, stand at
their very places, and no word follows that makes it another licence.

Words are runs of digits, letters and characters outside ASCII, in lower case, numbered
from 0. A null text has none. Everything runs in Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices as licences word them: label, notice, and the phrases it can't lack.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     ["hereby granted free of charge"]),
    ("apache-2", "licensed under the apache license version 2 0", ["apache license version 2"]),
    ("gpl-3", "licensed under the gnu general public license version 3", ["gnu general public license version 3"]),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3",
     ["gnu general public license", "either version 3"]),
    ("gpl-2", "licensed under the gnu general public license version 2", ["gnu general public license version 2"]),
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2",
     ["gnu general public license", "either version 2"]),
    ("gpl-2", "gnu general public license as published by the free software foundation version 2",
     ["gnu general public license", "foundation version 2"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     ["redistribution and use in source and binary forms"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    *[(label, f"creative commons {name} 4 0 international license", [f"creative commons {name}"]) for label, name in [
        ("cc-by", "attribution"),
        ("cc-by-nc", "attribution noncommercial"),
        ("cc-by-sa", "attribution sharealike"),
        ("cc-by-sa", "attribution share alike"),
        ("cc-by-nd", "attribution noderivatives"),
        ("cc-by-nc-sa", "attribution noncommercial sharealike"),
        ("cc-by-nc-nd", "attribution noncommercial noderivatives"),
    ]],
]
#: Words that make another licence of a Creative Commons name when they follow it.
VARIANTS = ["noncommercial", "non", "sharealike", "share", "noderivatives", "noderivs", "no"]
TELLING = ("license", "nc")  # every phrase has one of these words
RAREST = 4  # words by which each notice is looked up


def words_of(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def stands_at(words: Column, place: Column, phrase: str) -> Column:
    """Whether the phrase's words stand from this place on."""
    return reduce(Column.__and__, [F.coalesce(F.get(words, place + i) == word, F.lit(False))
                                   for i, word in enumerate(phrase.split())])


def place_in(notice: str, phrase: str) -> int:
    """The word of the notice at which the phrase starts."""
    return f" {notice} ".partition(f" {phrase} ")[0].count(" ")


def postings(docs: DataFrame) -> DataFrame:
    """The index: word, notice, at (its place in the notice) and idf."""
    vocabulary = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
    seen = docs.select(F.explode(F.array_intersect(words_of("text"), F.array(*map(F.lit, vocabulary)))).alias("word"))
    seen = seen.groupBy("word").agg(F.count("*").alias("n"))
    rows = [(word, number, at) for number, (_, notice, _) in enumerate(NOTICES) for at, word in enumerate(notice.split())]
    index = docs.sparkSession.createDataFrame(rows, "word string, notice int, at int").join(seen, "word", "left")
    n_docs = docs.count()
    return index.select("word", "notice", "at", F.log((n_docs + 1) / F.coalesce("n", F.lit(1))).alias("idf"))


def found_notices(docs: DataFrame) -> DataFrame:
    """Notices in documents (doc, text): doc, label and score, the share of the notice's word weight found."""
    index = [r.asDict() for r in postings(docs).collect()]  # one row for each word of each notice
    spark = docs.sparkSession
    idf = {r["word"]: r["idf"] for r in index}
    total = {n: sum(r["idf"] for r in index if r["notice"] == n) for n in {r["notice"] for r in index}}

    def rarest_of(text: str, n: int) -> list[str]:
        return sorted({*text.split()}, key=lambda w: (-idf[w], w))[:n]

    # two words of the phrases are always there
    rarest = {w for _, notice, phrases in NOTICES for w in rarest_of(notice, RAREST) + rarest_of(" ".join(phrases), 2)}
    rare = F.array(*map(F.lit, sorted(rarest)))
    words = F.col("words")
    docs = docs.select("doc", words_of("text").alias("words")).withColumn("rare", F.array_intersect("words", rare)).where(F.size("rare") > 1)
    hits = docs.select("doc", "rare", F.posexplode("words").alias("place", "word")).where(
        F.array_contains("rare", F.col("word")))
    hits = hits.select("doc", "place", "word")
    table = spark.createDataFrame([(r["word"], r["notice"], r["at"], r["idf"]) for r in index],
                                  "word string, notice int, at int, idf double")
    aligned = hits.join(F.broadcast(table), "word").groupBy("doc", "notice", (F.col("place") - F.col("at")).alias("start"))
    aligned = aligned.agg(F.sum("idf").alias("weight"), F.count("*").alias("n")).where("n > 1")
    starts = aligned.groupBy("doc").agg(F.collect_list(F.struct("notice", "start", "weight")).alias("starts"))
    checked = docs.join(starts, "doc").select("words", "doc", F.explode("starts").alias("it"))
    verdict = F.lit(False)
    label, weight = F.lit(None).cast("string"), F.lit(1.0)
    for number, (name, notice, phrases) in enumerate(NOTICES):
        here, start = F.col("it.notice") == number, F.col("it.start")
        stands = reduce(Column.__and__, [stands_at(words, start + place_in(notice, phrase), phrase) for phrase in phrases])
        if notice.startswith("creative commons"):
            stands &= ~F.coalesce(F.get(words, start + len(phrases[0].split())).isin(VARIANTS), F.lit(False))
        verdict = F.when(here, stands).otherwise(verdict)
        label, weight = F.when(here, name).otherwise(label), F.when(here, total[number]).otherwise(weight)
    return checked.where(verdict).select("doc", label.alias("label"), F.least(
        F.lit(1.0), F.col("it.weight") / F.greatest(weight, F.lit(1e-9))).alias("score"))


def licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_words, n_base, first_word, last_word, base_labels, labels, score.

    The first five are of PHRASES; ``labels`` adds those of notices. Labels are distinct,
    sorted and joined by commas. ``score`` is 1 for a phrase and else the best notice's share.
    """
    docs = docs.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("doc"), F.col(text).alias("text"))
    notices = found_notices(docs.select("doc", "text")).groupBy("doc").agg(
        F.collect_set("label").alias("more"), F.max("score").alias("score"))
    words = F.col("words")
    all_words = docs.select("id", "doc", words_of("text").alias("words"))

    def label_at(word: Column, i: Column) -> Column:
        return reduce(lambda rest, it: F.when(stands_at(words, i, it[0]), F.struct(i.alias("at"), F.lit(it[1]).alias("label")))
                      .otherwise(rest), PHRASES.items(), F.lit(None).cast("struct<at: int, label: string>"))

    hits = F.filter(F.transform("words", label_at), lambda x: x.isNotNull())
    none = F.array().cast("array<struct<at: int, label: string>>")
    base = all_words.select("id", "doc", F.size("words").cast("long").alias("n_words"),
                            F.when(F.arrays_overlap("words", F.array(*map(F.lit, TELLING))), hits).otherwise(none).alias("hits"))
    labels = F.array_distinct(F.col("hits.label"))
    return base.join(notices, "doc", "left").select(
        F.col("id").alias(key), "n_words", F.size("hits").cast("long").alias("n_base"),
        F.array_min("hits.at").cast("long").alias("first_word"), F.array_max("hits.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("hits") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))
