"""Licence detection with a positional index of rare words.

Licence notices are templates.  The index holds one word of each template, the rarest of its
key phrase by document frequency in the corpus, with its position.  Every place in a file
where such a word stands gives one placement of the template; a placement counts if the
template's key phrase stands where it must.  Where that phrase does not name a licence, most
of the template's other words must stand in place too, as its words occur in any text.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.session import run_dir

# Phrases that name a licence outright.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Notices by label, and the phrase within each that has to be there.
TEMPLATES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl", "licensed under the gnu general public license", "gnu general public license"),
    ("gpl-3", "gnu general public license version 3", "public license version 3"),
    ("gpl-2", "gnu general public license version 2", "public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "modify and or distribute this software"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]
# Key phrases with one of these name a licence, whatever stands around them.
NAMES = ("license", "cc by")
# Share of the words in place that a template with any other key phrase needs.
LEAST_IN_PLACE = 0.6
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The lower-cased words of a text, in order."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def places(words: Column, phrase: str) -> Column:
    """Word positions from 0 at which ``phrase`` stands."""
    parts = phrase.split()
    last = F.size(words) - len(parts)

    def stands(i: Column) -> Column:
        test = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], start=1):
            test &= F.get(words, i + k) == part
        return test

    return F.when(last >= 0, F.filter(F.sequence(F.lit(0), last), stands)).otherwise(F.array().cast("array<int>"))


def template_placements(files: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """(row, labels, score) for every row of ``files`` (row, words) that holds a template.

    score is the largest share of a template's words that stand in place.
    """
    index = []
    for label, notice, phrase in TEMPLATES:
        text, key = notice.split(), phrase.split()
        start = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
        # A placement needs its whole key phrase, so one word of the phrase finds them all.
        place = min(range(start, start + len(key)), key=lambda i: (frequency.get(text[i], 0), text[i]))
        least = 0.0 if any(name in phrase for name in NAMES) else LEAST_IN_PLACE
        index.append((text[place], label, text, place, start, key, least))
    anchors = sorted({entry[0] for entry in index})
    before, after = max(entry[3] for entry in index), max(len(entry[2]) - entry[3] for entry in index)
    index = F.broadcast(files.sparkSession.createDataFrame(
        index, "word string, label string, text array<string>, place int, start int, phrase array<string>, least double"))
    # Each hit takes along the words around it; those outside the file are NULL.
    at = F.filter(F.transform("words", lambda w, i: F.when(w.isin(anchors), i)), lambda i: i.isNotNull())
    near = F.transform(at, lambda i: F.transform(F.sequence(F.lit(-before), F.lit(after)), lambda k: F.get("words", i + k)))
    placed = files.select("row", F.explode(near).alias("near")).withColumn("word", F.get("near", F.lit(before))).join(index, "word")
    shift = F.lit(before) - F.col("place")
    here = F.transform("phrase", lambda _, k: F.get("near", shift + F.col("start") + k))
    in_place = F.size(F.filter(F.transform("text", lambda w, k: F.get("near", shift + k) == w), lambda same: same)) / F.size("text")
    return (placed.filter((here == F.col("phrase")) & (in_place >= F.col("least"))).select("row", "label", in_place.alias("score"))
            .groupBy("row").agg(F.collect_set("label").alias("labels"), F.max("score").alias("score")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels and score.

    NULL and empty texts have no words and no labels; repeated rows each get their result;
    an empty table gives none; other columns are left out.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "licenses")
    terms = sorted({w for _, text, _ in TEMPLATES for w in text.split()} | {w for p in PHRASES for w in p.split()})
    needed = [p.split() for p in [*PHRASES, *(p for _, _, p in TEMPLATES)]]
    # Words are only listed for texts that hold all words of some phrase.  Lower-casing by
    # Unicode may add such texts but loses none.
    present = F.array_intersect(F.split(F.lower("text"), BETWEEN_WORDS), F.array(*map(F.lit, terms)))
    likely = F.lit(False)
    for parts in needed:
        likely |= F.size(F.array_intersect("present", F.array(*map(F.lit, parts)))) == len(set(parts))
    scanned = (docs.select("doc_id", "text", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"), present.alias("present"))
               .select("doc_id", F.monotonically_increasing_id().alias("row"), "n_words", "present", F.when(likely, words_of(F.col("text"))).alias("words")))
    scanned.write.parquet(f"{path}/scanned")
    scanned = spark.read.parquet(f"{path}/scanned")
    frequency = dict(scanned.select(F.explode("present").alias("word")).groupBy("word").count().collect())
    files = scanned.filter("words IS NOT NULL")
    base = files.select("row", *(places(F.col("words"), p).alias(f"places_{i}") for i, p in enumerate(PHRASES)))
    every = F.concat(*(f"places_{i}" for i in range(len(PHRASES))))
    named = F.array_compact(F.array(*(F.when(F.size(f"places_{i}") > 0, label) for i, label in enumerate(PHRASES.values()))))
    base = base.select("row", F.size(every).cast("long").alias("n_base"), F.array_min(every).cast("long").alias("first_word"),
                       F.array_max(every).cast("long").alias("last_word"), named.alias("base"))
    added = template_placements(files.select("row", "words"), frequency)
    none = F.array().cast("array<string>")
    labels = F.array_sort(F.array_union(F.coalesce("base", none), F.coalesce("labels", none)))
    return (scanned.select("doc_id", "row", "n_words").join(base.join(added, "row", "left"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
                    F.concat_ws(",", F.array_sort(F.array_distinct(F.coalesce("base", none)))).alias("base_labels"),
                    F.concat_ws(",", labels).alias("labels"),
                    F.greatest(F.coalesce("score", F.lit(0.0)), F.when(F.col("n_base") > 0, 1.0).otherwise(0.0)).alias("score")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
