"""Finding license notices by diagonal voting.

Every run of three words is looked up among those of known notices. A hit votes for the place where
the notice would begin: the hit's place in the text less its place in the notice, a diagonal in the
grid of both. Where a text repeats a notice word for word, all votes fall on one diagonal. An added or
missing word moves the rest to the next diagonal, so neighbouring diagonals are merged. A place counts
once enough of the notice's runs are there. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.operators.joins import bounded_broadcast

RUN = 3
# Words by which neighbouring diagonals of one place may differ.
SHIFT = 3
# Share of a notice's runs that its places hold at least.
LEAST_SHARE = 0.6

# What lies between words: all of ASCII but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a license; they count only word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening sentences of license texts and of the notices that go with them, which may be altered.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "Licensed under the GNU General Public License, version 3": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4",
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4",
}


def words_of(text: Column) -> Column:
    """The words of a text in lower case; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), GAP), "")


def _runs(words: Column) -> Column:
    """Every RUN words in a row; null if there are fewer."""
    last = F.size(words) - RUN
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda at: F.array(*[F.get(words, at + i) for i in range(RUN)])))


def notice_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every run of every phrase and notice, with its hash. Each text needs RUN words at least."""
    texts = [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in notices.items()]
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "notice int, text string, label string, exact boolean")
    split = known.withColumn("each", _runs(words_of(F.col("text"))))
    short = split.where("each is null").first()
    if short:
        raise ValueError(f"a notice needs {RUN} words at least: {short.text!r}")
    runs = split.select("notice", "label", "exact", F.size("each").alias("runs"), F.posexplode("each").alias("known_at", "known_run"))
    return runs.withColumn("hash", F.xxhash64("known_run"))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_words, and ``places``, an array of label, exact (a phrase, not a
    notice), first_word, last_word (from 0) and share of the runs found. Texts are read whole. A null or
    empty text has no words and no places; repeated rows and null ids are documents of their own."""
    known = bounded_broadcast(notice_runs(docs.sparkSession, phrases, notices))
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words_of(F.col(text_column)).alias("words"))
    counted = words.select("row", "id", F.size("words").cast("long").alias("n_words"), _runs(F.col("words")).alias("each"))
    runs = counted.select("row", "id", "n_words", F.posexplode_outer("each").alias("at", "run")).withColumn("hash", F.xxhash64("run"))
    # Equal hashes are confirmed word by word. Runs that are in no notice become one row per document.
    same = F.col("known_run") == F.col("run")
    hits = runs.join(known, "hash", "left").select("row", "id", "n_words", "at", F.when(same, F.struct("notice", "label", "exact", "runs", "known_at")).alias("hit"))
    votes = hits.groupBy("row", "id", "n_words", "hit", (F.col("at") - F.col("hit.known_at")).alias("diagonal")).agg(F.min("at").alias("at")).select("*", "hit.*")
    in_order = Window.partitionBy("row").orderBy("notice", "diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(in_order)
    apart = (F.lag("notice").over(in_order) != F.col("notice")) | (step > F.when(F.col("exact"), 0).otherwise(SHIFT))
    merged = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("place", F.sum("apart").over(in_order))
        .groupBy("row", "id", "n_words", "place", "label", "exact", "runs")
        .agg(F.size(F.collect_set("known_at")).alias("known"), F.min("at").alias("first_word"), (F.max("at") + RUN - 1).alias("last_word"))
    )
    share = F.col("known") / F.col("runs")
    found = F.col("label").isNotNull() & (share >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE))
    place = F.struct("label", "exact", F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"), share.alias("share"))
    return merged.groupBy("row", "id", "n_words").agg(F.collect_list(F.when(found, place)).alias("places")).select(F.col("id").alias(id_column), "n_words", "places")
