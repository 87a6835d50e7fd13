"""Finds license notices in documents by diagonal voting.

Texts and license templates are rows of words. Every run of three words of
every text is hashed and joined to the places that have it in a template.
Hits of one copied passage share an offset between text and template, its
diagonal; inserted or missing words shift it a little. Hits are counted per
diagonal, diagonals close to each other are merged into a span, and a span
counts if it holds enough of the template's runs.

The templates are few and fixed, so they are broadcast, and hits are counted
before anything is shuffled. Null texts count as empty; repeated rows get
equal results.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import text_slices, texts_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIX = np.uint64(0x9E3779B97F4A7C15)
RUN = 3
MAX_SHIFT = 3
MIN_SHARE = 0.7

# Words that name a license when "license" follows them.
NAMES = {("mit",): "mit", ("apache",): "apache", ("general", "public"): "gpl"}

# Short notices and opening passages of common licenses, by label.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            "by the Free Software Foundation"),
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
]


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def run_hashes(words: list[str]) -> np.ndarray:
    """A hash for every run of `RUN` words, by place."""
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    places = max(0, len(each) - RUN + 1)
    found = np.zeros(places, np.uint64)
    for k in range(RUN):
        found = found * MIX + each[k:k + places]
    return found.view(np.int64)


def named_places(words: list[str]) -> list[tuple[int, str]]:
    """(place, label) wherever a license is named outright."""
    found, at = [], -1
    for _ in range(words.count("license")):
        at = words.index("license", at + 1)
        for name, label in NAMES.items():
            start = at - len(name)
            if start >= 0 and tuple(words[start:at]) == name:
                found.append((start, label))
    return found


def license_spans(documents: DataFrame, key: Column, text_column: str = "text") -> DataFrame:
    """(key, template, label, first_word, end_word, share) for every verified span."""
    rows = [(number, label, len(hashes), place, run)
            for number, (label, text) in enumerate(TEMPLATES)
            for hashes in [run_hashes(words_of(text)).tolist()] for place, run in enumerate(hashes)]
    places = documents.sparkSession.createDataFrame(
        rows, "template int, label string, runs_in_all int, there int, run long")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            found = [run_hashes(words_of(x)) for x in texts_of(batch.column(0))]
            sizes = np.array([len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(1).to_numpy(), sizes)), pa.array(np.concatenate(found)),
                 pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]))], names=["key", "run", "at"])

    hits = documents.select(text_column, key.alias("key")).mapInArrow(hashed, "key long, run long, at int").join(
        F.broadcast(places), "run")
    diagonals = hits.withColumn("diagonal", F.col("at") - F.col("there")).groupBy(
        "key", "template", "label", "runs_in_all", "diagonal").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("there").alias("places"))
    order = Window.partitionBy("key", "template").orderBy("diagonal")
    near = F.col("diagonal") - F.lag("diagonal").over(order) <= MAX_SHIFT
    spans = diagonals.withColumn("new", F.when(near, 0).otherwise(1)).withColumn("span", F.sum("new").over(order))
    share = F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("runs_in_all")
    return spans.groupBy("key", "template", "span").agg(
        F.first("label").alias("label"), F.min("first").cast("long").alias("first_word"),
        (F.max("last") + RUN).cast("long").alias("end_word"), share.alias("share")).where(
        F.col("share") >= MIN_SHARE).drop("span")


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: where licenses are named, the labels of names and of copied notices, and a score.

    The score is 1 where a license is named, else the largest share of a
    notice that the text holds, else 0.
    """
    key = F.xxhash64(id_column, text_column)
    found = license_spans(documents, key, text_column).groupBy("key").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))
    kind = dict(documents.dtypes)[id_column]

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = [words_of(x) for x in texts_of(batch.column(0))]
            places = [named_places(x) for x in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([len(x) for x in words], pa.int64()),
                 pa.array([len(x) for x in places], pa.int64()),
                 *(pa.array([pick(x)[0] if x else None for x in places], pa.int64()) for pick in (min, max)),
                 pa.array([sorted({label for _, label in x}) for x in places], pa.list_(pa.string()))],
                names=["id", "key", "n_words", "n_base", "first_word", "last_word", "base"])

    rows = documents.select(text_column, F.col(id_column).alias("id"), key.alias("key")).mapInArrow(
        named, f"id {kind}, key long, n_words long, n_base long, first_word long, last_word long, base array<string>")
    return rows.join(found, "key", "left").select(
        F.col("id").alias(id_column), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))), ",").alias(
            "labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
