"""Licence notices in texts, found by votes for diagonals.

Every run of three words of every text is joined with the same runs of the known
notices. A match at word p of the text and word q of a notice votes for the
diagonal p - q, the place where that notice would start. Neighbouring diagonals
belong to one span in which words were added or left out. A span counts as the
notice if nearly all of the notice's words were matched on its diagonals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from calltopics.llm.words import sequence_hashes, word_hashes
from calltopics.shipping import ship_package

# Short names of licences. Only places with exactly these words are counted.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Notices that authors put into their works, and opening clauses of licences.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
_RUN = 3
# Words that may be added or missing between two parts of one span.
_SHIFT = 2
# A word is a run of letters A-Z, digits and bytes of other alphabets.
_WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()
# Stands behind the runs of every text, so that texts without a match stay.
_END = 0


def _runs(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words, and a hash for each run of three words."""
    words = word_hashes((text or b"").translate(_WORD_BYTES))
    runs = sequence_hashes(words, _RUN) if len(words) >= _RUN else words[:0]
    return len(words), runs.view(np.int64)


def _known_runs(phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> list[tuple]:
    rows = [(_END, None, None, None, None, None)]
    for number, (label, text) in enumerate([*phrases, *notices]):
        size, runs = _runs(text.encode())
        if size < _RUN:
            raise ValueError(f"a notice needs at least {_RUN} words: {text!r}")
        rows += [(run, at, number, label, size, number < len(phrases)) for at, run in enumerate(runs.tolist())]
    return rows


def _labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(found)), ",")


def find_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """The licences that each text of ``docs`` names.

    ``phrases`` and ``notices`` are (label, text) of at least three words; they
    are broadcast, so they should stay below some 100,000 words. Case and
    punctuation don't matter. A phrase counts wherever its words stand in the text;
    a notice may lack one word in ten.

    Returns for each row: its id, ``n_words``, ``n_phrases`` (places of phrases),
    ``first_word`` and ``last_word`` (the first and last such place, counted in
    words from 0; NULL if none), ``phrase_labels``, ``labels`` (with those of
    notices; both sorted and joined by commas) and ``score``, the largest share of
    any phrase or notice that was found in one span. A NULL or empty text has no
    words, no labels and score 0. Repeated rows and ids are rows of their own.
    """
    ship_package()
    spark = docs.sparkSession
    schema = T.StructType([
        T.StructField("row", T.LongType()),
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(T.LongType())),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                n_words, runs = _runs(text.as_py())
                runs = pa.ListArray.from_arrays(pa.array([0, len(runs) + 1], pa.int32()), pa.array(np.append(runs, _END)))
                ids = [batch.column(0).slice(i, 1), batch.column(1).slice(i, 1)]
                yield pa.record_batch([*ids, pa.array([n_words]), runs], names=schema.names)

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    runs = texts.mapInArrow(cut, schema).select("row", "id", "n_words", F.posexplode("runs").alias("place", "run"))
    known = spark.createDataFrame(
        _known_runs(phrases, notices), "run bigint, at int, notice int, label string, size int, is_phrase boolean"
    )
    text_keys, notice_keys = ["row", "id", "n_words"], ["notice", "label", "size", "is_phrase"]
    # At most one vote for each word of a notice meets on a diagonal.
    votes = (
        runs.join(F.broadcast(known), "run")
        .groupBy(*text_keys, *notice_keys, (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("at"))
    )
    whole = F.col("is_phrase") & (F.size("at") == F.col("size") - (_RUN - 1))
    side_by_side = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(side_by_side) > _SHIFT, F.lit(True))
    spans = (
        votes.withColumn("place", F.when(whole, F.col("diagonal")))
        .withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(side_by_side))
        .groupBy(*text_keys, *notice_keys, "span")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"),
            F.count("place").alias("places"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
    )
    matched = F.size(F.array_distinct(F.flatten(F.transform("at", lambda at: F.sequence(at, at + (_RUN - 1))))))
    found = spans.withColumn("matched", F.when(F.col("notice").isNotNull(), matched))
    is_notice = ~F.col("is_phrase") & (10 * (F.col("size") - F.col("matched")) <= F.col("size"))
    by_phrase, by_any = F.when(F.col("places") > 0, F.col("label")), F.when((F.col("places") > 0) | is_notice, F.col("label"))
    return found.groupBy(*text_keys).agg(
        F.sum("places").alias("n_phrases"),
        F.min("first").cast("bigint").alias("first_word"),
        F.max("last").cast("bigint").alias("last_word"),
        _labels(by_phrase).alias("phrase_labels"),
        _labels(by_any).alias("labels"),
        F.coalesce(F.max(F.col("matched") / F.col("size")), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", id_col)
