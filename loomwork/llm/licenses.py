"""Licence statements in texts, located by votes of word pairs for one alignment with a template."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.llm.words import alphanumeric_words, lower_ascii

#: Names of licences that count wherever their words stand together, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further names and the usual notices, of which a large part is enough.
NOTICES = [
    ("cc-by-nc", "cc by nc"),
    ("cc", "creative commons attribution"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
]


def scan_licenses(
    docs: DataFrame,
    names: dict[str, str] = NAMES,
    notices: list[tuple[str, str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_part: float = 0.6,
    shift: int = 4,
) -> DataFrame:
    """Find licence names and notices in whole texts.

    The hash of every pair of neighbouring words is joined with the templates' pairs.
    A match votes for its diagonal: the place where the template would start. Names and
    notices of up to three words need all pairs on one diagonal. For longer notices, diagonals at most
    ``shift`` words apart are merged, over ``2 * shift`` words at most, as inserted or missing words
    move the rest; ``least_part`` of the pairs must be found. Each vote is checked word by word.

    Returns one row per input row: the id, ``n_words``, ``places`` (sorted array of ``start``,
    counted in words from 0, ``length``, ``label``, ``part`` found and ``is_name``). Words are runs
    of ASCII letters, digits and characters outside ASCII, A-Z lower-cased. Null texts have
    none. Repeated rows each get their result; other columns are not read.
    """
    spark = docs.sparkSession
    templates = [(i, text.split(), label, i < len(names)) for i, (label, text) in enumerate([*((v, k) for k, v in names.items()), *notices])]
    pairs = spark.createDataFrame(
        [(i, at, f"{a} {b}", label, is_name, len(words)) for i, words, label, is_name in templates for at, (a, b) in enumerate(zip(words, words[1:]))],
        "template int, at int, pair string, label string, is_name boolean, size int",
    ).withColumn("pair_hash", F.xxhash64("pair"))

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", F.xxhash64("text").alias("version"), alphanumeric_words(lower_ascii(F.col("text"))).alias("words")
    )
    neighbours = F.transform(F.sequence(F.lit(0), F.size("words") - 2), lambda i: F.concat_ws(" ", F.get("words", i), F.get("words", i + 1)))
    key = ["id", "version", "template", "label", "is_name", "size"]
    votes = (
        own.where(F.size("words") > 1)
        .select("id", "version", F.posexplode(neighbours).alias("word", "found_pair"))
        .withColumn("pair_hash", F.xxhash64("found_pair"))
        .join(F.broadcast(pairs), "pair_hash")  # the constant templates above: a few hundred rows
        .where(F.col("found_pair") == F.col("pair"))
        .groupBy(*key, (F.col("word") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("found"))
    )
    exact = F.col("is_name") | (F.col("size") <= 3)
    along = Window.partitionBy("id", "version", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along)
    first = F.min("diagonal").over(Window.partitionBy("id", "version", "template", "run"))
    places = (
        votes.withColumn("new", F.when(exact | gap.isNull() | (gap > shift), 1).otherwise(0))
        .withColumn("run", F.sum("new").over(along))
        .withColumn("stretch", F.floor((F.col("diagonal") - first) / (2 * shift + 1)))  # long chains of neighbours are cut
        .groupBy(*key, "run", "stretch")
        .agg(
            F.min(F.col("diagonal") + F.array_min("found")).alias("start"),
            F.max(F.col("diagonal") + F.array_max("found") + 2).alias("end"),
            F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_found"),
        )
        .withColumn("part", F.col("n_found") / (F.col("size") - 1))
        .where(F.when(exact, F.col("part") == 1).otherwise(F.col("part") >= least_part))
        .groupBy("id", "version")
        .agg(F.array_sort(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length"), "label", "part", "is_name"))).alias("places"))
        .select(F.col("id").alias("found_id"), F.col("version").alias("found_version"), "places")
    )
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    none = F.array().cast("array<struct<start:int,length:int,label:string,part:double,is_name:boolean>>")
    return own.select("id", "version", F.size("words").cast("long").alias("n_words")).join(places, same, "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("places", none).alias("places")
    )
