"""Find licence notices: a trained paragraph classifier, confirmed against notice templates.

A paragraph is a line, or a line and the words after it where a notice begins
that is wrapped over several lines. Paragraphs that hold a licence word are classified by sparse logistic
regression over word n-grams into licence families or none. A family counts
only above a probability that hardly any calibration paragraph without a licence
reaches. The paragraph is then compared with that family's templates, which
confirms the prediction. Everything runs in DataFrame and MLlib operations.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import whole_text

#: Standard short notices by licence family.
TEMPLATES = {
    "agpl": ["This program is licensed under the GNU Affero General Public License version 3",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org",
               "This project is released under the Apache License 2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license", "Released under the BSD 3-Clause License"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0"],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Licensed under the GPL version 2 or later"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Released under the ISC License"],
    "lgpl": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "Licensed under the LGPL version 2.1"],
    "mit": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the MPL 2.0"],
    "public-domain": ["This is free and unencumbered software released into the public domain", "To the extent possible under law, the author has waived all copyright. Licensed under CC0 1.0"],
}
#: Sentences that hold licence words but no licence.
OTHERS = ["A driving licence is required for this post", "The city issued a fishing license to every applicant", "She is a licensed engineer",
          "The permission of the owner is needed", "Copyright law was reformed that year", "The bar lost its licence to sell alcohol",
          "The public domain is discussed in chapter two", "Their license was revoked by the court", "He granted permission to enter",
          "The licence fee rose by four percent", "Modern copyright protects authors for decades", "Redistribution of wealth is debated"]
#: A paragraph without any of these, in lower case, holds too few word pairs of any template to be confirmed.
LICENCE_WORD = (r"licen[cs]|permission|redistribut|domain|copyright|gpl|gnu|apache|creative|unencumbered|software|source"
                r"|hereby|modif|binary|compliance|obtain|mozilla|waived"
                r"|(?<![\p{L}\p{N}])(?:cc|mpl|mit|bsd|isc)(?![\p{L}\p{N}])")

NONE = "none"
FEATURES = 1 << 14
#: Corpus paragraphs drawn to teach what is no licence; about this many.
CORPUS_PARAGRAPHS = 4000
#: Share of paragraphs without a licence that may pass for one, before they are compared with templates.
FALSE_SHARE = 1e-4
#: Share of a template's word pairs that a paragraph must hold.
SIMILARITY = 0.7
#: Words of the longest template: a wrapped notice ends within as many after its first line.
REACH = max(len(re.findall(r"[^\W_]+", t)) for ts in TEMPLATES.values() for t in ts)


def may_hold_licence(text: Column) -> Column:
    """Whether the text has a licence word."""
    return F.lower(text).rlike(LICENCE_WORD)


def words_of(text: Column) -> Column:
    """Lower-case words and numbers."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs_of(words: Column) -> Column:
    """Distinct neighbouring words, with the ends of the text as words."""
    ends = F.concat(F.array(F.lit("^")), words), F.concat(words, F.array(F.lit("$")))
    return F.array_distinct(F.zip_with(*ends, lambda a, b: F.concat_ws(" ", a, b)))


def with_grams(df: DataFrame) -> DataFrame:
    """Add ``words`` and ``grams``, the single words and pairs that the classifier reads."""
    words = df.withColumn("words", words_of(F.col("paragraph")))
    return words.withColumn("grams", F.array_union("words", pairs_of(F.col("words"))))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` (from 0) and ``paragraph`` for every line of every text."""
    return docs.select("doc_id", F.posexplode(F.split(whole_text(), r"\n")).alias("place", "paragraph"))


def template_pairs(spark: SparkSession) -> DataFrame:
    """Each template's distinct word pairs: ``template``, its ``length`` in words, ``least`` pairs that confirm it, ``pair``."""
    rows = []
    for i, text in enumerate(t for ts in TEMPLATES.values() for t in ts):
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = dict.fromkeys(zip(words, words[1:], strict=False))
        rows += [F.struct(F.lit(i).alias("template"), F.lit(len(words)).alias("length"), F.lit(SIMILARITY * len(pairs)).alias("least"),
                          F.lit(" ".join(pair)).alias("pair")) for pair in pairs]
    return spark.range(1).select(F.inline(F.array(*rows)))


def words_by_line(text: Column) -> Column:
    """All words with the number of their ``line``. A blank line has one empty word."""
    def of_line(line: Column, i: Column) -> Column:
        words = words_of(line)
        return F.transform(F.when(F.size(words) > 0, words).otherwise(F.array(F.lit(""))), lambda w: F.struct(w.alias("word"), i.alias("line")))
    return F.flatten(F.transform(F.split(text, r"\n"), of_line))


def wrapped_notices(texts: DataFrame) -> DataFrame:
    """``text_id``, ``place`` and ``run``, the words of each notice that begins in a line and goes on in later ones.

    The texts' word pairs are joined with those of the templates, so the work
    follows the matches. A notice begins at the match after which most of a
    template lies within its length, and less from the next match on. It ends at a blank line.
    """
    words = texts.select("text_id", words_by_line(F.col("text")).alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, 1 << 30), lambda a, b: F.struct(
        F.concat_ws(" ", a["word"], b["word"]).alias("pair"), a["line"].alias("place")))
    hits = words.select("text_id", F.posexplode(pairs).alias("at", "hit")).select("text_id", "at", "hit.*") \
        .join(F.broadcast(template_pairs(texts.sparkSession)), "pair")
    of_text = Window.partitionBy("text_id", "template")
    hits = hits.withColumn("held", F.size(F.collect_set("pair").over(of_text))).filter(F.col("held") >= F.col("least"))
    # Places in thousandths of the template's length, so that one frame fits all templates.
    hits = hits.withColumn("mark", (F.col("at") * 1000 / F.col("length")).cast("long"))
    ahead = F.size(F.collect_set("pair").over(of_text.orderBy("mark").rangeBetween(0, 1000)))
    own = F.size(F.collect_set("pair").over(Window.partitionBy("text_id", "template", "place").orderBy("mark").rangeBetween(0, 1000)))
    in_order = of_text.orderBy("at")
    hits = hits.withColumn("ahead", ahead).withColumn("own", own) \
        .withColumn("later", F.coalesce(F.lead("ahead").over(in_order), F.lit(0))) \
        .withColumn("earlier", F.coalesce(F.lag("ahead").over(in_order), F.lit(0)))
    begins = hits.filter("ahead >= least and own < least and later < ahead and earlier <= ahead") \
        .groupBy("text_id", "place").agg(F.min("at").alias("at"))
    run = F.array_join(F.transform(F.slice("words", F.col("at") + 1, REACH), lambda w: w["word"]), " ")
    return begins.join(words, "text_id").select("text_id", "place", F.split(run, "  ")[0].alias("run"))


def joined_paragraphs(docs: DataFrame) -> DataFrame:
    """``paragraphs`` of texts with a licence word; a line where a wrapped notice begins gives that notice instead."""
    texts = docs.filter(may_hold_licence(F.col("text"))).select("doc_id", "text") \
        .withColumn("text_id", F.monotonically_increasing_id()).checkpoint()
    lines = texts.select("text_id", "doc_id", F.posexplode(F.split("text", r"\n")).alias("place", "paragraph"))
    return lines.join(wrapped_notices(texts), ["text_id", "place"], "left") \
        .select("doc_id", "place", F.coalesce("run", "paragraph").alias("paragraph"))


def templates(spark: SparkSession) -> DataFrame:
    """``family`` and ``paragraph`` of each template, and the other sentences under no family."""
    rows = [F.struct(F.lit(f).alias("family"), F.lit(t).alias("paragraph")) for f, ts in (TEMPLATES | {NONE: OTHERS}).items() for t in ts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def fit(lines: DataFrame, share: float, plain: Column | None = None) -> tuple[PipelineModel, list[str], float]:
    """Fit the classifier on a ``share`` of ``lines``; give it with its classes and the least probability that counts.

    Of all corpus paragraphs, ``lines``, those count that are ``plain``, without a licence
    word (all, if not given). Only drawn ones are searched for words. Some, drawn by
    hash, stand alone as examples of none, and before and after each template as
    examples of its family. A third of all is kept back: the bound is the
    probability of any family that at most ``FALSE_SHARE`` of those exceed, and at least one half.
    """
    plain = F.lit(True) if plain is None else plain
    classes = [NONE, *TEMPLATES]
    notices = templates(lines.sparkSession)
    part = F.pmod(F.xxhash64("paragraph"), F.lit(3))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "place", "paragraph"), 11) / float(1 << 53)
    drawn = lines.filter((draw < share) & (part < 2) & plain).select(F.substring("paragraph", 1, 2000).alias("paragraph")).checkpoint()
    some = F.slice(F.split(F.min("paragraph"), " "), 1, 12)
    around = drawn.groupBy(F.pmod(F.xxhash64("paragraph"), F.lit(8)).alias("n")).agg(F.array_join(some, " ").alias("near"))
    wrapped = notices.join(F.broadcast(around)).select("family", F.explode(F.array(
        F.concat_ws(" ", "near", "paragraph"), F.concat_ws(" ", "paragraph", "near"))).alias("paragraph"))
    rows = notices.union(wrapped).union(drawn.select(F.lit(NONE), "paragraph"))
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")) - 1
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(family="multinomial", elasticNetParam=0.5, regParam=0.0005, maxIter=60),
    ]).fit(with_grams(rows).withColumn("label", label.cast("double")).repartition(4).checkpoint())
    highest = F.array_max(F.slice(vector_to_array("probability"), 2, len(TEMPLATES)))
    bound = model.transform(with_grams(lines.filter((part == 2) & plain).select("paragraph"))).agg(
        F.percentile_approx(highest, 1 - FALSE_SHARE, int(10 / FALSE_SHARE))).first()[0]
    return model, classes, max(0.5, bound or 0.0)


def find_licences(docs: DataFrame) -> DataFrame:
    """Every licence notice: ``doc_id``, ``place``, ``family``, ``probability``, ``similarity``, ``confirmed``.

    ``place`` is the number of the line in which the notice begins. ``family`` is the likeliest
    one; notices whose probability is too low, or that no template of the
    family matches, are given as unconfirmed. Of equally likely families the first
    in alphabetical order counts. Null and empty texts and empty tables have none;
    repeated rows give repeated notices.
    """
    lines = paragraphs(docs.select("doc_id", "text"))
    plain = (F.length("paragraph") > 0) & ~may_hold_licence(F.col("paragraph"))
    count = docs.agg(F.sum(F.length(whole_text()) - F.length(F.replace(whole_text(), F.lit("\n"), F.lit(""))) + 1)).first()[0]
    model, classes, bound = fit(lines, CORPUS_PARAGRAPHS / max(1, count or 0), plain)
    found = model.transform(with_grams(joined_paragraphs(docs).filter(may_hold_licence(F.col("paragraph")))))
    odds = vector_to_array("probability")
    best = F.array_max(F.slice(odds, 2, len(TEMPLATES)))
    named = found.select("doc_id", "place", pairs_of(F.col("words")).alias("pairs"), best.alias("probability"),
                         F.element_at(F.array(*map(F.lit, classes)), F.array_position(odds, best).cast("int")).alias("family"))
    inner = F.filter(pairs_of(words_of(F.col("paragraph"))), lambda x: ~x.startswith("^ ") & ~x.endswith(" $"))
    known = templates(docs.sparkSession).filter(F.col("family") != NONE).groupBy("family").agg(F.collect_list(inner).alias("known"))
    alike = F.array_max(F.transform("known", lambda t: F.size(F.array_intersect(t, "pairs")) / F.size(t)))
    return (named.join(F.broadcast(known), "family").withColumn("similarity", alike)
            .select("doc_id", "place", "family", "probability", "similarity",
                    ((F.col("probability") > bound) & (F.col("similarity") >= SIMILARITY)).alias("confirmed")))
