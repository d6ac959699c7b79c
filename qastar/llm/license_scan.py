"""Licence scan: a paragraph classifier whose findings a template comparison confirms.

A logistic regression over hashed words and word pairs gives every paragraph a
licence family or the unknown class. It learns the families from their notices
and from windows of them, and the unknown class from ordinary paragraphs of the
corpus. A second, one-dimensional fit on examples the first has not seen turns
its margin against the unknown class into a calibrated probability. A family is
reported only if the paragraph also shares most of its word pairs with one of
the family's notices. Everything runs as DataFrame and Spark ML operations.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Customary notices by licence family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License. See LICENSE in the project root for license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Distributed under the GNU GPL version 2 or later.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License, version 3.",
    ],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0 1.0).",
    ],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved. Unauthorized copying is prohibited."],
}
FEATURES = 1 << 14
#: Most corpus paragraphs that the unknown class is learned from.
UNKNOWN_ROWS = 5_000
#: Share of a paragraph's or a notice's word pairs, whichever has fewer, that must agree.
CONFIRMED = 0.6
# Words that keep a paragraph from being an example of the unknown class.
_LEGAL = r"(?i)licen[sc]|copyright|rights reserved|public domain|permission|redistribut"


def add_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Adds the lower-case words, the word pairs and their hashed features."""
    words = F.array_remove(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+"), "")
    df = NGram(n=2, inputCol="__words", outputCol="__pairs").transform(df.withColumn("__words", words))
    df = df.withColumn("__terms", F.concat("__words", "__pairs"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="__terms", outputCol="features")
    return hashing.transform(df).drop("__terms")


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, paragraph, body) of every line with text; paragraphs count from 0."""
    return docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.posexplode(F.split(F.col(f"`{text_col}`").cast("string"), "\n")).alias("paragraph", "body"),
    ).where(F.trim("body") != "")


def _examples(spark: SparkSession) -> DataFrame:
    """(body, label, fold): each notice, and windows of seven or more of its words."""
    rows = []
    for label, notices in enumerate(NOTICES.values(), 1):
        for notice in notices:
            words = notice.split()
            for size in {len(words), *range(7, len(words), 5)}:
                rows += [(" ".join(words[i:i + size]), float(label), (i + size) % 4)
                         for i in range(0, len(words) - size + 1, 2)]
            rows += [(notice, float(label), fold) for fold in range(4)] * 5
    return spark.createDataFrame(rows, "body string, label double, fold int")


def _margin(probability: Column) -> Column:
    """Log odds against the unknown class, which is class 0."""
    unknown = F.greatest(F.least(vector_to_array(probability)[0], F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log((1 - unknown) / unknown)


def fit(lines: DataFrame):
    """The classifier, and (slope, shift) of the calibration; ``lines`` has a ``body``."""
    spark = lines.sparkSession
    ordinary = (
        lines.where(~F.col("body").rlike(_LEGAL)).select("body").limit(UNKNOWN_ROWS)
        .select("body", F.lit(0.0).alias("label"), F.pmod(F.hash("body"), F.lit(4)).alias("fold"))
    )
    prose = spark.createDataFrame(
        [("She renewed her driving licence at the office in town.", 0.0, 0),
         ("The terms of the agreement were discussed by the public.", 0.0, 1),
         ("You can find more information in the general documentation.", 0.0, 2)],
        "body string, label double, fold int",
    )
    # At most UNKNOWN_ROWS paragraphs and the notices: read once, then kept.
    chosen = _examples(spark).union(ordinary).union(prose).coalesce(2)
    examples = add_terms(chosen, "body").select("features", "label", "fold").persist()
    learner = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=30)
    model = learner.fit(examples.where("fold != 0"))
    unseen = model.transform(examples.where("fold = 0")).select(
        array_to_vector(F.array(_margin(F.col("probability")))).alias("features"),
        (F.col("label") > 0).cast("double").alias("label"),
    )
    calibration = LogisticRegression(regParam=1e-3, maxIter=30).fit(unseen)
    examples.unpersist()
    return model, (float(calibration.coefficients[0]), float(calibration.intercept))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, paragraph, family, probability, similarity, body) of every licence paragraph.

    A paragraph that reads like a licence but matches no notice of its family
    has family ``unknown``; ordinary paragraphs give no row, nor do NULL and
    empty texts. Repeated rows are reported each time. Nothing is shuffled.
    """
    lines = paragraphs(docs, id_col, text_col)
    model, (slope, shift) = fit(lines)
    # The calibrated probability reaches one half at this probability of the unknown
    # class. The filter names it once, so that each paragraph is scored once.
    most_unknown = 1 / (1 + math.exp(-shift / slope))
    found = model.transform(add_terms(lines, "body")).where(
        vector_to_array("probability")[0] <= most_unknown
    ).withColumn(
        "probability", 1 / (1 + F.exp(-(slope * _margin(F.col("probability")) + shift)))
    )
    raw = F.slice(vector_to_array("rawPrediction"), 2, len(NOTICES))
    found = found.withColumn("label", F.array_position(raw, F.array_max(raw)).cast("int"))
    return found.join(F.broadcast(_templates(docs.sparkSession)), "label").select(
        "doc_id", "paragraph", "body", "family", "probability", _similarity().alias("similarity")
    ).select(
        "doc_id", "paragraph",
        F.when(F.col("similarity") >= CONFIRMED, F.col("family")).otherwise(UNKNOWN).alias("family"),
        "probability", "similarity", "body",
    )


def _templates(spark: SparkSession) -> DataFrame:
    """(label, family, templates): the word pairs of each family's notices."""
    rows = [(n, family, notice) for n, (family, notices) in enumerate(NOTICES.items(), 1)
            for notice in notices]
    notices = add_terms(spark.createDataFrame(rows, "label int, family string, body string"), "body")
    return notices.groupBy("label", "family").agg(
        F.collect_list(F.array_distinct("__pairs")).alias("templates")
    )


def _similarity() -> Column:
    pairs = F.array_distinct("__pairs")
    shared = F.transform(
        "templates",
        lambda t: F.size(F.array_intersect(pairs, t)) / F.greatest(F.least(F.size(pairs), F.size(t)), F.lit(1)),
    )
    return F.array_max(shared)
