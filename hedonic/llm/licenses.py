"""License notices in documents, by votes for offsets between text and template.

Every run of three words of a document is joined to the places in the license
templates where the same run stands. A copy of a template gives many matches
with one difference between the two places, the diagonal; words that were
added or left out move the rest of the copy to a diagonal nearby. So matches
are counted by diagonal, neighbouring diagonals are put together, and what
covers enough of a template is a notice.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hedonic.llm.words import run_hashes, words_of

RUN = 3
SLACK = 4  # words by which neighbouring diagonals may differ


class Template(NamedTuple):
    """A text that stands for a license. A phrase has to occur word for word."""

    label: str
    text: str
    phrase: bool = False


TEMPLATES = (
    Template("mit", "under the MIT license", phrase=True),
    Template("apache-2", "Apache License, Version 2", phrase=True),
    Template("cc-by-nc", "CC BY-NC", phrase=True),
    Template("gpl", "licensed under the GNU General Public License"),
    Template("mpl-2", "subject to the terms of the Mozilla Public License, version 2.0"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                    "and associated documentation files, to deal in the Software without restriction"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    # The GNU licenses' notices differ in one word only, so their templates end soon after it.
    Template("gpl", "under the terms of the GNU General Public License"),
    Template("gpl", "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change"),
    Template("lgpl", "under the terms of the GNU Lesser General Public License"),
    Template("lgpl", "under the terms of the GNU Library General Public License"),
    Template("lgpl", "licensed under the GNU Lesser General Public License"),
    Template("lgpl", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3"),
    Template("lgpl", "the Lesser General Public License, applies to some specially designated software packages"),
    Template("agpl", "under the terms of the GNU Affero General Public License"),
    Template("agpl", "licensed under the GNU Affero General Public License"),
    Template("agpl", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of "
                     "works, specifically designed to ensure cooperation with the community"),
    Template("gfdl", "under the terms of the GNU Free Documentation License"),
    Template("apache-2", "Apache License 2.0"),
    Template("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("mpl-2", "Mozilla Public License Version 2.0"),
    Template("epl-2", "under the terms of the Eclipse Public License 2.0"),
    Template("epl-2", "under the terms of the Eclipse Public License v. 2.0"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    Template("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the "
                     "authors be held liable for any damages arising from the use of this software"),
    Template("bsl-1", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                      "software and accompanying documentation covered by this license"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc0", "CC0 1.0 Universal"),
    *(Template(f"cc-{short.lower()}", f"Creative Commons {long} {version} License")
      for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-ND", "Attribution-NoDerivs"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"))
      for version in ("4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic")),
    *(Template(f"cc-{short.lower()}", f"CC {short}") for short in ("BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    *(Template("cc-by", f"CC BY {version}") for version in ("4.0", "3.0", "2.5", "2.0")),
    *(Template(label, f"SPDX-License-Identifier: {name}") for label, name in (
        ("mit", "MIT"), ("apache-2", "Apache-2.0"), ("gpl", "GPL"), ("lgpl", "LGPL"), ("agpl", "AGPL"), ("mpl-2", "MPL-2.0"),
        ("bsd", "BSD"), ("isc", "ISC"), ("epl-2", "EPL-2.0"), ("zlib", "Zlib"), ("bsl-1", "BSL-1.0"),
        ("unlicense", "Unlicense"), ("cc0", "CC0"))),
)


def license_notices(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, key: str = "doc_id",
                    text: str = "text", covered: float = 0.75) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_words``, ``score`` and ``notices``.

    ``notices`` are all places with a template's phrase, or with at least the
    share ``covered`` of another template's runs: ``first`` and ``last`` word
    (from 0), ``label``, ``phrase``. ``score`` is the largest share of any
    template that the document has in one place, 1 for a phrase or a whole
    notice. A template needs three words or more. Null and empty texts have no
    words and no notices; repeated rows are reported as often as they occur, and
    other columns are ignored.
    """
    listed = docs.sparkSession.createDataFrame(
        [(i, *t) for i, t in enumerate(templates)], "template int, label string, text string, phrase boolean")
    places = (listed.withColumn("words", words_of(F.col("text"))).withColumn("runs", F.size("words") - RUN + 1)
              .select("template", "label", "phrase", "runs", F.posexplode(run_hashes(F.col("words"), RUN)).alias("place", "run"))
              .filter("place < runs"))
    rows = (docs.select(F.col(key).alias("key"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("digest"),
                        words_of(F.col(text)).alias("words")).withColumn("n_words", F.size("words")))
    # One more element in front stands for the document itself, so that those without a match stay.
    runs = F.concat(F.array("digest"), run_hashes(F.col("words"), RUN))
    matches = (rows.select("key", "digest", "n_words", F.posexplode(runs).alias("at", "run"))
               .join(F.broadcast(places), "run", "left")  # as many rows as the templates have words
               .filter("at = 0 or template is not null"))
    by_diagonal = (matches.withColumn("diagonal", F.col("at") - 1 - F.col("place"))
                   .groupBy("key", "digest", "n_words", "template", "label", "phrase", "runs", "diagonal")
                   .agg(F.count_if(F.col("at") == 0).alias("copies"), F.collect_set("place").alias("places"),
                        (F.min("at") - 1).alias("first"), (F.max("at") + RUN - 2).alias("last")))
    own = Window.partitionBy("key", "digest", "template").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(own) > F.when(F.col("phrase"), 0).otherwise(SLACK)), F.lit(True))
    merged = (by_diagonal.withColumn("copy", F.sum(apart.cast("int")).over(own))
              .groupBy("key", "digest", "n_words", "template", "label", "phrase", "runs", "copy")
              .agg(F.max("copies").alias("copies"), F.min("first").alias("first"), F.max("last").alias("last"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"))
              .withColumn("share", F.col("votes") / F.col("runs")))
    enough = F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(covered)
    notice = F.when(enough, F.struct("first", "last", "label", "phrase"))
    return (merged.groupBy("key", "digest", "n_words")
            .agg(F.max("copies").cast("int").alias("copies"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
                 F.sort_array(F.collect_list(notice)).alias("notices"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(F.col("key").alias(key), "n_words", "score", "notices"))
