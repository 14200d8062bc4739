"""Find licence notices in texts by the Dice coefficient of their word bigrams with templates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import cut
from tessera.sources.tables import read_table

#: Common notices by licence, in the usual wording.  Case and punctuation don't count.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
        "License.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work.",
    ),
    "All-rights-reserved": ("All rights reserved.",),
}


def split_into_words(text: str) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: str) -> Column:
    """Hashes of the pairs of neighbouring words, in order."""
    after = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.array_compact(F.zip_with(words, after, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))))


def dice(own: str, wanted: str) -> Column:
    return 2 * F.size(F.array_intersect(own, wanted)) / (F.size(own) + F.size(wanted))


def _in_running_text(texts: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """Notices inside longer texts: ``id``, ``notice``, ``licence``, ``dice`` of windows as long as the template.

    A window that matches lacks only a few of the template's bigrams, so it has at least one of any choice that is larger by
    one: the anchors.  The longest bigrams are chosen, as they are rare elsewhere, and only windows around an anchor compared.
    Licences have similar texts, so a window counts only if no overlapping one matches another licence better.
    """
    needed = F.ceil(F.size("wanted") * (least / (2 - least)) - 1e-9)
    longest = F.reverse(F.array_sort(F.zip_with(F.slice("words", 1, F.size("pairs")), F.slice("words", 2, F.size("pairs")), lambda a, b: F.struct((F.length(a) + F.length(b)).alias("size"), F.xxhash64(a, b).alias("pair")))))
    rare = F.slice(F.array_distinct(longest), 1, (F.size("wanted") - needed + 1).cast("int"))
    anchors = known.select("licence", "wanted", F.size("words").alias("length"), F.explode(rare["pair"]).alias("anchor"))
    # Templates are a constant of this module or of the caller's code, so their anchors are few.
    found = anchors.select("anchor", "length").collect()
    listed, reach = {r["anchor"] for r in found}, max((r["length"] for r in found), default=0)
    if not listed:
        return texts.limit(0).selectExpr("id", "'' as notice", "'' as licence", "0D as dice")

    read = texts.withColumn("words", split_into_words("text")).withColumn("pairs", bigrams("words"))
    hits = F.array_compact(F.transform("pairs", lambda p, i: F.when(p.isin(*listed), i)))
    # Each hit takes the words around it along, and not the whole text.
    around = F.transform(hits, lambda i: F.struct(
        F.element_at("pairs", i + 1).alias("anchor"),
        F.greatest(i - reach, F.lit(0)).alias("before"),
        F.least(i, F.lit(reach)).alias("at"),
        F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near"),
    ))
    met = read.select("id", F.xxhash64("id", "text").alias("row"), F.explode(around).alias("hit")).select("id", "row", "hit.*").join(F.broadcast(anchors), "anchor")
    starts = F.sequence(F.greatest(F.col("at") - F.col("length") + 3, F.lit(1)), F.col("at") + 1)
    windows = met.select("id", "row", "before", "licence", "wanted", "near", "length", F.explode(starts).alias("start"))
    windows = windows.withColumn("window", F.slice("near", F.col("start"), F.col("length"))).withColumn("own", F.array_distinct(bigrams("window")))
    matched = windows.withColumn("dice", dice("own", "wanted")).where(F.col("dice") >= least)
    first = (F.col("before") + F.col("start")).alias("first")
    matched = matched.select("id", "row", first, (first + F.size("window")).alias("end"), F.array_join("window", " ").alias("notice"), "licence", "dice").distinct()
    matched = cut(matched)
    # No window is longer than a cell, so two that overlap meet in one of the cells of their ends.
    cells = F.explode(F.array_distinct(F.array(*[F.floor(F.col(c) / reach) for c in ("first", "end")]))).alias("cell")
    one, two = matched.select("*", cells).alias("one"), matched.select("row", "first", "end", "licence", "dice", cells).alias("two")
    # Of equal matches the longer counts: some licences hold the whole text of another.
    worth = lambda side: F.struct(f"{side}.dice", (F.col(f"{side}.end") - F.col(f"{side}.first")).alias("length"))
    better = (worth("two") > worth("one")) | ((worth("two") == worth("one")) & (F.col("two.licence") < F.col("one.licence")))
    overlap = (F.col("two.first") < F.col("one.end")) & (F.col("one.first") < F.col("two.end")) & (F.col("one.licence") != F.col("two.licence"))
    beaten = one.join(two, (F.col("one.row") == F.col("two.row")) & (F.col("one.cell") == F.col("two.cell")) & overlap & better, "left_semi")
    beaten = beaten.select("row", "first", "end", "licence").distinct()
    return matched.join(beaten, ["row", "first", "end", "licence"], "left_anti").select("id", "notice", "licence", "dice")


def licence_notices(
    docs: DataFrame,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
    *,
    least: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Licence notices in texts: ``id``, ``licence``, ``dice``, ``notice``; one row for each licence of a text, the best match.

    Every line is compared, every paragraph of several lines (parted by blank lines), and every run of words that is as long
    as a template, so that notices inside a sentence are found, too, unless an overlapping run matches another licence better; their ``notice`` is in plain lower-case words.  The Dice
    coefficient is twice the number of shared word bigrams over the sum of both numbers; ``least`` or more is a match.  Two
    sets can only reach it if their sizes are close, so a passage meets only the templates of a fitting size.  Of licences
    that match the same passage, the best counts, then the first by name.  NULL, empty and blank texts match nothing; rows
    that share an id are taken together.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(k, t) for k, texts in templates.items() for t in texts], "licence string, template string")
    known = known.withColumn("words", split_into_words("template")).withColumn("pairs", bigrams("words"))
    known = known.withColumn("wanted", F.array_distinct("pairs")).where(F.size("wanted") > 0)
    # Sizes that can reach the limit, from b * least / (2 - least) to b * (2 - least) / least.
    low, high = F.ceil(F.size("wanted") * (least / (2 - least)) - 1e-9), F.floor(F.size("wanted") * ((2 - least) / least) + 1e-9)
    fitting = known.select("licence", "wanted", F.explode(F.sequence(low.cast("int"), high.cast("int"))).alias("n"))

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    blocks = F.filter(F.split("text", r"\n\s*\n"), lambda p: F.contains(F.trim(p), F.lit("\n")))
    passages = texts.select("id", F.explode(F.array_distinct(F.concat(F.split("text", "\n"), blocks))).alias("notice"))
    # The words are a column of their own, as an expression that is used several times would be computed several times.
    sized = passages.withColumn("words", split_into_words("notice")).withColumn("own", F.array_distinct(bigrams("words"))).drop("words")
    met = sized.withColumn("n", F.size("own")).join(F.broadcast(fitting), "n")
    met = met.withColumn("dice", dice("own", "wanted")).where(F.col("dice") >= least).select("id", "notice", "licence", "dice")
    met = met.union(_in_running_text(texts, known, least))
    best = met.groupBy("id", "notice").agg(F.min(F.struct((-F.col("dice")).alias("far"), "licence", "dice")).alias("best"))
    best = best.select("id", "notice", "best.licence", "best.dice").groupBy("id", "licence").agg(F.max(F.struct("dice", "notice")).alias("best"))
    return best.select("id", "licence", "best.dice", "best.notice")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of all documents."""
    return licence_notices(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
