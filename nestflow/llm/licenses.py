"""License notices in documents, found by MinHash bands over text windows.

A notice is a small part of a long document, so documents are compared in overlapping
windows about as long as the notice. Windows and notices are sets of word shingles; a
MinHash band is the smallest hash of a set under one hash function, and two sets share a
band with a probability equal to their similarity. Whatever shares one of the bands is then
verified exactly: at least four fifths of the notice's shingles must stand in the text there,
and all of them if the notice is short. Where notices differ in a few words only, those words
decide, or else which of the notices is found more fully.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.storage import stored
from nestflow.session import read_table

#: Short enough for the shortest forms, such as "Licensed under MIT".
SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
#: Notices with fewer shingles must stand in the text in full: one changed word within them costs more than a
#: fifth, so all that they could lose is their ends, which tell versions apart.
LONG_NOTICE = 15
#: One hash function each. A window of which a notice with a fifth of its shingles lost is the core
#: has a similarity of a half or more; one of eight bands then meets with a probability of 0.996.
BANDS = 8

#: Licenses with their usual names, and with the identifiers that stand for them.
NAMES = {
    "MIT": (["MIT License"], ["MIT"]),
    "Apache-2.0": (["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License"], ["Apache-2.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL License"], ["GPL"]),
    "GPL-2.0": (["GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL version 2", "GNU GPL v2"], ["GPL-2.0", "GPLv2", "GPL v2"]),
    "GPL-3.0": (["GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL version 3", "GNU GPL v3"], ["GPL-3.0", "GPLv3", "GPL v3"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL"], ["LGPL"]),
    "LGPL-2.1": (["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1"], ["LGPL-2.1", "LGPLv2.1"]),
    "LGPL-3.0": (["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3"], ["LGPL-3.0", "LGPLv3"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL"], ["AGPL"]),
    "AGPL-3.0": (["GNU Affero General Public License, version 3", "GNU Affero General Public License v3"], ["AGPL-3.0", "AGPLv3"]),
    "MPL": (["Mozilla Public License"], ["MPL"]),
    "MPL-2.0": (["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "Mozilla Public License 2.0"], ["MPL-2.0", "MPL 2.0"]),
    "BSD": (["BSD License"], ["BSD"]),
    "BSD-2-Clause": (["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"], ["BSD-2-Clause"]),
    "BSD-3-Clause": (["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"], ["BSD-3-Clause"]),
    "ISC": (["ISC License"], ["ISC"]),
    "EPL": (["Eclipse Public License"], ["EPL"]),
    "EPL-1.0": (["Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0"], ["EPL-1.0"]),
    "EPL-2.0": (["Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"], ["EPL-2.0"]),
    "CDDL": (["Common Development and Distribution License"], ["CDDL"]),
    "BSL-1.0": (["Boost Software License"], ["BSL-1.0"]),
    "Zlib": (["zlib License"], ["Zlib"]),
    "Unlicense": (["Unlicense"], ["Unlicense"]),
    "WTFPL": (["WTFPL License"], ["WTFPL"]),
    "Artistic": (["Artistic License"], ["Artistic-1.0", "Artistic-2.0"]),
    "OFL": (["SIL Open Font License"], ["OFL-1.1"]),
    "GFDL": (["GNU Free Documentation License"], ["GFDL"]),
    "ODbL": (["Open Database License", "Open Data Commons Open Database License"], ["ODbL", "ODbL-1.0"]),
    "OGL": (["Open Government Licence", "Open Government License"], ["OGL-UK-3.0"]),
    "EUPL": (["European Union Public Licence", "European Union Public License"], ["EUPL-1.2"]),
}
#: What a Creative Commons license asks for, by its code.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def short_forms() -> dict[str, str]:
    """One-line notices, named after their license: "MIT, short", "MIT, short 2" and so on."""
    forms = {}
    for name, (full, identifiers) in NAMES.items():
        forms[name] = [f"under {text}" for x in full for text in (f"the {x}", f"the terms of the {x}", x) if len(text.split()) > 1]
        forms[name] += [f"{text} {x}" for x in identifiers for text in ("licensed under", "released under", "distributed under", "available under", "SPDX-License-Identifier:")]
    for code, asks in CREATIVE_COMMONS.items():
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            older = [asks.replace("NoDerivatives", "NoDerivs")] if "ND" in code else []
            forms[f"CC-{code}-{version}"] = [f"CC {code} {version}", f"creativecommons.org/licenses/{code.lower()}/{version}",
                                             *(f"Creative Commons {x} {version}" for x in [asks, *older])]
        forms[f"CC-{code}"] = [f"CC {code} License", f"Creative Commons {asks} License"]
    forms["CC0-1.0"] = ["CC0 1.0", "under the CC0", "released under CC0", "licensed under CC0", "creativecommons.org/publicdomain/zero/1.0"]
    return {f"{name}, short{f' {i}' if i > 1 else ''}": text for name, texts in forms.items() for i, text in enumerate(texts, 1)}


#: Wording of common license notices. The license is what stands before the comma.
NOTICES = short_forms() | {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions:",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation",
    "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
            "General Public License as published by the Free Software Foundation",
    "AGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
            "General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
               "was not distributed with this file, You can obtain one at",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "EPL": "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    "BSL-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
               "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
               "distribute, execute, and transmit the Software",
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
            "alter it and redistribute it freely, subject to the following restrictions:",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                 "publish, use, compile, sell, or distribute this software",
    "GFDL": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            "Documentation License",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
               "this work",
}


def words_of(text: Column) -> Column:
    """Words in lower case: runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")


def with_shingles(rows: DataFrame, name: str) -> DataFrame:
    """Replace ``text`` by the hashes of its shingles in order; none for text shorter than a shingle.

    The words are a column of their own, so that they are taken apart once and not for each shingle.
    """
    rows, words = rows.withColumn("_words", words_of(F.col("text"))), F.col("_words")
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1)).otherwise(F.array().cast("array<int>"))
    shingles = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE_WORDS), " ")))
    return rows.withColumn(name, shingles).drop("_words", "text")


def band_hashes(shingles: Column) -> Column:
    """The shingles' hashes under each band's function, one array per band."""
    return F.array(*[F.transform(shingles, lambda x: F.xxhash64(x, F.lit(band))) for band in range(BANDS)])


def window_length(shingles: int) -> int:
    """Largest power of two up to a notice's number of shingles."""
    return 1 << (shingles.bit_length() - 1)


def telling_words(notices: dict[str, str]) -> list[str]:
    """Words of which every match holds at least one.

    A match holds four fifths of a notice's shingles. So if fewer than that are without
    the chosen words, a text with none of these words can't match. The words are chosen
    greedily among long ones, which are rarer in other texts.
    """
    chosen: list[str] = []
    for notice in notices.values():
        words = re.findall(r"[^\W_]+", notice.lower())
        shingles = [set(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]
        while sum(x.isdisjoint(chosen) for x in shingles) >= MIN_CONTAINMENT * len(shingles):
            left = [x for x in shingles if x.isdisjoint(chosen)]
            chosen.append(max(sorted(set().union(*left)), key=lambda word: (len(word) >= 7 or not any(len(w) >= 7 for x in left for w in x),
                                                                            sum(word in x for x in left))))
    return chosen


def may_match(text: Column, notices: dict[str, str]) -> Column:
    """Whether a text can hold one of the notices: true for all that do, and for few others."""
    words = {name: re.findall(r"[^\W_]+", notice.lower()) for name, notice in notices.items()}
    short = [x for x in words.values() if len(x) - SHINGLE_WORDS + 1 < LONG_NOTICE]
    telling = ["licen", *telling_words({name: notices[name] for name, x in words.items() if x not in short})]
    lower, found = F.lower(text), F.lit(False)
    for word in telling:
        found = found | F.contains(lower, F.lit(word))
    # short notices stand in the text in full, so that their first words follow one another there
    begins = sorted({r"[^\p{L}\p{N}]+".join(x[:2]) for x in short if not any(part in word for part in telling for word in x)})
    return found | lower.rlike("|".join(begins)) if begins else found


def find_licenses(documents: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License notices of each document, from rows of ``doc_id`` and ``text``.

    Returns ``doc_id``, ``license``, ``containment`` (share of the notice's shingles found) and
    ``first_word`` (where in the text the notice begins, from 0), one row for each notice
    and document: the fullest match, and the first of these. Notices need at least as many
    words as a shingle. Null or short texts give no rows. ``notices`` is copied to all executors.
    """
    spark = documents.sparkSession
    known = spark.range(1).select(F.explode(F.create_map(*[F.lit(x) for pair in notices.items() for x in pair])).alias("license", "text"))
    known = stored(with_shingles(known, "notice").withColumn("hashes", band_hashes(F.col("notice"))), "license-notices")
    lengths = {row["license"]: row["n"] for row in known.select("license", F.size("notice").alias("n")).collect()}
    if min(lengths.values()) < 1:
        raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words")
    windows = sorted(set(map(window_length, lengths.values())))

    possible = with_shingles(documents.where(may_match(F.col("text"), notices)).select("doc_id", "text"), "shingles")
    possible = possible.withColumn("row", F.monotonically_increasing_id()).withColumn("hashes", band_hashes(F.col("shingles")))
    possible = stored(possible, "license-candidates")

    def banded(rows: DataFrame, key: str, length: int, step: int) -> DataFrame:
        """``start`` (from 1) and every ``band`` of the windows of ``length`` shingles, the last one included."""
        count = F.size(F.col("hashes")[0])
        last = F.greatest(F.lit(1), count - length + 1)
        starts = F.array_union(F.sequence(F.lit(1), last, F.lit(step)), F.array(last))
        windows = F.transform(starts, lambda at: F.struct(at.alias("start"), F.transform("hashes", lambda x: F.array_min(F.slice(x, at, length))).alias("bands")))
        rows = rows.where(count > 0).select(key, F.explode(windows).alias("window"))
        return rows.select(key, "window.start", F.explode("window.bands").alias("band"))

    met = None
    for length in windows:
        own = known.where(F.col("license").isin([name for name, n in lengths.items() if window_length(n) == length]))
        own = banded(own, "license", length, 1).select("license", "band").distinct()
        there = banded(possible, "row", length, max(1, length // 4)).join(F.broadcast(own), "band")
        met = there.select("row", "license", "start") if met is None else met.union(there.select("row", "license", "start"))
    # a text that holds a similar notice would pass for this one, so this one must have most of the shingles that
    # only it has there, or else be found as fully as the similar one
    long = known.where(F.size("notice") >= LONG_NOTICE).select("license", "notice")
    pairs = long.crossJoin(long.select(F.col("notice").alias("similar"))).withColumn("own", F.array_except("notice", "similar"))
    alike = (F.size("own") > 0) & (F.size("own") <= (1 - MIN_CONTAINMENT) * F.size(F.array_distinct("notice")))
    apart = pairs.where(alike).groupBy("license").agg(F.collect_list(F.struct("own", "similar")).alias("apart"))
    known = stored(known.drop("hashes").join(apart, "license", "left"), "license-wordings")
    met = met.distinct().join(possible.drop("hashes"), "row").join(F.broadcast(known), "license")
    size = F.size("notice")
    near = F.slice("shingles", F.greatest(F.lit(1), F.col("start") - size), 3 * size)
    share = lambda notice: F.size(F.array_intersect(notice, near)) / F.size(F.array_distinct(notice))
    told_apart = lambda x: (2 * F.size(F.array_intersect(x["own"], near)) > F.size(x["own"])) | (share(F.col("notice")) >= share(x["similar"]))
    found = met.select("row", "doc_id", "license", share(F.col("notice")).alias("containment"),
                       (F.greatest(F.lit(1), F.col("start") - size) + F.array_position(
                           F.transform(near, lambda x: F.array_contains("notice", x)), True).cast("int") - 2).alias("first_word"),
                       F.coalesce(F.forall("apart", told_apart), F.lit(True)).alias("told_apart"),
                       F.when(size < LONG_NOTICE, 1.0).otherwise(MIN_CONTAINMENT).alias("least"))
    best = found.where("told_apart AND containment >= least").groupBy("row", "license").agg(
        F.first("doc_id").alias("doc_id"), F.max(F.struct("containment", -F.col("first_word"))).alias("best"))
    return best.select("doc_id", "license", "best.containment", (-F.col("best.col2")).alias("first_word"))


def run_find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
