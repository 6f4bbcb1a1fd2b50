"""Licence notices and licence texts found by their sentences.

Every sentence of a document is normalised and looked up among known licence
sentences. What remains of a document is a short sequence of sentence identifiers,
and a licence is recognised where that sequence holds the identifiers of one of its
rules, in order and without another licence sentence between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known licence sentences by identifier, as they are written in licences and notices.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-defined": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-notice-asf": 'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License")',
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-basis": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "mit-notice": "Released under the MIT License",
    "mit-notice-licensed": "Licensed under the MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-notice-plain": "Licensed under the GNU General Public License, version 3",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2",
    "gpl2-notice-plain": "Licensed under the GNU General Public License, version 2",
    "gpl-free": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl2-free": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "lgpl-free": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "lgpl-free-library": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation",
    "agpl-free": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "gnu-2-later": "either version 2 of the License, or (at your option) any later version",
    "gnu-2.1-later": "either version 2.1 of the License, or (at your option) any later version",
    "gnu-3-later": "either version 3 of the License, or (at your option) any later version",
    "gnu-2": "version 2 of the License",
    "gnu-2-short": "version 2",
    "gnu-2.1": "version 2.1 of the License",
    "gnu-3": "version 3 of the License",
    "gnu-3-short": "version 3",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl1.1-notice": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License")',
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "epl2-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
    "epl2-notice-v": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at",
    "epl2-title": "Eclipse Public License - v 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "bsl-notice": "Distributed under the Boost Software License, Version 1.0",
    "unlicense-notice": "This is free and unencumbered software released into the public domain",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-notice": "Licensed under CC0 1.0",
    "cc0-dedicated": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "cc0-waived": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nd-long": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-nc-sa-long": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nc-nd-long": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-nc-work": "This work is licensed under CC BY-NC 4.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
}

#: Licence, then the sentences it is recognised by, in order.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-notice-defined", "apache-compliance", "apache-copy", "apache-basis"]),
    ("Apache-2.0", ["apache-notice-asf", "apache-compliance", "apache-copy", "apache-basis"]),
    ("Apache-2.0", ["apache-title"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0", ["gpl3-notice-plain"]),
    ("GPL-3.0", ["gpl-free", "gnu-3"]),
    ("GPL-3.0", ["gpl-free", "gnu-3-short"]),
    ("GPL-3.0", ["gpl3-title"]),
    ("GPL-3.0-or-later", ["gpl-free", "gnu-3-later"]),
    ("GPL-2.0", ["gpl2-notice"]),
    ("GPL-2.0", ["gpl2-notice-plain"]),
    ("GPL-2.0", ["gpl2-free"]),
    ("GPL-2.0", ["gpl-free", "gnu-2"]),
    ("GPL-2.0", ["gpl-free", "gnu-2-short"]),
    ("GPL-2.0", ["gpl2-title"]),
    ("GPL-2.0-or-later", ["gpl-free", "gnu-2-later"]),
    ("LGPL-2.0-or-later", ["lgpl-free-library", "gnu-2-later"]),
    ("LGPL-2.0-or-later", ["lgpl-free", "gnu-2-later"]),
    ("LGPL-2.1", ["lgpl-free", "gnu-2.1"]),
    ("LGPL-2.1", ["lgpl2.1-title"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "gnu-2.1-later"]),
    ("LGPL-3.0", ["lgpl-free", "gnu-3"]),
    ("LGPL-3.0", ["lgpl-free", "gnu-3-short"]),
    ("LGPL-3.0", ["lgpl3-title"]),
    ("LGPL-3.0-or-later", ["lgpl-free", "gnu-3-later"]),
    ("AGPL-3.0", ["agpl-free", "gnu-3"]),
    ("AGPL-3.0", ["agpl-free", "gnu-3-short"]),
    ("AGPL-3.0", ["agpl3-title"]),
    ("AGPL-3.0-or-later", ["agpl-free", "gnu-3-later"]),
    ("MPL-1.1", ["mpl1.1-notice", "apache-compliance"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("EPL-2.0", ["epl2-notice"]),
    ("EPL-2.0", ["epl2-notice-v"]),
    ("EPL-2.0", ["epl2-title"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["bsl-notice"]),
    ("Unlicense", ["unlicense-notice"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC0-1.0", ["cc0-dedicated"]),
    ("CC0-1.0", ["cc0-waived"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-4.0", ["cc-by-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-long"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-long"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-long"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-long"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-long"]),
]

#: What stands around the words of a line, in source comments above all; a line of nothing else is an empty line.
LINE_MARKS = r"(?m)^(?:@?rem|REM|dnl)\b[^\p{L}\p{N}\n]*+|^[^\p{L}\p{N}\n]++|(?<![ \t\r*/#|>-])[ \t\r*/#|>-]++$"
#: A line that names the owner and has no stop, though a sentence begins after it.
COPYRIGHT_LINE = r"(?im)^(?:copyright[ \t]*(?:\(c\)|©|[^\n]*\d{4})|c\)[ \t]*\d{4})[^\n]*+"
#: A sentence ends at a stop, colon or semicolon before white space or the text's end (but not in "v. 2.0"), at a web
#: address, at an empty line, and after "Foundation," as some notices have a semicolon there.
SENTENCE_END = r"(?<!\bv)[.:;!?]+(?=\s|$)|<?https?://\S*+|(?<=Foundation),(?=\s)|\n\s*\n"


def cut(text: Column) -> Column:
    """The sentences of a text, without comment marks."""
    return F.split(F.regexp_replace(F.regexp_replace(text, LINE_MARKS, ""), COPYRIGHT_LINE, "$0\n"), SENTENCE_END, -1)


def normalised(sentence: Column) -> Column:
    """Lower-case words of a sentence, one space between them, list numbers at its start and names of owners dropped."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+", " "))
    words = F.regexp_replace(words, r"^(?:\(?\d+[.)]* |and )+", "")
    return F.regexp_replace(words, r"^(?:neither the name of .*(?=nor the names of )|to the extent possible under law .*(?=has waived ))", "")


def known_sentences(spark: SparkSession) -> DataFrame:
    rows = spark.createDataFrame(list(SENTENCES.items()), "sentence_id string, sentence string")
    return rows.select("sentence_id", normalised(F.col("sentence")).alias("words"))


def licence_sentences(docs: DataFrame) -> DataFrame:
    """The licence sentences of each document in order: (doc_id, position, sentence_id).

    A sentence may run over line ends, and a line may be a sentence of its own, so
    both readings are looked up; a line counts only where the longer reading is not
    known.
    """
    spark = docs.sparkSession
    each = docs.where(F.col("text").isNotNull()).select("doc_id", F.posexplode(cut(F.col("text"))).alias("position", "sentence"))
    lines = F.split(F.trim(F.col("sentence")), r"\n", -1)
    readings = each.select(
        "doc_id",
        "position",
        F.posexplode(F.when(F.size(lines) > 1, F.concat(F.array("sentence"), lines)).otherwise(F.array("sentence"))).alias("line", "reading"),
    )
    known = known_sentences(spark)
    found = readings.withColumn("words", normalised(F.col("reading"))).join(F.broadcast(known), "words")
    place = F.struct("line", "sentence_id")
    return found.groupBy("doc_id", "position").agg(F.array_sort(F.collect_list(place)).alias("places")).select(
        "doc_id",
        F.posexplode(F.when(F.col("places")[0]["line"] == 0, F.slice("places", 1, 1)).otherwise(F.col("places"))).alias("n", "place"),
        "position",
    ).select("doc_id", F.struct("position", "n").alias("position"), F.col("place.sentence_id").alias("sentence_id"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences recognised in each document: (doc_id, licence, sentences, matches).

    ``docs`` has doc_id and text; other columns are ignored. ``sentences`` is the
    sequence of identifiers that matched and ``matches`` how often it occurs. A rule
    whose sequence is part of a longer matching rule at the same place is still
    reported (a BSD-3 text also satisfies the BSD-2 rule). Documents without text or
    without a licence give no row; a repeated doc_id counts as one document.
    """
    spark = docs.sparkSession
    sequence = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "sentence_id"))), lambda s: s["sentence_id"]), ",,")
    found = licence_sentences(docs).groupBy("doc_id").agg(F.concat(F.lit(","), sequence, F.lit(",")).alias("found"))
    rules = spark.createDataFrame([(licence, ids) for licence, ids in RULES], "licence string, sentences array<string>")
    marked = rules.withColumn("rule", F.concat(F.lit(","), F.array_join("sentences", ",,"), F.lit(",")))
    # A handful of fixed rules against the few documents that hold licence sentences.
    matched = found.join(F.broadcast(marked), F.col("found").contains(F.col("rule")))
    times = (F.length("found") - F.length(F.replace("found", "rule"))) / F.length("rule")
    return matched.select("doc_id", "licence", "sentences", times.cast("long").alias("matches"))


def scan_document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences recognised in a folder's documents."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
