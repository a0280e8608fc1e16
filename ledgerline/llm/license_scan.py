"""License scans: recognise known licence sentences, then match rules over their order.

A text is reduced to lower-case letters and digits, with a mark wherever a sentence or a
line ends, and known sentences between marks become identifiers. A licence is found where
its rule, an ordered list of identifiers, occurs in the text's sequence. Layout, comment
signs, capitals and punctuation don't matter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import let, read

# Known licence sentences: identifier and wording.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                 ' associated documentation files (the "Software"), to deal in the Software without restriction,'
                 " including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
                 " and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
                 " subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or"
                  " substantial portions of the Software.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "ccbync-short": "Licensed under CC BY-NC 4.0.",
    "ccby-short": "Licensed under CC BY 4.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted"
                 " provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and"
                  " the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions"
                  " and the following disclaimer in the documentation and/or other materials provided with the"
                  " distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
                   " or promote products derived from this software without specific prior written permission.",
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
                 " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-old": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is"
                     " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "zlib-warranty": "In no event will the authors be held liable for any damages arising from the use of this software.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications,"
                  " and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-short": "Distributed under the Boost Software License, Version 1.0.",
    "epl1-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "epl2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "cc0-short": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}
# The notices of the GNU licences differ in name and version only. They begin behind "... is free software;".
GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
GNU_VERSIONS = (("GPL", "1.0"), ("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
# Creative Commons licences by the terms in their name.
CC_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Licences that tags in source files name, besides those above.
TAGGED = ("Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0", "BSL-1.0", "Zlib",
          "Unlicense", "CC0-1.0", "0BSD", "Artistic-2.0", "CDDL-1.0", "EUPL-1.2", "OFL-1.1", "PSF-2.0", "WTFPL")

# Licence rules: SPDX licence identifier and the sentences it needs, in order.
RULES = (
    ("Apache-2.0", ("apache-short",)),
    ("Apache-2.0", ("apache-grant", "apache-comply")),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("CC-BY-NC-4.0", ("ccbync-short",)),
    ("CC-BY-4.0", ("ccby-short",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MPL-2.0", ("mpl2-form",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-old",)),
    ("Unlicense", ("unlicense-free",)),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
    ("BSL-1.0", ("boost-short",)),
    ("EPL-1.0", ("epl1-terms",)),
    ("EPL-2.0", ("epl2-terms",)),
    ("CC0-1.0", ("cc0-short",)),
)


def _families() -> dict[str, tuple[str, str]]:
    """Sentences that follow a pattern: identifier, licence and wording."""
    out = {}
    for short, version in GNU_VERSIONS:
        number = version.removesuffix(".0")
        name = f"GNU {GNU[short]} Public License"
        terms = f"you can redistribute it and/or modify it under the terms of the {name}"
        both = f"{terms} as published by the Free Software Foundation; either version {number} of the License, or (at your option) any later version."
        out[f"{short}-{version}-later"] = (f"{short}-{version}-or-later", both)
        out[f"{short}-{version}-fixed"] = (f"{short}-{version}-only", f"{terms} version {number} as published by the Free Software Foundation.")
        out[f"{short}-{version}-this"] = (f"{short}-{version}-only", f"{terms} as published by the Free Software Foundation; version {number} of the License.")
    gnu = [f"{short}-{version}-{kind}" for short, version in GNU_VERSIONS for kind in ("only", "or-later")]
    cc = [f"CC-{terms}-{version}" for terms in CC_TERMS for version in CC_VERSIONS]
    for licence in cc:
        out.setdefault(f"{licence}-short", (licence, f"Licensed under {licence.replace('CC-', 'CC ', 1)[:-4]} {licence[-3:]}."))
    for licence in (*TAGGED, *gnu, *cc):
        out[f"tag-{licence}"] = (licence, f"SPDX-License-Identifier: {licence}")
    return out


FAMILIES = {name: entry for name, entry in _families().items() if entry[1] not in SENTENCES.values()}
SENTENCES |= {name: wording for name, (_, wording) in FAMILIES.items()}
RULES += tuple((licence, (name,)) for name, (licence, _) in FAMILIES.items())

# Every known sentence has one of these words, so other texts needn't be cut up.
SIGNAL = r"(?i)licen[sc]e|redistribut|copyright|permission|public domain|held liable"
SENTENCE_END = r"(?<=[.:;!?])\s+|[\r\n]+"


def _key(sentence: str) -> str:
    return "".join(c for c in sentence.lower() if c.isascii() and c.isalnum())


# The known sentences, longest first. Each may run over marks (a wrapped line, the stop in
# "v. 2.0"), but starts and ends at one.
KNOWN = {_key(s): name for name, s in sorted(SENTENCES.items(), key=lambda x: -len(_key(x[1])))}
KNOWN_SENTENCE = r"(?<![^\n])(?:" + "|".join(r"\n*+".join(key) for key in KNOWN) + r")(?![^\n])"


def recognised(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    names = F.create_map(*[F.lit(x) for pair in KNOWN.items() for x in pair])
    marked = F.lower(F.regexp_replace(F.regexp_replace(text, SENTENCE_END, "\n"), r"[^A-Za-z0-9\n]+", ""))
    return F.transform(F.regexp_extract_all(marked, F.lit(KNOWN_SENTENCE), F.lit(0)),
                       lambda x: F.element_at(names, F.replace(x, F.lit("\n"), F.lit(""))))


def _row(rule: tuple[str, ...]) -> str:
    return "".join(f",{name}," for name in rule)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Adds `sentences` (identifiers in text order) and `licenses` (sorted SPDX ids).

    Reads `text`. NULL, empty and licence-free texts get two empty lists. A rule fits where
    its identifiers follow each other with no other known sentence between them, unless they are
    part of a longer rule there, as the two-clause BSD notice is of the three-clause one. A licence
    counts once however often it occurs. Columns named like the added ones are replaced."""
    none = F.array().cast("array<string>")
    found = F.when(F.col("text").rlike(SIGNAL), recognised(F.col("text"))).otherwise(none)

    def match(ids: Column) -> Column:
        single = F.create_map(*[F.lit(x) for name, rule in RULES if len(rule) == 1 for x in (rule[0], name)])
        names = F.array_compact(F.transform(ids, lambda i: F.try_element_at(single, i)))
        line = F.concat(F.lit(","), F.array_join(ids, ",,"), F.lit(","))
        for name, rule in (r for r in RULES if len(r[1]) > 1):
            longer = [other for _, other in RULES if other != rule and _row(rule) in _row(other)]
            alone = reduce(lambda text, other: F.replace(text, F.lit(_row(other)), F.lit("|")), longer, line)
            names = F.when(F.contains(alone, F.lit(_row(rule))), F.array_append(names, F.lit(name))).otherwise(names)
        return F.struct(ids.alias("sentences"), F.sort_array(F.array_distinct(names)).alias("licenses"))

    return docs.withColumn("_l", let(found, match)).withColumns(
        {"sentences": F.col("_l.sentences"), "licenses": F.col("_l.licenses")}).drop("_l")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states, with the sentences that state them."""
    return scan_licenses(read(spark, data_dir, "documents")).select("doc_id", "sentences", "licenses")
