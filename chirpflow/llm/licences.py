"""Licences in text, recognised sentence by sentence.

Sentences are normalised and looked up among known licence sentences; short
notices ("... is licensed under the ...") and SPDX lines, by the names of the
licences that they list. The
sequence of identifiers found in a document is then matched against ordered
rules; a rule that matches takes its sentences, so a complete licence text is
not reported again by the shorter rules below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known licence sentences by identifier, as people write them.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-use": "You may not use this file except in compliance with the License",
    "apache-notice-use": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
    "except in compliance with the License",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or "
    "(at your option) any later version",
    "gpl-2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or "
    "(at your option) any later version",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-title-url": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "cc0-title": "CC0 1.0 Universal",
    "cc-by-4-title": "Creative Commons Attribution 4.0 International Public License",
    "cc-by-sa-4-title": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "reserved": "All rights reserved",
}

GNU = {
    "GPL": ("General Public", ("2.0", "3.0")),
    "LGPL": ("Lesser General Public", ("2.1", "3.0")),
    "AGPL": ("Affero General Public", ("3.0",)),
}
for _code, (_name, _versions) in GNU.items():
    for _version in _versions:
        _id, _number = f"{_code.lower()}-{_version.removesuffix('.0')}", _version.removesuffix(".0")
        _free = (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {_name} License"
        )
        SENTENCES.setdefault(
            f"{_id}-later",
            f"{_free} as published by the Free Software Foundation, either version {_number} of the License, or (at your "
            "option) any later version",
        )
        SENTENCES[f"{_id}-only"] = f"{_free} version {_number} as published by the Free Software Foundation"


def _licence_names() -> dict[str, str]:
    """Licences by the names that notices and SPDX lines use, without the words in ``FILLER``."""
    names = {
        "MIT": "mit, mit mit, expat, mit expat",
        "Apache-2.0": "apache 2 0, apache 2, asl 2 0",
        "Apache": "apache",
        "BSD-3-Clause": "bsd 3 clause, 3 clause bsd, new bsd, modified bsd, revised bsd",
        "BSD-2-Clause": "bsd 2 clause, 2 clause bsd, simplified bsd",
        "BSD": "bsd",
        "ISC": "isc",
        "MPL-2.0": "mpl 2 0, mpl 2, mozilla public 2 0, mozilla public 2",
        "EPL-2.0": "epl 2 0, eclipse public 2 0",
        "BSL-1.0": "bsl 1 0, boost 1 0",
        "Zlib": "zlib",
        "Unlicense": "unlicense",
        "CC0-1.0": "cc0, cc0 1 0, creative commons cc0, creative commons cc0 1 0, creative commons zero 1 0",
    }
    found = {name: licence for licence, all_names in names.items() for name in all_names.split(", ")}
    for code, (full, versions) in GNU.items():
        short, full = code.lower(), full.lower()
        for name in (short, f"gnu {short}", full, f"gnu {full}", f"gnu {full} {short}"):
            found[name] = code
            for version in versions:
                for number in {version.replace(".", " "), version.removesuffix(".0").replace(".", " ")}:
                    found |= {f"{name} {number}{end}": f"{code}-{version}" for end in ("", " only")}
                    found[f"{name} {number} or later"] = f"{code}-{version}-or-later"
    terms = {"by": "attribution", "sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives"}
    for code in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"):
        full = " ".join(terms[c] for c in code.split())
        for version in ("2.0", "2.5", "3.0", "4.0"):
            number, licence = version.replace(".", " "), f"CC-{code.upper().replace(' ', '-')}-{version}"
            for name in (f"cc {code}", f"creative commons {code}", f"creative commons {full}"):
                found[f"{name} {number}"] = licence
            found[f"creative commons {full} {number} cc {code} {number}"] = licence
    return found


NAMES = _licence_names()

#: Licence and the sentences that state it, in this order; earlier rules win.
RULES = (
    *((f"{c}-{v}", (f"{c.lower()}-{v.removesuffix('.0')}-title", f"{c.lower()}-{v.removesuffix('.0')}-later"))
      for c, (_, versions) in GNU.items() for v in versions),
    ("MIT", ("mit-grant", "mit-condition")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-notice", "apache-use")),
    ("Apache-2.0", ("apache-notice-use",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant",)),
    ("GPL-3.0", ("gpl-3-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("Apache-2.0", ("apache-title-url",)),
    ("Apache-2.0", ("apache-title",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("Unlicense", ("unlicense",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("MPL-2.0", ("mpl-2-title",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC-BY-4.0", ("cc-by-4-title",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-title",)),
    *((f"{c}-{v}{end}", (f"{c.lower()}-{v.removesuffix('.0')}-{kind}",))
      for c, (_, versions) in GNU.items() for v in versions
      for kind, end in (("title", ""), ("only", ""), ("later", "-or-later"))),
    *((licence, (f"notice-{licence}",)) for licence in dict.fromkeys(NAMES.values())),
    ("all-rights-reserved", ("reserved",)),
)

#: A sentence ends at a stop or colon before white space and at a blank line. The colons of SPDX lines and of
#: "is free software: you can" end none.
BOUNDARY = r"(?:[.!?]|(?<!SPDX-License-Identifier|free software):)+(?=\s|$)|\n\s*\n"
#: Every known sentence and notice holds one of these, so others are not looked up.
HINT = r"(?i)licen[sc]e|under|copyright|rights|permission|permitted|neither|unencumbered|universal|SPDX"
#: What precedes the names of licences in a notice.
UNDER = (
    r"^(?:(?!(?:not|never|no) )[\p{L}\p{N}]+ ){0,12}?"
    r"(?:(?:licen[sc]ed|released|distributed|available|published|provided|shared) under|spdx license identifier) "
)
#: What separates them, and words that do not tell licences apart.
BETWEEN = r" (?:and|or) (?!(?:at your option )?(?:any )?later)"
FILLER = (
    r"\b(?:at your option|the|an?|either|both|any|of|terms|conditions|licen[sc]es?|version|software|international|v)\b ?"
    r"|\bv(?=\d)"
)
#: What may follow them.
TAIL = r" (?:see|refer|read|which|copy|copyright|all|for|in|unless|you|as|with|found|at|https?|this)\b.*$"


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers, one space apart; the holder's or work's own name is replaced in licence texts."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    free = F.regexp_replace(words, r"^.{1,80}? is free software you can ", "this program is free software you can ")
    holder = F.regexp_replace(words, r"^(neither the name of) .{1,80}? nor the", "$1 the copyright holder nor the")
    return (
        F.when(words.contains(" is free software you can "), free)
        .when(words.startswith("neither the name of "), holder)
        .otherwise(words)
    )


def noticed(sentence: Column) -> Column:
    """The names of licences that a notice or SPDX line gives, each after ``under``; other sentences give none."""
    words = normalised(F.regexp_replace(sentence, r"(?<=\d)\+", " or later"))

    def name(part: Column) -> Column:
        plain = F.regexp_replace(F.regexp_replace(part, r"(?<=gpl)v?(?=\d)", " "), FILLER, "")
        return F.concat(F.lit("under "), F.trim(F.regexp_replace(plain, TAIL, "")))

    names = F.transform(F.split(F.regexp_replace(words, UNDER, ""), BETWEEN), name)
    return F.when(words.rlike(UNDER), names).otherwise(F.array().cast("array<string>"))


def known_sentences(text: Column, known: list[str]) -> Column:
    """The normalised sentences and notices of a text that are in ``known``, in text order.

    Sentences may run over several lines. Where one is not known, each of its
    lines is looked up too, since a notice may follow a line without a full stop.
    """

    def notices(sentence: Column) -> Column:
        may = sentence.rlike(r"(?i)\bunder\b|SPDX")
        none = F.array().cast("array<string>")
        return F.when(may, F.filter(noticed(sentence), lambda s: s.isin(known))).otherwise(none)

    def in_line(line: Column) -> Column:
        return F.when(normalised(line).isin(known), F.array(normalised(line))).otherwise(notices(line))

    def matching(sentence: Column) -> Column:
        whole, lines = normalised(sentence), F.flatten(F.transform(F.split(sentence, r"\n"), in_line))
        return F.when(whole.isin(known), F.array(whole)).when(F.size(lines) > 0, lines).otherwise(notices(sentence))

    return F.flatten(F.transform(F.filter(F.split(text, BOUNDARY), lambda s: s.rlike(HINT)), matching))


def find_licences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``licence_sentences`` (identifiers in text order) and ``licences`` (in rule order, each once).

    The whole text is read. A null or empty text has neither; all rows and other columns stay.
    """
    known = list(spark.range(1).select(*(normalised(F.lit(s)).alias(k) for k, s in SENTENCES.items())).first())
    known += [f"under {name}" for name in NAMES]
    texts = F.array(*(F.lit(s) for s in known))
    names = F.array(*(F.lit(k) for k in [*SENTENCES, *(f"notice-{licence}" for licence in NAMES.values())]))
    found = F.coalesce(
        F.transform(known_sentences(F.col("text"), known), lambda s: F.get(names, (F.array_position(texts, s) - 1).cast("int"))),
        F.array().cast("array<string>"),
    )
    rules = F.array(
        *(F.struct(F.lit(name).alias("name"), F.lit(_sequence(ids)).alias("ids")) for name, ids in RULES)
    )

    def step(state: Column, rule: Column) -> Column:
        fits = F.contains(state["left"], rule["ids"])
        return F.struct(
            F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
            F.when(fits, F.array_append(state["out"], rule["name"])).otherwise(state["out"]).alias("out"),
        )

    left = F.array_join(F.transform("licence_sentences", lambda k: F.concat(F.lit("|"), k, F.lit("|"))), "")
    start = F.struct(left.alias("left"), F.array().cast("array<string>").alias("out"))
    licences = F.aggregate(rules, start, step, lambda s: F.array_distinct(s["out"]))
    return docs.withColumn("licence_sentences", found).withColumn(
        "licences",
        F.when(F.size("licence_sentences") > 0, licences).otherwise(F.array().cast("array<string>")),
    )


def _sequence(ids: tuple[str, ...]) -> str:
    """How consecutive sentences are written in a sequence: each between bars of its own."""
    return "".join(f"|{k}|" for k in ids)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, and the sentences that say so."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_licences(spark, docs).select("doc_id", "licence_sentences", "licences")
