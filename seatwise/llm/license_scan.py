"""Licences stated in documents, recognised sentence by sentence.

Normalised sentences are looked up in a table of known licence sentences; the
identifiers found, in text order, are then matched against ordered rules, each
a sequence of identifiers that stands for a licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of common licence notices, by identifier.
SENTENCES = {
    "mit-name": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
                 "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
                 "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "apache-name": "Licensed under the Apache License, Version 2.0",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                  "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                  "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
                  "documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
                 "software without specific prior written permission",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-4": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}

#: Licences with the sentences that state them; earlier rules use their sentences up.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl3-grant", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl2-grant", "gpl-hope"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-grant", "apache-copy"]),
    ("GPL-3.0-or-later", ["gpl3-grant"]),
    ("GPL-2.0-or-later", ["gpl2-grant"]),
    ("Apache-2.0", ["apache-grant"]),
    ("Apache-2.0", ["apache-name"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-licensed"]),
    ("GPL-3.0-only", ["gpl3-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
]

#: Names under which notices state a licence ("licensed under ..."), as they read after REWORDINGS.
NAMES = {
    "MIT": ["mit", "mit license", "mit license mit", "expat license"],
    "Apache-2.0": ["apache license 2", "apache 2", "apache 2 license", "apache software license 2"],
    "MPL-2.0": ["mozilla public license 2", "mpl 2", "mpl 2 license"],
    "ISC": ["isc license", "isc"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "bsd 3 clause", "new bsd license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "bsd 2 clause", "simplified bsd license"],
    "CC0-1.0": ["cc0", "cc0 1", "cc0 1 universal", "cc0 1 license", "creative commons zero 1 universal"],
    "BSL-1.0": ["boost software license 1", "boost software license", "bsl 1"],
    "Unlicense": ["unlicense", "unlicense license"],
}
for _code, _words in (("BY", "attribution"), ("BY-SA", "attribution sharealike"), ("BY-NC", "attribution noncommercial"), ("BY-ND", "attribution noderivatives"),
                      ("BY-NC-SA", "attribution noncommercial sharealike"), ("BY-NC-ND", "attribution noncommercial noderivatives")):
    for _version in "234":
        _short = f"cc {_code.lower().replace('-', ' ')} {_version}"
        NAMES[f"CC-{_code}-{_version}.0"] = [_short, f"{_short} license", *(f"creative commons {_words} {_version}{x} license" for x in ("", " international", " unported")),
                                              f"creative commons {_words} license {_version}"]
SENTENCES |= {
    "title-Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "title-MPL-2.0": "Mozilla Public License Version 2.0",
    "title-CC0-1.0": "CC0 1.0 Universal", "grant-MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "grant-ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
                 "copyright notice and this permission notice appear in all copies",
    "title-BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "grant-BSL-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                     "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to "
                     "prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "grant-Unlicense": "This is free and unencumbered software released into the public domain",
}
for _code, _words, _version, _date in (("GPL", "", "2", "June 1991"), ("GPL", "", "3", "29 June 2007"), ("LGPL", "Lesser ", "2.1", "February 1999"),
                                       ("LGPL", "Lesser ", "3", "29 June 2007"), ("AGPL", "Affero ", "3", "19 November 2007")):
    _id, _name = f"{_code}-{_version if '.' in _version else _version + '.0'}", f"GNU {_words}General Public License"
    SENTENCES[f"title-{_id}"] = f"{_name} Version {_version}, {_date}"
    _grant = f"{_code.lower()}{_version}-grant"
    if _code != "GPL":
        SENTENCES[_grant] = (f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name} as published by the "
                             f"Free Software Foundation, either version {_version} of the License, or (at your option) any later version")
        RULES.append((f"{_id}-or-later", [_grant]))
    # The full text ends with the notice as an example.
    RULES[:0] = [(f"{_id}-only", [f"title-{_id}", _grant, "gpl-hope"])]
    RULES.append((f"{_id}-only", [f"title-{_id}"]))
    _number = _version.replace(".", " ")
    _forms = [f"{n} {_number}{x}" for n in (_name.lower(), f"gnu {_code.lower()}", _code.lower()) for x in ("", " license")]
    NAMES[f"{_id}-only"], NAMES[f"{_id}-or-later"] = _forms + [f"{x} only" for x in _forms], [f"{x} or later" for x in _forms]
RULES += [(x, [f"{kind}-{x}"]) for x in ("Apache-2.0", "MPL-2.0", "CC0-1.0", "ISC", "BSL-1.0", "Unlicense") for kind in ("title", "grant") if f"{kind}-{x}" in SENTENCES]
RULES += [(x, [f"named-{x}"]) for x in NAMES]

#: What differs between notices of one licence: names of owners and programs, and ways to say the same.
REWORDINGS = [
    ("licenc", "licens"),
    ("including the next paragraph ", ""), (" (?:unless|except where) otherwise .*$", ""), (r"\bdual(?:ly)? licensed", "licensed"),
    (r"^(?:.+? )?spdx license identifier ", "licensed under "), (r"^(?:.+? )?(?:is|are) (.+) licensed$", "licensed under $1"),
    (r"^(?:neither the names? of .+? )?nor the names? of .+?contributors may", "neither the name of the copyright holder nor the names of its contributors may"),
    (r"^.+? is (free software you can redistribute it|distributed in the hope that)", "this program is $1"),
    (r"^(?:.+? )?(?:is|are) ((?:licensed|released|distributed|available) under) ", "$1 "),
    (r"^(?:distributed|available) under ", "licensed under "),
    (r"^((?:licensed|released) under) (?:either (?:of )?)?(?:the terms of )?(?:(?:the|an?) )?", "$1 "),
    (r"^((?:licensed|released) under .+?) (?:see|https?) .*$", "$1"),
    (r"\b([al]?gpl|mpl)v?(\d)", "$1 $2"), (r"\b(?:version |v)(\d)", "$1"), (r"\b(\d) 0\b", "$1"),
    (r" (?:or at your option any|or any) later(?: version)?$", " or later"),
]


def _plain(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", re.sub(r"(\d)\+", r"\1 or later ", sentence.lower())).strip()


def _normal(sentence: str) -> str:
    sentence = _plain(sentence)
    for pattern, wording in REWORDINGS:
        sentence = re.sub(pattern, wording.replace("$", "\\"), sentence)
    return sentence


def _sentence_ends(sentences: dict[str, str]) -> str:
    """A pattern for what separates sentences.

    Notices are wrapped at any width, so a line break ends a sentence only
    before an empty line or the first words of a known sentence, and after an
    SPDX tag, which is a line of its own.
    """
    openings = sorted({r"[^A-Za-z0-9\n]*".join(_plain(s).split()[:2]) for name, s in sentences.items() if not name.startswith("title-")})
    tag = "SPDX-License-Identifier"
    return (rf"(?:[.!?]|(?<!free software|{tag}):)[ \t\r]*(?:\s|$)|\n(?=[^A-Za-z0-9\n]*(?:\n|{tag}|(?i:{'|'.join(openings)})))"
            rf"|\n(?<={tag}:[^\n]{{1,200}}\n)")


def known_sentences(text: Column, sentences: dict[str, str]) -> Column:
    """The identifiers of the known sentences in a text, in its order."""
    known = {f"{verb} under {name}": f"named-{x}" for x, names in NAMES.items() for name in names for verb in ("licensed", "released")}
    known |= {_normal(s): name for name, s in sentences.items()}
    table = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))

    def reworded(sentence: Column) -> Column:
        for pattern, wording in REWORDINGS:
            sentence = F.regexp_replace(sentence, pattern, wording)
        return sentence

    def named(sentence: Column) -> Column:
        """The sentence, or one for each licence that it names."""
        names = F.split(F.regexp_extract(sentence, "^licensed under (.*)$", 1), " (?:and|or) (?!later)(?:(?:the|an?) )?")
        each = F.transform(names, lambda name: F.concat(F.lit("licensed under "), name))
        return F.when(~F.map_contains_key(table, sentence) & F.forall(each, lambda s: F.map_contains_key(table, s)), each).otherwise(F.array(sentence))

    plain = F.transform(F.split(text, _sentence_ends(sentences)), lambda s: F.regexp_replace(F.lower(s), r"(\d)\+", "$1 or later "))
    normal = F.transform(plain, lambda s: F.trim(F.regexp_replace(s, "[^a-z0-9]+", " ")))
    normal = F.transform(F.filter(normal, lambda s: s.rlike("licen[cs]| under |software|cc0|in the hope that|redistribution")), reworded)
    normal = F.flatten(F.transform(normal, named))
    return F.transform(F.filter(normal, lambda s: F.map_contains_key(table, s)), lambda s: table[s])


def matched_licenses(found: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """The licences whose sentence sequences occur in ``found``, each once, in the order of the rules."""
    known = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f",{',,'.join(ids)},").alias("ids")) for name, ids in rules))
    start = F.struct(F.concat(F.lit(","), F.array_join(found, ",,"), F.lit(",")).alias("left"), F.array().cast("array<string>").alias("names"))

    def use(state: Column, rule: Column) -> Column:
        fits = F.instr(state["left"], rule["ids"]) > 0
        return F.struct(F.replace(state["left"], rule["ids"], F.lit(",;,")).alias("left"),
                        F.when(fits, F.array_union(state["names"], F.array(rule["name"]))).otherwise(state["names"]).alias("names"))

    return F.aggregate(known, start, use, lambda state: state["names"])


def scan_licenses(documents: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """``doc_id``, ``licenses`` and the recognised ``sentences`` of every row.

    Case, punctuation and line wraps do not matter.  Sentences that no rule
    uses are still listed.  Null and empty texts, and texts without a notice,
    have empty lists.  Repeated rows are scanned each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.select("doc_id", known_sentences(text, sentences).alias("sentences"))
    none = F.array().cast("array<string>")
    return found.select("doc_id", F.when(F.size("sentences") > 0, matched_licenses(F.col("sentences"), rules)).otherwise(none).alias("licenses"), "sentences")
