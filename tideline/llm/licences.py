"""Recognising licences by the sentences that state them.

Texts are cut into sentences, which are compared in a normal form (lower case, single spaces, no marks, one wording
for what licences word in several ways) with sentences known from licences.  The identifiers of those found, in their
order, are then matched against rules: a licence may need one sentence, or several in a row.  Longer rules
win over rules that they contain.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.spans import bind

# Sentences of licence texts and of the notices that point to them.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache2-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache2-asf": "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache2-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

# Licence, and the sentence identifiers that must follow each other.
RULES = [
    ("MIT", ("mit-grant", "mit-notice")), ("ISC", ("isc-grant",)), ("0BSD", ("0bsd-grant",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-name")),
    ("Apache-2.0", ("apache2-header",)), ("Apache-2.0", ("apache2-asf",)), ("Apache-2.0", ("apache2-title",)),
    ("MPL-2.0", ("mpl2-header",)), ("Unlicense", ("unlicense",)),
]

# What licences are called in sentences like "Released under the MIT License."
NAMES = {
    "MIT": ["MIT", "Expat"], "ISC": ["ISC"], "0BSD": ["0BSD", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD 2-Clause", "Simplified BSD"], "BSD-3-Clause": ["BSD-3-Clause", "New BSD", "Modified BSD"],
    "Apache-2.0": ["Apache-2.0"], "MPL-2.0": ["MPL-2.0", "Mozilla Public License 2.0"], "Unlicense": ["Unlicense"], "BSL-1.0": ["BSL-1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0-1.0", "CC0 1.0 Universal"],
}
# The GNU licences: short name, name, version, and the date below the title of the full text.
GNU = (
    ("GPL", "General Public License", "2.0", "June 1991"), ("GPL", "General Public License", "3.0", "29 June 2007"),
    ("LGPL", "Lesser General Public License", "2.1", "February 1999"), ("LGPL", "Lesser General Public License", "3.0", "29 June 2007"),
    ("AGPL", "Affero General Public License", "3.0", "19 November 2007"),
)
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

for _short, _name, _version, _date in GNU:
    _id, _brief = f"{_short}-{_version}", _version.removesuffix(".0")
    SENTENCES[f"{_id}-title"] = f"GNU {_name} Version {_brief}, {_date}"
    SENTENCES[f"{_id}-header"] = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} as published by the Free Software Foundation, either version {_brief} of the License, or (at your option) any later version."
    RULES += [(_id, (f"{_id}-title",)), (f"{_id}-or-later", (f"{_id}-header",))]
    for _suffix in ("", "-or-later"):
        NAMES[_id + _suffix] = [f"{called} {v}{_suffix}" for called in (_short, f"GNU {_short}", f"GNU {_name}") for v in dict.fromkeys((_version, _brief))]
for _short, _name in CREATIVE_COMMONS.items():
    for _version, _scope in (("3.0", "Unported"), ("4.0", "International")):
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}", f"Creative Commons {_name} {_version}", f"Creative Commons {_name} {_version} {_scope}"]

# One wording for what is worded in several ways, applied in turn to lower-case words with single spaces.
STATED = "(?:released|licensed|distributed|published|available|provided) under "
WORDINGS = (
    ("^this (?:library|software|file|work|package) is free software ", "this program is free software "),
    ("^neither the names? of .{1,200}? nor the names? of (?:its|the|any|their) contributors ", "neither the name of the copyright holder nor the names of its contributors "),
    (f"^(?:(?:this|the|all) (?:[^ ]+ ){{1,4}}(?:is|are) )?{STATED}(?:the terms of )?(?:the |an? )?", "under "),
)
NAME_WORDINGS = ((" (?:public |software )?licen[sc]e(?= |$)| version(?= )| only$", ""), (" ?v ?(?=[0-9])", " "), ("(?: or)?(?: at your option)? any later$", " or later"))

HINTS = ("licen", "permission", "copyright", "redistribut", "public domain", "advertising materials", "(?:released|distributed|published|available|provided)\\s+under")
# Marks that begin a line of a comment, and the number or bullet of a list item.
LEADERS = r"(?m)^[ \t]*(?:#+|//+!?|/?\*+/?|--+|;+|%+|>+|dnl\b|REM\b)?[ \t]*(?:\(?(?:[0-9]{1,2}|[a-z])[.)][ \t]+|[*•-][ \t]+)?"
TAG = r"(?i)SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+)[^\n]*"
SENTENCE_END = r"(?<=[.:!?])(?<!(?i:free software:))\s+(?![0-9])|\n\s*\n"  # one well-known sentence has a colon inside
OPENING_WORDS = 8


def _words(sentence: str) -> list[str]:
    return re.findall(r"[^\W_]+", sentence.lower())


def _known_form(sentence: str) -> str:
    form = " ".join(_words(sentence))
    for pattern, wording in WORDINGS:
        form = re.sub(pattern, wording, form)
    for pattern, wording in NAME_WORDINGS if form.startswith("under ") else ():
        form = re.sub(pattern, wording, form)
    return form


def normal_form(sentence: Column) -> Column:
    form = F.trim(F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " "))
    for pattern, wording in WORDINGS:
        form = F.regexp_replace(form, pattern, wording)

    def name(stated: Column) -> Column:
        short = stated
        for pattern, wording in NAME_WORDINGS:
            short = F.regexp_replace(short, pattern, wording)
        return F.when(stated.startswith("under "), short).otherwise(stated)

    return bind(form, name)


def find_licences(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``sentences`` (identifiers in order) and ``licences`` (distinct, sorted).

    Sentences may be wrapped, stand in comments or in numbered lists, and follow a line that ends without a mark.
    Of a licence expression in a tag, the first licence counts.  Null and empty texts, and texts without a
    known sentence, have two empty arrays.  Repeated rows stay.  Columns of the two names are replaced.
    """
    forms = {_known_form(sentence): name for name, sentence in SENTENCES.items()}
    forms |= {_known_form(f"Licensed under {called}"): f"{licence}-named" for licence, names in NAMES.items() for called in names}
    table = F.create_map(*(F.lit(v) for pair in forms.items() for v in pair))
    openings = "|".join(r"[^\p{L}\p{N}]+".join(_words(s)[:OPENING_WORDS]) for s in SENTENCES.values())
    cuts = (rf"(?i)\n(?=[^\p{{L}}\p{{N}}]*(?:{openings}|{STATED}))", "\n")

    def identify(part: Column, cuts: tuple[str, ...]) -> Column:
        """Identifiers of a part, or else of the smaller parts that it may be cut into."""
        if not cuts:
            return F.array(F.element_at(table, normal_form(part)))
        smaller = F.when(part.contains("\n"), F.flatten(F.transform(F.split(part, cuts[0], -1), lambda p: identify(p, cuts[1:]))))
        return bind(F.element_at(table, normal_form(part)), lambda name: F.when(name.isNotNull(), F.array(name)).otherwise(F.coalesce(smaller, F.array(name))))

    plain = F.regexp_replace(F.regexp_replace("text", TAG, "\n\nLicensed under $1\n\n"), LEADERS, "")
    ids = F.array_compact(F.flatten(F.transform(F.split(plain, SENTENCE_END, -1), lambda s: identify(s, cuts))))
    names = [c for c in docs.columns if c not in ("text", "sentences", "licences")]
    found = docs.select(*names, F.coalesce(F.when(F.lower("text").rlike("|".join(HINTS)), ids), F.expr("cast(array() as array<string>)")).alias("sentences"))

    rules = {" ".join(rule): licence for licence, rule in RULES} | {f"{licence}-named": licence for licence in NAMES}
    longest_first = "|".join(re.escape(rule) for rule in sorted(rules, key=lambda r: (-r.count(" "), r)))
    licence = F.create_map(*(F.lit(v) for pair in rules.items() for v in pair))
    chain = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    matched = F.regexp_extract_all(chain, F.lit(f"(?<= )(?:{longest_first})(?= )"), F.lit(0))
    return found.withColumn("licences", F.array_sort(F.array_distinct(F.transform(matched, lambda rule: F.element_at(licence, rule)))))
