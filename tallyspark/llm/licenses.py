"""Licence scan by known sentences and ordered rules.

1. Sentences that speak of a licence are found in the whole text and normalised:
   lower case, single spaces, no punctuation or comment marks, and one wording for
   the many ways to say "this work is licensed under".
2. Each known sentence becomes an identifier.
3. Ordered rules match the sequence of identifiers. A match uses its sentences up,
   so that rules for longer licences come before those whose sentences they share.

A licence text with a clause added or missing isn't that licence. It is reported as
``LicenseRef-modified-...``, so that somebody looks at it.

Everything is a column expression: no shuffle, and each text is read once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence -> names that statements such as "Licensed under ..." use for it.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "EPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "Creative Commons Zero"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "BSD-4-Clause": ["BSD 4-Clause License"],
    "JSON": ["JSON License"],
    # Exceptions change a licence, so each of these counts as one of its own.
    "GPL-2.0-only WITH Classpath-exception-2.0": [],
    "GPL-2.0-or-later WITH Classpath-exception-2.0": [],
    "GPL-2.0-only WITH Linux-syscall-note": [],
    "GPL-3.0-or-later WITH GCC-exception-3.1": [],
    "Apache-2.0 WITH LLVM-exception": [],
}
#: The GNU licences: short name, full name and versions.
GNU = [("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))]
#: The Creative Commons licences: the parts of their names, and versions.
CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
CREATIVE_COMMONS_KINDS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

#: Identifier -> sentence, for licences that are written out.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "json-use": "The Software shall be used for Good, not Evil",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "mozilla-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "zlib-origin": "The origin of this software must not be misrepresented",
    "zlib-notice": "This notice may not be removed or altered from any source distribution",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following',
    "boost-notice": "The copyright notices in the Software and this entire statement, including the above license grant, this restriction and the following disclaimer, must be included in all copies of the Software, in whole or in part, and all derivative works of the Software, unless such copies or derivative works are solely in the form of machine-executable object code generated by a source language processor",
    "title-Apache-2.0": "Apache License Version 2.0, January 2004",
    "title-GPL-2.0": "GNU General Public License Version 2, June 1991",
    "title-LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "title-GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "title-LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "title-AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "reserved": "All rights reserved",
}
#: Licence -> sequence of identifiers that shows it, in the order in which rules are tried.
RULES = [
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("JSON", ("mit-grant", "mit-notice", "json-use")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("Zlib", ("zlib-grant", "zlib-origin", "zlib-notice")),
    ("BSL-1.0", ("boost-grant", "boost-notice")),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("title-Apache-2.0",)),
    ("MPL-2.0", ("mozilla-header",)),
    ("Unlicense", ("unlicense",)),
]
#: Sentences that open a written-out licence -> its name if the rest isn't as it should be.
OPENINGS = {"bsd-grant": "BSD", "mit-grant": "MIT", "mit-notice": "MIT", "zlib-grant": "Zlib", "boost-grant": "BSL-1.0"}
#: Name of a licence text with an added or missing clause: this and the plain licence's name.
MODIFIED = "LicenseRef-modified-"
#: Given only where no rule matches: with a licence, the words just accompany the copyright notice.
RESERVED = "all-rights-reserved"
#: Identifier of sentences that mention a licence but aren't known.
UNKNOWN = "unknown"
#: Identifiers of other sentences that say what must or may not be done, and of the disclaimer that ends a licence's conditions.
CONDITION, AS_IS = "condition", "as-is"

#: Opening of a statement after its subject, in normalised words; replaced by "under".
STATEMENT = "(?:dual )?(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?"
TAG = "spdx license identifier "
#: Words between two licences of one statement; "or later" belongs to a name.
BETWEEN = " (?:or|and)(?: the)? (?!later|at your option any)"
#: The holder in the third clause of BSD licences. Any other name may take its place.
HOLDER = "neither the name of the copyright holder nor the names of its contributors"


def _names() -> dict[str, list[str]]:
    """All licences with their names, those of the families included."""
    names = {licence: list(known) for licence, known in NAMES.items()}
    for short, full, versions in GNU:
        for v in versions:
            dotted = v if "." in v else f"{v}.0"
            plain = [f"GNU {full} Public License, version {v}", f"GNU {full} Public License v{dotted}", f"GNU {short} version {v}", f"{short}v{v}"]
            names[f"{short}-{dotted}-only"] = [*plain, f"{short}-{dotted}"]
            names[f"{short}-{dotted}-or-later"] = [f"{p} {later}" for p in plain for later in ("or later", "or (at your option) any later version")]
    for kind in CREATIVE_COMMONS_KINDS:
        full = "-".join(CREATIVE_COMMONS[part] for part in kind.split("-"))
        for v in CREATIVE_COMMONS_VERSIONS:
            long = f"Creative Commons {full} {v}"
            names[f"CC-{kind}-{v}"] = [f"CC {kind} {v}", long, f"{long} License", f"{long} International License"]
    return names


def _plain(sentence: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", sentence.lower()))


def knowledge() -> tuple[dict[str, str], list[tuple[str, tuple[str, ...]]]]:
    """Normalised sentence -> identifier, and the ordered rules."""
    known = {_plain(sentence): name for name, sentence in SENTENCES.items()}
    rules = []
    for licence, way in RULES:
        rules += [(MODIFIED + licence, (*way, CONDITION, AS_IS)), (licence, way)]
    rules += [(MODIFIED + licence, (opening,)) for opening, licence in OPENINGS.items()]
    for licence, names in _names().items():
        says = f"says-{licence}"
        known |= {f"under {_plain(name)}": says for name in [*names, licence]}
        rules.append((licence, (says,)))
    for short, full, versions in GNU:
        for v in versions:
            header = f"you can redistribute it and/or modify it under the terms of the GNU {full} Public License as published by the Free Software Foundation"
            either = f"{header}, either version {v} of the License, or (at your option) any later version"
            says = f"says-{short}-{v if '.' in v else v + '.0'}-or-later"
            known |= {_plain(f"This {what} is free software: {either}"): says for what in ("program", "library", "file")}
            # The whole text ends with this header as an example, which grants nothing.
            title = f"title-{short}-{v if '.' in v else v + '.0'}"
            rules[:0] = [(title.removeprefix("title-") + "-only", way) for way in ((title, says), (title,))]
    return known, rules


def _pattern(known: dict[str, str]) -> str:
    """Finds, in lower-case text, known sentences and others that mention a licence.

    A sentence starts with a line or after an end mark. Known ones may run over
    several lines. Words are bounded in number, and marks ahead of a sentence are
    read once, so time is linear in the text.
    """
    gap, inner, word = r"[^\p{L}\p{N}]{1,200}+", r"[^\p{L}\p{N}\n.!?;:]{1,10}", r"[\p{L}\p{N}]{1,40}"
    subject = f"(?:(?:(?!licen[sc]){word}+{inner}+){{0,30}}(?:is|are) )?"
    holder = f"neither the names? of (?:{word}+{gap}){{1,30}}?nor the names of (?:its|their) contributors"
    whole = [s for s in known if not s.startswith("under ")]
    stated = [s.removeprefix("under ") for s in known if s.startswith("under ")]
    name = f"(?:{'|'.join(stated)})(?: license)?"
    sentences = "|".join([*(s.replace(HOLDER, holder) for s in whole), f"(?:{TAG}|{subject}{STATEMENT})(?:either (?:of )?(?:the )?)?{name}(?:{BETWEEN}{name}){{0,4}}(?: at your option)?"])
    sentences = re.sub("license(?!d)", "licen[sc]e", sentences).replace("licensed", "licen[sc]ed").replace(" ", gap)
    marks = r"[^\p{L}\p{N}\n.!?;:]*+"
    end = rf"(?={marks}(?:[\n!?;:]|\.(?!\p{{N}})|\z))"
    mention = f"(?:{word}{inner}){{0,12}}?licen[sc](?:e|ed|es|ing)(?:{inner}{word}){{0,30}}"
    # Clauses of a licence may run over lines.
    disclaimer = f"(?:the|this) software is provided{gap}(?:{word}{gap}){{0,20}}?as is".replace(" ", gap)
    within = r"[^\p{L}\p{N}.!?;:]{1,200}+"
    duty = f"(?:{word}{within}){{0,8}}?(?:software|redistributions?|copies){within}(?:{word}{within}){{0,12}}?(?:shall|must|may{within}not)(?:{within}{word}){{0,30}}"
    return rf"(?:\A|[\n.!?;:]){marks}((?:{sentences})\+?{end}|{mention}(?![\p{{L}}\p{{N}}])|{disclaimer}|{duty}(?![\p{{L}}\p{{N}}]))"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences in a text, in order."""
    known, _ = knowledge()
    ids = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def identify(sentence: Column) -> Column:
        later = F.regexp_replace(sentence, r"(?<=\d)\+", " or later ")
        plain = F.regexp_replace(F.trim(F.regexp_replace(later, "[^a-z0-9]+", " ")), "licence", "license")
        plain = F.regexp_replace(plain, "^neither the names? of .*nor the names of (?:its|their) contributors", HOLDER)
        stated = F.regexp_replace(plain, f"^(?:{TAG}|(?:(?:.* )?(?:is|are) )?{STATEMENT})(?:either (?:of )?(?:the )?)?", "under ")
        stated = F.regexp_replace(stated, " at your option$", "")
        one = lambda name: F.coalesce(F.try_element_at(ids, name), F.try_element_at(ids, F.regexp_replace(name, " license$", "")))
        several = F.transform(F.split(F.regexp_replace(stated, "^under ", ""), BETWEEN), lambda name: one(F.concat(F.lit("under "), name)))
        other = F.when(plain.rlike("^th(?:e|is) software is provided .*as is$"), AS_IS).when(plain.rlike("licen[sc]"), UNKNOWN).otherwise(CONDITION)
        whole = F.try_element_at(ids, plain)
        return F.when(whole.isNotNull(), F.array(whole)).when(stated.startswith("under ") & ~F.exists(several, F.isnull), several).otherwise(F.array(other))

    return F.flatten(F.transform(F.regexp_extract_all(F.lower(text), F.lit(_pattern(known)), F.lit(1)), identify))


def matched(ids: Column) -> Column:
    """Licences that the ordered rules find in a sequence of identifiers, each once."""
    _, rules = knowledge()
    ways = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in way)).alias("way")) for name, way in rules])
    known = F.filter(ids, lambda i: i != UNKNOWN)
    start = F.struct(F.array_join(F.transform(known, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "").alias("rest"), F.array().cast("array<string>").alias("names"))

    def apply(state: Column, rule: Column) -> Column:
        # "|" keeps sentences apart that were no neighbours before the match was taken out.
        used = F.struct(F.replace(state["rest"], rule["way"], F.lit("|")).alias("rest"), F.array_append(state["names"], rule["name"]).alias("names"))
        return F.when(F.contains(state["rest"], rule["way"]), used).otherwise(state)

    names = F.array_distinct(F.aggregate(ways, start, apply, lambda s: s["names"]))
    return F.when((F.size(names) == 0) & F.array_contains(ids, "reserved"), F.array(F.lit(RESERVED))).otherwise(names)


def with_licenses(docs: DataFrame, text: str = "text", to: str = "licenses", sentences: str = "license_sentences") -> DataFrame:
    """Add the licences that each whole text shows, and the identifiers of its licence sentences.

    Licences have their SPDX names and come in the order of the rules. Sentences
    come in the order of the text; those that mention a licence but aren't known
    are ``"unknown"``, which marks texts worth a look. Both arrays are empty for
    null and empty texts and for texts without such sentences. Each row is judged
    alone, so repeated rows get equal results. Columns with the two new names are
    replaced; all others stay.
    """
    found = docs.withColumn(sentences, F.coalesce(sentence_ids(F.col(text)), F.array().cast("array<string>")))
    none = F.array().cast("array<string>")
    return found.withColumn(to, F.when(F.size(sentences) == 0, none).otherwise(matched(F.col(sentences))))
