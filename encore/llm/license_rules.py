"""Recognise software and content licences by their sentences.

Sentences are normalised and looked up among known licence sentences; the
identifiers found, in order, are then matched against ordered rules, longest
wording first.  What one rule has explained is not offered to the next, so a
full licence text is reported once and not again as its own parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier and wording of each known licence sentence.  Wordings are compared without case and punctuation.
SENTENCES = {
    "mit_ref": ["Released under the MIT License", "Licensed under the MIT License",
                "This project is licensed under the MIT License", "Licensed under MIT"],
    "mit_grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions"],
    "mit_notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software"],
    "as_is": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
              "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"],
    "apache2_ref": ["Licensed under the Apache License, Version 2.0",
                    "Licensed under the Apache License, Version 2.0 (the \"License\")",
                    "Licensed under the Apache License 2.0", "Licensed under the Apache 2.0 License",
                    "Licensed under Apache 2.0"],
    "apache2_comply": ["You may not use this file except in compliance with the License",
                       "you may not use this file except in compliance with the License"],
    "gpl3_ref": ["This work is licensed under the GNU General Public License, version 3",
                 "Licensed under the GNU General Public License, version 3",
                 "Licensed under the GNU General Public License v3.0", "Licensed under the GNU GPL v3",
                 "Licensed under the GPLv3", "Licensed under GPL-3.0", "Licensed under GPL-3.0-only"],
    "free_software": ["This program is free software"],
    "gpl_no_warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"],
    "bsd_grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"],
    "bsd_source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and "
                   "the following disclaimer"],
    "bsd_binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution"],
    "bsd_name": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission",
                 "nor the names of its contributors may be used to endorse or promote products derived from this software "
                 "without specific prior written permission"],
    "bsd_adverts": ["All advertising materials mentioning features or use of this software must display the following "
                    "acknowledgement"],
    "isc_grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
                  "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "0bsd_grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                   "hereby granted"],
    "mpl_subject": ["This Source Code Form is subject to the terms of the Mozilla Public License, v"],
    "mpl2_copy": ["If a copy of the MPL was not distributed with this file, You can obtain one at "
                  f"{scheme}://mozilla.org/MPL/2.0/" for scheme in ("https", "http")],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "cc0_title": ["CC0 1.0 Universal", "Licensed under CC0 1.0", "Licensed under CC0 1.0 Universal"],
    "gpl2_ref": ["Licensed under the GNU General Public License, version 2", "Licensed under the GNU GPL v2",
                 "Licensed under the GNU General Public License v2.0", "Licensed under the GPLv2", "Licensed under GPL-2.0",
                 "Licensed under GPL-2.0-only"],
    "mpl2_ref": ["Licensed under the Mozilla Public License 2.0", "Licensed under the Mozilla Public License, version 2.0",
                 "Licensed under MPL-2.0"],
    "isc_ref": ["Licensed under the ISC License"],
    "bsd3_ref": ["Licensed under the BSD 3-Clause License", "Licensed under BSD-3-Clause"],
    "bsd2_ref": ["Licensed under the BSD 2-Clause License", "Licensed under BSD-2-Clause"],
    "ccbync4_ref": ["Licensed under CC BY-NC 4.0",
                    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "ccby4_ref": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "ccbysa4_ref": ["Licensed under CC BY-SA 4.0",
                    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
}

#: GNU licences: short name, full name and version.
GNU = [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"),
       ("AGPL", "Affero General", "3")]
GNU_RULES = []
for _short, _full, _version in GNU:
    _terms = (f"you can redistribute it and/or modify it under the terms of the GNU {_full} Public License as published by "
              "the Free Software Foundation")
    SENTENCES[f"{_short.lower()}_terms"] = [_terms]
    for _kind, _which in (("later", f"either version {_version} of the License, or (at your option) any later version"),
                          ("only", f"version {_version} of the License")):
        _whole, _end = f"{_short.lower()}{_version}_{_kind}", f"version{_version}_{_kind}"
        # Some notices have a semicolon before the version, which makes it a sentence of its own.
        SENTENCES |= {_whole: [f"{_terms}, {_which}"], _end: [_which]}
        _name = f"{_short}-{_version if '.' in _version else _version + '.0'}-{'or-later' if _kind == 'later' else 'only'}"
        for _body in ([_whole], [f"{_short.lower()}_terms", _end]):
            GNU_RULES += [(_name, ["free_software", *_body, "gpl_no_warranty"]), (_name, ["free_software", *_body])]

#: Licence and the sentence identifiers that prove it, in the order in which rules are tried.
RULES = [
    ("MIT", ["mit_grant", "mit_notice", "as_is"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    *GNU_RULES,
    ("BSD-4-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_adverts", "bsd_name"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_name"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("Apache-2.0", ["apache2_ref", "apache2_comply"]),
    ("Apache-2.0", ["apache2_ref"]),
    ("ISC", ["isc_grant"]),
    ("0BSD", ["0bsd_grant"]),
    ("MPL-2.0", ["mpl_subject", "mpl2_copy"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0_title"]),
    ("GPL-3.0-only", ["gpl3_ref"]),
    ("GPL-2.0-only", ["gpl2_ref"]),
    ("MPL-2.0", ["mpl2_ref"]),
    ("ISC", ["isc_ref"]),
    ("BSD-3-Clause", ["bsd3_ref"]),
    ("BSD-2-Clause", ["bsd2_ref"]),
    ("MIT", ["mit_ref"]),
    ("CC-BY-NC-4.0", ["ccbync4_ref"]),
    ("CC-BY-SA-4.0", ["ccbysa4_ref"]),
    ("CC-BY-4.0", ["ccby4_ref"]),
]


#: Parts of sentences that vary, as the names of holders and programs do, and the form in which they are compared.
VARIANTS = [
    (r"(?m)^ ?(?:this \w+ is |it is )?(?:licensed|released|distributed|available) under (?:the terms of )?(?:the |an? )?",
     "licensed under "),
    (r"neither the names? of [^\n]+ nor the names? of (?:its |the |any )?contributors",
     "neither the name of the copyright holder nor the names of its contributors"),
    (r"(?m)^[^\n]{1,80} is free software ?$", "this program is free software"),
]


def _sentences(text: Column) -> Column:
    """Normalised sentences: cut after . ! ? : ; before white space and at line ends; letters, digits and inner dots stay."""
    cut = F.regexp_replace(F.lower(text), r"[.!?:;]+(?=\s|$)", "\n")
    plain = F.regexp_replace(cut, r"[^\p{L}\p{N}.\n]+", " ")
    for pattern, usual in VARIANTS:
        plain = F.regexp_replace(plain, pattern, usual)
    return F.transform(F.split(plain, "\n"), lambda s: F.trim(s))


def _known(text: Column, ids: Column) -> Column:
    """Identifiers of the licence sentences in ``text``, in order, each as ``<identifier>``."""
    found = F.transform(_sentences(text), lambda s: F.try_element_at(ids, s))
    return F.array_join(F.transform(F.filter(found, lambda i: i.isNotNull()),
                                    lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")


def _apply(rules: list[tuple[str, list[str]]]) -> Column:
    """Run the ordered rules over the column ``found``: licences proved and sentence identifiers used."""
    table = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in wanted)).alias("wanted"),
                               F.array(*map(F.lit, wanted)).alias("ids")) for name, wanted in rules])
    none = F.array().cast("array<string>")

    def step(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["wanted"])
        return F.struct(
            # The bar keeps the neighbours of what was used apart.
            F.replace(state["rest"], rule["wanted"], F.lit("|")).alias("rest"),
            F.when(hit, F.array_union(state["licenses"], F.array(rule["name"]))).otherwise(state["licenses"])
            .alias("licenses"),
            F.when(hit, F.array_union(state["used"], rule["ids"])).otherwise(state["used"]).alias("used"))

    return F.aggregate(table, F.struct(F.col("found").alias("rest"), none.alias("licenses"), none.alias("used")), step)


def license_scan(docs: DataFrame, sentences: dict[str, list[str]] | None = None,
                 rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """(doc_id, licenses, sentence_ids, unexplained) for every row of ``docs`` (doc_id, text).

    ``licenses`` are the distinct licences recognised, sorted.  ``sentence_ids``
    are the distinct known sentences found and ``unexplained`` those that no
    rule used: a hint of a licence variant that the rules lack.  Sentences are
    looked for line by line and, for wording wrapped over several lines, in
    the text with the line breaks of each paragraph, and then all, taken as
    blanks.  A missing or empty text has none of these.
    """
    known = sentences or SENTENCES
    # The wordings are normalised by the expression that documents pass through.
    wordings = docs.sparkSession.createDataFrame([(i, w) for i, ws in known.items() for w in ws],
                                                 "id string, wording string")
    table = {}
    for row in wordings.select("id", "wording", F.filter(_sentences(F.col("wording")), lambda s: s != "").alias("s")).collect():
        if len(row["s"]) != 1:
            raise ValueError(f"the wording of {row['id']} is not one sentence: {row['wording']}")
        table[row["s"][0]] = row["id"]
    ids = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])
    text = F.coalesce("text", F.lit(""))
    # A line without letters and digits ends a paragraph, as between a title, a copyright line and the licence.
    paragraphs = F.regexp_replace(F.regexp_replace(text, r"\n[^\p{L}\p{N}]*\n", "\n\n"), r"(?<!\n)\n(?!\n)", " ")
    found = docs.select("doc_id", F.array_distinct(F.array(
        _known(text, ids), _known(paragraphs, ids), _known(F.regexp_replace(text, r"\s*\n\s*", " "), ids))).alias("ways"))
    judged = found.select("doc_id", F.array_join("ways", "|").alias("found")).select(
        "doc_id", "found", _apply(rules or RULES).alias("rules"))
    seen = F.array_distinct(F.filter(F.split("found", r"[<>|]+"), lambda i: i != ""))
    return judged.select("doc_id", F.sort_array("rules.licenses").alias("licenses"), seen.alias("sentence_ids"),
                         F.array_except(seen, "rules.used").alias("unexplained"))
