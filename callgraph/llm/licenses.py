"""Licence recognition: known sentences in a known order.

A text becomes the sequence of known licence sentences that it holds, compared
without case, punctuation and spacing. Rules then name the licence of a run of
sentences. They apply in order, and each takes the sentences that it explains,
so that a full licence text isn't also reported as the shorter notice inside it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.llm.tables import read_table

#: Known sentences by identifier, as licences and their usual notices state them.
SENTENCES = {
    "apache-2": "Licensed under the Apache License, Version 2.0",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-2-comply": "you may not use this file except in compliance with the License",
    "apache-2-copy": "You may obtain a copy of the License at",
    "mit": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version",
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, are permitted "
               "provided that the following conditions are met",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "epl-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
             "License 2.0",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation; either version 2 of the "
                  "License, or (at your option) any later version",
    "lgpl-2.1-free": "This library is free software; you can redistribute it and/or modify it under the terms of the "
                     "GNU Lesser General Public License as published by the Free Software Foundation; either version "
                     "2.1 of the License, or (at your option) any later version",
    "agpl-3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "Affero General Public License as published by the Free Software Foundation, either version 3 of "
                   "the License, or (at your option) any later version",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-title": "CC0 1.0 Universal",
    "cc-by-short": "CC BY 4.0",
    "cc-by-licensed": "Licensed under CC BY 4.0",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "reserved": "All rights reserved",
}

#: (licence, its sentences in order); the first rule that fits wins.
RULES = [
    ("Apache-2.0", ["apache-2-header", "apache-2-comply", "apache-2-copy"]), ("Apache-2.0", ["apache-2-header"]),
    ("Apache-2.0", ["apache-2", "apache-2-comply", "apache-2-copy"]), ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-endorse"]), ("BSD-2-Clause", ["bsd-use"]),
    ("GPL-3.0-only", ["gpl-3-title", "gpl-free"]),
    ("GPL-3.0-or-later", ["gpl-free"]), ("GPL-3.0-only", ["gpl-3"]), ("Apache-2.0", ["apache-2"]), ("MIT", ["mit"]),
    ("MIT", ["mit-licensed"]), ("MIT", ["mit-grant"]), ("CC-BY-4.0", ["cc-by"]), ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]), ("Apache-2.0", ["apache-2-title"]), ("ISC", ["isc-grant"]), ("MPL-2.0", ["mpl-2"]),
    # A full text ends with a notice to copy, which says nothing about the text that carries it.
    ("GPL-2.0-only", ["gpl-2-title", "gpl-2-free"]), ("LGPL-2.1-only", ["lgpl-2.1-title", "lgpl-2.1-free"]),
    ("AGPL-3.0-only", ["agpl-3-title", "agpl-3-free"]), ("MPL-2.0", ["mpl-2-title"]), ("EPL-2.0", ["epl-2"]),
    ("GPL-2.0-or-later", ["gpl-2-free"]), ("LGPL-2.1-or-later", ["lgpl-2.1-free"]),
    ("AGPL-3.0-or-later", ["agpl-3-free"]), ("GPL-2.0-only", ["gpl-2-title"]), ("GPL-3.0-only", ["gpl-3-title"]),
    ("LGPL-2.1-only", ["lgpl-2.1-title"]), ("LGPL-3.0-only", ["lgpl-3-title"]), ("AGPL-3.0-only", ["agpl-3-title"]),
    ("Unlicense", ["unlicense"]), ("CC0-1.0", ["cc0-title"]), ("CC-BY-4.0", ["cc-by-short"]),
    ("CC-BY-4.0", ["cc-by-licensed"]), ("CC-BY-SA-4.0", ["cc-by-sa-work"]), ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("LicenseRef-all-rights-reserved", ["reserved"]),
]

# A machine-readable line states each of these licences by its identifier.
_LISTED = [name for name in dict.fromkeys(name for name, _ in RULES) if not name.startswith("LicenseRef-")]
SENTENCES |= {f"spdx-{name}": f"SPDX-License-Identifier: {name}" for name in _LISTED}
RULES += [(name, [f"spdx-{name}"]) for name in _LISTED]

#: Stands for a full stop, colon or semicolon that ends a sentence.
_END = "\x01"
_ENDS, _OTHER = r"[.:;](?=\s|$)", f"[^A-Za-z0-9\n{_END}]+"


def _plain(sentence: str) -> str:
    """A known sentence as texts are compared: letters, digits and the ends of sentences inside it."""
    return re.sub(_OTHER, "", re.sub(_ENDS, _END, " ".join(sentence.split()))).lower().strip(_END)


def _pattern(known: list[str]) -> str:
    """Finds known sentences, each from the start of a line or sentence to the
    end of one; a line break may stand between any two of its characters."""
    longest_first = sorted(known, key=len, reverse=True)
    wrapped = ["\n?+".join(f"{_END}?+" if c == _END else c for c in sentence) for sentence in longest_first]
    return f"(?<![^\n{_END}])(?:{'|'.join(wrapped)})(?![^\n{_END}])"


def scan_licenses(docs: DataFrame, text_column: str = "text", sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers in the order of the text)
    and ``licenses`` (distinct, in the order of the rules).

    A sentence ends at a line break, or at a full stop, colon or semicolon before
    white space. One that is wrapped over several lines counts as well, but not
    over a blank line. A null or empty text has none.
    Sentences and rules are configuration and travel in the plan; columns of
    ``docs`` with the names of the new ones are replaced.
    """
    docs = docs.drop("license_sentences", "licenses", "__found", "__rest")
    known = {_plain(text): name for name, text in sentences.items()}
    by_letters = {text.replace(_END, ""): name for text, name in known.items()}
    names = F.create_map(*[F.lit(x) for pair in by_letters.items() for x in pair])
    plain = F.lower(F.regexp_replace(F.regexp_replace(text_column, _ENDS, _END), _OTHER, ""))
    found = F.transform(F.regexp_extract_all(plain, F.lit(_pattern([*known])), F.lit(0)),
                        lambda s: F.element_at(names, F.translate(s, "\n" + _END, "")))
    out = docs.withColumn("__found", F.coalesce(found, F.array().cast("array<string>")))
    out = out.withColumn("__rest", F.concat(F.lit("  "), F.array_join("__found", "  "), F.lit("  ")))
    licenses, rest = [], F.col("__rest")
    for licence, order in rules:
        run = F.lit(" " + "  ".join(order) + " ")
        licenses.append(F.when(F.contains(rest, run), F.lit(licence)))
        rest = F.replace(rest, run, F.lit(" | "))
    return out.select(*docs.columns, F.col("__found").alias("license_sentences"),
                      F.array_distinct(F.array_compact(F.array(*licenses))).alias("licenses"))


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    return scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
