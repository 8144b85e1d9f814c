"""Licence scans: known sentences first, then rules over their order.

A text is reduced to its words and the ends of its sentences and lines. Known licence
sentences are searched between those ends, over as many lines as they take, and the
identifiers found, in text order, are matched against rules. Rules
with more sentences come first and use up what they match, so a three-clause licence is
not reported as a two-clause one. Only DataFrame functions are used, within the row: the
sentence table is a constant of this module, and nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrolake.sources.tables import read_table

# Known licence sentences by identifier, as published; lookups ignore case, punctuation,
# line breaks, the name of a holder and the wording before a licence's name ("released
# under the", "this work is licensed under a").
SENTENCES = {
    "mit-name": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                 "this software and associated documentation files (the \"Software\"), to deal in the "
                 "Software without restriction, including without limitation the rights to use, copy, "
                 "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
                 "and to permit persons to whom the Software is furnished to do so, subject to the "
                 "following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the Software.",
    "mit-notice-next": "The above copyright notice and this permission notice (including the next "
                       "paragraph) shall be included in all copies or substantial portions of the "
                       "Software.",
    "mit-0-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                   "this software and associated documentation files (the \"Software\"), to deal in "
                   "the Software without restriction, including without limitation the rights to use, "
                   "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                   "Software, and to permit persons to whom the Software is furnished to do so.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose "
                 "with or without fee is hereby granted, provided that the above copyright notice and "
                 "this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose "
                     "with or without fee is hereby granted, provided that the above copyright notice "
                     "and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose "
                  "with or without fee is hereby granted.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including "
                  "commercial applications, and to alter it and redistribute it freely, subject to the "
                  "following restrictions:",
    "bsl-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining "
                 "a copy of the software and accompanying documentation covered by this license (the "
                 "\"Software\") to use, reproduce, display, distribute, execute, and transmit the "
                 "Software, and to prepare derivative works of the Software, and to permit "
                 "third-parties to whom the Software is furnished to do so, all subject to the "
                 "following:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "apache-2-name": "Licensed under the Apache License, Version 2.0.",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-2-use": "you may not use this file except in compliance with the License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, "
                 "are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list "
                  "of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this "
                  "list of conditions and the following disclaimer in the documentation and/or other "
                  "materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be "
                   "used to endorse or promote products derived from this software without specific "
                   "prior written permission.",
    "bsd-endorse-plural": "Neither the names of the copyright holders nor the names of their "
                          "contributors may be used to endorse or promote products derived from this "
                          "software without specific prior written permission.",
    "bsd-endorse-author": "The name of the author may not be used to endorse or promote products "
                          "derived from this software without specific prior written permission.",
    "bsd-advertise": "All advertising materials mentioning features or use of this software must "
                     "display the following acknowledgement:",
    "bsd-advertise-us": "All advertising materials mentioning features or use of this software must "
                        "display the following acknowledgment:",
    "gpl-2-name": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3-name": "This work is licensed under the GNU General Public License, version 3.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
               "\"License\");",
    "cddl-1": "The contents of this file are subject to the terms of the Common Development and "
              "Distribution License (the \"License\").",
    "epl-1": "This program and the accompanying materials are made available under the terms of the "
             "Eclipse Public License v1.0 which accompanies this distribution, and is available at "
             "http://www.eclipse.org/legal/epl-v10.html",
    "epl-2": "This program and the accompanying materials are made available under the terms of the "
             "Eclipse Public License 2.0 which is available at "
             "https://www.eclipse.org/legal/epl-2.0/",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd-4": "Licensed under CC BY-ND 4.0.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or "
           "neighboring rights to this work.",
    "rights-reserved": "All rights reserved.",
}

# The GNU licences: short names, full name and versions.
_GNU = (("GPL", "General Public License", ("1", "2", "3")),
        ("LGPL", "Library General Public License", ("2",)),
        ("LGPL", "Lesser General Public License", ("2.1", "3")),
        ("AGPL", "Affero General Public License", ("3",)))
for _short, _full, _versions in _GNU:
    for _version in _versions:
        for _thing in ("program", "library", "software", "file"):
            SENTENCES[f"{_short.lower()}-{_version}-later" + f"-{_thing}" * (_thing != "program")] = (
                f"This {_thing} is free software; you can redistribute it and/or modify it under the "
                f"terms of the GNU {_full} as published by the Free Software Foundation; either version "
                f"{_version} of the License, or (at your option) any later version.")


def _with_version(names: tuple[str, ...], version: str) -> list[str]:
    """Names followed by a version in all usual ways; "3.0" is also "3"."""
    return [name + before + v for name in names for before in (" ", " v", " version ", " v. ", "v")
            for v in {version, version.removesuffix(".0")}]


def _declared_names() -> dict[str, list[str]]:
    """Names under which texts declare a licence, by its SPDX identifier."""
    names = {
        "MIT": ["MIT", "Expat"], "MIT-0": ["MIT No Attribution"], "ISC": ["ISC"],
        "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"],
        "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
        "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD", "Original BSD"],
        "0BSD": ["BSD Zero Clause", "Zero-Clause BSD"], "Unlicense": ["Unlicense"], "Zlib": ["zlib"],
        "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public"],
        "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero"]}
    for spdx, version, *titles in (
            ("Apache", "2.0", "Apache", "Apache License", "Apache Software License"),
            ("MPL", "1.1", "MPL", "Mozilla Public License"), ("MPL", "2.0", "MPL", "Mozilla Public License"),
            ("EPL", "1.0", "EPL", "Eclipse Public License"), ("EPL", "2.0", "EPL", "Eclipse Public License"),
            ("EUPL", "1.2", "EUPL", "European Union Public Licence"),
            ("CDDL", "1.0", "CDDL", "Common Development and Distribution License"),
            ("BSL", "1.0", "Boost Software License"), ("Artistic", "2.0", "Artistic License"),
            ("OFL", "1.1", "OFL", "SIL Open Font License")):
        names[f"{spdx}-{version}"] = _with_version(tuple(titles), version)
    for short, full, versions in _GNU:
        for version in versions:
            number = version if "." in version else version + ".0"
            plain = _with_version((short, f"GNU {short}", full, f"GNU {full}"), number)
            names[f"{short}-{number}-only"] = plain + [f"{name} only" for name in plain]
            names[f"{short}-{number}-or-later"] = [name + later for name in plain for later in (
                " or later", " or any later version", " or (at your option) any later version")]
    for kind, title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-ND", "Attribution-NoDerivs"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs")):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            full = f"Creative Commons {title} {version}"
            names.setdefault(f"CC-{kind}-{version}", [f"CC {kind} {version}"]).extend(
                [full, f"{full} International", f"{full} Unported", f"{full} Generic"])
    return names


_NAMES = _declared_names()
SENTENCES |= {f"name:{_spdx}": f"SPDX-License-Identifier: {_spdx}" for _spdx in _NAMES}

_BSD = ("bsd-grant", "bsd-source", "bsd-binary")
_ENDORSE = ("bsd-endorse", "bsd-endorse-plural", "bsd-endorse-author")
# Notices that often follow "All rights reserved.", which then reserves nothing.
_NOTICES = (
    *(("BSD-4-Clause", (*_BSD, advertise, endorse))
      for advertise in ("bsd-advertise", "bsd-advertise-us") for endorse in _ENDORSE),
    *(("BSD-3-Clause", (*_BSD, endorse)) for endorse in _ENDORSE),
    ("BSD-2-Clause", _BSD),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice-next")),
    ("MIT-0", ("mit-0-grant",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("bsl-grant",)),
    ("Apache-2.0", ("apache-2-header", "apache-2-use")),
    ("MPL-1.1", ("mpl-1.1",)),
    ("CDDL-1.0", ("cddl-1",)),
    ("EPL-1.0", ("epl-1",)),
    ("EPL-2.0", ("epl-2",)),
    *((f"{short}-{version if '.' in version else version + '.0'}-or-later", (name,))
      for short, _, versions in _GNU for version in versions for name in SENTENCES
      if name.startswith(f"{short.lower()}-{version}-later")),
)
# Licences and the sentences, in order, that state them; the first rules to match win.
RULES = (
    *((name, (*before, *sentences)) for name, sentences in _NOTICES
      for before in (("rights-reserved",), ())),
    ("Apache-2.0", ("apache-2-name",)),
    ("MIT", ("mit-name",)),
    ("GPL-2.0-only", ("gpl-2-name",)),
    ("GPL-3.0-only", ("gpl-3-name",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-ND-4.0", ("cc-by-nd-4",)),
    ("CC0-1.0", ("cc0",)),
    ("Unlicense", ("unlicense",)),
    *((spdx, (f"name:{spdx}",)) for spdx in _NAMES),
    ("proprietary", ("rights-reserved",)),
)

# A licence sentence starts and ends where a sentence or line of the text does; inside, a line
# may end after any word. A list number such as "(a)" may stand before a clause.
_END = r"[.;:!?]\s|\n"
_GAP = "[ \n]"


# Wording before a licence's name, which may begin with that of the project, and the names of
# holders, each with its placeholder.
_UNDER = ("(?:spdx license identifier|(?:(?:[a-z0-9]+ ){1,6}?(?:is|are) )?(?:licensed|released|"
          "distributed|available|published|provided) under(?: the| an?)?(?: terms of(?: the| an?)?)?)")
_HOLDER = "((?:neither )?the names? of )[a-z0-9 ]+? (nor the names? of |may not be used )"
_PLACEHOLDERS = {"<under>": _UNDER.replace(" ", _GAP), "<holder>": "[a-z0-9 \n]+?"}


def _normal(text: str) -> str:
    """Lower-case words of a sentence, with placeholders."""
    words = re.sub(r"[^a-z0-9]+", " ", text.lower().replace("+", " or later ")).strip()
    return re.sub("^" + _HOLDER, r"\1<holder> \2", re.sub("^" + _UNDER, "<under>", words))


def _any_of(sentences: list[list[str]], gap: str = "") -> str:
    """Pattern of all sentences, given as words; those that begin alike share their
    beginning, and the longest that fits is taken."""
    following: dict[str, list[list[str]]] = {}
    for words in sentences:
        if words:
            following.setdefault(words[0], []).append(words[1:])
    options = [gap + _PLACEHOLDERS.get(word, word) + _any_of(rest, _GAP)
               for word, rest in following.items()]
    if [] in sentences:
        options.append(f"(?=\n|{_GAP}(?:see|which|a copy) )")
    return options[0] if len(options) == 1 else f"(?:{'|'.join(options)})"


# Identifier by normalised sentence.
_IDENTIFIERS: dict[str, str] = {}
for _name, _text in SENTENCES.items():
    _IDENTIFIERS.setdefault(_normal(_text), _name)
for _spdx, _titles in _NAMES.items():
    for _title in _titles:
        for _text in (_title, f"{_title} License"):
            _IDENTIFIERS.setdefault(_normal(f"Licensed under the {_text}"), f"name:{_spdx}")
_KNOWN = f"\n(?:[a-z0-9]{_GAP})?({_any_of([key.split() for key in _IDENTIFIERS])})"


def sentence_identifiers(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order.

    A sentence may run over several lines, with comment marks before each, and the lines
    around it may lack their full stops. A remark such as "see the LICENSE file" may follow.
    """
    known = F.str_to_map(F.lit("\n".join(map("=".join, _IDENTIFIERS.items()))), F.lit("\n"), F.lit("="))
    plain = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("+"), F.lit(" or later "))
    ends = F.regexp_replace(plain, _END, "\n")
    words = F.regexp_replace(ends, r"[^a-z0-9\n]+", " ")
    lines = F.regexp_replace(F.concat(F.lit("\n"), words, F.lit("\n")), r" ?\n[ \n]*", "\n")

    def identify(found: Column) -> Column:
        named = F.regexp_replace(F.translate(found, "\n", " "), "^" + _UNDER, "<under>")
        return F.element_at(known, F.regexp_replace(named, "^" + _HOLDER, "$1<holder> $2"))

    return F.transform(F.regexp_extract_all(lines, F.lit(_KNOWN), F.lit(1)), identify)


def match_rules(identifiers: Column) -> Column:
    """Sorted names of the licences whose sentences stand next to each other in
    ``identifiers``; each identifier serves one rule. Reserved rights alone are 'proprietary';
    beside a licence they say nothing of their own."""
    def sequence(names: tuple[str, ...]) -> str:
        return "".join(f"<{_IDENTIFIERS[_normal(SENTENCES[name])]}>" for name in names)

    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(sequence(names)).alias("sequence"))
                      for name, names in RULES])
    start = F.struct(F.array_join(F.transform(identifiers, lambda x: F.concat(
        F.lit("<"), x, F.lit(">"))), "").alias("rest"), F.array().cast("array<string>").alias("found"))
    matched = F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["rest"], rule["sequence"]),
        F.struct(F.replace(state["rest"], rule["sequence"], F.lit("|")).alias("rest"),
                 F.array_append(state["found"], rule["name"]).alias("found"))).otherwise(state))
    names = F.sort_array(F.array_distinct(matched["found"]))
    granted = F.array_remove(names, "proprietary")
    return F.when(F.size(identifiers) > 0, F.when(F.size(granted) > 0, granted).otherwise(names)) \
        .otherwise(F.array().cast("array<string>"))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sentences`` (identifiers in text order) and ``licences`` to every row.

    Null and empty texts have neither. Columns of those names are replaced.
    """
    return docs.withColumn("sentences", sentence_identifiers(F.col(text))) \
        .withColumn("licences", match_rules(F.col("sentences")))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licences(docs).select("doc_id", "licences", "sentences")
