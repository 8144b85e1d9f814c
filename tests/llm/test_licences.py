"""Licences as they stand in source files and notices. Names of holders are made up."""

from __future__ import annotations

import textwrap

import pytest

from registrolake.llm.licences import SENTENCES, scan_licences


def licences(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r["licences"] for r in scan_licences(rows).orderBy("id").collect()]


@pytest.mark.parametrize("mark", ["# ", " * ", "// ", ""])
def test_wrapped_notice_in_comments(spark, mark):
    grant, notice = (textwrap.fill(SENTENCES[k], 70) for k in ("mit-grant", "mit-notice"))
    apart = f"Copyright (c) 2020 Jane Doe\n\n{grant}\n\n{notice}\n\nTHE SOFTWARE IS PROVIDED"
    texts = [textwrap.indent(t, mark, lambda line: True)
             for t in (apart, apart.replace("\n\n", "\n"))]
    assert licences(spark, *texts) == [["MIT"], ["MIT"]]


def test_bsd_variants_and_holders(spark):
    bsd = [SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")]
    endorse = SENTENCES["bsd-endorse"].replace("the copyright holder", "Example Inc.")
    advertise = SENTENCES["bsd-advertise"] + "\nThis product includes software by Example Inc."
    assert licences(spark, "\n".join([*bsd, endorse]), "\n".join([*bsd, advertise, endorse]),
                    "\n".join(["Copyright Example Inc. All rights reserved.", *bsd])) \
        == [["BSD-3-Clause"], ["BSD-4-Clause"], ["BSD-2-Clause"]]


def test_common_licences(spark):
    texts = {
        SENTENCES["isc-grant"]: "ISC", SENTENCES["0bsd-grant"]: "0BSD",
        SENTENCES["unlicense"]: "Unlicense", SENTENCES["epl-2"]: "EPL-2.0",
        SENTENCES["gpl-2-later"].replace("program", "library").replace("General", "Lesser General")
        .replace("version 2 ", "version 2.1 "): "LGPL-2.1-or-later",
        "Licensed under the GNU Affero General Public License v3.0.": "AGPL-3.0-only",
        "Licensed under the GNU Lesser General Public License, version 3 or later.": "LGPL-3.0-or-later",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 "
        "Unported License.": "CC-BY-NC-SA-3.0",
        "Licensed under CC BY-SA 2.5.": "CC-BY-SA-2.5", "Released under GPLv3+.": "GPL-3.0-or-later",
        "/* SPDX-License-Identifier: GPL-2.0 */": "GPL-2.0-only",
        "This project is licensed under the MIT License": "MIT",
        "Available under the terms of the Eclipse Public License, Version 1.0.": "EPL-1.0"}
    assert licences(spark, *texts) == [[name] for name in texts.values()]


def test_project_names_remarks_and_long_holders(spark):
    mit = " ".join(SENTENCES[k] for k in ("mit-grant", "mit-notice"))
    holder = " ".join(f"Partner{i}" for i in range(40)) + " Inc."
    bsd = [SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")]
    bsd.append(SENTENCES["bsd-endorse"].replace("the copyright holder", holder))
    assert licences(
        spark,
        "This project is licensed under the MIT License - see the LICENSE file for details.",
        "Foo is released under the MIT License.", "My nice\ntool is licensed under the MIT\nlicense",
        "All rights reserved.", f"Copyright Jane Doe. All rights reserved.\n{mit}", "\n".join(bsd),
        "A paper about the MIT License and others.", "neither the name of " + "x " * 200_000,
    ) == [["MIT"], ["MIT"], ["MIT"], ["proprietary"], ["MIT"], ["BSD-3-Clause"], [], []]
