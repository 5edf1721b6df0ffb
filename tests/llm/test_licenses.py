"""Test license detection, inheritance and cosine similarity. The files and copyright notices are synthetic."""

import math
import random
import textwrap
from collections import Counter

import pytest

from review_lakehouse.llm.license_templates import RIGHTS_RESERVED, STANDARD_TEXTS
from review_lakehouse.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.prose import generate_text

FILES_SCHEMA = "doc_id long, path string, text string"
LONG_LICENSE = "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n" + generate_text(
    random.Random(0), 3000
)


def header(license_id):
    notice = textwrap.fill(" ".join(STANDARD_TEXTS[license_id].split()), 72)
    return (
        textwrap.indent(
            f"Copyright 2020 Someone.\nAll rights reserved.\n\n{notice}", "# "
        )
        + "\nimport os\n"
    )


# Maps each path to (text, expected license, expected license_path).
FILE_TREE = {
    "a/LICENSE": (
        f"Copyright (c) Someone\n\n{STANDARD_TEXTS['MIT']}",
        "MIT",
        "a/LICENSE",
    ),
    "a/x.py": ("print(1)", "MIT", "a/LICENSE"),
    "a/deep/er/y.py": (None, "MIT", "a/LICENSE"),
    "a/deep/license.py": (
        "# Checks a driving licence before any software is distributed",
        "MIT",
        "a/LICENSE",
    ),
    "a/own.py": ("// SPDX-License-Identifier: GPL-2.0", "GPL-2.0", "a/own.py"),
    "a/v/COPYING.txt": (LONG_LICENSE, "GPL-3.0", "a/v/COPYING.txt"),
    "a/v/lib/z.c": ("", "GPL-3.0", "a/v/COPYING.txt"),
    "a/vv/z.c": ("", "MIT", "a/LICENSE"),
    "a/odd/licence": ("Ask me first.", UNRECOGNISED, "a/odd/licence"),
    "a/odd/w.c": ("", UNRECOGNISED, "a/odd/licence"),
    "two/LICENSE-MIT": (STANDARD_TEXTS["MIT"], "MIT", "two/LICENSE-MIT"),
    "two/LICENSE-ISC": (STANDARD_TEXTS["ISC"], "ISC", "two/LICENSE-ISC"),
    "two/t.c": ("", "ISC", "two/LICENSE-ISC"),
    "b/end.txt": (
        generate_text(random.Random(1), 50_000) + "\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "b/end.txt",
    ),
    "b/lib.txt": (
        "This library is distributed under the MIT license.",
        "MIT",
        "b/lib.txt",
    ),
    "b/closed.txt": (
        "(c) 2020 Someone. All rights reserved.",
        RIGHTS_RESERVED,
        "b/closed.txt",
    ),
    "b/talk.txt": (
        "She studied software at MIT and lost her license to drive in version 2 of the story.",
        None,
        None,
    ),
    "top.txt": ("nothing", None, None),
    None: ("Released under the MIT License.", "MIT", None),
} | {f"h/{name}": (header(name), name, f"h/{name}") for name in STANDARD_TEXTS}


def test_resolves_license_for_every_file_in_tree(spark, as_if_large):
    rows = [
        (doc_id or None, path, text)
        for doc_id, (path, (text, _, _)) in enumerate(FILE_TREE.items())
    ]
    files = spark.createDataFrame(rows * 2, FILES_SCHEMA).selectExpr(
        "*", "1 AS license", "2 AS file", "3 AS folder"
    )
    actual = scan_licenses(files).collect()
    assert {row.path: (row.license, row.license_path) for row in actual} == {
        path: x[1:] for path, x in FILE_TREE.items()
    }
    assert set(Counter(actual).values()) == {2}
    assert all(
        row.inherited == (row.license_path not in (None, row.path)) for row in actual
    )


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": "licence to use and use", "B": "licence to sell"}
    notice = "a licence to use it"

    def count_terms(text):
        tokens = text.split()
        return Counter([*tokens, *zip(tokens, tokens[1:])])

    def vectorize(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            t: (1 + math.log(n)) * (math.log(3 / doc_freq[t]) if doc_freq[t] else 1)
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(templates["A"]).get(term, 0)
        for term, weight in vectorize(notice).items()
    )
    files = spark.createDataFrame(
        [(1, "LICENSE", notice), (2, "any/where.txt", "")], FILES_SCHEMA
    )
    templates_df = spark.createDataFrame(
        list(templates.items()), "license string, text string"
    )
    actual = (
        scan_licenses(files, templates=templates_df, threshold=0.1)
        .select("license", "similarity")
        .collect()
    )
    assert actual == [("A", pytest.approx(cosine, abs=1e-6))] * 2


def test_handles_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).collect() == []
