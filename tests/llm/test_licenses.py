"""Licence scans against a search at every word, and expressions by hand. The notices are made up for the test."""

import random
import re
from collections import Counter

import pytest

from liftwatch.llm.license_terms import NOTICES, evaluate, parse
from liftwatch.llm.licenses import MALFORMED, scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, corpus, with_clashing_columns


@pytest.mark.parametrize(
    ("expression", "postfix", "terms"),
    [
        ("mit", "mit", (0.9, ("mit",))),
        ("gpl-2.0-only or mit */ and so on", "gpl-2.0-only mit or", (0.9, ("mit",))),
        (
            "mit or gpl-3.0+ and cc-by-nc-4.0",
            "mit gpl-3.0+ cc-by-nc-4.0 and or",
            (0.9, ("mit",)),
        ),
        (
            "(mit or gpl-3.0) and cc-by-nc-4.0",
            "mit gpl-3.0 or cc-by-nc-4.0 and",
            (0.2, ("mit", "cc-by-nc-4")),
        ),
        (
            "isc and gpl-2.0 with gcc-exception-2.0",
            "isc gpl-2.0 gcc-exception-2.0 with and",
            (0.7, ("isc", "gpl-2")),
        ),
        (
            "licenseref-own or busl-1.1) see below",
            "licenseref-own busl-1.1 or",
            (0.5, ("licenseref-own",)),
        ),
        ("(" * 5000 + "cc0-1.0" + ")" * 5000, "cc0-1.0", (1.0, ("cc0-1",))),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parses_and_evaluates_spdx_expressions(expression, postfix, terms):
    assert parse(expression) == postfix.split()
    assert evaluate(postfix.split()) == terms


@pytest.mark.parametrize(
    "expression", ["", "\nmit", "or mit", "mit and", "(mit", "()", "mit or and isc"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError, match="incomplete"):
        parse(expression)


@pytest.mark.parametrize(
    "identifier",
    """mit-0 bsd-3-clause-clear lgpl-2.1-or-later cc-by-nc-sa-3.0-igo mpl-2.0-no-copyleft-exception python-2.0.1
    lppl-1.3c unicode-dfs-2016 documentref-other:licenseref-own""".split(),
)
def test_identifiers_with_versions_and_variants(identifier):
    exception = "linux-syscall-note"
    assert parse(f"isc or {identifier} with {exception}.") == [
        "isc",
        identifier,
        exception,
        "with",
        "or",
    ]


def test_prose_after_spdx_tag_does_not_affect_labels_or_score(spark):
    suffixes_by_tag = {
        "MIT": [
            " and then we wrote prose",
            " and, as said, more",
            " or (ask us)",
            " and Python bindings",
        ],
        "BUSL-1.1": [" or contact sales", " or MIT-style terms", " OR (MIT AND more)"],
        "GPL-3.0": [
            " with love",
            " with MIT",
            " with (Classpath-exception-2.0)",
            " or later",
        ],
        "(MIT OR ISC) AND MPL-2.0": [" or whatever"],
    }
    texts = [
        (tag, tag + suffix)
        for tag, suffixes in suffixes_by_tag.items()
        for suffix in ["", *suffixes]
    ]
    rows = [
        (list(suffixes_by_tag).index(tag), f"SPDX-License-Identifier: {text}")
        for tag, text in texts
    ]
    rows += [
        (0, "Under the MIT License. The SPDX-License-Identifier line is optional.")
    ]
    assert {
        (row.doc_id, *row.labels, row.score)
        for row in scan_licenses(corpus(spark, rows)).collect()
    } == {
        (0, "mit", 0.9),
        (1, "busl-1.1", 0.2),
        (2, "gpl-3", 0.6),
        (3, "isc", "mit", "mpl-2", 0.7),
    }


def test_labels_and_scores(spark):
    cases = {
        "é // SPDX-License-Identifier: (Apache-2.0 WITH LLVM-exception OR GPL-3.0)": (
            ["apache-2", "gpl-3"],
            0.9,
        ),
        "SPDX-License-Identifier: MIT.\n# SPDX-License-Identifier: MPL-2.0": (
            ["mit", "mpl-2"],
            0.7,
        ),
        "SPDX-License-Identifier:": ([MALFORMED], 0.5),
        "All rights reserved.": (["all-rights-reserved"], 0.0),
        "All rights reserved. Released under the MIT License.": (
            ["all-rights-reserved", "mit"],
            0.9,
        ),
        "Licensed under CC BY-NC-SA 4.0": (["cc-by-nc", "cc-by-nc-sa"], 0.2),
        "thunder the MIT licenses": ([], 0.5),
    }
    scanned_rows = scan_licenses(corpus(spark, enumerate(cases))).collect()
    assert {row.text: (row.labels, row.score) for row in scanned_rows} == cases


def test_finds_all_notice_occurrences_in_regular_and_edge_case_rows(spark):
    rng = random.Random(0)
    phrases = [*NOTICES, "cc by", "CC", "É", "under the", "2"]
    separators = [" ", ",\n", "_", "", "é"]
    texts = (
        "".join(phrase + rng.choice(separators) for phrase in rng.sample(phrases, 9))
        for _ in range(200)
    )
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for size in range(3, 9)
            for start in range(len(words) - size + 1)
        )
        expected[
            doc_id,
            len(words),
            *sorted(ngram for ngram in ngrams if ngram[1] in NOTICES),
        ] += 1
    scanned_rows = scan_licenses(
        with_clashing_columns(corpus(spark, rows)).selectExpr("*", "1 AS matches")
    ).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, *(match[:2] for match in row.matches))
            for row in scanned_rows
        )
        == expected
    )


def test_empty_input(spark):
    assert scan_licenses(corpus(spark, [])).isEmpty()
