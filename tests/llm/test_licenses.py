"""Tests for license detection by normalized-text digest. The copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest

from tallymill.llm import licenses
from tallymill.llm.license_catalogue import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, make_df

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def reworded(text: str) -> str:
    """Rewrap a license as an uppercase comment with British spelling and variant punctuation."""
    replacements = {
        "license": "licence",
        "HOLDER": "OWNER",
        " and ": " & ",
        '"': "”",
        "\n2. ": "\n(b) ",
    }
    for old, new in replacements.items():
        text = text.replace(old, new)
    wrapped = "\n\n".join(
        textwrap.fill(paragraph, 61) for paragraph in text.split("\n\n")
    )
    lines = (
        f"Copyright (c) 2020-2024 Nobody\n© Somebody Else\n\n{wrapped.upper()}".split(
            "\n"
        )
    )
    return "/*\r\n" + "".join(f" * {line}\r\n" for line in lines) + " */"


def test_detects_every_full_license_regardless_of_formatting(spark):
    docs = documents(spark, enumerate(map(reworded, LICENSE_TEXTS.values())))
    assert_rows(
        licenses.detect_licenses(docs),
        [(n, [name], True) for n, name in enumerate(LICENSE_TEXTS)],
    )


def test_allows_custom_copyright_holder_but_rejects_clause_length_names(spark):
    def with_copyright_holder(name: str) -> str:
        text = LICENSE_TEXTS["BSD-3-Clause"].replace("the copyright holder", name)
        return text.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", name.upper())

    docs = documents(
        spark,
        [
            (1, with_copyright_holder("Nobody & Søn, Inc.")),
            (2, with_copyright_holder(generate_text(0, 30))),
        ],
    )
    assert_rows(
        licenses.detect_licenses(docs), [(1, ["BSD-3-Clause"], True), (2, [], False)]
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the system's licence texts"
)
def test_detects_long_licenses_by_digest(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-3.0": "GPL-3", "MPL-2.0": "MPL-2.0"}
    cases = [
        (name, (SYSTEM_LICENSES / file).read_text()) for name, file in files.items()
    ]
    cases.append(("Apache-2.0", cases[0][1].partition("APPENDIX")[0]))
    docs = documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    assert_rows(
        licenses.detect_licenses(docs),
        [(n, [name], True) for n, (name, _) in enumerate(cases)],
    )


def test_reads_catalogue_from_directory_of_text_files(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use it.\n\nShare it.")
    catalogue = licenses.read_catalogue(spark, str(tmp_path))
    docs = documents(spark, [(1, "use it, share it"), (2, "use it")])
    assert_rows(
        licenses.detect_licenses(docs, catalogue),
        [(1, ["Own-1.0"], True), (2, [], False)],
    )


def test_default_catalogue_has_no_digest_collisions(spark):
    lookup_df = licenses.build_digest_lookup(licenses.default_catalogue(spark))
    assert lookup_df.where("size(licenses) > 1").isEmpty()


def test_matches_only_whole_texts_paragraphs_and_lines(spark):
    cases = [
        (
            f"MIT License\n\n© 2021 Nobody\nAll rights reserved.\n{LICENSE_TEXTS['MIT']}",
            ["MIT"],
            True,
        ),
        (LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"), [], False),
        (f"{LICENSE_TEXTS['Apache-2.0']}\n\nimport os", ["Apache-2.0"], False),
        (
            f"{generate_text(0, 200_000)}\nlicenced under CC BY-NC 4.0",
            ["CC-BY-NC-4.0"],
            False,
        ),
        (
            "// SPDX-License-Identifier: MIT\ncode\nAll Rights Reserved",
            [ALL_RIGHTS_RESERVED, "MIT"],
            False,
        ),
        ("Not released under the MIT License.", [], False),
        *((text, [], False) for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(spark, [(n, text) for n, (text, _, _) in enumerate(cases)])
    assert_rows(
        licenses.detect_licenses(docs), [(n, *case[1:]) for n, case in enumerate(cases)]
    )


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_custom_catalogue_handles_duplicate_empty_and_null_entries(
    spark, like_a_cluster, monkeypatch, most_broadcast
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", most_broadcast)
    entries = [
        ("B", "Use it."),
        ("A", "USE IT"),
        ("A", "Use it!"),
        ("C", "--"),
        ("D", None),
    ]
    catalogue = make_df(
        spark, "license string, text string", [*entries, (None, "other")]
    )
    docs = documents(spark, [(None, "use it"), (None, "use it"), (1, ""), (1, "other")])
    expected = [(None, ["A", "B"], True), (1, [], False), (1, [], False)]
    assert_rows(licenses.detect_licenses(docs, catalogue), expected)
