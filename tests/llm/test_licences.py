"""Tests for licence detection. All copyright holders named here are fictitious."""

import hashlib
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    count_column_values,
)
from tillbook.llm import known_licences, queries
from tillbook.llm.known_licences import LicenceVariant
from tillbook.llm.licences import scan_licences

LICENCE_TEXTS = {
    file.stem: file.read_text()
    for file in Path(known_licences.__file__).parent.glob("licence_texts/*")
}
MIT = LICENCE_TEXTS["MIT"]
BSD = LICENCE_TEXTS["BSD-3-Clause"]
SAMPLE_CODE = "import os\n\nprint(os.name)\n"
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")

# Maps each text to (licence matching the whole text, licences it contains, their most restrictive terms).
CASES = {
    f"MIT License\n\nCopyright (c) 2019-2024 Ana Example\n\n{MIT}": (
        "MIT",
        ["MIT"],
        "permissive",
    ),
    f"© Example Ltd\r\n{MIT.upper().replace('\n', '\r\n')}": (
        "MIT",
        ["MIT"],
        "permissive",
    ),
    MIT.replace("sublicense", "sub-licence").replace('"AS IS"', "“AS IS”"): (
        "MIT",
        ["MIT"],
        "permissive",
    ),
    MIT.replace(" ", "\n"): ("MIT", ["MIT"], "permissive"),
    textwrap.indent(f"Copyright [yyyy] [name]\n{LICENCE_TEXTS['Apache-2.0']}", " * "): (
        "Apache-2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    f"Copyright 2001 Bo. All rights reserved.\n{BSD.replace('2.', '(b)').replace('3.', '*')}": (
        "BSD-3-Clause",
        ["BSD-3-Clause"],
        "permissive",
    ),
    BSD.replace("HOLDER", "OWNER").replace(" and use", " & use"): (
        "BSD-3-Clause",
        ["BSD-3-Clause"],
        "permissive",
    ),
    MIT.replace("without restriction", "with restriction"): (None, [], None),
    f"{MIT}The Software shall be used for good only.": (None, [], None),
    f"{generate_text(1, 50)}\n\n{LICENCE_TEXTS['MPL-2.0']}\n{generate_text(2, 50)}": (
        None,
        ["MPL-2.0"],
        "copyleft",
    ),
    f"{generate_text(3, 50)}\nRELEASED under the MIT licence!\nLicensed under CC BY-NC 4.0.": (
        None,
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    "This is not released under the MIT License.": (None, [], None),
    f"Copyright 2020 Ana Example\n{MIT}\n{SAMPLE_CODE}": (None, ["MIT"], "permissive"),
    f"/*\n{textwrap.indent(LICENCE_TEXTS['Apache-2.0'], ' * ')} */\n{SAMPLE_CODE}": (
        None,
        ["Apache-2.0"],
        "permissive",
    ),
    f"Copyright 2001 Bo Q. Example, Inc. All rights reserved.\n\n{BSD}\n{SAMPLE_CODE}": (
        None,
        ["BSD-3-Clause"],
        "permissive",
    ),
    f"{MIT}\n{LICENCE_TEXTS['BSD-2-Clause']}\n{LICENCE_TEXTS['GPL-3.0']}": (
        None,
        ["BSD-2-Clause", "GPL-3.0", "MIT"],
        "copyleft",
    ),
    f"© Bo\nAll rights reserved.\n\n{LICENCE_TEXTS['BSD-2-Clause']}\n{SAMPLE_CODE}": (
        None,
        ["BSD-2-Clause"],
        "permissive",
    ),
    "Copyright 2020 A. Licensed under CC BY-NC 4.0.": (
        "CC-BY-NC-4.0",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    f"// SPDX-License-Identifier: GPL-3.0-or-later\n{SAMPLE_CODE}": (
        None,
        ["GPL-3.0"],
        "copyleft",
    ),
    "SPDX-License-Identifier: GPL-2.0-only": ("GPL-2.0", ["GPL-2.0"], "copyleft"),
    f"Copyright 2020 A. Not for commercial use; ask first.\n\n{MIT}": (
        None,
        ["MIT"],
        None,
    ),
    f"{BSD}\n{MIT.replace('sell', 'lend')}": (None, ["BSD-3-Clause"], None),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [*enumerate([*CASES, *LICENCE_TEXTS.values()]), *edge_case_documents()]
    result_rows = scan_licences(create_documents_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    return {row.doc_id: row for row in result_rows}


@pytest.mark.parametrize(("doc_id", "expected"), list(enumerate(CASES.values())))
def test_matches_only_equivalent_licence_texts(scanned, doc_id, expected):
    assert scanned[doc_id][2:5] == expected


def test_flags_text_with_licence_opening_but_unknown_terms_as_modified(scanned):
    expected = [
        terms is None and "Permission is hereby" in text
        for text, (*_, terms) in CASES.items()
    ]
    assert [scanned[doc_id].modified for doc_id in range(len(CASES))] == expected


def test_digests_match_brute_force_normalization(scanned):
    expected = [
        hashlib.sha256(brute_force.normalize_licence(text).encode()).hexdigest()
        for text in CASES
    ]
    assert [scanned[doc_id].digest for doc_id in range(len(CASES))] == expected


def test_identifies_every_bundled_licence_text(scanned):
    assert [scanned[len(CASES) + n].licence for n in range(len(LICENCE_TEXTS))] == list(
        LICENCE_TEXTS
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="needs Debian's copies of the licences"
)
def test_identifies_full_licence_texts_by_digest(spark):
    licence_by_filename = {
        **{
            name: name
            for name in (
                "Apache-2.0",
                "CC0-1.0",
                "GFDL-1.2",
                "GFDL-1.3",
                "LGPL-2.1",
                "MPL-1.1",
                "MPL-2.0",
            )
        },
        **{
            name: f"{name}.0"
            for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
        },
        "Artistic": "Artistic-1.0-Perl",
        "BSD": "BSD-3-Clause",
    }
    expected = {}
    for name, licence in licence_by_filename.items():
        text = (SYSTEM_LICENCES_DIR / name).read_text(encoding="utf-8")
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        expected |= dict.fromkeys(
            [text, without_appendix, textwrap.indent(text.upper(), "# ")], licence
        )
        expected[f"{text}\nNot for commercial use."] = None
    result_df = scan_licences(create_documents_df(spark, list(enumerate(expected))))
    assert count_column_values(result_df, "doc_id", "licence") == Counter(
        enumerate(expected.values())
    )

    embedded_texts = [
        f"Terms of the example project\n{(SYSTEM_LICENCES_DIR / name).read_text()}\n{SAMPLE_CODE}"
        for name in licence_by_filename
    ]
    embedded_results = sorted(
        scan_licences(
            create_documents_df(spark, list(enumerate(embedded_texts)))
        ).collect()
    )
    assert [(row.licences, row.modified) for row in embedded_results] == [
        ([licence], False) for licence in licence_by_filename.values()
    ]


def test_edge_case_texts_have_digest_but_no_licence(scanned):
    assert all(
        scanned[doc_id][2:5] == (None, [], None) for doc_id, _ in edge_case_documents()
    )
    assert scanned[900].digest == scanned[902].digest == hashlib.sha256().hexdigest()
    assert (
        scanned[-5].digest
        == scanned[2**62].digest
        == hashlib.sha256(b"twowords").hexdigest()
    )


def test_custom_variants_replace_defaults(spark):
    custom_variants = [
        LicenceVariant("A", "permissive", "Ours."),
        LicenceVariant("B", "reserved", "OURS"),
        LicenceVariant("C", "copyleft", "..."),
    ]
    docs_df = create_documents_df(spark, [(1, "ours"), (2, MIT), (3, "")])
    assert count_column_values(
        scan_licences(docs_df, custom_variants), "doc_id", "licence"
    ) == Counter([(1, "B"), (2, None), (3, None)])


def test_empty_input_returns_no_rows(spark):
    assert not scan_licences(create_documents_df(spark, [])).collect()


def test_query_detects_notices_without_python_udfs(spark, corpus_dir, sample_documents):
    licence_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc_id: [
            licence
            for notice, licence in licence_by_notice.items()
            if notice in text.split("\n")
        ]
        for doc_id, text in sample_documents
    }
    result_df = queries.document_licences(spark, corpus_dir)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert any(expected.values())
    assert dict(result_df.select("doc_id", "licences").collect()) == expected
