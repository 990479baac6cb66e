import random

import pytest
import zstandard

from fxmill.llm.license_templates import LicenseTemplate, standard_templates
from fxmill.llm.licenses import (
    CompiledTemplate,
    LicenseNotice,
    LicenseScanner,
    normalize_words,
    scan_licenses,
    resolve_notices,
    with_licenses,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    query,
    with_conflicting_columns,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}
PASSAGES = {
    template.license: template.wording
    for template in standard_templates()
    if len(template.wording) > 150
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(standard_templates())


def detect_licenses(scanner, text):
    return [notice.license for notice in scanner.notices(text)]


def test_sample_matches_substring_search(spark, large_dir):
    texts = dict(query(large_dir, "SELECT doc_id, text FROM documents"))
    expected = {
        doc_id: sorted(
            license_id for notice, license_id in NOTICES.items() if notice in text
        )
        for doc_id, text in texts.items()
    }
    assert (
        dict(scan_licenses(spark, large_dir).select("doc_id", "licenses").collect())
        == expected
    )


@pytest.mark.parametrize("padding", [0, 3, 40, 400])
def test_detects_every_template_embedded_in_text(scanner, padding):
    rng = random.Random(padding)
    for template in standard_templates():
        text = f"{generate_text(rng, padding)}.\n{template.wording}\n{generate_text(rng, padding, 'de')}"
        assert detect_licenses(scanner, text) == [template.license], text


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Distributed under the terms of the GPLv2", ["GPL-2.0"]),
        ("LICENCED  UNDER\nTHE MIT LICENCE", ["MIT"]),
        ("licensed under the GNU General Public License, version 4", []),
        ("licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
        ("This is not licensed under the MIT License", []),
        ("She showed her driving license and the MIT card.", []),
        (
            "Licensed under GPL v3. Licensed under GPL v2. Licensed under GPL v3.",
            ["GPL-3.0", "GPL-2.0", "GPL-3.0"],
        ),
        ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["MIT", "GPL-3.0"]),
        ("SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        (
            "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR Zlib */ AND more",
            ["GPL-2.0", "Zlib"],
        ),
        ("License: MIT", ["MIT"]),
        ("Photo: CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("Licensed under CC BY-NC 2.0", ["CC-BY-NC-2.0"]),
        ("Map by a friend, CC-BY-SA.", ["CC-BY-SA"]),
        (
            "a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.",
            ["CC-BY-NC-ND-3.0"],
        ),
        (
            "Creative Commons Attribution-Non-Commercial-Share Alike 2.5",
            ["CC-BY-NC-SA-2.5"],
        ),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike License 4.0",
            ["CC-BY-SA-4.0"],
        ),
        (
            "This photo is not licensed under CC BY 4.0, and I was put in cc by mistake.",
            [],
        ),
        (PASSAGES["MIT"].replace("is hereby", "is not hereby"), []),
        (
            PASSAGES["BSD-3-Clause"].replace("Redistributions", "1. Redistributions"),
            ["BSD-3-Clause"],
        ),
    ],
)
def test_license_detection_handles_wording_variants(scanner, text, expected):
    assert detect_licenses(scanner, text) == expected


def test_notice_reports_span_and_template_diff(scanner):
    passage = (
        PASSAGES["MIT"]
        .replace("sublicense, ", "")
        .replace("any person", "any living person")
    )
    (notice,) = scanner.notices(f"é {passage} end")
    assert (notice.start, notice.end) == (2, len(passage) + 1)
    assert (notice.missing, notice.added) == (
        ["sublicense"],
        ["living"],
    ) and notice.saved_bytes > 200


def test_edge_cases_with_conflicting_columns_and_trailing_notice(spark):
    notices = "All rights reserved. Released under the MIT License. Licensed under CC BY-NC 4.0"
    long_text = f"{generate_text(random.Random(0), 50_000)} {notices}"
    rows = [
        *make_edge_case_rows(),
        (1, long_text),
        (2, "All rights reserved. Released under the MIT License."),
        (3, "license " * 5000),
    ]
    actual = (
        with_licenses(with_conflicting_columns(documents(spark, rows)))
        .select("doc_id", "licenses", "category")
        .collect()
    )
    assert len(actual) == len(rows)
    assert sorted(row for row in actual if row.licenses or row.category != "none") == [
        (1, ["All-Rights-Reserved", "CC-BY-NC-4.0", "MIT"], "non_commercial"),
        (2, ["All-Rights-Reserved", "MIT"], "permissive"),
    ]


def test_custom_templates_require_keyword_and_ties_use_first_template(spark):
    docs_df = documents(spark, [(1, "For internal use only, under our house license.")])
    templates = [
        LicenseTemplate(
            name, "internal", "for internal use only under our house license"
        )
        for name in ("A", "B")
    ]
    assert with_licenses(docs_df, templates).select("licenses", "category").first() == (
        ["A"],
        "internal",
    )
    with pytest.raises(ValueError):
        with_licenses(
            docs_df, [LicenseTemplate("C", "internal", "for internal use only")]
        )


def test_empty_input(spark):
    assert with_licenses(documents(spark, [])).collect() == []


def test_parses_spdx_tags_and_categorizes_unrecognized_ids_as_unknown(spark, scanner):
    for license_id in {template.license for template in standard_templates()}:
        assert detect_licenses(
            scanner, f"# SPDX-License-Identifier: {license_id}\ncode"
        ) == [license_id]
    docs_df = documents(spark, [(1, "SPDX-License-Identifier: MIT AND LicenseRef-Own")])
    assert with_licenses(docs_df).first().category == "unknown"


def test_keyword_and_compression_prefilters_match_brute_force(scanner):
    rng = random.Random(6)
    templates = standard_templates()
    compiled_templates = [
        CompiledTemplate(template, zstandard.ZstdCompressor()) for template in templates
    ]
    for _ in range(60):
        text = " ".join(
            f"{generate_text(rng, rng.randrange(60))} {template.wording}."
            for template in rng.sample(templates, 4)
        )
        words = normalize_words(text)
        all_matches = [
            LicenseNotice(
                *compiled.template[:2],
                words[first].start,
                words[last].end,
                0,
                missing,
                added,
            )
            for compiled in compiled_templates
            for first, last, missing, added in compiled.occurrences(
                [word.text for word in words]
            )
        ]
        actual = [notice._replace(saved_bytes=0) for notice in scanner.notices(text)]
        assert actual == resolve_notices(text, all_matches)
