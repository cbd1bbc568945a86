import random
import re
import textwrap
from itertools import combinations, pairwise

from quayside.llm.license_templates import (
    Template,
    standard_templates,
    templates_from_folder,
)
from quayside.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    random_text,
    words,
)
from tests.support import row_multiset


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def test_identifies_license_notices_headers_and_full_texts(spark):
    rng = random.Random(14)
    license_texts = {
        template.license: template.text for template in standard_templates()
    }
    header = textwrap.indent(textwrap.fill(license_texts["GPL-2.0"], 60), "# ")
    cases = {
        f"{random_text(rng, 300)}\nReleased under the MIT Licence.\n{random_text(rng, 300)}": "MIT",
        f"{random_text(rng, 50)}. Licensed under CC BY-NC 4.0. {random_text(rng, 50)}": "CC-BY-NC-4.0",
        "LICENSED UNDER CC-BY 4.0": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        f"# Copyright 2020 Nobody\n#\n{header}\n\nimport os\n{random_text(rng, 200)}": "GPL-2.0",
        f"Copyright (c) 2020 Nobody. All rights reserved.\n\n{license_texts['BSD-3-Clause']}": "BSD-3-Clause",
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}": "Apache-2.0",
        "© 2024 Nobody. All rights reserved.": "All-Rights-Reserved",
        "This work is licensed under the table.": "Unidentified",
        "Released under the Homemade License.": None,
        "She was released under the supervision of a doctor at MIT.": None,
        random_text(rng, 500): None,
    }
    actual = collect_by_id(scan_licenses(make_numbered_documents(spark, cases)))
    assert [actual[doc_id].license for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert actual[0][2:] == (
        "permissive",
        1.0,
        "Released under the MIT Licence.",
        ["MIT"],
    )


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(15)
    originals = [words(rng, size) for size in (2, 3, 5, 8, 13, 30, 31, 80, 200)]
    texts = []
    for original in originals * 40:
        offset = rng.randint(0, len(original) // 2)
        variants = [
            original[offset:],
            original + words(rng, offset + 1),
            words(rng, offset) + original[offset:],
        ]
        texts.append(" ".join(rng.choice(variants)))
    templates = [
        Template(str(i), "made-up", " ".join(original))
        for i, original in enumerate(originals)
    ]
    expected = []
    reference_bigrams = {
        template.license: bigrams(template.text) for template in templates
    }
    for doc_id, grams in enumerate(map(bigrams, texts)):
        dice, name = max(
            (2 * len(grams & ref) / (len(grams) + len(ref)), name)
            for name, ref in reference_bigrams.items()
        )
        expected.append((doc_id, name, dice) if dice >= 0.8 else (doc_id, None, None))
    assert row_multiset(
        scan_licenses(make_numbered_documents(spark, texts), templates).select(
            "doc_id", "license", "dice"
        )
    ) == row_multiset(expected)


def test_detects_multi_paragraph_license_in_long_text(spark):
    rng = random.Random(16)
    license_texts = {
        template.license: template.text for template in standard_templates()
    }

    def format_license(name):
        clauses = re.split(r"\s(?=\d\. |THIS SOFTWARE IS)", license_texts[name])
        return "\n\n".join(textwrap.fill(clause, 72) for clause in clauses)

    bsd2 = format_license("BSD-2-Clause")
    bsd3 = format_license("BSD-3-Clause")
    header = textwrap.indent(
        f"Copyright 2020 Nobody.\nAll rights reserved.\n\n{bsd2}", "# ", lambda _: True
    )
    notices = (
        "This software is released under the MIT License. Released under CC BY 4.0."
    )
    texts = [
        f"{prefix}\n\n{random_text(rng, 2000)}"
        for prefix in (bsd2, header, bsd3, f"{bsd3}\n\n{bsd2}", notices)
    ]
    actual = collect_by_id(scan_licenses(make_numbered_documents(spark, texts)))
    assert actual[0][1:] == ("BSD-2-Clause", "permissive", 1.0, bsd2, ["BSD-2-Clause"])
    assert (actual[1].license, actual[1].licenses) == (
        "BSD-2-Clause",
        ["All-Rights-Reserved", "BSD-2-Clause"],
    )
    assert actual[2][1:] == ("BSD-3-Clause", "permissive", 1.0, bsd3, ["BSD-3-Clause"])
    assert actual[3].licenses == ["BSD-2-Clause", "BSD-3-Clause"]
    assert actual[4].licenses == ["CC-BY-4.0", "MIT"]


def test_finds_best_matching_span_of_lines_and_sentences(spark):
    rng = random.Random(17)
    original = words(rng, 40)
    reference = bigrams(" ".join(original))
    texts = []
    expected = []
    for doc_id in range(80):
        boundaries = [0, *sorted(rng.sample(range(1, 40), rng.randint(1, 39))), 40]
        segments = [
            " ".join(original[start:end]) for start, end in pairwise(boundaries)
        ]
        for _ in range(rng.randint(0, 6)):
            position = rng.randrange(len(segments))
            segments[position:position] = words(rng, rng.randint(1, 2)) * rng.choice(
                [1, 1, 6]
            )
        segments = (
            words(rng, rng.randint(0, 40)) + segments + words(rng, rng.randint(0, 20))
        )
        texts.append(
            "".join(
                segment + rng.choice(["\n", ". ", "\n#\n", "!\r\n\r\n"])
                for segment in segments
            )
        )
        spans = (
            bigrams(" ".join(segments[start:end]))
            for start, end in combinations(range(len(segments) + 1), 2)
        )
        scores = [
            (
                len(span & reference),
                2 * len(span & reference) / (len(span) + len(reference)),
            )
            for span in spans
        ]
        expected.append(
            (
                doc_id,
                max((score for score in scores if score[1] >= 0.8), default=(0, None))[
                    1
                ],
            )
        )
    actual = scan_licenses(
        make_numbered_documents(spark, texts),
        [Template("Own", "made-up", " ".join(original))],
    )
    assert row_multiset(actual.select("doc_id", "dice")) == row_multiset(expected)


def test_match_can_span_any_number_of_repeated_lines(spark):
    rng = random.Random(18)
    first, second = (" ".join(words(rng, 20)) for _ in range(2))
    text = "\n".join(
        [
            random_text(rng, 100),
            first,
            *["to", "fro"] * 2500,
            second,
            random_text(rng, 100),
        ]
    )
    actual = scan_licenses(
        make_numbered_documents(spark, [text]),
        [Template("Own", "made-up", f"{first} {second}")],
    )
    assert actual.first().license == "Own"


def test_handles_edge_case_rows_with_templates_from_folder(spark, tmp_path):
    (tmp_path / "Own.txt").write_text("A row that has no ID at all!")
    actual = scan_licenses(
        make_edge_case_documents(spark), templates_from_folder(str(tmp_path))
    ).select("doc_id", "licenses")
    assert row_multiset(actual) == row_multiset(
        (doc_id, ["Own"] if doc_id is None else []) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_handles_empty_inputs(spark):
    assert scan_licenses(documents(spark)).count() == 0
    assert (
        scan_licenses(make_numbered_documents(spark, ["All rights reserved."]), [])
        .first()
        .license
        is None
    )
