import random
import re
import textwrap
from itertools import combinations

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    mutate_text,
    with_ids,
    random_text,
    records,
)
from wickwork.llm.license_templates import (
    BSD_GRANT,
    BSD_TERMS,
    BSD_THIRD_CLAUSE,
    MIT_GRANT,
    MIT_TERMS,
    TEMPLATES,
)
from wickwork.llm.licenses import scan_licenses


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def sentence_runs(text):
    sentences = re.split(r"\.\s|\n", text)
    return [
        " ".join(sentences[start:end])
        for start, end in combinations(range(len(sentences) + 1), 2)
    ]


def buried(text):
    return "\n".join(
        [
            textwrap.fill(random_text(1, 500), 78),
            text,
            textwrap.fill(random_text(2, 500), 78),
        ]
    )


def test_size_pruning_has_no_false_negatives(spark):
    rng = random.Random(1)
    texts = []
    for seed, (_, template_text) in enumerate([*TEMPLATES[:20]] * 8 + [*TEMPLATES]):
        words = mutate_text(template_text, seed, seed % 3).split()
        texts.append(
            " ".join(
                words[: round(len(words) * rng.uniform(0.6, 1.3))]
                + random_text(seed, seed % 4 * 3).split()
            )
        )
    texts += [
        textwrap.fill(f"{random_text(1, 20)} {text} {random_text(2, 20)}", 78)
        for text in texts[:40]
    ]
    results = index_by_doc_id(scan_licenses(documents(spark, with_ids(texts))))
    template_bigrams = [bigrams(text) for _, text in TEMPLATES]
    for doc_id, text in enumerate(texts):
        neg_dice, name = min(
            (-2 * len(candidate & template) / (len(candidate) + len(template)), name)
            for candidate in map(bigrams, sentence_runs(text))
            for (name, _), template in zip(TEMPLATES, template_bigrams)
        )
        assert (results[doc_id]["license"], results[doc_id]["dice"]) == (
            (name, -neg_dice) if -neg_dice >= 0.8 else (None, None)
        )
    assert 30 < sum(row["license"] is not None for row in results.values()) < len(texts)


def test_detects_licenses_in_lines_paragraphs_and_whole_texts(spark):
    commented_license = f"{MIT_GRANT}{MIT_TERMS}".replace("\n", "\n# ")
    notices = "RELEASED UNDER THE MIT LICENCE\nAll rights reserved."
    cases = dict.fromkeys(EDGE_CASE_TEXTS, []) | {
        f"{random_text(1, 60_000)}\n{notices}": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        f"{random_text(2, 900)}\n{commented_license}\n{random_text(3, 900)}": ["MIT"],
        f"Copyright 2020 Nobody\n{BSD_GRANT}{BSD_THIRD_CLAUSE}{BSD_TERMS}": [
            "BSD-3-Clause"
        ],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "The MIT campus needs no license to visit.": [],
    }
    rows = [*with_ids(cases), *with_ids(cases)[-2:], (None, "Licensed under CC0 1.0")]
    results = records(scan_licenses(documents(spark, rows)))
    assert len(results) == len(cases) + 1
    assert {row["doc_id"]: row["licenses"] for row in results} == dict(
        enumerate(cases.values())
    ) | {None: ["CC0-1.0"]}


def test_detects_inline_notices_and_spdx_tags(spark):
    cases = {
        "Copyright 2020 Nobody Ltd. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        f"{random_text(1, 400)}. Licensed under the Apache License, Version 2.0. {random_text(2, 400)}": [
            "Apache-2.0"
        ],
        "Home | About us | Licensed under CC BY-SA 4.0 · Write to us": ["CC-BY-SA-4.0"],
        f"// SPDX-License-Identifier: GPL-2.0-or-later\n{random_text(3, 50)}": [
            "GPL-2.0"
        ],
        "# SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "# SPDX-License-Identifier: BSD-4-Clause": [],
        "They know all rights. Reserved seats are released under the stairs.": [],
    }
    results = index_by_doc_id(scan_licenses(documents(spark, with_ids(cases))))
    assert [results[doc_id]["licenses"] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_detects_multi_paragraph_and_line_wrapped_licenses_in_long_texts(spark):
    clauses = re.sub(r" (?=\d\. )", "\n\n", BSD_GRANT)
    cases = [
        ("BSD-2-Clause", clauses + BSD_TERMS),
        ("BSD-3-Clause", clauses + BSD_THIRD_CLAUSE + BSD_TERMS),
    ]
    for width in (78, 12):
        cases += [
            (name, textwrap.fill(text, width, break_long_words=False))
            for name, text in TEMPLATES[:17]
        ]
    results = index_by_doc_id(
        scan_licenses(documents(spark, with_ids(buried(text) for _, text in cases)))
    )
    for doc_id, (name, _) in enumerate(cases):
        assert results[doc_id] == {
            "doc_id": doc_id,
            "license": name,
            "dice": 1,
            "licenses": [name],
        }


def test_deduplicates_overlapping_matches_and_keeps_adjacent_licenses(spark):
    cases = {
        "This work is licensed under the GNU General Public License,\nversion 3.": [
            "GPL-3.0"
        ],
        "Now licensed under CC BY 4.0 too.\nLicensed under CC BY-SA 4.0.": [
            "CC-BY-4.0",
            "CC-BY-SA-4.0",
        ],
        f"{MIT_GRANT}Icons licensed under CC0 1.0{MIT_TERMS}": ["CC0-1.0", "MIT"],
        "Released under\nthe MIT License.\n" * 2000: ["MIT"],
    }
    results = index_by_doc_id(
        scan_licenses(documents(spark, with_ids(map(buried, cases))))
    )
    assert [results[doc_id]["licenses"] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_ties_and_empty_inputs(spark):
    docs = documents(spark, [(1, "do as you like")])
    templates = [("B", "Do as you like"), ("A", "do as you like!"), ("C", None)]
    assert index_by_doc_id(scan_licenses(docs, templates))[1]["licenses"] == ["A"]
    assert index_by_doc_id(scan_licenses(docs, []))[1]["license"] is None
    assert records(scan_licenses(documents(spark, []))) == []
