"""Test license scanning on synthetic file trees and real license texts, and against brute-force scoring."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest

from gridmill.llm import queries
from gridmill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from gridmill.llm.licenses import scan_licenses
from tests.compare import assert_rows, collect_rows
from tests.llm import plain_licenses
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    write_tables,
)

# Debian's license directory, and SPDX identifiers for files that are not named after theirs.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
SYSTEM_NAMES = {"Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"}

MIT_FILE = f"MIT License\n\nCopyright (c) 2020 Example. All rights reserved.\n\n{textwrap.fill(TEMPLATES['MIT'][1])}\n"
GPL_HEADER = (
    textwrap.indent(textwrap.fill(TEMPLATES["GPL-2.0"][2]), "# ")
    + "\n#\n# Written at night.\nimport os\n"
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}

PROPRIETARY = "LicenseRef-Proprietary"


def wrap_paragraphs(text, width=70):
    return "\n\n".join(
        textwrap.fill(paragraph, width) for paragraph in text.split("\n\n")
    )


def make_bsd_license(n_clauses):
    grant, *clauses = TEMPLATES[f"BSD-{n_clauses}-Clause"][-1].split("\n\n")
    parts = [
        grant,
        *(f"{number}. {clause}" for number, clause in enumerate(clauses, 1)),
    ]
    return "Copyright (c) 2020 Example\nAll rights reserved.\n\n" + "\n".join(
        map(textwrap.fill, parts)
    )


# Each case is (path, text, license, origin, directory the license is inherited from).
FILE_TREE_CASES = [
    ("LICENSE", MIT_FILE, "MIT", "license_file", None),
    ("top.py", "print()", "MIT", "inherited", ""),
    ("a/b/c/deep.py", "print()", "MIT", "inherited", ""),
    ("a/own.py", GPL_HEADER, "GPL-2.0", "notice", None),
    ("a/beside.py", "print()", "MIT", "inherited", ""),
    (
        "lib/LICENSE-APACHE",
        TEMPLATES["Apache-2.0"][2],
        "Apache-2.0",
        "license_file",
        None,
    ),
    ("lib/Licence.md", "SPDX-License-Identifier: ISC", "ISC", "license_file", None),
    ("./lib//x/y.c", "int x;", "Apache-2.0 AND ISC", "inherited", "lib"),
    (
        "lib/y/COPYING",
        "Copyright Example. All rights reserved. Ask me.",
        UNKNOWN,
        "license_file",
        None,
    ),
    ("lib/y/z/secret.c", "int s;", UNKNOWN, "inherited", "lib/y"),
    ("blank/LICENSE", None, UNKNOWN, "license_file", None),
    (
        "closed/LICENSE",
        "All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "license_file",
        None,
    ),
    (
        "vendor/LICENSE",
        "Proprietary and confidential. You may not copy it.",
        PROPRIETARY,
        "license_file",
        None,
    ),
    ("vendor/code.c", "int v;", PROPRIETARY, "inherited", "vendor"),
    *(
        (
            f"bsd{n}/LICENSE",
            make_bsd_license(n),
            f"BSD-{n}-Clause",
            "license_file",
            None,
        )
        for n in (2, 3, 4)
    ),
    *(
        (
            f"bsd{n}.c",
            textwrap.indent(make_bsd_license(n), " * "),
            f"BSD-{n}-Clause",
            "notice",
            None,
        )
        for n in (2, 3, 4)
    ),
    (
        "old.py",
        "Licensed under the Apache License, Version 1.1.",
        UNKNOWN,
        "notice",
        None,
    ),
    ("new.py", "Licensed under the Apache License v2.0", "Apache-2.0", "notice", None),
    ("denied.py", "Not released under the MIT License.", UNKNOWN, "notice", None),
    ("variant.txt", "Licensed under CC BY-NC-ND 4.0.", UNKNOWN, "notice", None),
    ("library/z.c", "int z;", "MIT", "inherited", ""),
    (
        "tools/license.py",
        "# SPDX-License-Identifier: MPL-2.0\nx = 1",
        "MPL-2.0",
        "notice",
        None,
    ),
    (
        "tools/talk.txt",
        "Mit der Bahn. My driving license was under the mat.",
        "MIT",
        "inherited",
        "",
    ),
    ("tools/other.txt", "Released under the Frobnitz License.", "MIT", "inherited", ""),
    (
        "long.txt",
        "Some words. " * 50_000 + "Licensed under CC BY-SA 4.0.",
        "CC-BY-SA-4.0",
        "notice",
        None,
    ),
    (None, "print()", None, "none", None),
    (None, "All rights reserved.", ALL_RIGHTS_RESERVED, "notice", None),
    *(
        (f"odd/{i}", text, "MIT", "inherited", "")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
]


def test_files_use_own_license_or_inherit_from_nearest_directory(
    spark, without_broadcasts, capsys
):
    rows = [
        *enumerate(FILE_TREE_CASES),
        (1, FILE_TREE_CASES[1]),
        (None, FILE_TREE_CASES[3]),
    ]
    result_df = scan_licenses(
        make_dataframe(spark, "files", [(doc_id, *file[:2]) for doc_id, file in rows])
    )

    assert_rows(
        result_df.drop("similarity"),
        [(doc_id, path, *expected) for doc_id, (path, _, *expected) in rows],
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_each_template_matches_its_own_license(spark):
    templates = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    files_df = make_dataframe(
        spark,
        "files",
        [
            (i, f"{i}.txt", wrap_paragraphs(text))
            for i, (_, text) in enumerate(templates)
        ],
    )
    assert_rows(
        scan_licenses(files_df).select("doc_id", "license"),
        enumerate(name for name, _ in templates),
    )


def test_random_file_tree_matches_brute_force(spark, tmp_path):
    rng = random.Random(4)
    template_texts = [text for texts in TEMPLATES.values() for text in texts]

    def add_noise(text):
        replacements = ["", "2", "not", "lesser", "frobnitz", "mit", "license"]
        words = (
            rng.choice(replacements) if rng.random() < 0.12 else word
            for word in text.split(" ")
        )
        return wrap_paragraphs(" ".join(words), rng.choice([30, 70, 500]))

    def generate_file(doc_id):
        name = rng.choice([f"LICENSE-{doc_id}", *[f"{doc_id}.txt"] * 5])
        parts = [
            (
                add_noise(rng.choice(template_texts))
                if rng.random() < 0.4
                else generate_text(rng, 9)
            )
            for _ in range(doc_id % 4)
        ]
        path = "/".join([*rng.choices("abc", k=rng.randint(1, 5)), name])
        return doc_id, path, rng.choice(["\n\n", "\n"]).join(parts)

    files = [generate_file(doc_id) for doc_id in range(500)]

    actual = sorted(
        collect_rows(queries.scan_licenses(spark, write_tables(tmp_path, files=files)))
    )

    expected = plain_licenses.scan_files(files, TEMPLATES, 0.75)
    assert (
        len({row[2] for row in expected}) > 30
        and len({row[3] for row in expected}) >= 3
    )
    assert actual == [(*row[:4], pytest.approx(row[4]), row[5]) for row in expected]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system keeps no licence texts"
)
@pytest.mark.parametrize(
    "as_templates",
    [False, True],
    ids=["built-in templates", "whole texts as templates"],
)
def test_system_license_files_match_only_their_own_license(spark, as_templates):
    paths = [path for path in SYSTEM_LICENSES.iterdir() if not path.is_symlink()]
    texts = {
        SYSTEM_NAMES.get(p.name, re.sub(r"(?<=-\d)$", ".0", p.name)): p.read_text()
        for p in paths
    }
    texts = {name: text for name, text in texts.items() if name in TEMPLATES}
    files_df = make_dataframe(
        spark,
        "files",
        [(1, f"{name}/LICENSE", f"Our tool\n\n{text}") for name, text in texts.items()],
    )

    result_df = scan_licenses(
        files_df,
        {name: [text] for name, text in texts.items()} if as_templates else TEMPLATES,
    )

    assert_rows(
        result_df.select("path", "license"),
        [(f"{name}/LICENSE", name) for name in texts],
    )


def test_uses_tf_idf_cosine_similarity_and_breaks_ties_by_name(spark):
    templates = {"b": ["red license red fox"], "a": ["blue license blue fox"]}
    texts = ["red license fox fox cub", "license fox"]

    def to_unit_vector(text):
        doc_frequencies = {"license": 2, "fox": 2}
        counts = Counter(text.split())
        weights = {
            term: (1 + math.log(n)) * math.log(3 / (doc_frequencies.get(term, 1) + 0.5))
            for term, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(text, name):
        return sum(
            weight * to_unit_vector(*templates[name]).get(term, 0)
            for term, weight in to_unit_vector(text).items()
        )

    files_df = make_dataframe(
        spark, "files", [(i, "f", text) for i, text in enumerate(texts)]
    )
    result_df = scan_licenses(files_df, templates, min_similarity=0.01).select(
        "doc_id", "license", "similarity"
    )
    assert sorted(collect_rows(result_df)) == [
        (i, name, pytest.approx(cosine_similarity(texts[i], name)))
        for i, name in enumerate("ba")
    ]


def test_detects_notices_without_the_word_license(spark):
    cases = [
        ("LICENSE", "Released under the MIT License.", "MIT", "license_file"),
        (
            "essay.txt",
            "Some words. Released under CC BY-SA 4.0.",
            "CC-BY-SA-4.0",
            "notice",
        ),
        ("data/COPYING", "CC0 1.0 Universal", "CC0-1.0", "license_file"),
        ("data/table.csv", "a,b", "CC0-1.0", "inherited"),
        ("tool/LICENSE", "MIT\n", "MIT", "license_file"),
        ("data/card.yaml", "license: mit", "MIT", "notice"),
        ("data/german.txt", "Mit oder ohne Zucker? Mit.", "CC0-1.0", "inherited"),
    ]
    result_df = scan_licenses(
        make_dataframe(spark, "files", [(i, *file[:2]) for i, file in enumerate(cases)])
    )
    assert_rows(
        result_df.select("path", "license", "origin"),
        [(path, *expected) for path, _, *expected in cases],
    )


@pytest.mark.parametrize(("min_similarity", "fewest"), [(0.5, 1), (0.75, 3), (1.0, 4)])
def test_custom_template_matches_all_passages_meeting_min_similarity(
    spark, min_similarity, fewest
):
    # The four words have equal weight, so a passage with n of them has cosine similarity sqrt(n / 4).
    words = ["take", "it", "and", "enjoy"]
    passages = [subset for n in range(1, 5) for subset in combinations(words, n)]
    files_df = make_dataframe(
        spark,
        "files",
        [(i, "f", " ".join(passage)) for i, passage in enumerate(passages)],
    )

    result_df = scan_licenses(
        files_df, {"gift": [" ".join(words)]}, min_similarity=min_similarity
    ).dropna(subset="license")

    assert_rows(
        result_df.select("doc_id"),
        [(i,) for i, passage in enumerate(passages) if len(passage) >= fewest],
    )


def test_detects_all_sample_notices_without_false_positives(spark, documents):
    files_df = make_dataframe(
        spark,
        "files",
        [(doc_id, f"{source}/{doc_id}", text) for doc_id, text, source in documents],
    )
    result_df = (
        scan_licenses(files_df).dropna(subset="license").select("doc_id", "license")
    )
    assert_rows(
        result_df,
        [
            (i, name)
            for i, text, _ in documents
            for notice, name in NOTICES.items()
            if notice in text
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_dataframe(spark, "files", [])).isEmpty()
