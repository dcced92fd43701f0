"""Test license scanning on a synthetic source tree with fictional copyright holders."""

import math
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from tallypress.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tallypress.llm.licenses import UNRECOGNISED, scan_licenses
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df, make_edge_case_documents

FILES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "path": pa.string(), "text": pa.string()}
)
LICENSE_TEXTS = dict(reversed(TEMPLATES))
COPYRIGHT_NOTICE = "Copyright (c) 2021 Example Widgets Ltd. All rights reserved."


def make_license_header(text, comment_prefix):
    return "".join(
        f"{comment_prefix} {line}\n"
        for line in [COPYRIGHT_NOTICE, "", *textwrap.wrap(text, 60)]
    )


FILE_TREE_CASES = [
    ("a/LICENSE", f"{COPYRIGHT_NOTICE}\n\n{LICENSE_TEXTS['MIT']}", "MIT", "own", None),
    ("a/main.py", "print('hello')", "MIT", "inherited", "a"),
    ("./a//x/y/z/deep.py", None, "MIT", "inherited", "a"),
    ("a/license.py", "def check_license(key): ...", "MIT", "inherited", "a"),
    ("a/vendor/COPYING", LICENSE_TEXTS["GPL-2.0"], "GPL-2.0", "own", None),
    ("a/vendor/lib/c.c", "int x;", "GPL-2.0", "inherited", "a/vendor"),
    ("a/vendor2/c.c", "", "MIT", "inherited", "a"),
    ("a/odd/LICENCE.txt", "Ask us first.", UNRECOGNISED, "own", None),
    ("a/odd/d.c", "int y;", UNRECOGNISED, "inherited", "a/odd"),
    (
        "a/g.c",
        make_license_header(LICENSE_TEXTS["GPL-3.0"], " *") + "int z;\n" * 90,
        "GPL-3.0",
        "own",
        None,
    ),
    (
        "a/h.py",
        make_license_header(LICENSE_TEXTS["Apache-2.0"], "#") + "x = 1",
        "Apache-2.0",
        "own",
        None,
    ),
    (
        "a/two.go",
        make_license_header(LICENSE_TEXTS["BSD-2-Clause"], "//"),
        "BSD-2-Clause",
        "own",
        None,
    ),
    (
        "a/three.go",
        make_license_header(LICENSE_TEXTS["BSD-3-Clause"], "//"),
        "BSD-3-Clause",
        "own",
        None,
    ),
    (
        "a/tag.rs",
        "// SPDX-License-Identifier: MPL-2.0\nfn main() {}",
        "MPL-2.0",
        "own",
        None,
    ),
    ("a/closed.c", f"/* {COPYRIGHT_NOTICE} */", ALL_RIGHTS_RESERVED, "own", None),
    ("b/LICENSE-MIT", "MIT Licence", "MIT", "own", None),
    (
        "b/LICENSE-APACHE-2.0.txt",
        LICENSE_TEXTS["Apache-2.0"],
        "Apache-2.0",
        "own",
        None,
    ),
    ("b/src/lib.rs", "fn f() {}", "Apache-2.0 AND MIT", "inherited", "b"),
    (
        "c/story.txt",
        "They lost a driving licence and asked permission to go.",
        None,
        "none",
        None,
    ),
    (
        "c/essay.txt",
        "Words.\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "own",
        None,
    ),
    (
        "c/in.txt",
        "Prose before. Licensed under CC BY 4.0. And after.",
        "CC-BY-4.0",
        "own",
        None,
    ),
    ("top.txt", "Nothing.", None, "none", None),
    (None, "Released under the MIT License.", "MIT", "own", None),
]


@pytest.mark.usefixtures("as_if_large")
def test_file_notice_takes_precedence_over_nearest_directory_license(spark):
    cases = FILE_TREE_CASES + [
        (f"a/many/{n}.py", "pass", "MIT", "inherited", "a") for n in range(30)
    ]
    result_df = scan_licenses(
        make_df(spark, FILES_SCHEMA, [(n, *row[:2]) for n, row in enumerate(cases)])
    )
    assert_rows_equal(
        result_df.drop("similarity"),
        [(n, row[0], *row[2:]) for n, row in enumerate(cases)],
    )


def test_handles_edge_case_rows_under_root_license(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    files = [
        (doc_id, "same/path", text) for doc_id, text in make_edge_case_documents(notice)
    ]
    expected = [
        (row[0], "GPL-3.0" if notice in (row[2] or "") else "ISC") for row in files
    ]
    files += [(1, "LICENSE", LICENSE_TEXTS["ISC"]), (2, None, "")]
    result_df = scan_licenses(make_df(spark, FILES_SCHEMA, files))
    assert_rows_equal(
        result_df.select("doc_id", "license"), [*expected, (1, "ISC"), (2, None)]
    )


def test_similarity_is_tf_idf_cosine_with_ties_broken_by_name(spark):
    templates = [("B", "license to use use freely"), ("A", "license to use use freely")]
    templates += [("C", "license to sell")]
    text = "a license to use freely"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(text):
        doc_freq = Counter(
            term
            for _, template_text in templates
            for term in count_terms(template_text)
        )
        weights = {
            term: (1 + math.log(count)) * math.log(1 + 3 / max(1, doc_freq[term]))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        w * compute_tf_idf(templates[0][1]).get(term, 0)
        for term, w in compute_tf_idf(text).items()
    )
    [actual] = scan_licenses(
        make_df(spark, FILES_SCHEMA, [(1, "f", text)]), templates, 0.1
    ).collect()
    assert (actual.license, actual.similarity) == ("A", pytest.approx(cosine))


def test_handles_empty_input_and_no_templates(spark):
    assert_rows_equal(scan_licenses(make_df(spark, FILES_SCHEMA, []), []), [])
