"""Tests for license detection. The copyright lines and in-house license here are fictional."""

import textwrap
from importlib.resources import files

from shelfclock.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    read_licenses,
    standard_licenses,
)
from shelfclock.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents_df, edge_case_documents, generate_text
from tests.support.compare import assert_rows
from tests.support.plans import get_query_plan


def read_license_text(name: str) -> str:
    return files("shelfclock.llm").joinpath(f"license_texts/{name}.txt").read_text()


def test_reformatted_licenses_match_but_modified_or_mentioned_ones_do_not(spark):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    body = generate_text(0, 50)
    british_mit = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“")
    )
    commented_mit = textwrap.indent(
        "Copyright (c) 1999 A. Nobody\n" + textwrap.fill(mit, 30), " * "
    )
    lettered_bsd = (
        bsd.replace("1. ", "(a) ").replace("2. ", "(b) ").replace("3. ", "(c) ")
    )
    cases = [
        (mit.upper().replace("\n", "\r\n"), "MIT", ["MIT"]),
        (
            f"The MIT License (MIT)\n\n© 2020 Made-up Ltd\n\n{british_mit}",
            "MIT",
            ["MIT"],
        ),
        (commented_mit, "MIT", ["MIT"]),
        (
            f"Copyright 2001 Nobody. All rights reserved.\n{lettered_bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        ),
        (f"{body}\nLicenced under CC BY-NC 4.0.\n{body}", None, ["CC-BY-NC-4.0"]),
        (f"{body}\n\n# Released under\n# the MIT License\n#\n{body}", None, ["MIT"]),
        (mit.replace("free of charge", "for a fee"), None, []),
        ("This is not released under the MIT License.", None, []),
        ("Licensed under the GNU General Public License, version 9.", None, []),
    ]
    docs = make_documents_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    result = scan_licenses(docs, standard_licenses(spark))
    assert_rows(result.drop("digest"), [(n, *case[1:]) for n, case in enumerate(cases)])
    assert "BroadcastHashJoin" in get_query_plan(
        result
    ) and "Python" not in get_query_plan(result)


def test_edge_cases_do_not_match_and_custom_licenses_load_from_directory(
    spark, tmp_path
):
    (tmp_path / "House-1.0.txt").write_text("Take it,\nand keep it.")
    (tmp_path / "Blank.txt").write_text("...")
    catalog = read_licenses(spark, str(tmp_path))
    result = scan_licenses(
        make_documents_df(spark, [*edge_case_documents(), (9, "TAKE IT & KEEP IT")]),
        catalog,
    )
    unmatched_rows = [
        (doc_id, None, []) for doc_id, _ in {row[:2] for row in edge_case_documents()}
    ]
    assert_rows(
        result.drop("digest"), [*unmatched_rows, (9, "House-1.0", ["House-1.0"])]
    )
    assert scan_licenses(make_documents_df(spark, []), catalog).isEmpty()
