"""Tests that boilerplate lines are removed only from the sites where they are frequent."""

from __future__ import annotations

import re

from pyspark.sql.functions import lit, try_parse_url

from keelwatch.llm.boilerplate import strip_boilerplate
from tests.llm.corpora import documents
from tests.support import assert_rows_equal, get_physical_plan

PAGE_SCHEMA = "doc_id bigint, text string, site string"


def test_strips_only_lines_exceeding_max_ratio_per_host(spark):
    small_site = [
        (n, f"Menu\nsmall {n}", f"https://small.example/{n}") for n in range(3)
    ]
    large_site = [
        (
            10 + n,
            "Menu\n" * (n < 4) + "Sale\n" * (n < 5) + f"large {n}",
            "http://large.example",
        )
        for n in range(8)
    ]
    host = try_parse_url("site", lit("HOST"))
    stripped = strip_boilerplate(
        documents(spark, small_site + large_site, PAGE_SCHEMA), host, max_ratio=0.5
    )
    expected = [(n, "small.example", 1, f"small {n}") for n in range(3)]
    expected += [
        (10 + n, "large.example", int(n < 5), "Menu\n" * (n < 4) + f"large {n}")
        for n in range(8)
    ]
    assert_rows_equal(stripped.drop("n_lines"), expected)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(stripped))


def test_handles_edge_case_rows(spark):
    long_body = "\n".join(f"line {n}" for n in range(20_000))
    cases = [
        ((1, "Menu\n\nown\nown\nown\n  Menu\r\n", "a"), (7, 2, "\nown\nown\nown\n")),
        ((2, "Menu\n\ntwice", "a"), (3, 1, "\ntwice")),
        ((2, "Menu\n\ntwice", "a"), (3, 1, "\ntwice")),
        ((2, "Menu\n\ntwice", "b"), (3, 0, "Menu\n\ntwice")),
        ((2, "menu\nMenu", "a"), (2, 1, "menu")),
        ((None, "Menu", "a"), (1, 1, "")),
        ((3, None, "a"), (0, 0, "")),
        ((4, "", "a"), (0, 0, "")),
        ((5, long_body + "\nMenu" * 20_000, "a"), (40_000, 20_000, long_body)),
        *[((6 + n, "Menu", None), (1, 0, "Menu")) for n in range(3)],
    ]
    stripped = strip_boilerplate(
        documents(spark, [row for row, _ in cases], PAGE_SCHEMA), "site"
    )
    assert_rows_equal(
        stripped, [(doc_id, site, *expected) for (doc_id, _, site), expected in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(documents(spark, [], PAGE_SCHEMA), "site").isEmpty()
