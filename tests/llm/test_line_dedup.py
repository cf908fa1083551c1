"""Tests for removing boilerplate lines based on the fraction of a site's pages that contain them."""

import pytest

from starmill.llm.line_dedup import (
    find_boilerplate_lines,
    drop_boilerplate_lines,
    extract_host,
)
from tests.llm.support import conflicting_columns_preserved, with_conflicting_columns
from tests.support import (
    get_executed_plan,
    create_df,
    planned_as_if_large,
    to_sorted_tuples,
)

PAGES_SCHEMA = "page bigint, site string, text string"


def strip(spark, pages, **thresholds):
    pages_df = create_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return (
        drop_boilerplate_lines(pages_df, "site", **thresholds).orderBy("page").collect()
    )


def test_line_frequency_is_computed_per_site(spark, as_if_large):
    small_site_pages = [("small", f"footer\nown {i}") for i in range(3)]
    large_site_pages = [
        ("large", f"footer\nown {i}" if i < 3 else "") for i in range(12)
    ]
    stripped = strip(
        spark, small_site_pages + large_site_pages, max_ratio=0.5, min_pages=2
    )
    assert [row.text for row in stripped[:4]] == [
        "own 0",
        "own 1",
        "own 2",
        "footer\nown 0",
    ]


@pytest.mark.parametrize(
    ("max_ratio", "min_pages", "dropped"), [(0.5, 2, 0), (0.49, 2, 2), (0.49, 3, 0)]
)
def test_boilerplate_must_exceed_max_ratio_and_reach_min_pages(
    spark, max_ratio, min_pages, dropped
):
    pages = [
        ("site", "menu\na"),
        ("site", "menu\nb"),
        ("site", "c\nc\nc\nc"),
        ("site", None),
    ]
    assert (
        sum(
            row.n_dropped
            for row in strip(spark, pages, max_ratio=max_ratio, min_pages=min_pages)
        )
        == dropped
    )


def test_ignores_surrounding_whitespace_keeps_blank_lines_and_handles_nulls(spark):
    pages = [
        (None, "menu\r\n\nbody\n menu\t"),
        ("", "menu\n\nMENU\n"),
        (None, "menu"),
        (None, "menu"),
        (None, None),
    ]
    stripped = strip(spark, pages, max_ratio=0.3, min_pages=2)
    expected = [
        ("\nbody", 4, 2),
        ("\nMENU\n", 4, 1),
        ("", 1, 1),
        ("", 1, 1),
        (None, 0, 0),
    ]
    assert [(row.text, row.n_lines, row.n_dropped) for row in stripped] == expected


def test_drops_boilerplate_from_long_pages(spark):
    boilerplate = "\n".join(map(str, range(100_000)))
    stripped = strip(
        spark, [("site", f"{boilerplate}\nend {i}") for i in range(2)], min_pages=2
    )
    assert [(row.text, row.n_dropped) for row in stripped] == [
        ("end 0", 100_000),
        ("end 1", 100_000),
    ]


def test_extracts_hosts_from_urls_and_preserves_other_columns(spark):
    urls = ["http://A.example/1", "https://a.example:8080/2?x", "not an address", None]
    pages_df = with_conflicting_columns(
        create_df(spark, [(url, "menu") for url in urls], "url string, text string"),
        "n_lines",
    )
    boilerplate_df = find_boilerplate_lines(pages_df, extract_host("url"), min_pages=2)
    assert to_sorted_tuples(boilerplate_df.drop("line_hash")) == [
        ("", 2, 1.0),
        ("a.example", 2, 1.0),
    ]
    stripped = drop_boilerplate_lines(
        pages_df, extract_host("url"), min_pages=2
    ).collect()
    assert conflicting_columns_preserved(stripped) and {
        (row.text, row.n_lines) for row in stripped
    } == {("", 1)}


def test_plans_contain_no_python_udfs(spark):
    pages_df = create_df(spark, [(1, "site", "a")], PAGES_SCHEMA)
    with planned_as_if_large(spark):
        plans = get_executed_plan(
            find_boilerplate_lines(pages_df, "site")
        ) + get_executed_plan(drop_boilerplate_lines(pages_df, "site"))
    assert "Python" not in plans and "InArrow" not in plans
