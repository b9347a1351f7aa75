"""All pages in this file, including the malformed HTML, are synthetic test data."""

from firmfold.functions.rows import create_local_dataframe
from firmfold.llm import extract_main_text
from tests.support.results import assert_rows


def test_removes_boilerplate_at_any_nesting_depth(spark):
    prefixes = [
        "<div>" * 59,
        "<div>" * 60,
        "<div>" * 5_000,
        "<div>" * 60 + "<main>" * 500,
    ]
    rows = [
        (
            f"http://h{host}.test/{number}",
            f"{prefix}<nav>no</nav><article><h1>Title {number}</h1><p>First {number}"
            f"<div class=ad><div>no</div>no</div><p>Second {number}</article>"
            "<section class=comments><p>no</section>" + "<footer>no" * 500,
            f"Title {number}\nFirst {number}\nSecond {number}",
        )
        for host, prefix in enumerate(prefixes)
        for number in range(2)
    ]
    pages_df = create_local_dataframe(
        spark, [row[:2] for row in rows], "url string, html string"
    )
    assert_rows(
        extract_main_text(pages_df).select("url", "text"), [row[::2] for row in rows]
    )
