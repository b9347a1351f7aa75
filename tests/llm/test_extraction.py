"""All pages in this file, including the malformed HTML, are synthetic test data."""

import random
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmfold.functions.rows import create_local_dataframe
from firmfold.llm import extract_main_text, infer_wrappers
from firmfold.llm.pages.tokens import END_TOKEN, TEXT_TOKEN, read_page
from firmfold.llm.pages.wrappers import (
    REPEAT,
    Node,
    generalise,
    build_literal_wrapper,
    build_slots,
)
from tests.llm.support import random_text, with_extra_columns
from tests.support.results import assert_rows, collect_tuples

_HTML_FRAGMENTS = "<div> </div> <p> </p> <ul> <li> </ul> <h1> </h1> <br> <b> <svg> <!-- --> < > &amp a b"
TAG_SOUP = st.lists(st.sampled_from(_HTML_FRAGMENTS.split()), max_size=25).map("".join)


def build_wrapper(*sources: str) -> Node:
    pages = map(read_page, sources)
    literal_wrappers = (
        build_literal_wrapper(
            p.tokens, (Node(TEXT_TOKEN, slot=s) for s in build_slots(p))
        )
        for p in pages
    )
    return reduce(generalise, literal_wrappers)


def brute_force_match(pattern: tuple[Node, ...], page: tuple[Node, ...]) -> bool:
    """Return whether the page matches the pattern, using exhaustive backtracking."""
    if not pattern:
        return not page
    first, rest = pattern[0], pattern[1:]
    if first.optional and brute_force_match(rest, page):
        return True
    candidates = (first,)
    if first.label == REPEAT:
        candidates, rest = first.children, (first._replace(optional=True), *rest)
    matches = (
        c.label == page[0].label and brute_force_match(c.children, page[0].children)
        for c in candidates
    )
    return bool(page) and any(matches) and brute_force_match(rest, page[1:])


def make_pages_df(spark, rows):
    return create_local_dataframe(spark, list(rows), "url string, html string")


def unmarked_page(number: int) -> tuple[str, str]:
    """Return the HTML and article text of a page with no semantic tags or class names."""
    rng = random.Random(number)
    title, *body = (
        random_text((number, n), 40 if n else 4) for n in range(rng.randint(3, 7))
    )
    comments = "".join(
        f"<div class=k><p>{random_text((n, number), 8)}</div>"
        for n in range(number % 3)
    )
    source = (
        f"<body><div><ul><li><a href=/>{random_text(-number, 1)}</a></ul></div>"
        + f"<div class=n>{random_text('notice', 30)}</div>" * (number % 2)
        + f"<h1>{title}</h1><div class=w{number}><div class=x><p>{'<p>'.join(body)}"
        + f"<div class=s>Tell your friends</div></div><div class=y>{comments}</div></div>"
        + f"<div class=z><p>{random_text('terms', 400)}</div>"
    )
    return source, "\n".join([title, *body])


@pytest.mark.parametrize(
    ("sources", "expected"),
    [
        (["<h1>Shop</h1><p>a", "<h1>Shop</h1><p>b"], "h1('') p(#)"),
        (["<h1>a</h1><p>b", "<h1>c</h1><h2>d</h2><p>e"], "h1(#) h2('')? p(#)"),
        (
            ["<ul><li>a<li>b</ul><p>c", "<ul><li>d<li>e<li>f</ul><p>c"],
            "ul((li(#))+) p('')",
        ),
        (["<dt>Name<dd>a", "<dt>Name<dd>b<dt>Name<dd>c"], "(dt('') dd(#))+"),
        (
            ["<div><p>a</div>", "<div><h2>b</h2></div><div><p>c</div>"],
            "div(h2(''))? div(p(#))",
        ),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repeats(sources, expected):
    assert (
        str(build_wrapper(*sources))
        == str(build_wrapper(*reversed(sources)))
        == f"html({expected})"
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TAG_SOUP, min_size=2, max_size=5))
def test_wrapper_matches_all_source_pages_and_counts_each_text_once(sources):
    wrapper = generalise(build_wrapper(*sources[::2]), build_wrapper(*sources[1::2]))
    for source in sources:
        tokens = read_page(source).tokens
        assert 2 * tokens.count(END_TOKEN) + tokens.count(TEXT_TOKEN) == len(tokens)
        assert brute_force_match((wrapper,), (build_wrapper(source),))
    text_count = sum(len(read_page(source).texts) for source in sources)
    assert sum(node.slot.seen for node in wrapper.walk()) == text_count


@pytest.mark.usefixtures("any_pieces")
def test_host_wrapper_extracts_articles_without_semantic_markup(spark):
    sources, articles = zip(*map(unmarked_page, range(40)))
    pages_df = make_pages_df(
        spark, ((f"http://plain.test/{n}", html) for n, html in enumerate(sources))
    )
    wrappers_df = infer_wrappers(pages_df)
    assert_rows(infer_wrappers(pages_df.repartition(5)), collect_tuples(wrappers_df))
    assert_rows(extract_main_text(pages_df, wrappers_df).select("text"), zip(articles))

    unseen_html, article = unmarked_page(99)
    unseen_df = make_pages_df(
        spark,
        [("http://plain.test/", unseen_html), ("http://other.test/", unseen_html)],
    )
    texts = dict(
        collect_tuples(extract_main_text(unseen_df, wrappers_df).select("url", "text"))
    )
    assert texts["http://plain.test/"] == article != texts["http://other.test/"]


def test_infers_wrapper_for_host_with_very_long_pages(spark):
    articles = [
        [random_text((number, n), 3) for n in range(2_100 + number)]
        for number in range(4)
    ]
    footer = f"<div class=s>Tell your friends</div></div><div class=z><p>{random_text(0, 20_000)}</div>"
    sources = (f"<div class=x><p>{'<p>'.join(lines)}{footer}" for lines in articles)
    pages_df = make_pages_df(spark, (("http://long.test/", html) for html in sources))
    assert_rows(
        extract_main_text(pages_df).select("text"), zip(map("\n".join, articles))
    )


@pytest.mark.usefixtures("any_pieces")
def test_removes_template_per_layout_when_host_needs_multiple_wrappers(spark):
    def make_page(number: int, layout: int) -> tuple[str, str]:
        class_names = (
            "".join(random.Random(f"{layout} {n}").choices("qxzjk", k=12))
            for n in range(150)
        )
        lines = [random_text((number, n), 30) for n in range(2 + number % 3)]
        source = (
            f"<div class=x><p>{'<p>'.join(lines)}<div class=s>Tell your friends</div></div>"
            f"<div class=z><p>{random_text('terms', 400)}</div>"
            f"<nav>{''.join(f'<div class={name}>link</div>' for name in class_names)}</nav>"
        )
        return source, "\n".join(lines)

    cases = [
        make_page(number, layout)
        for number, layout in enumerate([*range(8)] * 2 + [*range(20)])
    ]
    rows = [("http://varied.test/", *case) for case in cases]
    rows += [("http://plain.test/", *unmarked_page(number)) for number in range(9)]
    pages_df = with_extra_columns(
        make_pages_df(spark, (row[:2] for row in rows)), "layout", "is_split"
    )
    wrappers_df = infer_wrappers(pages_df)
    assert_rows(
        extract_main_text(pages_df, wrappers_df).select("url", "html", "text"), rows
    )
    assert_rows(
        wrappers_df.groupBy("host").count(), [("varied.test", 21), ("plain.test", 1)]
    )


def test_duplicate_page_content_is_not_treated_as_template_text(spark):
    def make_page(number: int, ad_id: int, quote: str = "") -> tuple[str, str]:
        blocks = [random_text(-number, 4), random_text(number, 60), quote]
        source = (
            f"<div class=ad>offer {ad_id}</div><article><h1>{blocks[0]}</h1><p>{blocks[1]}</p>"
            + f"<blockquote>{quote}</blockquote>" * bool(quote)
            + "<div class=s>Tell your friends</div></article>"
        )
        return source, "\n".join(filter(None, blocks))

    duplicates = [
        make_page(1, ad_id, "The only quotation") for ad_id in (0, 0, 0, 1, 2)
    ]
    sources, articles = zip(
        *duplicates, *(make_page(number, 0) for number in range(2, 6))
    )
    pages_df = make_pages_df(
        spark, ((f"http://copied.test/{n}", html) for n, html in enumerate(sources))
    )
    assert_rows(extract_main_text(pages_df).select("text"), zip(articles))


def test_strips_boilerplate_and_markup_and_handles_edge_cases(spark):
    many_lines = [f"line {n}" for n in range(100_000)]
    cases = [
        (
            '<title>t</title><style>p{}</style><script>x="</p><p>no"</script><header>no</header>'
            '<nav>no</nav><div id="cookieNotice">no</div><div class="page has-sidebar"><article>'
            "<header><h1>Fish &amp; <i>ch</i>ips</h1><p>no</header><!-- <p>no -->"
            "<p title='a>b'> 1 < 2\n\t&#x1F600;&lt;b&gt;<br>next <a href=x>link</a>"
            "<span hidden>no</span><div class=ad>"
            "no</div><ul><li>one<li>two</ul><form>no<input></form><section class=comments><p>no"
            "</section></article><aside>no</aside></div><footer>no",
            "Fish & chips\n1 < 2 😀<b>\nnext link\none\ntwo",
        ),
        ("<nav>no</nav><article> </article><footer>no</footer>", ""),
        (f"just text &#{'9' * 5_000}; <p", "just text \ufffd"),
        ("<div>" * 5_000 + "deep</div>er", "deep\ner"),
        ("<main><p>" + "<p>".join(many_lines), "\n".join(many_lines)),
        (None, ""),
        ("", ""),
    ]
    rows = [(f"http://h{n}.test/", html, text) for n, (html, text) in enumerate(cases)]
    rows += [
        (None, "<nav>no</nav><article><h1>Same</h1><p>page</article>", "Same\npage")
    ] * 4
    rows += [
        (
            None,
            "<div class=other><article><p>Second layout</article></div>",
            "Second layout",
        )
    ]
    pages_df = with_extra_columns(
        make_pages_df(spark, (row[:2] for row in rows)), "text", "host", "wrapper"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert_rows(
        extracted_df.filter("host = 'mine'").select("url", "html", "text"), rows
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
