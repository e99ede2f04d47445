"""Tests for main-text extraction, using synthetic HTML pages."""

from random import Random

import pyarrow as pa
import pytest

from tapemill.llm.html_lines import parse_page_lines
from tapemill.llm.page_diff import (
    _prefix_lengths,
    common_subsequence,
    extract_main_text,
    extract_main_lines,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def extract_page_texts(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )
    pages = with_conflicting_columns(
        spark.createDataFrame(table).coalesce(3), "text key range lines is_own"
    )
    return extract_main_text(pages).select("page_id", "text")


def make_non_semantic_page(site: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    blocks = [f"Home | About {site}", "We use cookies", *paragraphs, f"(c) {site}"]
    return "".join(f"<div>{block}</div>" for block in blocks)


def compute_lcs_lengths(left: list, right: list) -> list[int]:
    row = [0] * (len(right) + 1)
    for left_line in left:
        prev_row, row = row, [0]
        for j, right_line in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_line == right_line
                else max(prev_row[j + 1], row[j])
            )
    return row


def test_alignment_is_longest_common_subsequence():
    rng = Random(1)
    for _ in range(300):
        left, right = (rng.choices("abcde", k=rng.randint(0, 25)) for _ in range(2))
        lengths, remaining = compute_lcs_lengths(left, right), iter(right)
        assert _prefix_lengths(left, right, strip=4) == lengths
        indices = sorted(common_subsequence(left, right))
        assert len(indices) == lengths[-1] and all(
            left[i] in remaining for i in indices
        )


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a &amp;\n <b>b</b>c<br>d &#x1D538;<p>&lt;p&gt; AT&T",
            ["a & bc d 𝔸", "<p> AT&T"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        (
            "<header>h</header><nav><li>m</nav>a<aside>s</aside><form>f</form><footer>z",
            ["a"],
        ),
        (
            "<div class='ad'>x</div><div class='address'>a</div><ol id=comments><li>c</ol>",
            ["a"],
        ),
        (
            "x<article><header><h1>t</h1></header><p><b>a<br><p>b</article>y",
            ["t", "a", "b"],
        ),
        (
            "<p class=notice>n<p>a<ul><li class=share>s<li>b</ul><p hidden>h</p>",
            ["a", "b"],
        ),
        (
            "a<![if x]><![oops]></div></b>b&#" + "9" * 5000 + ";<a href='cut off",
            ["ab�"],
        ),
        ("<form>menu<main><p>a</p><form>search</form></main></form>", ["a"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(9),
)
def test_page_without_neighbors_falls_back_to_markup(html, lines):
    assert extract_main_lines(parse_page_lines(html), []) == (lines, 0)


def test_removes_shared_widgets_from_article_but_keeps_shared_prose():
    template = "<article><p>{}</p><div>Print this</div><p>A quoted line</p></article>"
    page, neighbor = (
        parse_page_lines(template.format(f"The {n} story at length"))
        for n in ("1st", "2nd")
    )
    assert extract_main_lines(page, [neighbor]) == (
        ["The 1st story at length", "A quoted line"],
        1,
    )


def test_duplicate_neighbor_does_not_remove_article_text():
    article = ["The opening paragraph of a long story", "Its end"]
    page = parse_page_lines(make_non_semantic_page("a", *article))
    other_page = parse_page_lines(make_non_semantic_page("a", "Another story"))
    for duplicate in (
        page,
        parse_page_lines(make_non_semantic_page("a", article[0], "Its new end")),
    ):
        assert extract_main_lines(page, [duplicate, other_page]) == (article, 3)


LAYOUTS = [
    "{menu}{advert}<div class=b7><h1>{title}</h1>{start}{rest}</div>{teasers}{comments}{end}",
    "{menu}<div><div><h1>{title}</h1></div><div><p>Share</p>{start}{teasers}{rest}</div></div>"
    "{comments}{end}",
    "<table><tr><td>{menu}{teasers}<td><h1>{title}</h1>{start}{rest}<td>{advert}</table>{end}",
    "{menu}<main><p>We are hiring</p><article><h1>{title}</h1>{start}{rest}</article>{comments}"
    "<article>{teasers}</article></main>{end}",
    "<header><h1>The Site</h1></header><div><header><h1>{title}</h1></header>{start}{rest}</div>"
    "{comments}{end}",
    "{menu}<div class=b7><h1>{title}</h1>{start}</div>{teasers}<div class=b7>{rest}</div>{end}",
]


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_removes_dynamic_boilerplate_and_its_heading_without_markup_hints(layout):
    rng = Random(3)

    def make_elements(template: str, n_words: int) -> str:
        return "".join(
            template.format(generate_text(rng, n_words))
            for _ in range(rng.randint(2, 4))
        )

    def make_page() -> tuple:
        article = [generate_text(rng, n_words) for n_words in (5, 60, 40, 8)]
        html = layout.format(
            title=article[0],
            start=f"<p>{article[1]}<p>{article[2]}</p>",
            rest=f"<p>{article[3]}</p>",
            menu=f"<ul>{make_elements('<li><a href=/>{}</a>', 2)}</ul>",
            advert=f"<div class=c1>{generate_text(rng, 12)}</div>",
            teasers=f"<div><h3>Read next</h3>{make_elements('<p><a href=/>{}</a>', 6)}</div>",
            comments=f"<div><h3>Your say</h3>{make_elements('<div><p>{}</div>', 70)}</div>",
            end="<div>All rights reserved</div>",
        )
        return parse_page_lines(html), article

    for _ in range(20):
        (page, article), (neighbor, _) = make_page(), make_page()
        assert extract_main_lines(page, [neighbor])[0] == article


def test_keeps_sections_and_links_within_article():
    def make_recipe_page(rng: Random) -> tuple:
        parts = [generate_text(rng, n_words) for n_words in (3, 30, 20, 4)]
        html = "<div><h1>{}</h1><p>{}<div><h2>Method</h2><p>{}</div><p><a href=/>{}</a></div>Bye"
        return parse_page_lines(html.format(*parts)), parts

    (page, parts), (neighbor, _) = make_recipe_page(Random(4)), make_recipe_page(
        Random(5)
    )
    assert extract_main_lines(page, [neighbor]) == (parts, 2)


SIBLING_LAYOUTS = [
    "<main><section><h1>{}</h1><p>{}</p></section><section><h2>{}</h2><p>{}</p></section></main>",
    "<section><h1>{}</h1><p>{}</p></section><section><h2>{}</h2><p>{}</p></section>",
    "<div class=a1><h1>{}</h1><p>{}</p></div><div class=b2><h2>{}</h2><p>{}</p></div>",
    "<div><h1>{}</h1><p>{}</p></div>{}<div class=b2>{}</div>",
    "<p class=a1>{2}</p><div><h1>{0}</h1><p>{1}</p></div><p>{3}</p>",
    "<main><div class=a1>{2}</div><div><h1>{0}</h1><p>{1}</p></div><div>{3}</div></main>",
    "<table><tr><td><h1>{}</h1><p>{}</p><tr><td><h2>{}</h2><p>{}</p></table>",
]


@pytest.mark.parametrize("layout", SIBLING_LAYOUTS, ids=range(len(SIBLING_LAYOUTS)))
def test_keeps_full_article_split_across_sibling_elements(layout):
    def make_page(rng: Random) -> tuple:
        parts = [generate_text(rng, n_words) for n_words in (5, 140, 6, 40)]
        html = layout.format(*parts) + "<footer>All rights reserved</footer>"
        return parse_page_lines(html), sorted(parts, key=html.index)

    (page, article), (neighbor, _) = make_page(Random(6)), make_page(Random(7))
    assert extract_main_lines(page, []) == (article, 0)
    assert extract_main_lines(page, [neighbor]) == (article, 1)


def test_removes_boilerplate_per_host_and_section(uncoalesced):
    rng, rows, expected = Random(2), [], []
    sections = [
        "big.example/news",
        "big.example/news",
        "big.example/shop",
        "small.example/news",
    ]
    for page_id in range(120):
        section = sections[page_id % 4]
        article = [generate_text(rng, 20), generate_text(rng, 3)]
        url = f"{rng.choice(['http://', 'HTTPS://user@'])}{section}/{rng.randrange(99)}?ref=/x"
        rows.append((page_id, url, make_non_semantic_page(section, *article)))
        expected.append((page_id, "\n\n".join(article)))
    assert_rows_equal(extract_page_texts(uncoalesced, rows), expected)


def test_handles_edge_case_rows(uncoalesced):
    many_lines = [f"line {number}" for number in range(40_000)]
    rows = [(1, None, "<p>same"), (2, "", "<p>same<p>more"), (3, "http://a/1", None)]
    rows += [
        (4, "http://a/2", ""),
        (None, "http://a/3", "x"),
        *[(5, "http://b/", "twice")] * 2,
    ]
    rows += [
        (6, "http://c/1", make_non_semantic_page("c", *many_lines)),
        (7, "http://c/1", make_non_semantic_page("c", "short")),
    ]
    expected = [
        (1, "same"),
        (2, "same\n\nmore"),
        (3, ""),
        (4, ""),
        (None, "x"),
        *[(5, "twice")] * 2,
    ]
    assert_rows_equal(
        extract_page_texts(uncoalesced, rows),
        [*expected, (6, "\n\n".join(many_lines)), (7, "short")],
    )
    assert_rows_equal(extract_page_texts(uncoalesced, []), [])
