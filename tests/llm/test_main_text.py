"""Tests for article extraction. The sites, notices and reader comments in this file are synthetic test data."""

import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.by_hand import grouped
from tests.comparing import assert_same_rows, records
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    pages,
    prose,
    stored,
    with_conflicting_columns,
)
from trackside.llm import queries
from trackside.llm.main_text import extract_main_text, main_text
from trackside.llm.markup import OPEN, build_outline, token
from trackside.llm.templates import (
    MIN_PAGES,
    MIN_SHARE,
    infer_templates,
    build_layout_templates,
)
from trackside.operators.groups import ROWS_PER_SALT_CONF
from trackside.session import configured

HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <nav> </nav> <button> </button> <a> </a> <br> <h1> <article> < > x".split()
HTML_FRAGMENTS += [
    "<span hidden>",
    "<span>",
    "</span>",
    "<script>",
    "<svg/>",
    "<b class='",
    "</>",
    "<!--",
    "&amp",
]


def article(seed):
    return [
        prose(seed, 6),
        *(prose(100 * seed + index, 25) for index in range(2 + seed % 3)),
    ]


def make_page_without_semantic_tags(seed):
    """Build a page whose article can only be found via the host template. Seed 5 has a comment longer than the article."""
    title, *paragraphs = article(seed)
    comments = (
        prose(-seed - index, 200 if seed == 5 else 12) for index in range(seed % 4)
    )
    return (
        "<div class=a><div class=b>The Made-Up Gazette, bringing you invented news since the day before yesterday</div>"
        f"<div class=c><a href=/{seed}>{prose(seed + 50, 30)}</a></div>"
        f"<div class=d><h1>{title}</h1><div class=e>{''.join(f'<p>{text}' for text in paragraphs)}"
        f"<div class=f>Offer number {seed % 2} of the week</div>"
        f"<ul><li><a href=/next>{prose(seed + 70, 5)}</a></ul><p>Thank you for reading us.</p></div></div>"
        f"<div class=g>{''.join(f'<div class=h><h4>user {seed}</h4><p>{text}</p></div>' for text in comments)}</div>"
        f"<div class=i>{prose(0, 150)}</div></div>"
    )


def test_query_extracts_article_text_blocks(spark, sample_dir):
    expected = []
    for page in stored(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, text_blocks))
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_same_rows(queries.page_articles(spark, sample_dir), expected)


def test_extracts_articles_from_skewed_host_using_only_template(spark):
    rows = [
        (
            seed,
            f"https://Gazette.invalid:8080/{seed}",
            make_page_without_semantic_tags(seed),
        )
        for seed in range(1, 31)
    ]
    with configured(spark, {ROWS_PER_SALT_CONF: 4}):
        actual = dict(
            extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
        )
    assert actual == {seed: "\n\n".join(article(seed)) for seed in range(1, 31)}
    assert main_text(build_outline(make_page_without_semantic_tags(1))) != actual[1]


@pytest.mark.parametrize(
    "usual",
    ["<article><h1>{}</h1>{}", "<div class=a><div class=d><h1>{}</h1><div class=e>{}"],
)
def test_infers_template_for_rare_layout_on_large_host(spark, usual):
    def make_page(seed):
        title, *paragraphs = article(seed)
        return (
            make_page_without_semantic_tags(seed)
            if seed <= 30
            else usual.format(title, "".join(f"<p>{text}" for text in paragraphs))
        )

    rows = [
        (seed, f"https://gazette.invalid/{seed}", make_page(seed))
        for seed in range(1, 731)
    ]
    actual = dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    )
    assert actual == {seed: "\n\n".join(article(seed)) for seed in range(1, 731)}


def test_splits_template_by_layout_when_layouts_share_a_wrapper(spark):
    def make_page(seed):
        return "<div>" * 6 + make_page_without_semantic_tags(seed).replace(
            "class=a>", f"class=a{seed % 41}>"
        )

    seeds = range(10, 10 + 41 * 8)
    pages_df = pages(
        spark, [(seed, "https://gazette.invalid/", make_page(seed)) for seed in seeds]
    )
    actual = dict(extract_main_text(pages_df).select("page_id", "text").collect())
    assert actual == {seed: "\n\n".join(article(seed)) for seed in seeds}
    assert all(
        len(row.template) < 50
        for row in build_layout_templates(
            pages_df, F.col("token"), MIN_PAGES, MIN_SHARE
        ).collect()
    )


LAYOUTS = {
    "nameless": "<div><div>{menu}</div><div>{title}{body}</div><div><p>{side}<p>{ad}</div><div>{talk}</div>{end}</div>",
    "table": "<table><tr><td>{menu}<tr><td>{side}<td>{title}{broken}<td>{ad}<tr><td>{end}</table>",
    "numbered": "<div class=c1>{menu}</div><div class=c2>{title}{boxes}</div><div class=c3><p>{side}<p>{ad}</div>{end}",
    "inline": "<div id=top>{menu}</div><div id=post-{seed}>{title}{body}<div>{talk}</div></div>{end}",
    "grid": "<div class=row><div class=col><p>{side}<p>{ad}</div><div class=col>{title}{body}</div></div>{end}",
    "apart": "{menu}{title}<div class=x><section>{body}</section><section><h2>{ad}</h2><p>{side}</section></div>{end}",
}


def test_extracts_articles_from_varied_non_semantic_layouts(spark):
    rows, expected = [], {}
    for (host, layout), seed in product(LAYOUTS.items(), range(1, 13)):
        title, *paragraphs = expected[host, seed] = article(seed)
        fragments = {
            "seed": seed,
            "menu": f"<a href=/>Home</a> <a href=/next>{prose(seed + 20, 4)}</a>",
            "title": f"<h1>{title}</h1>",
            "body": "".join(f"<p>{text}</p>" for text in paragraphs),
            "boxes": "".join(f"<div>{text}</div>" for text in paragraphs),
            "broken": "<br><br>".join(paragraphs),
            "side": prose(seed + 40, 20),
            "ad": prose(seed + 60, 8),
            "talk": "".join(
                f"<div><h4>user {n}</h4><p>{prose(-seed - n, 9)}</p></div>"
                for n in range(seed % 4)
            ),
            "end": "<div>All made up. No rights are reserved.</div>",
        }
        expected[host, seed] += [fragments["ad"], fragments["side"]] * (host == "apart")
        rows.append((seed, f"//{host}", layout.format(**fragments)))
    actual = extract_main_text(pages(spark, rows)).collect()
    assert {
        (row.url[2:], row.page_id): row.text.split("\n\n") for row in actual
    } == expected


def test_nests_equivalence_classes_and_rejects_unordered_ones(spark):
    def make_page(seed):
        unordered_headings = "".join(["<h5>x</h5>", "<h6>y</h6>"][:: (-1) ** seed]) * (
            seed < 6
        )
        return f"<div>{'<dl><dt>term</dt><dd></dd></dl>' * (1 + seed % 3)}{unordered_headings}{prose(seed)}</div>"

    rows = [(seed, "http://one.invalid/", make_page(seed)) for seed in range(9)]
    template = {
        row["token"]: row for row in records(infer_templates(pages(spark, rows)))
    }
    wrapper_token = token(OPEN, "div", OPEN)
    record_token = token(wrapper_token, "dl", OPEN)
    assert sorted(map(len, grouped(template.values(), "vector").values())) == [4, 7]
    assert (
        template[token(record_token, "dd", OPEN)]["vector"]
        == template[record_token]["vector"]
    )
    assert (
        template[template[record_token]["parent"]]["vector"]
        == template[wrapper_token]["vector"]
    )
    assert (template[record_token]["pages"], template[record_token]["occurrences"]) == (
        9,
        18,
    )
    assert token(wrapper_token, "h5", OPEN) not in template


def test_preserves_duplicate_articles_and_handles_edge_case_rows(spark):
    def make_page(*blocks):
        return f"<article><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</article>"

    cases = [((1, "http://same.invalid/", make_page(*article(1))), article(1))] * 8
    cases += [
        (
            (2, "http://near.invalid/", make_page(*article(2), f"v{n}")),
            [*article(2), f"v{n}"],
        )
        for n in range(8)
    ]
    cases += [
        ((None, None, make_page(*article(3))), article(3)),
        ((3, "", None), []),
        ((4, "no address", ""), []),
    ]
    cases += [
        (
            (5, "http://long.invalid", "<div>" * 3000 + prose(1, 40_000)),
            [prose(1, 40_000)],
        )
    ]
    actual = records(
        extract_main_text(
            with_conflicting_columns(pages(spark, [row for row, _ in cases]), "text")
        )
    )
    assert_conflicting_columns_preserved(actual)
    expected = [
        {"page_id": row[0], "text": "\n\n".join(blocks)} for row, blocks in cases
    ]
    assert_same_rows(
        [{"page_id": row["page_id"], "text": row["text"]} for row in actual], expected
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; b&#233;&#x1F600;\n <i>c</i>d<br>e<br> <br>f",
            "a &lt; bé😀 cd e\n\nf",
        ),
        pytest.param(
            f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}", id="endless reference"
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no --><P title='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body text",
            "Title\n\nBody text",
        ),
        (
            "<article><p>one<aside>no</aside><div class=ad-slot>no</div><form><p>no</form><p>two</article>",
            "one\n\ntwo",
        ),
        (
            "<article><p>Body</p><section id=comments><article><p>A far longer comment</article></section>",
            "Body",
        ),
        (
            "<p>press <button>no</button>this <span hidden>no<span>no</span>no</span>one",
            "press this one",
        ),
        (
            "<form><div class='page sidebar'><h1>Title</h1><p>Body</div></form>",
            "Title\n\nBody",
        ),
        (
            "<article><section><h2>A</h2><p>long one</section><section><ul><li>b<li>c",
            "A\n\nlong one\n\nb\n\nc",
        ),
        (
            "<div><h1>T</h1><p>a b<blockquote><p>a much longer quotation</blockquote><p>c d</div>",
            None,
        ),
        (
            "<div><h1>T</h1><p>a b<ul><li>a much longer item<li>and another</ul><p>c d</div>",
            None,
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert main_text(build_outline(markup)) == (
        text or "\n\n".join(filter(None, re.split("<[^>]*>", markup)))
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_yields_whitespace_normalized_blocks(markup):
    text = main_text(build_outline(markup))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()
