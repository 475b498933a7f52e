"""Tests for wrapper induction and main text extraction on synthetic sites."""

import html
import random
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import extraction, queries
from forecourt.llm.articles import Site
from forecourt.llm.html_tokens import tokenize
from forecourt.llm.wrappers import generalize_wrapper, match_slots, build_page_pattern
from forecourt.operators.frames import create_small_df
from tests.llm.corpus import by_id, generate_text

# The notice is longer than any article, so it can only be identified as boilerplate by comparing pages.
BOILERPLATE_NOTICE = generate_text(-1, 400)
LAYOUTS = {
    "semantic": """<header><h1><a href=/>Site</a></h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>
        <p>{short}</p></header>{body}<aside>{other}</aside><footer>{short}</footer></article>
        <section id=comments><article><p>{other}</p></article></section></main><footer>{notice}</footer>""",
    "classes": """<div class="page has-sidebar"><div id=topMenu>{menu}</div><div class=cookie-notice>{notice}</div>
        <div class="post post-{key}"><h1 class=title>{title}</h1><div class=entry-content>{body}
        <div class=ad-slot>{short}</div></div><div class=share>{short}</div></div>
        <div class=sidebar><p>{long}</p></div><form><p>{short}</p><textarea>{other}</textarea></form></div>""",
    "opaque": """<div class=k1>{menu}</div>{maybe}<div class=k2><p>{notice}</p></div><div class=k3><div class=k4>
        <h1>{title}</h1>{body}<div class=k5>Tell your friends</div>{menu}</div><div class=k6>{comments}</div>
        <div class=k7><p>{short}</p></div></div>""",
    "bare": """{maybe}<div>{menu}</div><div><h1>{title}</h1>{body}</div><div><h3>More</h3><p>{short}</p></div>
        <div>{comments}</div><div><p>{notice}</p></div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{short}</table>""",
    "split": """<div class=u>{menu}</div><div class=v><h1>{title}</h1>{first}
        <div class=x>{rest}</div><div class=y>{comments}</div></div><div class=z><p>{other}</p></div>""",
    "boxed": """<article><h1>{title}</h1>{body}<div class=r><h3>Readers say</h3><ol><li>{short}<p>{other}</ol></div>""",
    "teasers": """<main><article><h1>{title}</h1>{body}</article><div><article><h2>{short}</h2><p>{other}</article>
        <article><h2>{short}</h2><p>{long}</article></div></main>""",
    "hero": """<header>{menu}<h1>{title}</h1></header><div class=row><div class=col-8>{body}</div>
        <div class=col-4><p>{other}</p>{menu}</div></div>""",
    "logo": """<div class=t><h1>My site</h1>{menu}</div><div class=m><h2>{title}</h2>{body}</div>
        <div class=s><h3>About</h3><p>{other}</p></div>""",
    "sections": """<form id=all><div>{menu}</div><div id=main><h1>{title}</h1><section>{first}</section>
        <div class=promo>{other}</div><section>{rest}</section></div><div>{notice}</div></form>""",
}


def build_site_page(layout, seed, max_blocks=8):
    """Generate a page with the given layout and return its HTML and expected main text."""
    rng = random.Random(seed)

    def random_text(num_words):
        return generate_text(rng.random(), num_words)

    blocks, lines = [], [random_text(5)]
    for tag in [
        "p",
        *rng.choices(["p", "p", "h2", "ul", "blockquote"], k=rng.randrange(max_blocks)),
        "p",
    ]:
        block_lines = [
            random_text(4 if tag == "h2" else 25)
            for _ in range(3 if tag == "ul" else 1)
        ]
        inner_html = (
            "".join(f"<li>{line}" for line in block_lines)
            if tag == "ul"
            else block_lines[0]
        )
        blocks.append(
            f"<{tag}>"
            + re.sub(r" (\w+) ", r"\n <a href='/x'>\1</a> ", inner_html, count=1)
            + f"</{tag}>"
        )
        lines += block_lines
    comment_template = "<div><div>{}</div><p>{}</p></div>"
    page = LAYOUTS[layout].format(
        key=seed,
        title=lines[0],
        body="".join(blocks),
        first=blocks[0],
        rest="".join(blocks[1:]),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{n}'>{random_text(2)}</a></li>"
            for n in range(rng.randrange(2, 7))
        )
        + "</ul>",
        comments="".join(
            comment_template.format(random_text(2), random_text(40))
            for _ in range(rng.randrange(9))
        ),
        maybe=f"<div>{random_text(9)}</div>" * rng.randrange(2),
        notice=BOILERPLATE_NOTICE,
        short=random_text(10),
        other=random_text(50),
        long=random_text(300),
    )
    return (
        f"<!DOCTYPE html><html><head><title>{lines[0]}</title></head><body>{page}",
        "\n".join(lines),
    )


def pages(spark, rows):
    return create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).selectExpr("*", "1 host", "2 pattern")


def extract_single_page(page):
    return Site().article_text(page)


def learn_wrapper(*samples):
    wrapper, *patterns = (build_page_pattern(tokenize(sample))[0] for sample in samples)
    for pattern in patterns:
        generalize_wrapper(wrapper, pattern)
    return str(wrapper)


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    assert learn_wrapper(
        "<h1>A</h1><ul><li>a</ul><dl><dt>k<dd>v</dl>",
        "<div class='note n-7'>new</div><h1>B</h1><ul><li>a<li>b</ul><dl><dt>k<dd>v<dt>l<dd>w<dt>m<dd>x</dl>",
    ) == (
        "<page>(<div n note>#text</div>)?<h1>#text</h1><ul>(<li>#text</li>)+</ul>"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl></page>"
    )


ELEMENTS = st.recursive(
    st.sampled_from(["<p>#text</p>", "<h2>#text</h2>", "<div>#text</div>"]),
    lambda children: st.builds(
        "<{0}>{1}</{0}>".format,
        st.sampled_from(["div", "section"]),
        st.lists(children, min_size=1).map("".join),
    ),
    max_leaves=8,
)


@settings(deadline=None)
@given(st.lists(st.lists(ELEMENTS, max_size=8).map("".join), min_size=1, max_size=4))
def test_wrapper_matches_all_training_pages(samples):
    wrapper_regex = re.compile(learn_wrapper(*samples))
    assert all(wrapper_regex.fullmatch(f"<page>{sample}</page>") for sample in samples)


def test_removes_boilerplate_after_long_varied_articles(spark):
    generated_pages = [
        build_site_page("opaque", page_id, max_blocks=8 if page_id % 2 else 300)
        for page_id in range(60)
    ]
    pages_df = pages(
        spark,
        [
            (page_id, "http://a.example/", page)
            for page_id, (page, _) in enumerate(generated_pages)
        ],
    )
    extracted = by_id(extraction.extract_main_text(pages_df), "page_id")
    assert [
        page_id
        for page_id, (_, text) in enumerate(generated_pages)
        if extracted[page_id]["text"] != text
    ] == []


def test_matches_all_slots_when_page_is_subsequence_of_wrapper():
    siblings = [f"<div class=c{index}x>text</div>" for index in range(97)] * 5
    wrapper, page = (
        build_page_pattern(tokenize("".join(elements)))[0]
        for elements in (siblings, siblings[7:-7:3])
    )
    assert len(list(match_slots(wrapper, page))) == len(page.slots())


def test_wrapper_is_required_to_distinguish_boilerplate_from_article(spark):
    rows = [
        (
            page_id,
            "//a.example/",
            f"<div class=a>{BOILERPLATE_NOTICE}</div><div class=b>story {page_id}</div>",
        )
        for page_id in range(4)
    ]
    assert extract_single_page(rows[0][2]) == BOILERPLATE_NOTICE
    wrappers = extraction.infer_wrappers(pages(spark, rows[1:]))
    assert (
        extraction.extract_main_text(pages(spark, rows[:1]), wrappers).first().text
        == "story 0"
    )


def test_empty_article_does_not_fall_back_to_teaser(spark):
    articles = ["", *(generate_text(page_id, 50) for page_id in range(1, 6))]
    page_template = "<div class=a><p>{}</div><div class=b><p>teaser {}</div>"
    rows = [
        (page_id, "//a.example/", page_template.format(article, page_id))
        for page_id, article in enumerate(articles)
    ]
    assert [
        row.text
        for row in sorted(extraction.extract_main_text(pages(spark, rows)).collect())
    ] == articles


def test_extracts_text_when_wrapper_exceeds_max_slots(spark):
    generated_pages = [build_site_page("semantic", page_id) for page_id in range(10)]
    pages_df = pages(
        spark,
        [
            (page_id, "http://a.example/", page)
            for page_id, (page, _) in enumerate(generated_pages)
        ],
    )
    extracted = by_id(
        extraction.extract_main_text(
            pages_df, extraction.infer_wrappers(pages_df, max_slots=2)
        ),
        "page_id",
    )
    assert [extracted[page_id]["text"] for page_id in range(10)] == [
        text for _, text in generated_pages
    ]


def test_removes_deeply_nested_boilerplate(spark):
    cases = [
        (f"//{layout}.example/", *build_site_page(layout, seed))
        for layout in ("classes", "opaque")
        for seed in range(6)
    ]
    cases = [(url, "<div>" * 3000 + page, text) for url, page, text in cases]
    nested_html = (
        "<section class=comments>"
        + "<div>reply " * 200
        + "</section><nav>home</nav><p>story</p><footer>legal"
    )
    cases += [(None, "<div>" * depth + nested_html, "story") for depth in (64, 3000)]
    extracted_df = extraction.extract_main_text(
        pages(
            spark,
            [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)],
        )
    )
    assert [row.text for row in sorted(extracted_df.collect())] == [
        text for *_, text in cases
    ]


def test_extracts_article_text_from_sample_pages(spark, sample):
    extracted = by_id(queries.main_texts(spark, sample), "page_id")
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert list(extracted[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P>a &amp;lt; b&nbsp;&#x1F600;\n\t <B>c</B>d<BR/>e < f",
            "a &lt; b 😀 cd\ne < f",
        ),
        (
            "<p title='a>b'>x<script>'</p>'</script>y<!-- <p>z --><style>p{}</style><svg/>z</p>",
            "xyz",
        ),
        (
            "<p>one <span class=ad>buy</span>two<div hidden>three</div><p style='display: none'>four",
            "one two",
        ),
        ("</div></p>stray<p>cut off<a href='", "stray\ncut off"),
        (
            "<div class='wrap with-sidebar'><div class=sidebar>side</div><div><p>story</div></div>",
            "story",
        ),
        (
            "<div class=k><p>one<p>two</div><div class=j>buy</div><div class=k><p>3<p>4</div>",
            "one\ntwo\n3\n4",
        ),
        ("<nav>only</nav><footer>furniture</footer>", ""),
    ],
)
def test_handles_malformed_and_edge_case_html(page, text):
    assert extract_single_page(page) == text


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<div>x</b></li>", "<a x", "<!--", "<script x", "<p id={}x>x", "<a b='"],
)
def test_extraction_time_is_linear_in_page_length(unit):
    start_time = time.process_time()
    extract_single_page("".join(unit.format(index) for index in range(20_000)))
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(seed, 30) for seed in range(5000)]
    rows = [
        (1, None, "<p>no url"),
        (2, "http://a/", None),
        (3, "", ""),
        (4, "http://a/", "<p>" + "<p>".join(paragraphs)),
    ]
    rows += [(5, "%%", "plain 😀"), (5, "%%", "plain 😀"), (None, "http://a/", "lost")]
    extracted = by_id(extraction.extract_main_text(pages(spark, rows)), "page_id")
    assert [row["text"] for _, row in sorted(extracted.items())] == [
        "no url",
        "",
        "",
        "\n".join(paragraphs),
        "plain 😀",
    ]
    assert (
        extracted[5]["n_chars"] == 7
        and extraction.extract_main_text(pages(spark, [])).isEmpty()
    )
