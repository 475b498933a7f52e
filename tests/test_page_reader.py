"""Reading single pages. The broken markup is made up for the tests."""

import subprocess
import sys
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from forecourt.functions.pages import Page
from forecourt.operators import extraction
from tests.dom import Document

LABELS = ["Make", "Model", "Color"]
HTML_FRAGMENTS = [
    "<div>",
    "<div>",
    "</div>",
    "</div>",
    "</DIV >",
    "<div class=dl><div class='x gl'>",
    '<DIV CLASS="dl gl">',
    "<div class=glx>",
    "<div class=l>",
    '<div class="p at">',
    "<b>",
    "</b>",
    "<br>",
    "<img src=/a.png/>",
    "<div/>",
    '<span id=xprice class="xprice">',
    '<span id=xprice class="xprice old">',
    "<span>",
    "</span>",
    '</a><a title="a > b" href="/item/1?a=1&amp;b=2">',
    "</a><A HREF=/2/>",
    "</a><a>",
    "</a><a href>",
    "</a>",
    "<!-- <div>Make</div> -->",
    "<script>'<div>Make</div>'</script>",
    "Make",
    "Interior Color",
    "Model",
    "Next",
    " ",
    "Kia",
    "&#36;5 &amp; more",
]


def read(page):
    return page.cards(), page.link("Next"), page.price(), page.labelled_values(LABELS)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=15, max_size=60).map("".join))
def test_tag_soup_reads_as_in_a_document_tree(html):
    assert read(Page(html)) == read(Document(html))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.text("<>/!-='\" &#;adivx1\n"))
def test_no_text_fails(html):
    read(Page(html))


def test_an_empty_cell_is_passed_over_and_the_first_matching_label_wins():
    page = Page(
        "<div><div>Model</div><div></div><div>Rio</div></div>"
        "<div><div>Interior Color</div><div>Beige</div></div><div><div>Color</div><div>Red</div></div>"
    )
    assert page.labelled_values(LABELS) == {"Model": "Rio", "Color": "Beige"}


@pytest.mark.parametrize(
    ("ending", "make"),
    [
        ("<div>Kia", "Kia"),
        ("<div>Kia</di", "Kia"),
        ("<div> a < b </div>", " a < b "),
        ("<div>K<!-- -->ia</div>", "K"),
        ("<p>Note<div>Kia</div>", "Kia"),
        ('<div class="cut off>Kia', None),
        ("<!-- <div>Kia</div>", None),
        ("<div>&#" + "9" * 5000 + ";</div>", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(8),
)
def test_broken_markup(ending, make):
    assert Page("<div>Make</div>" + ending).labelled_values(LABELS).get("Make") == make


def test_a_card_takes_only_the_first_text_of_a_field():
    page = Page(
        '<div class=dl><div class=gl><a href="/1?a&copy=2"><div class=l><b>Opel</b> Astra</div><a href=/2>'
    )
    assert page.cards() == [{"href": "/1?a&copy=2", "name": "Opel"}, {"href": "/2"}]


def test_a_value_at_the_end_of_a_huge_page_is_found():
    html = "<div>filler" * 50_000 + "<div>Make</div><div>Kia</div>"
    assert Page(html).labelled_values(LABELS) == {"Make": "Kia"}


@pytest.mark.parametrize(
    ("html", "cards"),
    [
        ("<div>x" * 20_000 + "</b>" * 20_000, 0),
        ("<div class=dl><div class=gl><a href=/1>" + "<div class=l>x" * 15_000, 1),
        ("<div class=dl><div class=gl>" + "<a href=/1><div class=l>x" * 8_000, 8_000),
    ],
    ids=["stray end tags", "a deep card", "nested cards"],
)
def test_deep_pages_take_linear_time(html, cards):
    started = time.process_time()
    assert Page(html).cards() == [{"href": "/1", "name": "x"}] * cards
    assert time.process_time() - started < 1


def test_the_reader_runs_where_the_package_is_not_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('<a href=/2>Next').link('Next'))"
    shipped = cloudpickle.dumps(extraction.Page)
    assert (
        subprocess.check_output(
            [sys.executable, "-I", "-c", script], input=shipped, cwd=tmp_path
        )
        == b"/2\n"
    )
