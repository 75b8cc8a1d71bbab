"""How the text of odd HTML is found. The pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from tallyframe.llm.page_text import Page


def texts(html: str) -> list[str]:
    page = Page()
    page.feed(html)
    return [text for _, text in page.texts]


@pytest.mark.parametrize("html,expected", [
    ("<article>before <svg/>after</article>", ["before after"]),
    ("<p>x</p><svg><path/><text>no</text></svg>y", ["x", "y"]),
    ("<div><datalist><option>no<option>no</datalist>text</div>", ["text"]),
    ("<head><meta charset=utf-8><title>no</title><p>text", ["text"]),
    ("<p>so <math><mi>x</mi></math> is", ["so x is"]),
    ("<p title='a > b'>one</p><p title=don't>two</p>", ["one", "two"]),
    ("<p>one<div>two</div>three", ["one", "two", "three"]),
    ("", []),
])
def test_nothing_is_lost(html, expected):
    assert texts(html) == expected


@pytest.mark.parametrize("html", ["<p>x</p><p " + 'a="v" ' * 1000, "<div>" * 50_000 + "x", "<p>" * 50_000 + "x"])
def test_cut_off_and_deep_pages_are_quick(html):
    start = time.process_time()
    assert texts(html) == ["x"]
    assert time.process_time() - start < 5
