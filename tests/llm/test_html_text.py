"""All visible text of a page comes out, however its tables and optional tags are written."""

from __future__ import annotations

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from registrolake.llm.html_text import render_page


@pytest.mark.parametrize("html, text", [
    ("<table><tbody><form><tr><td>a</td><td>b</td></tr></form></tbody></table>", "a  b"),
    ("<table><tbody>one<tr>two<td>a</td><div>three</div></tr></tbody></table>", "one\ntwo\nthree\na"),
    ("<table><thead><p>note</p><tr><th>h</table>", "note\n\nh"),
    ("<table><td>a<td>b<tr><td>long<td>c</table>", "a     b\nlong  c"),
    ("<div><table><tr><td>a</div></td><td>b</td></tr></table></div>c", "a  b\nc"),
    ("<table><tr><td>a</td></tr><template><tr><td>no</td></tr></template></table>", "a"),
    ("<html><head><title>no</title><p>text</p>more", "text\n\nmore"),
    ("<head><meta charset=utf-8><noscript><img></noscript> text", "text"),
    ("<td>a</td><td>b</td>c", "a\nb\nc"),
    ("x<tr><td>a</td><td>b</td></tr>y", "x\na  b\ny"),
])
def test_no_visible_text_is_lost(html, text):
    assert render_page(html) == text


@pytest.mark.parametrize("html, text", [
    ("<table><td><h1>Head</h1><p>one</p><p>two</p><ul><li>a<li>b</ul></table>",
     "Head\n\none\n\ntwo\n\n- a\n- b"),
    ("<table><tr><td>a<br>long<td>b<tr><td>c<td>d</table>", "a     b\nlong\nc     d"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab    c\n1  2  3"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td colspan=1000>wide text<td>b<tr><td>1</table>", "wide text  b\n1"),
    ("<div hidden/>secret</div>text", "text"),
    ("<script src='x.js'/>var a=1;</script>text", "text"),
])
def test_layout_of_cells_and_slashes(html, text):
    assert render_page(html) == text


@pytest.mark.parametrize("tag", ["div", "ul><li", "blockquote", "table><tr><td", "p><b", "dl><dd"])
def test_deep_nesting_takes_linear_time(tag):
    begin = time.process_time()
    text = render_page(f"<{tag}>x " * 30_000 + "end")
    assert text.count("x") == 30_000 and text.endswith("end")
    assert len(text) < 60 * 30_000 and time.process_time() - begin < 20


def plain_text(html):
    """Words of a page without its tags, for pages that hide nothing."""
    return re.sub("<[^>]*>", " ", html).split()


TAGS = ["p", "div", "ul", "li", "ol", "table", "tr", "td", "th", "tbody", "b", "h1", "dl", "dd", "br",
        "blockquote", "pre", "form", "td colspan=3", "td rowspan=2"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([f"<{t}>" for t in TAGS] + [f"</{t.split()[0]}>" for t in TAGS]),
                max_size=40))
def test_every_word_comes_out_once(tags):
    html = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    words = [w for w in render_page(html).split() if w.startswith("w")]
    assert sorted(words) == sorted(plain_text(html))
