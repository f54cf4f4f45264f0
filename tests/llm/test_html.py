"""Layout of visible text, on small pages and on odd markup."""

from __future__ import annotations

import re
import time

import pytest

from brightwell.llm.html_text import html_text, visible_text

PAGES = [
    ("", ""),
    ("a  b<!-- no -->\n c", "a b c"),
    ("<title>t</title><body><p>One <b>two</b>three<p>Four<br>five &amp; six</p>seven", "One twothree\n\nFour\nfive & six\n\nseven"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>", "- a\n- b\n  1. x\n  2. y"),
    ("<table><tr><th>Name<th>Age<tr><td>Al<td>7</table>", "Name  Age\nAl    7"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>", "a  b  c\n   d  e\nf     g"),
    ("<div>a</div><div hidden>b</div><div style='Display: none'>c<p>d</div>e", "a\ne"),
    ("<style>.x, #y {display:none}</style><p class='w x'>a<p id=y>b<p>c", "c"),
    ("x<script>if (a < b) '<p>no</p>'</script>y", "xy"),
    ("<pre>a\n  b</pre>c", "a\n  b\n\nc"),
    ("<pre><span>x = 1</span>\n<span>y = 2</span></pre>", "x = 1\ny = 2"),
    ("a<pre>\n  if x:\n\n    <b>go</b>  on\n</pre>b<textarea>\nc\n</textarea>", "a\n\n  if x:\n\n    go  on\n\nbc"),
    ("<pre><div>a</div>\n<div>b</div></pre>", "a\n\nb"),
    ("<details><summary>More</summary>hidden<p>too</details><details open><summary>Open</summary>seen</details>", "More\nOpen\nseen"),
    ("a<dialog>no</dialog><dialog open>yes</dialog>", "a\nyes"),
    ("<div style='visibility:hidden'>a<b style='visibility:visible'>b<i>c</i></b><i>d</i></div>", "bc"),
    ("<style>.x{visibility:hidden} .y{visibility:visible}</style><ul class=x><li>a<li class=y>b</ul><p hidden><i class=y>c</i>", "- b"),
    ("<form>Name <input name=n value=no> <input type=submit value='Send it'> <input type=Reset> <input type=submit hidden></form>", "Name Send it Reset"),
    ("<ol start=5><li>a<li value=9>b<li>c</ol><ol start=x><li>d</ol>", "5. a\n9. b\n10. c\n\n1. d"),
    ("<td>loose<td>cells", "loose\ncells"),
    ("a < b <3 &lt;p&gt; </nothing>", "a < b <3 <p>"),
    ("text <a href='open", "text"),
    ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\nmeaning\nnext"),
    ("<html><head><title>T</title>\n<meta charset=utf-8><p>Text<p>more", "Text\n\nmore"),
    ("a<img alt=\"24\" monitor\"> b <i class=\"x\">c</i> d", "a b c d"),
    ("<a title=Bob's>one</a> two <a title='>'>three</a> it's", "one two three it's"),
    ("<p hidden = \"a>b\">no<p title = '>'id=x>yes", "yes"),
    ("area <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math>", "area a=2"),
    ("<svg><defs/><title>no</title><text x=1>Jan</text><text>F<tspan>eb</tspan></text></svg> end", "Jan Feb end"),
    ("<p>Size: <select><option>S<option>M</select> each</p>", "Size:\nS\nM\neach"),
    ("<style>@media print{.x{display:none}} .y{display:none}</style><i class=x>a</i><i class=y>b</i>", "a"),
    ("<head><title>T</title><noscript><img src=x>no</noscript> Text <b>more</b>", "Text more"),
]


@pytest.mark.parametrize("html,text", PAGES)
def test_layout(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(
    "media,holds",
    [
        ("screen", True),
        ("print", False),
        ("print, screen and (min-width: 40em)", True),
        ("only screen and (max-width: 600px)", False),
        ("not print", True),
        ("not all and (monochrome)", False),
        ("(400px <= width < 900px)", False),
        ("(width>=900px)", True),
        ("(max-width: 600px) or (orientation: landscape)", True),
        ("(unheard-of: 1)", False),
    ],
)
def test_rules_for_other_media_hide_nothing(media, holds):
    sheet = f"/* }} */ @media {media} {{ b {{ color: red }} .x {{ display: none }} }} .y {{ display: none }}"
    assert visible_text(f"<style>{sheet}</style><i class=x>a</i><i class=y>b</i>c") == ("c" if holds else "ac")
    assert visible_text(f"<style media='{media}'>.x {{display: none}}</style><i class=x>a</i>c") == ("c" if holds else "ac")


def test_every_visible_word_stays_in_order():
    html = "<div>" + "".join(f"<p>w{i}<span>v{i}</span><ul><li>x{i}</ul><table><tr><td>y{i}</table>" for i in range(200))
    assert re.findall(r"[vwxy]\d+", visible_text(html)) == [f"{c}{i}" for i in range(200) for c in "wvxy"]


def test_odd_markup_takes_time_in_proportion():
    began = time.process_time()
    for part in ("<a <b ", "<div>", "<p>", "<!--", "<td>", "<", "<b></i>", "<table>", "<a \"", "<a b=\"", "<a b='c' =", "</p>"):
        visible_text(part * 20_000)
    assert time.process_time() - began < 20


def test_column(spark):
    pages = spark.createDataFrame([(1, None, 5), (2, "<p>a<p>b", None), (2, "<p>a<p>b", None)], "page_id long, html string, text int")
    assert [r.t for r in pages.select(html_text(pages["html"]).alias("t")).collect()] == ["", "a\n\nb", "a\n\nb"]
