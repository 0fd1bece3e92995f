"""Page rendering on small pages, each built around one rule."""

import pytest

from snapstar.llm import html

CASES = {
    "implied ends": ("<p>one<p>two<div>three</div>four", "one\n\ntwo\n\nthree\nfour"),
    "white space": ("<p> a \n b <b> c</b>  d</p>", "a b c d"),
    "line breaks": ("a<br>b<br/>c", "a\nb\nc"),
    "lists": ("<ul><li>a<li>b<ol start=3><li>x</li><li>y</ol></li></ul>after", "- a\n- b\n  3. x\n  4. y\n\nafter"),
    "tables": ("<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>b<td><p>2<p>3</table>", "name       n\nlong name  1\nb          2\n\n           3"),
    "unseen elements": ('<html><head><title>t</title></head><body>a<script>x="</p>"</script><!-- c --><style>p{}</style><template>t</template>b', "ab"),
    "hidden elements": ('<p hidden>x</p><p style="color:red; display : none">x</p><p style="VISIBILITY:hidden">x</p><p>seen', "seen"),
    "hidden by styles": ("<style>/* .b{display:none} */ .a, p#q{display:none} i{visibility:hidden}</style><p class='c a'>x</p><p id=q>x</p><i>x</i><p class=b>seen", "seen"),
    "styles for print": ("<style>@media print{.a{display:none} .b{display:none}} .c{display:none}</style><style media=print>p{display:none}</style><p class=a>one<p class=b>two<p class=c>x", "one\n\ntwo"),
    "styles for other screens": ("<style>@media screen and (max-width: 40em){.a{display:none}} @media (min-width:600px){.b{display:none}} @media not print{.c{display:none}}</style><p class=a>seen<p class=b>x<p class=c>x", "seen"),
    "shown again on wide screens": ("<style>.a{display:none} @media (min-width:600px){.a{display:block}}</style><p class=a>seen", "seen"),
    "text closes the head": ("<head><title>t</title>\n text <b>more</b><p>end", "text more\n\nend"),
    "exact text": ("<pre>a  b\n  c</pre>d", "a  b\n  c\n\nd"),
    "entities": ("&lt;a&gt; &amp; &eacute;&#233;&nbsp;x", "<a> & éé x"),
    "body without head's end": ("<head><meta charset=utf-8><p>text", "text"),
    "quotes": ("<blockquote>a<p>b</blockquote>", "  a\n\n  b"),
    "bold over blocks": ("<p><b>a<br><p>b</p><p>c</p>", "a\n\nb\n\nc"),
    "shown by its own style": ("<style>.tab{display:none}</style><div class=tab style='display:block'>seen</div><div class=tab>x", "seen"),
    "the later rule wins": ("<style>.tab{display:none} .active{display:block}</style><p class='tab active'>seen<p class=tab>x", "seen"),
    "the stronger rule wins": ("<style>#a{display:block} .tab{display:none} p{display:block} .b{display:block!important}</style><p class=tab id=a>one<p class=tab>x<p class=b style='display:none'>two", "one\n\ntwo"),
    "visible inside of hidden": ("<div style='visibility:hidden'>x<p style='visibility:visible'>seen <b>too</b></p>x</div>", "seen too"),
    "formulas, drawings and forms": ("<math><mi>x</mi></math> <svg><title>t</title><text>drawn</text></svg> <textarea>typed  in</textarea> <select><option>a<option selected>b</select><select><option>c<option>d</select>", "x drawn typed  in bc"),
    "spans": ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>wide<td>f</table>", "a  b  c\n   d  e\nwide  f"),
    "stray end in a cell": ("<div><table><tr><td>a</div><td>b<tr><td>c<td>d</table></div>", "a  b\nc  d"),
    "cell text outside of rows": ("<table><td>a<td>b</table><td>c", "a\nb\n\nc"),
}


@pytest.mark.parametrize("name", CASES)
def test_rules(name):
    page, text = CASES[name]
    assert html.render(page) == text


def test_deep_nesting_and_long_texts():
    assert html.render("<div>" * 20_000 + "deep") == "deep"
    assert html.render("<p>" + "word " * 200_000).split() == ["word"] * 200_000


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "<p>a", "x"), (2, "< not a tag", "x"), (2, "< not a tag", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = [(r.row.page_id, r.text) for r in html.extract_text(pages, ["page_id"]).collect()]
    assert sorted(found, key=str) == sorted([(1, ""), (1, ""), (None, "a"), (2, "< not a tag"), (2, "< not a tag")], key=str)
    assert html.extract_text(pages.limit(0), ["page_id"]).count() == 0


def test_output_grows_with_the_page():
    long, lines, cells = "<td>" + "w" * 9_000, "<td>" + "x<br>" * 2_000, "<td>" + "y" * 50
    for page in (f"<table><tr>{long}{lines}</table>", f"<table><tr>{cells * 100}{lines}</table>", "<table>" + "<tr><td rowspan=9999 colspan=1000>a" * 300 + "<tr><td>b" * 900 + "</table>"):
        text = html.render(page)
        assert len(text) < 40 * len(page) and text.count("x") == page.count("x<br>")
