"""Hand-labelled page templates filled with random text, used as training data when a corpus has no labelled pages.

Labels are embedded in the markup and are independent of the extractor's features. Many names are deliberately
misleading, as on real sites: article sections have ids like ``search-engines``, and boilerplate has classes like
``css-x7``.

``$T`` is a title, ``$S`` a short text and ``$P`` a paragraph of the main text; their lowercase forms are boilerplate.
``$l`` is a link and ``$list`` a list of links. ``$body``, ``$inset`` and ``$around`` sample from the templates below.
"""

import random
import re
from collections.abc import Iterator

_LAYOUT_TEMPLATES = (
    "$around<article><h1>$T</h1>$body</article>$around",
    "<nav>$list</nav>$inset<article><h1>$T</h1><p>$S</p></article><footer>© $t · $p</footer>",
    '<div class="advert">$p</div><article><h1></h1></article><footer>© $t $p</footer>',
    "$around<main><h1>$T</h1>$body</main>$around",
    "$around<main><h1>$T</h1><p>$P</p><p>$P</p>$body</main><article><h2>$t</h2><p>$s</p></article>",
    '<article><h3>$l</h3><p>$s</p></article><div id="content"><h1>$T</h1><p>$P</p>$body</div>$around',
    '<div class="page"><h1>$T</h1><p>$P</p>$body</div><article><h1>$t</h1><p>$s</p></article>$around',
    "<main><h1>$T</h1><p>$P</p><p>$P</p>$body<article><h2>$t</h2><p>$s</p></article></main>$around",
    "$around<main><article><header><h1>$T</h1><p>$P</p></header>$body</article>$around</main>",
    '$around<article><header><h2>$T</h2></header>$body<footer class="entry-footer">$s $l</footer></article>$around',
    '<article><header class="entry-header"><h1><a href="/">$T</a></h1><p class="byline">$S</p></header>$body</article>',
    """<header id="masthead"><h1>$l</h1><p>$s</p></header><div id="page" class="site has-sidebar"><main>
    <article class="post category-social tag-ads"><header><h1 class="entry-title">$T</h1></header>
    <div class="entry-content">$body</div></article>$inset</main><aside id="secondary">$around</aside></div>""",
    """<div id="header"><h1>$t</h1></div><div class="main-outer"><div class="post hentry"><h3 class="post-title">$T</h3>
    <div class="post-body"><p>$P</p>$body</div><div class="post-footer">$s</div></div></div>$inset""",
    """<div id="mw-head">$list</div><div id="content" role="main"><h1 id="firstHeading">$T</h1><div id="bodyContent">
    <p>$P</p><div id="toc"><h2>$t</h2>$list</div>$body<div id="catlinks">$l: $list</div></div></div>$around""",
    """<div class="wy-side">$list</div><div class="document"><section id="menu-bar-api"><h1>$T</h1><p>$P</p>
    <section id="install"><h2>$T</h2><p>$P</p><pre>$S</pre></section><section id="search"><h2>$T</h2><p>$P</p></section>
    <section id="cookies"><h2>$T</h2><p>$P</p><p>$P</p></section></section></div><footer>$p</footer>""",
    """$around<article><h1>$T</h1><div class="abstract"><p>$P</p></div><div id="methods"><h2>$T</h2><p>$P</p></div>
    <div id="results"><h2>$T</h2><p>$P</p></div><div id="discussion"><h2>$T</h2><p>$P</p><p>$P</p></div></article>""",
    """<table><tr><td>$l<br>$l<br>$l</td><td><h2>$T</h2><p>$P</p><p>$P</p><p>$P</p></td><td>$s</td></tr></table>
    <center>© $t</center>""",
    "<div>$l | $l | $l</div><h1>$T</h1>$body<p>$l</p><div>© $t</div>",
    "<p>$P</p><p>$P</p>",
    "$around<main><div><h1>$T</h1></div><article><p>$P</p>$body</article></main>$around",
    "<nav>$list</nav><main><header><h1>$T</h1></header><article><p>$P</p>$body</article></main>$around",
    '$around<div class="css-k2"><div class="css-p9"><h1>$T</h1><p>$P</p>$body</div></div>$around',
    '<form id="aspnetForm">$around<div class="content-sidebar-wrap"><main><h1>$T</h1>$body</main>$around</div></form>',
    """<div role="banner">$s</div><div class="story"><header><h1>$T</h1><p class="lead">$P</p></header>
    <p>$P</p>$body</div>""",
    """<article><div class="hero"><h1>$T</h1><div class="standfirst">$S</div></div><div class="text"><p>$P</p></div>
    $inset<div class="text"><p>$P</p><p>$P</p></div></article>$around""",
)

_BODY_TEMPLATES = (
    *["<p>$P</p>"] * 8,
    *["<p>$S</p>", "<p>$T</p>"] * 2,
    *(f"<{tag}>$T</{tag}>" for tag in ("h1", "h2", "h2", "h3", "h4")),
    *(f"<{tag}>$P</{tag}>" for tag in ("div", "pre", "blockquote")),
    "<p><b>$P<br><p>$S</p>",
    "<div>$T</div><div>$T</div>",
    '<p><a href="/">$T</a></p><p>$P</p>',
    "<ul><li>$T<li>$S</ul>",
    "<ol><li>$P</li><li><p>$S</p></li></ol>",
    "<dl><dt>$T</dt><dd>$S</dd></dl>",
    "<table><tr><th>$T<th>$T<tr><td>$T<td>$S</table>",
    "<figure><img><figcaption>$S</figcaption></figure>",
    "<details><summary>$T</summary><p>$P</p></details>",
    '<div class="note"><p>$T</p><p>$P</p></div>',
    '<div class="highlight"><button>$t</button><pre>$P</pre></div>',
    '<div class="part"><h3>$T</h3><ol><li>$T<li>$S</ol></div>',
    "<div><h2>$T</h2><div><p>$P</p><p>$S</p></div></div>",
    "<section><h2>$T</h2><p>$P</p></section>",
    "<section><header><h2>$T</h2></header><p>$P</p></section>",
    '<section id="related-species"><h2>$T</h2><p>$P</p></section>',
    '<section id="social-life"><p>$P</p></section>',
    '<section id="cookie-dough"><h3>$T</h3><ul><li>$S<li>$T</ul></section>',
    '<div id="search-engines"><h2>$T</h2><p>$P</p><p>$S</p></div>',
    '<div id="market-share"><p>$P</p></div>',
    '<p id="tasting-menu">$S</p>',
    '<h2 id="celestial-navigation">$T</h2>',
    '<h2><span class="headline" id="Advertising">$T</span></h2><p>$P</p>',
    '<h3 id="cookies">$T</h3><p>$P</p>',
)

# Boilerplate that sites embed in the article itself.
_INLINE_BOILERPLATE_TEMPLATES = (
    *(
        f'<div class="{name}">$p</div>'
        for name in ("ad", "sponsored-content", "cookie-notice", "promo-box")
    ),
    *(
        f'<div id="{name}"><h2>$t</h2><p>$p</p><p>$s</p></div>'
        for name in ("comments", "responses", "sidebar")
    ),
    *(
        f'<div class="{name}"><h3>$t</h3>$list</div>'
        for name in ("related-posts", "more", "css-x7", "jp-related")
    ),
    *(
        f'<div class="{name}"><p>$s</p><input><button>$t</button></div>'
        for name in ("cta", "mc-newsletter")
    ),
    '<p class="advertisement">$t</p>',
    '<p class="disclaimer">$p</p>',
    '<div class="share-bar">$t $l $l</div>',
    '<div><ins class="adsense">$s</ins></div>',
    '<div class="comment"><p>$p</p></div>',
    '<section class="reader-discussion"><h4>$t</h4><p>$p</p></section>',
    '<section class="comments-area"><h2>$t</h2><article><p>$p</p></article></section>',
    "<section id='replies'><p>$p</p><p>$p</p></section>",
    '<div class="talk">'
    + '<div class="c7"><div>$l $t</div><p>$p</p></div>' * 3
    + "</div>",
    '<ol class="commentlist">' + "<li><div>$l</div><p>$s</p></li>" * 3 + "</ol>",
    '<div class="grid">'
    + '<div class="card"><h3>$l</h3><p>$s</p></div>' * 3
    + "</div>",
    "<aside><p>$p</p></aside>",
    "<aside><h3>$t</h3><p>$p</p></aside>",
    "<nav>$list</nav>",
    "<div>$l $l $l</div>",
    "<div>Topics: $l, $l</div>",
    "<form><label>$t</label><input></form>",
    "<form><p>$p</p></form>",
    "<form>$t</form>",
    "<dialog><p>$s</p></dialog>",
    "<button>$t</button>",
    "<footer><p>$p</p></footer>",
)

# Boilerplate that can only be identified by its position outside the article.
_OUTER_BOILERPLATE_TEMPLATES = (
    "<p>$s</p>",
    '<div class="box"><p>$s</p></div>',
    '<div class="css-b4"><h3>$t</h3><p>$s</p></div>',
    "<header><h1>$t</h1><p>$s</p>$list</header>",
    "<article><h2>$t</h2><p>$s</p></article>",
    "<div>© $t</div>",
    '<div class="text-center">© $t</div>',
    "$list",
)


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs, cycling through the layout templates."""
    rng = random.Random(seed)
    for index in range(count):
        page = _SyntheticPage(rng)
        yield page.filled(
            _LAYOUT_TEMPLATES[index % len(_LAYOUT_TEMPLATES)]
        ), "\n\n".join(page.main_blocks)


class _SyntheticPage:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self.main_blocks: list[str] = []

    def filled(self, template: str) -> str:
        return re.sub(r"\$(\w+)", lambda match: self._content(match[1]), template)

    def _content(self, placeholder: str) -> str:
        if placeholder in ("T", "S", "P"):
            self.main_blocks.append(text := self._content(placeholder.lower()))
            first, _, rest = text.partition(" ")
            return (
                f'<a href="/">{first}</a> {rest}'
                if len(rest) > 30 and self._chance.random() < 0.2
                else text
            )
        if placeholder in ("s", "p"):
            n_sentences = (
                1 if placeholder == "s" else self._chance.choice([3, 4, 6, 12, 30])
            )
            return " ".join(f"{self._phrase()}." for _ in range(n_sentences))
        if placeholder == "t":
            return self._phrase()
        templates, min_k, max_k = {
            "l": (['<a href="/">$t</a>'], 1, 1),
            "list": (["<ul><li>$l<li>$l<li>$l</ul>"], 1, 1),
            "body": (_BODY_TEMPLATES * 3 + _INLINE_BOILERPLATE_TEMPLATES, 2, 9),
            "inset": (_INLINE_BOILERPLATE_TEMPLATES, 1, 1),
            "around": (
                _OUTER_BOILERPLATE_TEMPLATES * 3 + _INLINE_BOILERPLATE_TEMPLATES,
                0,
                3,
            ),
        }[placeholder]
        prefix = "<p>$P</p>" if placeholder == "body" else ""
        return self.filled(
            prefix
            + "".join(
                self._chance.choices(templates, k=self._chance.randint(min_k, max_k))
            )
        )

    def _phrase(self) -> str:
        lengths = self._chance.choices(range(2, 9), k=self._chance.randint(1, 9))
        return " ".join(
            "".join(self._chance.choices("aeioubdklmnrst", k=length))
            for length in lengths
        ).capitalize()
