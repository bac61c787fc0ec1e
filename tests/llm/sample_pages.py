"""Pages made up for the tests, in layouts that the extractor is not trained on. Main text stands in «guillemets»."""

import re

PARAGRAPH_1 = "The council met on Tuesday and, after a long debate about the costs, voted to rebuild the old bridge."
PARAGRAPH_2 = "Work is to begin in the spring, when the river is low, and the engineers expect it to take two years."
PARAGRAPH_3 = "Until then a ferry will carry people and bicycles across, though cars must take the road over the dam."
FILLER_TEXT = "We think that you will agree that this is a long and rather well-formed sentence, like any in an article."

STORY = f"<h1>«Bridge to be rebuilt»</h1><p>«{PARAGRAPH_1}»</p><p>«{PARAGRAPH_2}»</p>"
TEASER = f"<article><h2>Also today</h2><p>{FILLER_TEXT}</p></article>"
NAV_LINKS = "<ul><li><a href=/a>Weather</a><li><a href=/b>Letters to the editor</a><li><a href=/c>Sport</a></ul>"

# Pages that are misclassified when relying only on tags and class/id names.
MISLEADING_PAGES = {
    "story in main, teaser beside it": f"<main>{STORY}</main>{TEASER}",
    "story in main, teaser within it": f"<main>{STORY}{TEASER}</main>",
    "story in a div, teaser before it": f'{TEASER}<div id="content">{STORY}</div>',
    "story in a div, teaser with a headline": f'<div id="content">{STORY}</div>{TEASER.replace("h2", "h1")}',
    **{
        f"{tag} called {name}": f"<article>{STORY}<{tag} id='{name}'>{inner_html}</{tag}></article>"
        for name in ("related-work", "binary-search", "social-history")
        for tag, inner_html in [
            ("section", f"<h2>«More»</h2><p>«{PARAGRAPH_3}»</p>"),
            ("div", f"<p>«{PARAGRAPH_3}»"),
            ("h2", "«More»"),
        ]
    },
    "lead in the header": f"<article><header><h1>«Bridge»</h1><p>«{PARAGRAPH_3}»</p></header><p>«{PARAGRAPH_1}»</p></article>",
    "second-level title in the header": f"<article><header><h2>«Bridge»</h2></header><p>«{PARAGRAPH_1}»</p></article>",
    "reader discussion": f'<article>{STORY}<div id="discussion"><p>{FILLER_TEXT}</p></div></article>',
    "titled reader discussion": f'<article>{STORY}<div id="discussion"><h3>Your say</h3><p>{FILLER_TEXT}</div></article>',
    "advert": f'<article>{STORY}<div class="adsbygoogle">{FILLER_TEXT}</div><p>«{PARAGRAPH_3}»</p></article>',
    "discussion as a chapter": f"<article>{STORY}"
    + "".join(
        f"<section id={name}><h2>«{name}»</h2><p>«{PARAGRAPH_3}»</section>"
        for name in ("aim", "data", "discussion")
    ),
}

FULL_SITE_PAGES = {
    "newspaper": f"""<div id="skip"><a href=#m>Skip to content</a></div><header class="masthead"><a href=/>The Daily</a>
        {NAV_LINKS}</header><main id="m"><div class="crumbs"><a href=/>Home</a> › <a href=/l>Local</a></div><article>
        <h1>«Bridge to be rebuilt»</h1><figure><img src=b.jpg><figcaption>«The bridge in 1950»</figcaption></figure>
        <div class="article__body"><p>«{PARAGRAPH_1}»</p><div class="ad-unit"><span>Advertisement</span></div><p>«{PARAGRAPH_2}»</p>
        <blockquote><p>«It is high time.»</p></blockquote></div></article><section class="most-read"><h2>Most read</h2>
        {NAV_LINKS}</section></main><footer><p>© 2024 The Daily</p></footer>""",
    "static blog": f"""<div class="navbar">{NAV_LINKS}</div><div class="container"><div class="row"><div class="col-md-8">
        {STORY}<pre><code>«span = 120 * metre»</code></pre><p>«{PARAGRAPH_3}»</p></div><div class="col-md-4"><h4>About me</h4>
        <p>{FILLER_TEXT}</p></div></div></div>""",
    "recipe": f"""<nav>{NAV_LINKS}</nav><main><h1>«Buns»</h1><p>«{PARAGRAPH_3}»</p><div class="ingredients"><h2>«You need»</h2>
        <ul><li>«500 g flour»<li>«2 eggs»</ul></div><div class="steps"><h2>«Method»</h2><ol><li>«Mix it all well.»
        <li>«Bake for an hour.»</ol></div><div class="rating"><p>Rate this</p><select></select></div></main>""",
    "frames of old": f"""<table width=100%><tr><td bgcolor=silver><a href=/>Home</a><br><a href=/g>Guest book</a></td>
        <td><font size=5><b>«My bridge page»</b></font><p>«{PARAGRAPH_1}»<p>«{PARAGRAPH_2}»</td></tr></table><p>Visitors: 1234""",
    "utility classes": f"""<div class="flex h-16"><a href=/>Logo</a><a href=/p>Pricing</a></div><div class="mx-auto">
        <div class="mb-8"><h1 class="text-4xl">«Bridge»</h1></div><div class="prose"><p>«{PARAGRAPH_1}»</p><h2>«Next»</h2>
        <p>«{PARAGRAPH_2}»</p></div></div><div class="border-t py-8"><p>Made with care in Exampleton.</p></div>""",
    "long thread under a short post": f'<div class="post">{STORY}</div><div id="disqus_thread">'
    + f'<div class="item"><b>Ada</b><p>{FILLER_TEXT} {FILLER_TEXT}</p></div>' * 40,
    "unnamed thread": f"<article>{STORY}</article><div>"
    + f"<div><a href=/u>Ada</a><p>{FILLER_TEXT}</p></div>" * 4,
    "manual": f"""<div class="book-summary">{NAV_LINKS}</div><div class="page-inner"><section class="markdown">{STORY}
        <table><thead><tr><th>«Span»</th></tr></thead><tbody><tr><td>«120 m»</td></tr></tbody></table></section></div>
        <a class="next" href=/n>Next page</a>""",
    "consent wall": f"""<div id="onetrust-banner-sdk"><p>{FILLER_TEXT} {FILLER_TEXT} {FILLER_TEXT}</p><button>Accept</button></div>
        <div id="app"><div class="Story_root__x1">{STORY}</div></div>""",
    "press release": f"""<header><h1>Example Works</h1></header><section><h2>«Bridge contract won»</h2><p>«{PARAGRAPH_1}»</p>
        <p>«{PARAGRAPH_2}»</p><address>«Press office, 1 River Road»</address></section><footer>{FILLER_TEXT}</footer>""",
    "story in pieces": f"""<main><div class="head"><h1>«Bridge»</h1></div><div data-part=1><p>«{PARAGRAPH_1}»</p></div>
        <div data-part=2><p>«{PARAGRAPH_2}»</p></div><div data-part=3><h2>More on this story</h2>{NAV_LINKS}</div></main>""",
    "chinese": f"""<div class="top">{NAV_LINKS}</div><div class="wenzhang"><h1>«旧桥将重建»</h1>
        <p>«市议会周二开会，经过长时间的辩论，决定重建旧桥。»</p><p>«工程将于春季开始。»</p></div><div>© 示例网</div>""",
    "encyclopedia": f"""<nav>{NAV_LINKS}</nav><main><h1>«Bridge»</h1><p>«A <a href=s>structure</a> on a <a href=r>river</a>»
        </p><p>«{PARAGRAPH_1}»</p><h2>«History»</h2><p>«{PARAGRAPH_2}»</p></main>""",
    "bare body": f"<header><a href=/>Home</a></header>{STORY}<footer>{FILLER_TEXT}</footer>",
    "text without paragraphs": f"<div>{NAV_LINKS}</div><div><h1>«Bridge»</h1>«{PARAGRAPH_1} <br>{PARAGRAPH_2}»</div><div>Contact us</div>",
    "sidebar longer than the story": f'<div class="sidebar">{f"<p>{FILLER_TEXT}</p>" * 9}</div><div class="c">{STORY}</div>',
    "untitled note": f"<nav>{NAV_LINKS}</nav><article><p>«{PARAGRAPH_1}»</p></article><div><p>Thanks for visiting.</p></div>",
    "coloured code": f"""<article>{STORY}<pre>«<span class="comment"># in metres</span>»</pre><p>«{PARAGRAPH_3}»</article>""",
    "live coverage": f"<main><h1>«Bridge vote»</h1>{f'<article><h2>«10:15»</h2><p>«{PARAGRAPH_1}»</p></article>' * 4}</main>",
    "source in the text": f"<article>{STORY}<p>«<a href=/r>The full report</a>»</p><p>«{PARAGRAPH_3}»</p></article>",
    "questions": f"<main><h1>«Help»</h1>{f'<details><summary>«When?»</summary><p>«{PARAGRAPH_2}»</p></details>' * 3}</main>",
    "poem": f"<nav>{NAV_LINKS}</nav><article><h1>«River»</h1>{'<div>«over the water»</div>' * 6}</article><p>{FILLER_TEXT}</p>",
    "no article at all": f'<nav>{NAV_LINKS}</nav><div class="login"><p>Please sign in.</p></div><footer>{FILLER_TEXT}</footer>',
}


def html_and_main_text(marked: str) -> tuple[str, str]:
    return re.sub("[«»]", "", marked), re.sub(
        "<.*?>", "", "\n\n".join(re.findall("«(.*?)»", marked))
    )
