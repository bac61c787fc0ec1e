"""Pages made up for the tests, after the markup of common site builders. Main text stands in «guillemets»."""

from tests.llm.sample_pages import (
    NAV_LINKS,
    PARAGRAPH_1,
    FILLER_TEXT,
    PARAGRAPH_3,
    PARAGRAPH_2,
)

TITLE = "<h1>«Bridge to be rebuilt»</h1>"
BODY = f"<p>«{PARAGRAPH_1}»</p><p>«{PARAGRAPH_2}»</p><p>«{PARAGRAPH_3}»</p>"
HEADER = f"<header><a href=/>The Valley Post</a><nav>{NAV_LINKS}</nav></header>"
FOOTER = "<footer><p>© 2020 The Valley Post. All rights reserved.</p></footer>"

# Boilerplate embedded in the middle of an article.
_BOILERPLATE_SNIPPETS = {
    "advert slot": f'<div class="ad-slot ad-slot--inline"><span>Advertisement</span><p>{FILLER_TEXT}</p></div>',
    "advert manager": f'<div id="div-gpt-ad-123456-0"><p>{FILLER_TEXT}</p></div>',
    "labelled advert": f'<div aria-label="Advertisement"><p>{FILLER_TEXT}</p></div>',
    "advert by data attribute": f'<div data-ad-slot="7"><p>{FILLER_TEXT}</p></div>',
    "advert by test id": f'<div class="css-1q2" data-testid="ad-container"><p>{FILLER_TEXT}</p></div>',
    "newsletter component": f'<div data-component="newsletter-block"><h3>Stay informed</h3><p>{FILLER_TEXT}</p></div>',
    "paywall": f'<div class="paywall"><h3>Keep reading</h3><p>{FILLER_TEXT}</p><a href=/join>Join now</a></div>',
    "recommendations": f'<div class="recommended"><h3>You may also like</h3>{NAV_LINKS}</div>',
    "privacy notice": f'<div class="gdpr-overlay"><p>{FILLER_TEXT}</p><button>Accept</button></div>',
    "dialog by role": f'<div role="dialog"><p>{FILLER_TEXT}</p></div>',
    "alert dialog by role": f'<div role="alertdialog"><h2>Your privacy</h2><p>{FILLER_TEXT}</p></div>',
    "tags": '<div class="tags">Tags: <a href=/t>bridges</a>, <a href=/u>council</a></div>',
    "appeal": f'<div class="donate-box"><p>{FILLER_TEXT}</p></div>',
    "subscription": f'<div class="subscription-prompt"><p>{FILLER_TEXT}</p></div>',
    "feedback": '<div class="feedback"><p>Was this page helpful?</p><button>Yes</button><button>No</button></div>',
    "comment thread": f'<div class="article__comments"><h3>2 comments</h3><div><b>Kim</b><p>{FILLER_TEXT}</p></div></div>',
    "previous and next": '<div class="pager"><a href=/1>Older story</a> <a href=/2>Newer story</a></div>',
}

# Article content that resembles boilerplate.
_CONTENT_SNIPPETS = {
    "quotation with its source": f"<blockquote><p>«{FILLER_TEXT}»</p><footer>«The mayor»</footer></blockquote>",
    "warning": f'<div class="admonition warning"><p class="admonition-title">«Warning»</p><p>«{FILLER_TEXT}»</p></div>',
    "table": "<table><thead><tr><th>«Year»<th>«Cost»<tbody><tr><td>«2021»<td>«4»<tfoot><tr><td>«Sum»<td>«5»</table>",
    "ingredients": '<div class="recipe-card"><h2>«Ingredients»</h2><ul><li>«2 eggs»<li>«Salt»<li>«Flour»</ul></div>',
    "many links": "<p>«See <a href=/a>the council's report</a> and <a href=/b>the engineers' reply</a> for more.»</p>",
    "heading with an anchor": f'<h2><a href="#costs">«What it costs»</a></h2><p>«{FILLER_TEXT}»</p>',
    "verse": '<div class="stanza"><div>«The river runs»</div><div>«beneath the stone»</div><div>«and on»</div></div>',
    "task list": "<ul><li><input type=checkbox disabled> «Survey»<li><input type=checkbox disabled> «Tender»</ul>",
    "credited picture": "<figure><img src=a.jpg><figcaption>«The bridge in 1920. © Town archive»</figcaption></figure>",
    "interview": f"<p><b>«Why now?»</b></p><p>«{FILLER_TEXT}»</p><p><b>«And then?»</b></p><p>«We shall see.»</p>",
}

BUILDER_PAGES = {
    **{
        name: f"{HEADER}<article>{TITLE}<p>«{PARAGRAPH_1}»</p><p>«{PARAGRAPH_2}»</p>{snippet}<p>«{PARAGRAPH_3}»</p></article>{FOOTER}"
        for name, snippet in (_BOILERPLATE_SNIPPETS | _CONTENT_SNIPPETS).items()
    },
    "utility classes": f"""<div id="__next"><div class="flex h-12">{NAV_LINKS}</div><div class="mx-auto prose">{TITLE}{BODY}
    </div><div class="text-sm mt-8">© 2020 The Valley Post</div></div>""",
    "grid columns": f"""{HEADER}<div class="container"><div class="row"><div class="col-md-8">{TITLE}{BODY}</div>
    <div class="col-md-4"><h4>About us</h4><p>{FILLER_TEXT}</p>{NAV_LINKS}</div></div></div>{FOOTER}""",
    "grid columns in main": f"""{HEADER}<main><div class="row"><div class="col-md-8">{TITLE}{BODY}</div>
    <div class="col-md-4"><h4>Archives</h4>{NAV_LINKS}</div></div></main>{FOOTER}""",
    "page builder": f"""{HEADER}<main><div class="builder-widget builder-widget-heading">{TITLE}</div>
    <div class="builder-widget builder-widget-text"><div class="builder-widget-container">{BODY}</div></div></main>""",
    "post in a widget": f"""{HEADER}<div class="widget Blog"><div class="post"><h3>«Bridge to be rebuilt»</h3>
    <div class="post-body">{BODY}</div></div></div><div class="widget Profile"><h2>About</h2><p>{FILLER_TEXT}</p></div>""",
    "more comments than story": f"""{HEADER}<div class="post">{TITLE}<p>«{PARAGRAPH_1}»</p></div>
    <div id="comments">{f'<div class="comment"><p>{FILLER_TEXT}</p></div>' * 9}</div>{FOOTER}""",
    "headline above the article": f'{HEADER}<main><div class="hero">{TITLE}</div><article>{BODY}</article></main>{FOOTER}',
    "header above the article": f"{HEADER}<main><header>{TITLE}</header><article>{BODY}</article></main>{FOOTER}",
    "body by its schema": f"""{HEADER}<div itemscope>{TITLE}<div itemprop="articleBody">{BODY}</div></div>
    <div class="rail"><p>{FILLER_TEXT}</p></div>{FOOTER}""",
    "wrapper with a sidebar": f"""{HEADER}<div class="layout with-sidebar"><div class="text"><h2>«Bridge»</h2>{BODY}</div>
    <div class="sidebar"><p>{FILLER_TEXT}</p></div></div>{FOOTER}""",
    "body that allows adverts": f'{HEADER}<article>{TITLE}<div class="article-body has-ads">{BODY}</div></article>{FOOTER}',
    "body behind a paywall": f'{HEADER}<article>{TITLE}<div class="paywall">{BODY}</div></article>{FOOTER}',
    "paragraphs in their own boxes": f"""{HEADER}<article>{TITLE}<div data-component="text-block"><p>«{PARAGRAPH_1}»</p></div>
    <div data-component="text-block"><p>«{PARAGRAPH_2}»</p></div><div data-component="links-block">{NAV_LINKS}</div></article>""",
    "skip link": f'<a class="skip" href="#main">Skip to content</a>{HEADER}<div id="main">{TITLE}{BODY}</div>{FOOTER}',
    "labelled sections": f"""{HEADER}<article>{TITLE}<section aria-label="Social history"><p>«{PARAGRAPH_1}»</p></section>
    <section aria-label="Search for a builder"><h2>«The tender»</h2><p>«{PARAGRAPH_2}»</p></section></article>{FOOTER}""",
    "labelled page header": f"""<header data-testid="top"><h1>The Valley Post</h1><p>{FILLER_TEXT}</p></header>
    <div><h2>«Bridge»</h2>{BODY}</div>{FOOTER}""",
    "body with advert settings": f'{HEADER}<article>{TITLE}<div data-ad-targeting="local">{BODY}</div></article>{FOOTER}',
    "paragraphs behind a paywall": f"""{HEADER}<article>{TITLE}<p>«{PARAGRAPH_1}»</p><p class="paywall">«{PARAGRAPH_2}»</p>
    <p class="paywall">«{PARAGRAPH_3}»</p></article>{FOOTER}""",
    "comments by their schema": f"""{HEADER}<article>{TITLE}{BODY}<div itemprop="comment"><p>{FILLER_TEXT}</p></div>
    <div itemprop="comment"><p>{FILLER_TEXT}</p></div></article>{FOOTER}""",
    "manual about tags and dialogs": f"""<div class="document">{TITLE}<section id="tags"><h2>«Tags»</h2><p>«{PARAGRAPH_1}»</p>
    </section><section id="dialog"><h2>«Dialog»</h2><p>«{PARAGRAPH_2}»</p></section></div>{FOOTER}""",
    "regions": f"""<div class="region region-header">{NAV_LINKS}</div><div class="region region-content">{TITLE}
    <div class="field field--name-body">{BODY}</div></div><div class="region region-sidebar-first">{FILLER_TEXT}</div>""",
    "cards after the story": f"""{HEADER}<main><article>{TITLE}{BODY}</article><section><h2>Latest</h2>
    {f"<article><h3><a href=/n>News</a></h3><p>{FILLER_TEXT}</p></article>" * 6}</section></main>{FOOTER}""",
    "german names": f"""<div id="kopf">{NAV_LINKS}</div><div id="inhalt">{TITLE}{BODY}</div>
    <div id="randspalte"><p>{FILLER_TEXT}</p></div><div id="fuss">Impressum</div>""",
    "custom elements": f"""<app-header>{NAV_LINKS}</app-header><app-story>{TITLE}{BODY}</app-story>
    <app-footer><p>{FILLER_TEXT}</p></app-footer>""",
    "custom elements in the article": f"""{HEADER}<article>{TITLE}{BODY}<amp-ad><div>{FILLER_TEXT}</div></amp-ad>
    <comment-thread><p>{FILLER_TEXT}</p></comment-thread></article>{FOOTER}""",
    "notes at the end": f"""{HEADER}<article>{TITLE}{BODY}<section class="footnotes"><ol><li><p>«{FILLER_TEXT}»</p></li></ol>
    </section></article>{FOOTER}""",
    "nothing but menus": f"{HEADER}<main>{NAV_LINKS}{NAV_LINKS}</main>{FOOTER}",
}
