"""Labelled web pages to train the main-text model on.

The pages are made up: layouts that are common on the web, filled with
invented words.  ``data-main`` marks what is main text (1) and what is not
(0); it holds for all blocks inside, up to the next mark.  Real pages
annotated in the same way can be used instead or besides.
"""

from __future__ import annotations

from random import Random

SYLLABLES = "ba co da el fi gor hu in ja kal lo mer no op pra qui ros sta tu vel".split()

MAIN = [
    "<article{m}>{text}</article>", "<main{m}>{text}</main>", "<main><article{m}>{text}</article></main>",
    '<div class="content"{m}>{text}</div>', '<div id="main-content"{m}>{text}</div>',
    '<div class="post-body"{m}>{text}</div>', '<div class="entry"{m}>{text}</div>',
    '<section class="story"{m}>{text}</section>', '<div class="article-text"{m}>{text}</div>',
    "<table><tr><td{m}>{text}</td></tr></table>", "<div{m}>{text}</div>", '<div class="page"><div{m}>{text}</div></div>',
]
TOP = [
    "<header>{short}<p>{short}</p></header>", '<div id="header"><a href="/">{short}</a></div>',
    "<nav><ul>{links}</ul></nav>", '<div class="menu"><ul>{links}</ul></div>',
    '<div class="navbar">{inline}</div>', '<ul class="navigation">{links}</ul>', '<div class="breadcrumbs">{inline}</div>',
    '<div class="cookie-notice"><p>{sentence}</p><button>{short}</button></div>',
    '<div class="notice">{sentence}</div>', '<div class="ad">{sentence}</div>', '<div class="banner advert"><p>{sentence}</p></div>',
    '<form class="search"><label>{short}</label><input><button>{short}</button></form>', '<div class="topbar">{short}</div>',
]
BOTTOM = [
    "<aside><h3>{short}</h3><p>{sentence}</p><ul>{links}</ul></aside>",
    '<div class="sidebar"><h2>{short}</h2><p>{sentence}</p></div>',
    '<section id="comments"><h2>{short}</h2>{replies}</section>', '<div class="comments">{replies}</div>',
    '<ol class="comment-list">{replies}</ol>', '<div class="related"><h3>{short}</h3><ul>{links}</ul></div>',
    '<div class="sponsored promo"><p>{sentence}</p></div>', '<div class="ads">{sentence}</div>',
    '<form class="newsletter subscribe"><p>{sentence}</p><input><button>{short}</button></form>',
    '<div class="social share">{inline}</div>', "<footer>&copy; {short} &middot; {sentence}</footer>",
    '<div id="footer"><p>&copy; {short}</p><p>{sentence}</p></div>', '<div class="widget">{inline}</div>',
    '<div class="popup modal"><p>{sentence}</p></div>', '<div class="disclaimer legal"><p>{sentence}</p></div>',
]
#: Elements and names that tell what surrounds the main text, whatever stands inside.
FRAMES = ["<footer>{x}</footer>", "<aside>{x}</aside>", "<form>{x}</form>", "<header>{x}</header>",
          '<div class="{n}">{x}</div>', '<div id="{n}">{x}</div>', '<section class="{n}">{x}</section>',
          '<div class="{w}-{n}">{x}</div>', '<section id="{n}-{w}">{x}</section>', '<aside class="{n}">{x}</aside>']
NAMES_ABOVE = "header masthead banner topbar tagline notice alert cookie consent ad promo login menu".split()
NAMES_BELOW = ("footer comments comment respond replies discussion newsletter subscribe signup cookie cookies "
               "consent gdpr notice alert ad ads advert advertisement promo sponsor sponsored sidebar related recommended "
               "share social widget disclaimer legal copyright popup modal banner login menu author").split()


def _words(rng: Random, n: int) -> str:
    text = " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n))
    return text[:1].upper() + text[1:]


def _sentences(rng: Random, n: int) -> str:
    return " ".join(_words(rng, rng.randint(1, 18)) + "." for _ in range(n))


def _fill(rng: Random, layout: str) -> str:
    replies = "".join(f'<div class="comment"><b>{_words(rng, 1)}</b><p>{_sentences(rng, rng.randint(1, 4))}</p></div>'
                      for _ in range(rng.randint(1, 4)))
    anchors = [f'<a href="/">{_words(rng, rng.randint(1, 4))}</a>' for _ in range(rng.randint(2, 7))]
    return layout.format(short=_words(rng, rng.randint(1, 4)), sentence=_sentences(rng, rng.randint(1, 4)),
                         links="".join(f"<li>{a}</li>" for a in anchors), inline=" ".join(anchors), replies=replies)


def _frame(rng: Random, names: list[str]) -> str:
    """Surroundings written in paragraphs of whole sentences, like the main text."""
    inside = "".join(f"<p>{_sentences(rng, rng.randint(1, 4))}</p>" for _ in range(rng.randint(1, 4)))
    if rng.random() < 0.3:
        inside = f"<h3>{_words(rng, rng.randint(1, 4))}</h3>{inside}"
    return rng.choice(FRAMES).format(n=rng.choice(names), w=rng.choice(SYLLABLES), x=inside)


def _main_text(rng: Random) -> str:
    parts = [f"<h1>{_words(rng, rng.randint(1, 9))}</h1>"]
    for _ in range(rng.randint(1, 9)):
        kind = rng.random()
        if kind < 0.8:
            parts.append(f"<p>{_sentences(rng, rng.choice([1, 1, 2, 4, 9]))}</p>")
        elif kind < 0.87:
            parts.append(f"<h2>{_words(rng, rng.randint(1, 6))}</h2>")
        elif kind < 0.94:
            items = "".join(f"<li>{_words(rng, rng.randint(1, 12))}</li>" for _ in range(rng.randint(2, 5)))
            parts.append(f"<ul>{items}</ul>")
        else:
            parts.append(f"<blockquote>{_sentences(rng, 2)}</blockquote>")
    if rng.random() < 0.3:  # boilerplate often sits inside the article's own element
        parts.insert(rng.randint(1, len(parts)), f"<div data-main=0>{_fill(rng, rng.choice(TOP[7:11] + BOTTOM[:10]))}</div>")
    return "".join(parts)


def labelled_pages(n: int = 600, seed: int = 11) -> list[str]:
    """``n`` annotated pages; the same for the same seed."""
    rng, pages = Random(seed), []
    for _ in range(n):
        top = "".join(_fill(rng, x) for x in rng.sample(TOP, rng.randint(1, 4)))
        bottom = "".join(_fill(rng, x) for x in rng.sample(BOTTOM, rng.randint(1, 4)))
        top += _frame(rng, NAMES_ABOVE) if rng.random() < 0.6 else ""
        bottom = "".join(_frame(rng, NAMES_BELOW) for _ in range(rng.randint(0, 3))) + bottom
        main = rng.choice(MAIN).format(m=" data-main=1", text=_main_text(rng))
        pages.append(f"<html><body data-main=0>{top}{main}{bottom}</body></html>")
    return pages
