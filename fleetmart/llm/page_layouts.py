"""Labelled pages for training the page text model.

Each layout is a page as sites commonly build them, filled with made-up words.
``{main}`` stands for article text and ``{other}`` for anything else; a mark
before every piece of article text is its label.
"""

from __future__ import annotations

import random
import re

#: A private-use character that the parser takes as the label of article text.
MARK = ""

#: Replaced by one to four paragraphs, so that short articles are learned too.
PARAGRAPHS = "{paragraphs}"
MENU = '<ul><li><a href="/">{link}</a></li><li><a href="/">{link}</a></li><li><a href="/">{link}</a></li></ul>'
LAYOUTS = (
    f"<nav>{MENU}</nav><div class='ad'>{{other}}</div><article><h1>{{main}}</h1>{PARAGRAPHS}</article><footer>&copy; {{other}}</footer>",
    f"<header><h1>{{link}}</h1><nav>{MENU}</nav></header><main><article><h2>{{main}}</h2>{PARAGRAPHS}<ul><li>{{main}}</li><li>{{main}}</li></ul></article></main>"
    f"<aside class='sidebar'><h3>{{link}}</h3><p>{{other}}</p>{MENU}</aside><footer><p>{{other}}</p></footer>",
    f"<div id='header'>{{link}}</div><div class='menu'>{MENU}</div><div id='content'><div class='post-body'><h1>{{main}}</h1>{PARAGRAPHS}"
    f"<blockquote>{{main}}</blockquote></div><div id='comments'><h3>{{link}}</h3><div class='comment'><p>{{other}}</p></div><div class='comment'><p>{{other}}</p></div></div></div>"
    "<div id='footer'>{other}</div>",
    f"<div class='cookie-notice'><p>{{other}}</p><button>{{link}}</button></div><main><h1>{{main}}</h1>{PARAGRAPHS}<form class='newsletter'><label>{{other}}</label>"
    "<button>{link}</button></form><p>{main}</p></main><footer>{other}</footer>",
    f"<article><header><h1>{{main}}</h1></header><section>{PARAGRAPHS}<h2>{{main}}</h2><p>{{main}}</p></section><div class='advert'><p>{{other}}</p></div><p>{{main}}</p></article>"
    "<section class='comments'><h2>{link}</h2><article class='comment'><p>{other}</p></article><article class='comment'><p>{other}</p></article></section>"
    "<aside><p>{other}</p></aside>",
    f"<div class='wrapper'><div class='top-banner'>{{other}}</div><div class='breadcrumb'><a href='/'>{{link}}</a></div><div class='entry-content'>{PARAGRAPHS}"
    f"<table><tr><td>{{main}}</td><td>{{main}}</td></tr></table></div><div class='related'>{MENU}</div><div class='share'><a href='/'>{{link}}</a></div></div>",
    f"<body><div role='navigation'>{MENU}</div><div role='main'><h1>{{main}}</h1>{PARAGRAPHS}<div>{{main}}</div></div><div class='promo'><h3>{{link}}</h3><p>{{other}}</p></div>"
    "<div role='contentinfo'><p>{other}</p></div>",
    f"<div><div>{MENU}</div><div><h1>{{main}}</h1>{PARAGRAPHS}</div><div><a href='/'>{{link}}</a> <a href='/'>{{link}}</a></div></div><div class='copyright'>{{other}}</div>",
    f"<main><h1>{{main}}</h1>{PARAGRAPHS}<aside class='notice'>{{other}}</aside><p>{{main}}</p><section id='comments'><h2>{{link}}</h2><p>{{other}}</p><p>{{other}}</p></section></main>"
    "<footer>{other}</footer>",
    f"<article><h1>{{main}}</h1>{PARAGRAPHS}<ul><li>{{main}}</li></ul><form><label>{{link}}</label><p>{{other}}</p></form><p>{{main}}</p><div class='newsletter'>{{other}}</div></article>"
    "<ul class='comments'><li>{other}</li><li>{other}</li></ul>",
    f"<div class='page'><nav><a href='/'>{{link}}</a></nav><div class='article'>{PARAGRAPHS}<div class='comments'><p>{{other}}</p><p>{{other}}</p></div></div></div>",
    f"<article><h1>{{main}}</h1>{PARAGRAPHS}<p><a href='/'>{{main}}</a></p><p>{{main}} <a href='/'>{{link}}</a></p><div class='comments'><div><p>{{other}}</p></div></div></article>",
    f"<div role='banner'>{{link}}</div><div><div>{PARAGRAPHS}</div></div><div class='sidebar'><p>{{other}}</p></div>",
    f"<div><div><h2>{{main}}</h2>{PARAGRAPHS}<p><a href='/'>{{main}}</a></p></div></div><div><form><p>{{other}}</p><button>{{link}}</button></form></div>",
    f"<div class='header'>{{link}}</div><div>{PARAGRAPHS}</div><div class='footer'><p>{{other}}</p></div>",
    f"<div class='sidebar'>{MENU}</div><div>{PARAGRAPHS}</div>",
    f"<h1>{{main}}</h1>{PARAGRAPHS}",
    PARAGRAPHS,
    "{main}",
)


def labelled_pages(count: int = 380, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    words = ["ra", "solen", "mitar", "do", "vekin", "pelora", "tun", "issa", "gravo", "en"]

    def sentences(most: int) -> str:
        text = " ".join(rng.choices(words, k=rng.choice([1, 2, 5, 12, rng.randint(2, most)])))
        return text.capitalize() + rng.choice([".", ".", ".", "", " |"])

    fill = {"main": lambda: MARK + sentences(90), "other": lambda: sentences(40), "link": lambda: " ".join(rng.choices(words, k=rng.randint(1, 3)))}
    pages = []
    for i in range(count):
        layout = LAYOUTS[i % len(LAYOUTS)].replace(PARAGRAPHS, "<p>{main}</p>" * rng.choice([1, 1, 2, 4]))
        body = re.sub(r"\{(main|other|link)\}", lambda m: fill[m[1]](), layout)
        pages.append(body if rng.random() < 0.4 else f"<html><body>{body}</body></html>")
    return pages
