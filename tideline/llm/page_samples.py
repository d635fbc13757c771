"""Labelled pages to train the main-text model on, composed at random from common page parts.

The wording is invented.  The attribute data-main on an element tells whether its own
text belongs to the article; elements without it take the label of their parent.
"""

from __future__ import annotations

import random

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo za".split()
CONTAINERS = ["<article{}>", "<article class='post'{}>", "<main{}>", "<div class='content'{}>", "<div id='main-content'{}>",
              "<div class='entry-content'{}>", "<section class='article-body'{}>", "<div class='post-text'{}>", "<div{}>"]
LINK_LISTS = ["<nav{}>", "<div class='menu'{}>", "<div class='breadcrumbs'{}>", "<aside class='sidebar'{}>", "<div class='related'{}>",
              "<div id='navbar'{}>", "<div class='social share'{}>", "<div class='pagination'{}>"]
NOISE = ["<div class='ad'{}>", "<div class='sponsored-box'{}>", "<aside{}>", "<div class='sidebar widget'{}>", "<div class='cookie-notice'{}>",
         "<div role='alert'{}>", "<form{}>", "<form class='newsletter'{}>", "<div class='login-form'{}>", "<div id='popup'{}>"]
TOPS = ["<header{}>", "<div class='header'{}>", "<div id='masthead'{}>"]
ENDS = ["<footer{}>", "<div class='footer'{}>", "<div id='copyright'{}>"]
COMMENTS = ["<section id='comments'{}>", "<div class='comments'{}>", "<div class='discussion'{}>", "<ol class='comment-list'{}>",
            "<div class='comment'{}>", "<div id='replies'{}>"]


def sample_pages(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    words = lambda a, b: " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(a, b)))

    def part(kinds: list[str], inside: str, main: int) -> str:
        start = rng.choice(kinds)
        return f"{start.format(f' data-main={main}')}{inside}</{start[1:].split('{')[0].split()[0]}>"

    def paragraphs(a: int, b: int) -> str:
        return "".join(f"<p>{words(3, 80)}</p>" for _ in range(rng.randint(a, b)))

    def links() -> str:
        items = [f"<a href='/'>{words(1, 4)}</a>" for _ in range(rng.randint(2, 9))]
        return "<ul><li>" + "</li><li>".join(items) + "</li></ul>" if rng.random() < 0.7 else " ".join(items)

    def comments() -> str:
        one = lambda: rng.choice([words(2, 40), f"<p>{words(2, 40)}</p>", f"<div><b>{words(1, 2)}</b>{paragraphs(1, 2)}</div>"])
        return part(COMMENTS, "".join(one() for _ in range(rng.randint(1, 5))), 0)

    def linked() -> str:
        return f"<p>{words(1, 20)} <a href='/'>{words(1, 6)}</a> {words(1, 20)}</p>"

    def article() -> str:
        if rng.random() < 0.15:  # a note of few lines
            return "".join(rng.choice([linked(), f"<p>{words(3, 20)}</p>"]) for _ in range(rng.randint(1, 3)))
        parts = [f"<h1>{words(2, 12)}</h1>", paragraphs(1, 4)]
        for _ in range(rng.randint(0, 5)):
            parts.append(rng.choice([
                lambda: f"<h2>{words(1, 8)}</h2>" + paragraphs(1, 3), lambda: f"<blockquote>{words(5, 40)}</blockquote>",
                lambda: "<ul>" + "".join(f"<li>{words(2, 20)}</li>" for _ in range(3)) + "</ul>",
                linked,
                lambda: f"<figure><figcaption>{words(3, 15)}</figcaption></figure>", lambda: f"<pre>{words(5, 30)}</pre>",
                lambda: f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>",
                lambda: f"<div>{words(4, 60)}</div>", lambda: f"<section>{paragraphs(1, 3)}</section>",
                lambda: part(NOISE, words(2, 30), 0), lambda: part(LINK_LISTS, links(), 0)])())
        if rng.random() < 0.2:
            parts.append(comments())
        return "".join(parts)

    pages = []
    for _ in range(n):
        body = []
        if rng.random() < 0.6:
            body.append(part(TOPS, f"<p>{words(1, 8)}</p>" + links() * rng.randint(0, 1), 0))
        body += [part(LINK_LISTS, links(), 0) for _ in range(rng.randint(0, 2))]
        body += [part(NOISE, rng.choice([words(2, 30), paragraphs(1, 2)]), 0) for _ in range(rng.randint(0, 2))]
        body.append(part(CONTAINERS, article(), 1))
        if rng.random() < 0.5:
            body.append(comments())
        body += [part(NOISE + LINK_LISTS, words(2, 30), 0) for _ in range(rng.randint(0, 2))]
        if rng.random() < 0.8:
            body.append(part(ENDS, rng.choice([words(2, 20), f"<p>{words(2, 20)}</p>" + links()]), 0))
        wrap = rng.choice(["{}", "<div>{}</div>", "<div class='page'><div>{}</div></div>"])
        pages.append("<html><body data-main=0>" + wrap.format("".join(body)) + "</body></html>")
    return pages
