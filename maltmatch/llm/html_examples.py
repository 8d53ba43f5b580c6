"""A small synthetic training set of pages, for use when no labelled pages are available.

Pages are generated by randomly combining common templates. Their markup is as unreliable as the
web's: tags, classes and ids may be descriptive, meaningless or misleading. In the templates,
``[n]`` is a placeholder for about n words of article text and ``{n}`` for about n of boilerplate.
"""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from maltmatch.llm.html_blocks import split_blocks

_MAIN_WORD, _OTHER_WORD = "story", "extra"

_LINKS = "<ul>" + "<li><a href>{2}</a>" * 3 + "</ul>"
_TITLES = ("<h1>[7]</h1>",) * 5 + (
    "<h1>[1]</h1>",
    "<h1><a href>[7]</a></h1>",
    "<h2>[6]</h2>",
    "",
)
_PARAGRAPHS = ("[45]", "[80]", "[30]", "[25] <a href>[3]</a> [15]")
_PLAIN_TEXTS = ("<p>[1]", "<p>[3]", "<p>[8]", "<p>[25]", "<p>[70]", "<p>[200]")
_OTHER_CONTENT = (
    "<p>[1]</p>",
    "<p>[7]</p>",
    "<p>[4] <a href>[5]</a></p>",
    "<p><a href>[8]</a></p>",
    "<h2>[3]</h2><p>[40]</p>",
    "<ul><li>[3]<li>[1]<li>[12]</ul>",
    "<blockquote>[20]</blockquote>",
    "<pre>[15]</pre>",
    "<table><tr><th>[1]<td>[2]</table>",
)
_SECTIONS = (
    "<h2>[4]</h2><p>[50]</p><p>[35]</p>",
    "<h2>[2]</h2><p>[40]</p>",
    "<p>[45]</p>",
)

# Boilerplate templates, as (descriptive start tag, content) pairs.
_TEASER = "<h3><a href>{6}</a></h3><p>{22}</p>"
_PRE_ARTICLE_BLOCKS = (
    ("header", "<h1><a href>{2}</a></h1><p>{6}</p>" + _LINKS),
    ("header", "<h1>{2}</h1>" + _LINKS),
    ("header", "{3}"),
    ("nav", _LINKS),
    ("nav", _LINKS * 2),
    ("div class=breadcrumbs", "<a href>{1}</a> / <a href>{2}</a> / {2}"),
    ("div class=cookie-bar", "<p>{24} <a href>{2}</a></p>"),
    ("div class=alert", "<p>{22}</p>"),
    ("div class=advert", "{12}"),
)
_COMMENTS = (
    ("div id=comments", "<h2>{2}</h2>" + "<div><b>{2}</b><p>{22}</p></div>" * 3),
    (
        "div id=comments",
        "<h3>{2}</h3>" + "<div><a href>{1}</a> {2}</div><p>{18}</p>" * 2,
    ),
    ("div class=reply-list", "<div><p>{24}</p></div>" * 2),
    ("div class=replies", "<p>{20}</p>" * 2),
    ("div class=comment", "<p>{26}</p>"),
    (
        "section id=comments",
        "<h2>{1}</h2>" + "<article><b>{2}</b><p>{30}</p></article>" * 2,
    ),
)
_ASIDES = (
    ("aside", "<h3>{2}</h3><p>{22}</p>" + _LINKS),
    ("aside", "{24}"),
    ("form", "<p>{12}</p><label>{2}</label>"),
    ("footer", "<p>{12} <a href>{2}</a></p>"),
    ("footer", "{14}"),
    ("footer", _LINKS + "<p>{8}</p>"),
    ("nav", "<a href>{2}</a> <a href>{2}</a>"),
)
_TEASERS = (
    ("aside", f"<div>{_TEASER}</div>" * 2),
    ("div class=related", f"<article>{_TEASER}</article>" * 2),
    ("article", _TEASER),
    ("article", "<h2>{5}</h2><p>{20}</p>"),
    ("article", "<p>{18}</p>"),
)
_INLINE_BOILERPLATE = (
    ("div class=related", "<h3>{2}</h3>" + _LINKS),
    ("ul class=share-buttons", _LINKS[4:-5]),
    ("div class=advert", "{14}"),
)
# Only the class or id distinguishes these from article text.
_ATTRIBUTE_ONLY_BOILERPLATE = (
    "<p class=notice>{30}</p>",
    "<div class=promo><p>{50}</p></div>",
    "<p id=ad>{8}</p>",
)

_ARTICLE_CONTAINERS = (
    "article",
    "article",
    "main",
    "div class=content",
    "div",
    "div",
    "div class=c7",
)
_MISLEADING_CONTAINERS = (
    "article class='story share-on'",
    "div class='text replies-allowed'",
)
_MISLEADING_WRAPPERS = (
    "div class='page menu-left'",
    "div id=ads-on",
    "form",
    "div class=rail",
)
_SECTION_TAGS = (
    "section",
    "section",
    "section id=related-work",
    "section id=social-life",
)


def generate_example_pages(
    spark: SparkSession, n_pages: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``(html, text)`` rows, where each line of ``text`` is one block of the article."""
    return spark.createDataFrame(generate_example_table(n_pages, seed))


def generate_example_table(n_pages: int, seed: int) -> pa.Table:
    rng = random.Random(seed)
    pages = [_SyntheticPage(rng).html() for _ in range(n_pages)]
    texts = [
        "\n".join(
            block.text
            for block in split_blocks(page)
            if block.text.startswith(_MAIN_WORD)
        )
        for page in pages
    ]
    return pa.table({"html": pages, "text": texts})


class _SyntheticPage:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._named_share = rng.choice((0, 0, 0.6, 1, 1))

    def html(self) -> str:
        rng = self._chance
        before = self._furniture(_PRE_ARTICLE_BLOCKS, 3)
        after = self._furniture(_COMMENTS + _ASIDES * 2, 3)
        for teaser in self._furniture(_TEASERS, 1):
            rng.choice((before, after, after)).insert(rng.randint(0, 2), teaser)
        article = self._article() if rng.random() < 0.97 else ""
        # A bare boilerplate paragraph is distinguishable only if the article has its own element.
        if article.endswith(("</article>", "</main>")) and rng.random() < 0.25:
            rng.choice((before, after)).insert(0, "<p>{18}</p>")
        parts = [*before, article, *after]
        if rng.random() < 0.1:
            column_tag = rng.choice(("td", "div class=column"))
            parts = [
                _render_element(column_tag, _unwrap_container(part)) for part in parts
            ]
        elif rng.random() < 0.4:
            start = rng.randint(0, len(before))
            end = rng.randint(len(before) + 1, len(parts))
            wrapper_tag = rng.choice(("div", "div", *_MISLEADING_WRAPPERS))
            parts[start:end] = [_render_element(wrapper_tag, "".join(parts[start:end]))]
        return re.sub(r"([\[{])(\d+)[\]}]", self._words, "".join(parts))

    def _words(self, match: re.Match) -> str:
        count = max(round(int(match[2]) * self._chance.lognormvariate(0, 0.4)), 1)
        return " ".join([_MAIN_WORD if match[1] == "[" else _OTHER_WORD] * count)

    def _furniture(
        self, templates: tuple[tuple[str, str], ...], max_count: int
    ) -> list[str]:
        def choose_start_tag(descriptive_tag: str) -> str:
            if (
                self._chance.random() < self._named_share
                or descriptive_tag == "article"
            ):
                return descriptive_tag
            tag = "ul" if descriptive_tag.startswith("ul") else "div"
            return self._chance.choice(
                (tag, f"{tag} class=c{self._chance.randrange(6)}")
            )

        sampled = self._chance.sample(templates, self._chance.randint(0, max_count))
        return [
            _render_element(choose_start_tag(descriptive_tag), content)
            for descriptive_tag, content in sampled
        ]

    def _article(self) -> str:
        rng = self._chance
        container_tag = rng.choice(_ARTICLE_CONTAINERS + _MISLEADING_CONTAINERS)
        if rng.random() < 0.3:
            lines = rng.choices(_PLAIN_TEXTS, k=rng.choice((1, 1, 2, 3, 5, 12)))
            return _render_element(
                container_tag, rng.choice(_TITLES[:6]) + "".join(lines)
            )

        trailer = "".join(self._furniture(_COMMENTS * 2 + _ASIDES, 1))
        layouts = [
            *[_render_element(container_tag, "%s%s" + trailer)] * 4,
            _render_element(
                container_tag, "<header>%s</header><div>%s</div>" + trailer
            ),
            _render_element(container_tag, "<div>%s</div>%s" + trailer),
            _render_element(container_tag, "%s<div class=c8>%s</div>" + trailer),
            "%s" + _render_element(container_tag, "%s"),
            "%s%s",
        ]
        return rng.choice(layouts) % (rng.choice(_TITLES), self._body())

    def _body(self) -> str:
        rng, style = self._chance, self._chance.random()
        texts = rng.choices(_PARAGRAPHS, k=rng.choice((2, 3, 3, 6)))
        if style < 0.08:
            start_tag = rng.choice(("section", "div class=c9"))
            return "".join(
                _render_element(start_tag, rng.choice(_SECTIONS)) for _ in texts
            )
        if style < 0.14:
            return "".join(f"<div class=c9>{text}</div>" for text in texts)
        if style < 0.18:
            return "<br><br>".join(texts)

        parts = [f"<p>{text}</p>" for text in texts]
        extras = rng.choices(_OTHER_CONTENT, k=rng.randint(0, 3))
        extras += self._furniture(_INLINE_BOILERPLATE, 1)
        if rng.random() < 0.3:
            extras.append(
                _render_element(rng.choice(_SECTION_TAGS), rng.choice(_SECTIONS))
            )
        if rng.random() < 0.3 * self._named_share:
            extras.append(rng.choice(_ATTRIBUTE_ONLY_BOILERPLATE))
        for extra in extras:
            parts.insert(rng.randint(0, len(parts)), extra)
        return "".join(parts)


def _render_element(start_tag: str, content: str) -> str:
    return f"<{start_tag}>{content}</{start_tag.split()[0]}>"


def _unwrap_container(fragment: str) -> str:
    """Strip the outer element from an HTML fragment that consists of a single container."""
    match = re.fullmatch(r"<(div|article|main)[^>]*>((?:(?!<\1).)*)</\1>", fragment)
    return match[2] if match else fragment
