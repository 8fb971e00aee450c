"""Generate labelled training pages by placing text from an unlabelled crawl in synthetic layouts.

Layouts vary in which features identify a page part: its tag, its class names, or only its structure
and position. This keeps a model from relying on any single feature. Hand-labelled pages can be
added to the training set.
"""

import re
from collections.abc import Callable, Sequence
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, xxhash64

from termtide.llm.extraction import TRAINING_PAGES, sanitized_html
from termtide.llm.html_tree import LABEL_ATTRIBUTE, PageTree
from termtide.llm.page_parts import PAGE_PARTS
from termtide.llm.tasks import Columns, draw, map_slices
from termtide.scaling.scratch import materialize

_RARELY_TAGGED = ("notice", "comment", "teaser")
_WORD = re.compile(r"\S{1,30}")
_FILLER_WORDS = "The quick brown fox jumps over the lazy dog.".split()


class _Layout:
    """Seeded generator for one random, labelled HTML page."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self.words = words or _FILLER_WORDS
        self.random = Random(seed)
        self.semantic, self.named = self.random.choice((0, 0, 0.5, 1, 1)), self.chance(
            0.7
        )
        self.busy = self.random.choice((0.15, 0.4, 0.7))
        self.paragraph_tag = "p" if self.chance(0.85) else "div"
        self.longest_paragraph = self.random.choice((10, 40, 120, 120, 300))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, build: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            build() for _ in range(self.random.randint(min_count, max_count))
        )

    def any_of(self, *builders: Callable[[], str], odds: float = 1.0) -> str:
        fragments = [build() for build in builders if self.chance(self.busy * odds)]
        return "".join(self.random.sample(fragments, len(fragments)))

    def prose(self, min_words: int, max_words: int) -> str:
        start = int(self.random.random() * len(self.words))
        indices = range(
            start,
            start + round(min_words * (max_words / min_words) ** self.random.random()),
        )
        return escape(" ".join(self.words[i % len(self.words)] for i in indices))

    def part(self, kind: str, inner_html: str, content: bool = False) -> str:
        tag, class_names = PAGE_PARTS[kind]
        if kind != "form" and not self.chance(
            self.semantic / (3 if kind in _RARELY_TAGGED else 1)
        ):
            tag = "div"
        has_class_hint = self.named and (tag in ("div", "section") or self.chance(0.4))
        class_name = self.random.choice(class_names.split()) if has_class_hint else ""
        if has_class_hint and kind == "frame" and self.chance(0.15):
            class_name += f" with-{self.random.choice(list(PAGE_PARTS))}"
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{content:d}">{inner_html}</{tag}>'

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.prose(1, max_words)}</a> '

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.3):
            return self.some(lambda: self.link(max_words), 2, 6)
        return f"<ul>{self.some(lambda: f'<li>{self.link(max_words)}</li>', 2, 6)}</ul>"

    def caption(self) -> str:
        level = 1 if self.chance(0.05) else self.random.randint(2, 5)
        return f"<h{level}>{self.prose(1, 6)}</h{level}>" if self.chance(0.6) else ""

    def blurb(self, max_words: int) -> str:
        text = self.prose(3, max_words) + (
            f" {self.link()}" if self.chance(0.3) else ""
        )
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        title = f"<h1>{self.prose(1, 3)}</h1>" if self.chance(0.4) else self.link()
        extras = self.any_of(self.menu, self.form, lambda: self.blurb(12))
        return self.part("header", title + extras)

    def footer(self) -> str:
        return self.part(
            "footer", self.blurb(40) + self.any_of(self.links, lambda: self.blurb(30))
        )

    def advert(self) -> str:
        return self.part("advert", self.blurb(30))

    def notice(self) -> str:
        button = self.any_of(lambda: f"<button>{self.prose(1, 2)}</button>")
        return self.part("notice", self.blurb(50) + button)

    def form(self) -> str:
        fields = f"<label>{self.prose(1, 6)}</label><input><button>{self.prose(1, 2)}</button>"
        return self.part("form", self.any_of(lambda: self.blurb(25)) + fields)

    def related(self) -> str:
        return self.part("related", self.caption() + self.links(10))

    def teasers(self) -> str:
        def build_teaser() -> str:
            return self.part("teaser", f"<h3>{self.link(8)}</h3>{self.blurb(35)}")

        return self.part("related", self.caption() + self.some(build_teaser, 1, 4))

    def sidebar(self) -> str:
        about = self.caption() + self.some(lambda: self.blurb(70), 1, 2)
        extras = self.any_of(lambda: self.links(8), self.advert, self.form, odds=0.7)
        return self.part("sidebar", about + extras)

    def comments(self) -> str:
        def build_comment() -> str:
            author = self.random.choice(
                ("", self.link(), f"<div>{self.prose(1, 4)}</div>")
            )
            return self.part("comment", f"{author}<p>{self.prose(5, 120)}</p>")

        build_entry = (
            build_comment if self.chance(0.8) else lambda: f"<p>{self.prose(5, 80)}</p>"
        )
        entries = self.some(build_entry, 1, 5)
        if self.chance(0.2):
            entries = f"<ol>{self.some(lambda: f'<li>{build_entry()}</li>', 1, 5)}</ol>"
        return self.part("comments", self.caption() + entries)

    def stray(self) -> str:
        start_tag = self.random.choice(
            ("div class=hidden", "span class=ad", "button", "p class=ad")
        )
        return f'<{start_tag} {LABEL_ATTRIBUTE}="0">{self.prose(1, 20)}</{start_tag.split()[0]}>'

    def paragraph(self) -> str:
        emphasis = f"<em>{self.prose(1, 5)}</em>"
        citations = self.some(lambda: f"{self.link(6)}{self.prose(1, 2)} ", 2, 6)
        inline_html = self.random.choices(
            ("", self.link(5), citations, emphasis), (14, 3, 2, 1)
        )[0]
        text = self.prose(1, self.longest_paragraph)
        if inline_html and self.chance(self.busy * 1.5):
            text += f" {inline_html} {self.prose(1, 40)}"
        return f"<{self.paragraph_tag}>{text}</{self.paragraph_tag}>"

    def block(self) -> str:
        def build_items(tag: str) -> str:
            return self.some(lambda: f"<{tag}>{self.prose(1, 15)}</{tag}>", 2, 4)

        builders = (
            self.caption,
            self.caption,
            lambda: f"<ul>{build_items('li')}</ul>",
            lambda: f"<ol>{build_items('li')}</ol>",
            lambda: f"<dl>{build_items('dt')}{build_items('dd')}</dl>",
            lambda: f"<table><tr>{build_items('th')}</tr><tr>{build_items('td')}</tr></table>",
            lambda: f"<blockquote>{self.blurb(50)}</blockquote>",
            lambda: f"<pre>{self.prose(3, 40)}</pre>",
            lambda: f"<figure><img><figcaption>{self.prose(2, 15)}</figcaption></figure>",
            lambda: f"{self.prose(3, 80)}<br>",
        )
        return (
            self.random.choice(builders)()
            if self.chance(self.busy / 2)
            else self.paragraph()
        )

    def body(self) -> str:
        n_blocks = (
            80 if self.chance(0.05) else self.random.choice((1, 1, 2, 3, 5, 8, 15))
        )
        blocks = [self.block() for _ in range(n_blocks)]
        if self.chance(0.06):
            blocks = [f"<div>{block}</div>" for block in blocks]
        boilerplate_builders = [self.related, self.form, self.stray]
        boilerplate_builders += [self.advert, self.advert, self.notice] * self.named
        boilerplate_builders += [self.sidebar, self.menu] * (
            self.named or self.semantic == 1
        )
        for build in boilerplate_builders:
            if self.chance(self.busy / 3):
                blocks.insert(self.random.randint(0, len(blocks)), build())
        return "".join(blocks)

    def article(self) -> str:
        text = self.body()
        if self.chance(0.4):
            template = self.part("section", "{}", content=True)
            separator = self.any_of(self.advert)
            texts = [text, self.body()][: self.random.randint(1, 2)]
            text = (separator * self.named).join(map(template.format, texts))
        level = self.random.choices((1, 2, 0), (7, 1, 2))[0]
        title = f"<h{level}>{self.prose(1, 14)}</h{level}>" if level else ""
        if self.chance(self.semantic / 5):
            title = f"<header>{title}</header>"
        tail_builders = [self.comments] * self.named + [self.footer] * (
            self.named or self.semantic == 1
        )
        tail_builders += [self.sidebar] * self.named
        return title + text + self.any_of(*tail_builders, odds=0.5)

    def table(self) -> str:
        article_cell = f'<td {LABEL_ATTRIBUTE}="1">{self.article()}</td>'
        sidebar_cell = self.any_of(
            lambda: f"<td>{self.caption()}{self.blurb(40)}</td>", odds=2
        )
        rows = [
            f"<td>{self.link()}</td>",
            f"<td>{self.links()}</td>{article_cell}{sidebar_cell}",
        ]
        rows += [f"<td>{self.any_of(self.comments)}</td>", f"<td>{self.blurb(25)}</td>"]
        return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"

    def unwrapped(self) -> str:
        text = self.some(
            lambda: f'<p {LABEL_ATTRIBUTE}="1">{self.prose(1, 120)}</p>', 1, 4
        )
        if self.chance(0.4):
            title = f'<h1 {LABEL_ATTRIBUTE}="1">{self.prose(1, 14)}</h1>'
            return (
                self.header()
                + title
                + text
                + self.any_of(self.sidebar, self.footer, odds=3)
            )
        if self.chance(0.4):
            text = f'<body {LABEL_ATTRIBUTE}="1">{self.prose(1, 200)}'
        return self.any_of(self.menu) + text

    def page(self) -> str:
        if self.chance(0.06):
            return self.table()
        if self.chance(0.07):
            return self.unwrapped()
        after_article = self.any_of(
            self.comments, self.random.choice((self.related, self.teasers))
        )
        after_article += self.any_of(self.advert)
        container = self.random.choices(("article", "main", "frame"), (10, 1, 2))[0]
        middle = self.part(container, self.article(), content=True) + after_article
        if (self.named or self.semantic == 1) and self.chance(0.05):
            middle = self.sidebar()
        if self.chance(self.busy):
            middle = self.part(
                "main", self.any_of(self.menu, self.advert, odds=0.5) + middle
            )
        middle = self.any_of(self.sidebar, self.teasers, odds=0.4) + middle
        middle += self.any_of(self.sidebar)
        while self.chance(self.busy * 0.7):
            middle = self.part("frame", middle)
        top = self.any_of(self.header, self.notice) + self.any_of(
            self.menu, self.advert, odds=2
        )
        bottom = self.any_of(self.form, self.notice, self.stray, odds=0.5)
        return f"<html><body>{top}{middle}{bottom}{self.any_of(self.footer, odds=4)}</body></html>"


def generate_labelled_page(words: Sequence[str], seed: int) -> str:
    """Return labelled HTML for one random layout filled with ``words``."""
    return _Layout(words, seed).page()


def generate_labelled_pages(
    pages: DataFrame, n_pages: int = TRAINING_PAGES
) -> DataFrame:
    """Generate at least ``n_pages`` rows of labelled ``html`` using text from hash-sampled pages.

    Source pages are reused if the crawl is small. Pages with no words fall back to filler text.
    """
    sample = draw(
        pages.select("page_id", "url", sanitized_html()), n_pages, "page_id", "url"
    )
    empty_page = pages.sparkSession.range(1, numPartitions=1).select(lit(""))
    sources = materialize(sample.select("html").union(empty_page))
    n_variants = -(-n_pages // sources.count())

    def generate_batch(batch: pa.RecordBatch) -> Columns:
        html_pages = []
        for tree, seed in zip(
            map(PageTree, batch["html"].to_pylist()), batch["seed"].to_pylist()
        ):
            words = _WORD.findall(tree.text([True] * len(tree.tags)))
            html_pages += [
                generate_labelled_page(words, seed * n_variants + i)
                for i in range(n_variants)
            ]
        return [html_pages]

    # Seed by row position in the sample so that identical pages still get different layouts.
    seeded = sources.coalesce(1).sortWithinPartitions(xxhash64("html"))
    seeded = seeded.withColumn("seed", monotonically_increasing_id())
    return materialize(map_slices(seeded, generate_batch, "html string", by="html"))
