"""Generate labelled synthetic pages in varied layouts for training the block classifier."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from starsieve.llm.html import vocabulary as tags
from starsieve.workspace import create_local_df


class _SyntheticPageGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng
        self.content: list[str] = []

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._random.choices(
            range(3, 9), k=self._random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._random.choices(ascii_lowercase, k=length))
            for length in lengths
        )

    def _kept(self, text: str) -> str:
        self.content.append(text)
        return text

    def _paragraphs(self) -> str:
        texts = (
            self._kept(f"{self._words(8, 90)}.")
            for _ in range(self._random.randint(2, 4))
        )
        return "".join(f"<p>{text}</p>" for text in texts)

    def _links(self) -> str:
        items = (
            f'<li><a href="/">{self._words(1, 5)}</a>'
            for _ in range(self._random.randint(3, 7))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _boilerplate(self, in_article: bool) -> str:
        """Return a random link list, or a fragment marked as boilerplate by its tag or class.

        Outside the article, the fragment may also be unmarked or have only an id hint.
        """
        choice = self._random.choice
        inner_html = choice(
            [self._links(), f"<p>{self._words(5, 70)}.</p>", self._words(1, 4)]
        )
        tag = choice(["aside", "footer", "form", "nav"])
        name = choice(sorted(tags.BOILERPLATE_NAMES))
        fragments = [
            f"<{tag}>{inner_html}</{tag}>",
            f'<div class="{name}">{inner_html}</div>',
            self._links(),
        ]
        if not in_article:
            fragments.append(
                f'<div id="{name}-{self._words(1, 1)}"><p>{self._words(3, 20)}.</div>'
            )
            fragments.append(f"<div>{self._words(1, 5)}</div>")
        return choice(fragments)

    def _section(self) -> str:
        id_prefix = self._random.choice([*sorted(tags.AMBIGUOUS_NAMES), *["part"] * 20])
        heading = f"<h2>{self._kept(self._words(1, 4))}</h2>"
        items = (
            f"<li>{self._kept(self._words(1, 4))}"
            for _ in range(self._random.randint(0, 3))
        )
        body = f"{heading}{self._paragraphs()}<ul>{''.join(items)}</ul>"
        return f'<section id="{id_prefix}-{self._words(1, 1)}">{body}</section>'

    def page(self) -> str:
        tag = self._random.choice(["article", "article", "main", "div"])
        title = f"<h1>{self._kept(self._words(1, 9))}</h1>"
        article = [
            title,
            self._paragraphs(),
            self._boilerplate(True),
            self._paragraphs(),
        ]
        boilerplate = [self._boilerplate(False) for _ in range(5)]
        if tag != "div":
            article.append(self._section())
            boilerplate.append(f"<div><p>{self._words(8, 60)}.</div>")
        return f"<body>{''.join(boilerplate[:2])}<{tag}>{''.join(article)}</{tag}>{''.join(boilerplate[2:])}"


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 300, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of ``html`` and ``content``, the text of each page's article blocks."""
    rng = Random(seed)
    generators = (_SyntheticPageGenerator(rng) for _ in range(num_pages))
    rows = [(generator.page(), generator.content) for generator in generators]
    return create_local_df(spark, rows, "html string, content array<string>")
