"""Extract the main text of HTML pages by labelling their blocks with a minimum cut.

A classifier scores each block's log-odds of being content from its text features, its region and
the class names and ids of its enclosing elements. The score becomes the capacity of the block's
edge to the content or boilerplate terminal. Adjacent blocks and blocks with the same parent are
connected by smoothness edges. The minimum cut gives the labelling with the lowest combined cost, so
an isolated link inside an article is kept and an isolated sentence inside a menu is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starsieve.llm.arrays import iter_text_chunks
from starsieve.llm.expressions import text_or_empty
from starsieve.llm.frames import sample_by_hash
from starsieve.llm.html.blocks import BLOCKS_SCHEMA, split_blocks
from starsieve.llm.html.min_cut import solve_min_cut
from starsieve.llm.html.practice import generate_synthetic_pages
from starsieve.llm.regression import fit_logistic
from starsieve.workspace import collect_bounded, ship_package

# Each feature is a (SQL expression, prior weight) pair. Values are bucketed so that training
# examples aggregate into a small table of counts. Only non-link text counts as evidence of content.
_NON_LINK_RATIO = "(1 - round(block.link_share, 1))"
_FEATURES = {
    "bias": ("1", -4.0),
    "size": (
        f"{_NON_LINK_RATIO} * least(greatest(floor(log2(length(block.text))) - 2, 0), 7)",
        1.0,
    ),
    "sentence": (
        rf"{_NON_LINK_RATIO} * int(right(block.text, 3) RLIKE r'[.!?…。！？]\p{{P}}*$')",
        1.0,
    ),
    "article": (f"{_NON_LINK_RATIO} * int(block.region = 'article')", 5.5),
    "densest": (f"{_NON_LINK_RATIO} * int(block.region = 'densest')", 4.5),
    "unknown": ("int(block.region = 'unknown')", -1.0),
    "outside": ("int(block.region = 'outside')", -5.5),
    "boilerplate": ("int(block.region = 'boilerplate')", -8.0),
    "named": ("int(block.naming <=> 'named')", -12.0),
    "hinted": ("int(block.naming <=> 'hinted')", -1.0),
}
_PRIOR_STRENGTH = 50.0
_CAPACITY_UNIT = 0.01
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class BlockModel:
    """Logistic regression weights for block features, plus the smoothness edge weights.

    The default weights are the prior, which treats long sentences without links as content. Edges
    between blocks with different regions or class/id labels are scaled by ``across_regions``.
    """

    weights: tuple[float, ...] = tuple(prior for _, prior in _FEATURES.values())
    adjacency: float = 1.5
    same_parent: float = 1.5
    across_regions: float = 0.15

    def capacity(self) -> str:
        """Return SQL for the terminal capacity of ``block``: its scaled content log-odds."""
        terms = zip(self.weights, _FEATURES.values(), strict=True)
        log_odds = " + ".join(
            f"{weight!r}D * {feature}" for weight, (feature, _) in terms
        )
        return f"int(({log_odds}) / {_CAPACITY_UNIT}D)"

    def edges(self, blocks: list[dict]) -> Iterator[tuple[int, int, int]]:
        """Yield smoothness edges from each block to the previous block and previous sibling."""
        last_child: dict[int, int] = {}
        for index, block in enumerate(blocks):
            prev_sibling = last_child.get(block["parent"], -1)
            last_child[block["parent"]] = index
            for neighbour, weight in (
                (index - 1, self.adjacency),
                (prev_sibling, self.same_parent),
            ):
                if neighbour >= 0:
                    scale = (
                        1
                        if blocks[neighbour]["region"] == block["region"]
                        else self.across_regions
                    )
                    yield neighbour, index, round(scale * weight / _CAPACITY_UNIT)


def with_page_blocks(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add or replace the ``blocks`` column with the output of ``split_blocks``."""
    ship_package(pages.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(BLOCKS_SCHEMA))

    @arrow_udf(BLOCKS_SCHEMA)
    def split_blocks_udf(html: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([split_blocks(page) for page in chunk.to_pylist()], arrow_type)
                for chunk in iter_text_chunks(html, _CHUNK_BYTES)
            ]
        )

    return pages.withColumn(
        "blocks", split_blocks_udf(F.expr(text_or_empty(html_column)))
    )


def fit_block_model(
    pages: DataFrame,
    max_pages: int = 1000,
    prior: BlockModel = BlockModel(),
    id_column: str = "page_id",
    html_column: str = "html",
) -> BlockModel:
    """Fit the feature weights on synthetic pages and a sample of at most ``max_pages`` pages.

    Sampled pages are weakly labelled from their markup: blocks in a declared article with no
    class/id boilerplate signal are positive, and blocks in declared boilerplate are negative.
    Weights these labels cannot determine, such as those of the class/id signals, are learned from
    the synthetic pages, which have ground-truth labels.
    """
    sample_df = sample_by_hash(
        pages.select(id_column, html_column), id_column, max_pages
    )
    training_df = generate_synthetic_pages(pages.sparkSession).unionByName(
        sample_df.selectExpr(f"{text_or_empty(html_column)} AS html"),
        allowMissingColumns=True,
    )
    label_expr = """CASE
        WHEN content IS NOT NULL THEN double(array_contains(content, block.text))
        WHEN block.region = 'boilerplate' THEN 0
        WHEN block.region = 'article' AND block.naming IS NULL THEN 1
    END AS label"""
    examples = collect_bounded(
        with_page_blocks(training_df)
        .selectExpr("content", "explode_outer(blocks) AS block")
        .selectExpr(
            label_expr,
            *(f"double({expr}) AS {name}" for name, (expr, _) in _FEATURES.items()),
        )
        .dropna()
        .groupBy("label", *_FEATURES)
        .count()
    ).sort_by([(name, "ascending") for name in (*_FEATURES, "label")])
    weights = fit_logistic(
        np.column_stack([examples[name].to_numpy() for name in _FEATURES]),
        examples["label"].to_numpy(),
        examples["count"].to_numpy(),
        np.array(prior.weights),
        _PRIOR_STRENGTH,
    )
    return replace(prior, weights=tuple(weights.tolist()))


def extract_main_text(
    pages: DataFrame, model: BlockModel = BlockModel(), html_column: str = "html"
) -> DataFrame:
    """Add or replace ``blocks``, ``is_content`` (a flag per block) and ``text``, without a shuffle.

    ``text`` is the content blocks in document order, joined by two newlines. Long or malformed
    pages are parsed in full; null, empty or all-boilerplate pages produce an empty string. Ties are
    resolved in favour of content. Rows are processed independently, so duplicate rows and empty
    DataFrames need no special handling.
    """

    @arrow_udf("array<boolean>")
    def label_blocks_udf(graphs: pa.Array) -> pa.Array:
        page_nodes = (graph.as_py() for graph in graphs)
        cuts = [
            solve_min_cut([node["capacity"] for node in nodes], model.edges(nodes))
            for nodes in page_nodes
        ]
        return pa.array(cuts, pa.list_(pa.bool_()))

    region_expr = "concat_ws(' ', block.region, block.naming)"
    node_expr = f"struct({model.capacity()} AS capacity, {region_expr} AS region, block.parent AS parent)"
    content_expr = "filter(blocks.text, (line, place) -> is_content[place])"
    return (
        with_page_blocks(pages, html_column)
        .withColumn(
            "is_content",
            label_blocks_udf(F.expr(f"transform(blocks, block -> {node_expr})")),
        )
        .withColumn("text", array_join(F.expr(content_expr), "\n\n"))
    )
