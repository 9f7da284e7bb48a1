"""The inline HTML pages in these tests are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsieve.llm import jobs
from starsieve.llm.html.blocks import split_blocks
from starsieve.llm.html.extraction import BlockModel, extract_main_text, fit_block_model
from starsieve.llm.html.min_cut import solve_min_cut
from starsieve.llm.html.practice import generate_synthetic_pages
from starsieve.workspace import create_local_df
from tests.llm.tables import by_id, get_executed_plan, with_conflicting_columns

PAGES_SCHEMA = "page_id long, html string"
FIRST_PARAGRAPH = (
    "The first paragraph is long enough to be taken for a sentence of running text."
)
SECOND_PARAGRAPH = (
    "The second paragraph goes on about the same matter, and at similar length."
)
ASIDE_TEXT = (
    "This remark also reads like a sentence, though it is no part of the article."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
LINKS = "".join(f'<li><a href="/{i}">Link {i}</a>' for i in range(6))
HTML_FRAGMENTS = [*'<>/&#;![- "x0', "p", "div", "<article>", "<h1>", "</b>", "<b>"]

CASES = {
    None: "",
    "": "",
    f"<nav><ul>{LINKS}</ul></nav><footer>{ASIDE_TEXT}</footer>": "",
    FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    "<article>Hi</article><footer>x</footer>": "Hi",
    "<article><p>a &lt;b&gt; &amp;amp; &#x1F600;\n\t c<br>d <b>e</b>f</article>": (
        "a <b> &amp; 😀 c d ef"
    ),
    f"""<title>{ASIDE_TEXT}</title><header><h1>Site</h1></header><div id="cookieNotice">{ASIDE_TEXT}</div>
    <main><article><header><h1>Title</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{ASIDE_TEXT}</div>
    <p>Ok<script>w("<p>x")</script><form><p>{ASIDE_TEXT}</form><p hidden>{ASIDE_TEXT}<p>{SECOND_PARAGRAPH}
    <article><p>{ASIDE_TEXT}</article></article><section class="comments"><article>{ASIDE_TEXT * 9}</article>
    </section></main><aside>{ASIDE_TEXT}</aside><p>{ASIDE_TEXT}""": f"Title\n\n{FIRST_PARAGRAPH}\n\nOk\n\n{SECOND_PARAGRAPH}",
    f"<div><ul>{LINKS}</ul></div><div><h2>Title</h2>{BODY}</div><div>© 2020 Site</div>": (
        f"Title\n\n{TEXT}"
    ),
    f'<body class="sidebar"><form><div class="has-ads"><main>{BODY}</main></div></form>': TEXT,
    f"<nav>Home<article><h1>Title</h1>{BODY}": f"Title\n\n{TEXT}",
    f'<article><p>{FIRST_PARAGRAPH}<p><a href="/x">A link</a><p>{SECOND_PARAGRAPH}<ul>{LINKS}</ul></article>': (
        f"{FIRST_PARAGRAPH}\n\nA link\n\n{SECOND_PARAGRAPH}"
    ),
    f"<article>{BODY}<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>": (
        f"{TEXT}\n\na\n\nb\n\nc\n\nd"
    ),
    f'<article>{BODY}<pre>x <span class="comment"># y</span></pre></article>': f"{TEXT}\n\nx # y",
    f"</div></p><![bogus]><!-- <p>{ASIDE_TEXT} --><article>{BODY}</b></article>": TEXT,
    f'<article>{BODY}<p>It closed at <span class="share-price">42 dollars</span> on Friday.': (
        f"{TEXT}\n\nIt closed at 42 dollars on Friday."
    ),
    f'<article><p>{FIRST_PARAGRAPH} <i class="comment">So.</i><div><b class="ad">{ASIDE_TEXT}</b></div>': (
        f"{FIRST_PARAGRAPH} So."
    ),
    f"""<article><h1><a href="/here">Title</a></h1>{BODY}<section id="related-work"><h2>Work</h2>
    {BODY}</section><section id="social-history"><h2><span id="Social_life">Life</span></h2>{BODY}
    </section><ol class="commentlist"><li><p>{ASIDE_TEXT * 9}<li><p>{ASIDE_TEXT}</ol></article>""": (
        f"Title\n\n{TEXT}\n\nWork\n\n{TEXT}\n\nLife\n\n{TEXT}"
    ),
    f'<article>{BODY}<div class="related-posts"><p>{ASIDE_TEXT}</div><p id="comment-7">{ASIDE_TEXT}': TEXT,
    "<article>" + "<div>" * 5000 + BODY: TEXT,
    "<article>" + BODY * 5000: "\n\n".join([TEXT] * 5000),
}


def test_job_extracts_article_text_from_sample_pages(spark, sample_dir):
    results_by_id = by_id(jobs.page_texts(spark, sample_dir), "page_id")
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        expected_text = "\n\n".join(filter(None, blocks))
        assert results_by_id[page["page_id"]] == (
            page["page_id"],
            page["url"],
            expected_text,
            len(expected_text),
        )


@pytest.mark.parametrize("fitted", [False, True])
def test_handles_varied_layouts_and_malformed_html(spark, sample_dir, fitted):
    samples_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    model = fit_block_model(samples_df, max_pages=100) if fitted else BlockModel()
    pages_df = with_conflicting_columns(
        create_local_df(spark, enumerate(CASES), PAGES_SCHEMA)
    )
    extracted_df = extract_main_text(pages_df, model).select("page_id", "text")
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert [row.text for row in sorted(extracted_df.collect())] == list(CASES.values())


def test_drops_link_only_block_without_smoothing(spark):
    page = f'<article><p>{FIRST_PARAGRAPH}<p><a href="/x">A link</a><p>{SECOND_PARAGRAPH}</article>'
    pages_df = create_local_df(spark, [(None, page), (None, page)], PAGES_SCHEMA)
    unsmoothed_df = extract_main_text(pages_df, BlockModel(adjacency=0, same_parent=0))
    assert [row.text for row in unsmoothed_df.collect()] == [TEXT, TEXT]


def test_handles_empty_input(spark):
    pages_df = create_local_df(spark, [], PAGES_SCHEMA)
    assert extract_main_text(pages_df, fit_block_model(pages_df)).collect() == []


def test_learns_region_and_name_features_from_zero_prior(spark):
    zero_prior = BlockModel(weights=(0.0,) * len(BlockModel().weights))
    held_out_df = generate_synthetic_pages(spark, seed=1)

    def compute_accuracy(model):
        blocks_df = extract_main_text(held_out_df, model).selectExpr(
            "content", "inline(arrays_zip(blocks, is_content))"
        )
        return blocks_df.selectExpr(
            "avg(int(is_content = array_contains(content, blocks.text)))"
        ).first()[0]

    fitted_model = fit_block_model(
        create_local_df(spark, [], PAGES_SCHEMA), prior=zero_prior
    )
    assert compute_accuracy(zero_prior) < 0.6 and compute_accuracy(fitted_model) > 0.95


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 8)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(terminal_weights, edges):
    edges = [edge for edge in edges if edge[0] != edge[1]]

    def compute_cut_cost(labels):
        terminal_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if (weight > 0) != label
        )
        return terminal_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    assert compute_cut_cost(solve_min_cut(terminal_weights, edges)) == min(
        map(compute_cut_cost, product([False, True], repeat=7))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_splits_malformed_html_into_normalized_nonempty_blocks(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text, *_ in split_blocks("".join(fragments))
    )


def test_decodes_very_long_character_references():
    assert [
        block[0] for block in split_blocks(f"a&#{'0' * 5000}65;b&#{'9' * 5000};")
    ] == ["aAb�"]
