"""Tests for HTML block parsing, the BiLSTM and main text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rotorlens.llm import queries
from rotorlens.llm.html_blocks import N_FEATURES, vectorize_blocks, parse_text_blocks
from rotorlens.llm.lstm import BiLstm
from rotorlens.llm.main_text import BlockLabeller
from rotorlens.llm.page_layouts import SyntheticPageGenerator
from rotorlens.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_rows

PAGES_SCHEMA = "page_id bigint, html string"
TITLE = prose(5, 1)
FIRST = prose(60, 2)
SECOND = prose(45, 3)
OTHER = prose(14, 4)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS_HTML = "".join(f'<li><a href="/{i}">{prose(2, i)}</a></li>' for i in range(5))
LAYOUTS = [
    f"<header><h1>Site</h1><nav><ul>{LINKS_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>Replies</h2><article><p>{FIRST}</p></article></section></main><footer>{OTHER}</footer>",
    f'<body class="sidebar-l"><div id="cookieBanner"><p>{OTHER}</p><button>OK</button></div><div class="has-ads">'
    f'<div class="post-body">{ARTICLE_HTML}</div><div class="right_sidebar"><h3>More</h3><p>{SECOND}</p></div></div>',
    f'<article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class="ad slot-2">{OTHER}</div><p>{SECOND}'
    f"<aside>{OTHER}</aside><form><label>{OTHER}</label><textarea>{FIRST}</textarea></form><footer>{OTHER}</footer>",
    f"<body><div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div><h3>More</h3><ul>{LINKS_HTML}</ul></div><div>{OTHER}</div>",
    f"<body><table><tr><td class=menu><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td class=footer>{OTHER}</table>",
    ARTICLE_HTML,
    f"<body><form><nav>{LINKS_HTML}</nav><div id=content>{ARTICLE_HTML}</div><footer>{OTHER}</footer></form>",
    f'<body><div class="content-sidebar-wrap"><main>{ARTICLE_HTML}</main><div class=sidebar><p>{FIRST}</div></div>',
    f'<body><article class="post comments-open">{ARTICLE_HTML}</article><ol class=commentlist><li><p>{FIRST}</ol>',
    f"<body><nav><ul>{LINKS_HTML}</ul><div class=ad>{OTHER}<article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
    f"<body><aside><article><h1>{OTHER}</h1>{f'<p>{FIRST}' * 4}</article></aside><article>{ARTICLE_HTML}</article>",
    f"<body><article><h1>{TITLE}</h1><p>{FIRST}</p> <span class=ad>{OTHER}</span><p>{SECOND}</p></article>",
    f"<body><article><a name=top>{ARTICLE_HTML}</article><div>{f'<a href=x><h3>{TITLE}</h3><p>{FIRST}</p></a>' * 3}</div>",
    f"<body><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><div>{f'<p>{FIRST}' * 3}</div><footer>{OTHER}</footer>",
]


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return BlockLabeller.fit(read_corpus_table(spark, data_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;&#x41;&eacute;&amp;lt; </p>", ["a bc &Aé&lt;"]),
        (
            "<title>t</title><style>p{}</style><script>'</p><p>x'</script><!-- <p>c -->a<script>b</script>c",
            ["ac"],
        ),
        (
            "<p><b>a<br>b<p>c<ul><li>d<li>e</ul></span></div>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        (
            'a<span hidden>b<span>c</span>d</span><div style="display: none"><p>e</div><svg><path/></svg>f',
            ["af"],
        ),
        (
            '\ufeff<a title="x > y">1 < 2</a><![odd]>&#' + "9" * 5000 + ";",
            ["1 < 2\ufffd"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
        (
            "<p><x-term>a</x-term> b <math><mi>c</mi></math></p><x-box>d</x-box><x-box>e</x-box>",
            ["a b c", "d", "e"],
        ),
        (
            "<pre><span class=comment>a</span> b</pre>c</p>d</br>e",
            ["a b", "c", "d", "e"],
        ),
    ],
    ids=range(8),
)
def test_parses_visible_text_into_blocks(page, expected):
    assert [block.text for block in parse_text_blocks(page)] == expected


@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;!-=\"' [x\0", *"<p> </p> <a <li> <script> <![ <!-- class".split()]
        )
    )
)
def test_parser_handles_malformed_markup(parts):
    blocks = parse_text_blocks("".join(parts))
    assert np.isfinite(vectorize_blocks(blocks)).sum() == len(blocks) * N_FEATURES


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = [
        5 * weight.astype(float) for weight in BiLstm.untrained(6, 4, rng).weights
    ]
    lengths = np.array([3, 0, 7, 1, 3])
    vectors = rng.normal(size=(14, 6))
    labels = rng.random(14) < 0.5
    for i, gradient in enumerate(
        BiLstm(tuple(weights)).gradients(vectors, lengths, labels)
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        losses = []
        for perturbed in (weights[i] + delta, weights[i] - delta):
            logits = BiLstm((*weights[:i], perturbed, *weights[i + 1 :])).logits(
                vectors, lengths
            )
            losses.append(np.mean(np.logaddexp(0, logits) - labels * logits))
        assert (gradient * delta).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2, rel=1e-5
        )


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(2)
    network = BiLstm.untrained(6, 4, rng)
    vectors = rng.normal(size=(10, 6))
    lengths = np.array([2, 5, 3])
    perturbed = vectors + (np.arange(10) == 4)[:, None]
    changed_mask = network.logits(vectors, lengths) != network.logits(
        perturbed, lengths
    )
    assert np.flatnonzero(changed_mask).tolist() == [2, 3, 4, 5, 6]


def test_extracts_article_from_unseen_layouts(spark, labeller):
    result_df = labeller.extract(documents(spark, enumerate(LAYOUTS), PAGES_SCHEMA))
    assert_rows(
        result_df.select("page_id", "text"),
        [(i, f"{TITLE}\n{FIRST}\n{SECOND}") for i in range(len(LAYOUTS))],
    )


def test_accuracy_on_held_out_synthetic_pages_in_unseen_language(labeller):
    generator = SyntheticPageGenerator(
        [prose(3 + seed % 70, seed, "bb") for seed in range(300)], seed=1
    )
    pages, labels = zip(*(generator.page() for _ in range(400)), strict=True)
    assert (
        np.mean(np.concatenate(labeller.label(pages)) == np.concatenate(labels)) >= 0.99
    )


def test_edge_case_rows(spark, labeller):
    lines = [prose(1 + seed % 30, seed) for seed in range(8000)]
    long_page = f"<body><nav>{LINKS_HTML}</nav><article><p>{'<p>'.join(lines)}</article><footer>{OTHER}</footer>"
    rows = [
        (1, None),
        (None, ""),
        (3, f"<nav>{LINKS_HTML}</nav>"),
        *[(4, "<article><p>é😀</article>")] * 2,
        (5, long_page),
    ]
    result_df = labeller.extract(
        with_conflicting_columns(
            documents(spark, rows, PAGES_SCHEMA), "text", "n_chars"
        )
    )
    assert_conflicting_columns_preserved(result_df)
    expected = [
        (1, ""),
        (None, ""),
        (3, ""),
        (4, "é😀"),
        (4, "é😀"),
        (5, "\n".join(lines)),
    ]
    assert_rows(
        result_df.select("page_id", "text", "n_chars"),
        [(i, text, len(text)) for i, text in expected],
    )


def test_empty_table(spark):
    pages_df = documents(spark, [], PAGES_SCHEMA)
    assert (
        BlockLabeller.fit(pages_df, composed_pages=20, steps=2)
        .extract(pages_df)
        .isEmpty()
    )


def test_extracts_exact_article_text_from_sample_pages(spark, larger_data_dir):
    def extract_article(page):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = read_rows(larger_data_dir, "pages")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(queries.page_main_texts(spark, larger_data_dir), expected)
