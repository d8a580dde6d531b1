"""Trained models by held-out accuracy; page texts and vector search against plain versions.  All rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadlake.llm import queries
from roadlake.llm.common import excerpt
from roadlake.llm.language import detect_language, fit_language_model
from roadlake.llm.main_text import extract_main_text, main_text
from roadlake.llm.quality import fit_quality_model, score_quality
from roadlake.llm.top_k import nearest

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="no-sidebar">
<header><h1>Site</h1><p>Our slogan, best. News, always.</p></header><div id="menu"><a href=a>Home</a> <a href=b>About</a></div>
<div class="cookie-notice">We use cookies, to improve, your life. Accept.</div>{}
<section id="comments"><article class="comment"><p>I, for one, disagree. A long comment, with punctuation, by a reader.</p></article></section>
<footer>&copy; us</footer></body></html>"""
BODY = """<h2>Head &amp; line</h2><p>First  para with <a href=x>link</a>, and text.&nbsp;It goes &lt;on&gt;.<p>Second<br>one, short.
<ul><li>item one<li>item two</ul><form><label>Name</label><input></form><div class="ad-slot">Buy now, really. Do it, please.</div>"""
TEXT = "Head & line\nFirst para with link, and text. It goes <on>.\nSecond one, short.\nitem one\nitem two"


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", '<div id="content">{}</div>'])
def test_main_text_of_a_page(around):
    assert main_text(PAGE.format(around.format(BODY))) == TEXT


@pytest.mark.parametrize("content", ["<article>{}</article>", "<main>{}</main>", '<div id="content">{}</div>'])
@pytest.mark.parametrize("wrapper", ['<div class="layout-right-sidebar">{}</div>', '<div class="content-no-sidebar">{}</div>', '<form id="aspnetForm">{}</form>', '<div class="page-banner"><form>{}</form></div>'])
def test_wrappers_with_misleading_names_keep_the_article(wrapper, content):
    body = BODY.replace("<form><label>Name</label><input></form>", "<label>Name</label><input><button>Send</button>" if "<form" in wrapper else "")
    around = PAGE.replace("<header>", wrapper.split("{}")[0] + "<header>").replace("</footer>", "</footer>" + wrapper.split("{}")[1])
    assert main_text(around.format(content.format(body))) == TEXT
    assert main_text(PAGE.format(wrapper.format(content.format(body)))) == TEXT


@pytest.mark.parametrize("paragraphs", [3, 10, 30])
def test_title_and_introduction_beside_the_article_stay(paragraphs):
    title, body = "A title of sixty letters that stands outside of the article.", "Some words of the story, and more of them. " * 14
    page = f'<main><h1>{title}</h1><div>In short</div><div class="share-bar">Share, now.</div><article>' + f"<p>{body}</p>" * paragraphs + "</article></main>"
    assert main_text(PAGE.format(page)) == "\n".join([title, "In short"] + [body.strip()] * paragraphs)


STORY = [f"Part {i} of the story, and more of it. It goes on, and on, until the end." for i in range(5)]


@pytest.mark.parametrize("around", ["<article>{}</article>", '<div id="page">{}</div>'])
@pytest.mark.parametrize("name", ["elementor-widget", "promo", "text-banner"])
def test_paragraphs_in_elements_named_otherwise_stay(around, name):
    assert main_text(PAGE.format(around.format("".join(f'<div class="{name}"><p>{x}</p></div>' for x in STORY)))) == "\n".join(STORY)


@pytest.mark.parametrize("around", ["<article>{}</article>", '<div class="post">{}</div>'])
def test_header_of_an_article_stays(around):
    page = '<header class="entry-header"><h1>Title</h1></header>' if "article" in around else '<div class="entry-header"><h1>Title</h1></div>'
    assert main_text(PAGE.format(around.format(page + "".join(f"<p>{x}</p>" for x in STORY)))) == "\n".join(["Title", *STORY])


def test_ratios_decide_between_paths(monkeypatch):
    links = "<div><ul>" + "<li><a href=x>Some other place</a></li>" * 30 + "</ul></div>"
    page = PAGE.format(links + "<div>" + "".join(f"<p>{x}</p>" for x in STORY) + '</div><div class="promo"><b>Sale</b></div>' + links)
    assert main_text(page) == "\n".join(STORY)
    monkeypatch.setattr("roadlake.llm.main_text.content_paths", lambda nodes: {(path, marks) for _, path, marks in nodes})
    assert main_text(page) != "\n".join(STORY)


def test_marked_lists_longer_than_the_article_stay_out():
    article = "<p>A short article, with a point. It ends here, after two sentences.</p>"
    comments = '<div id="comments">' + '<div class="comment"><p>I agree, mostly. But not, I fear, with all.</p></div>' * 20 + "</div>"
    related = '<div class="related">' + "<article><p>Another story, in short.</p></article>" * 20 + "</div>"
    for page in (f"<article>{article}</article>{comments}{related}", f"<div>{article}</div>{comments}{related}", f"<main>{article}{related}</main>{comments}"):
        assert main_text(page) == "A short article, with a point. It ends here, after two sentences."


def test_pages_of_any_kind(spark):
    rows = [(1, None), (2, ""), (3, "plain text"), (4, "a < b <![foo <!x> <p"), (5, "<p>x<!-- c -->y</p>"), (5, "<div>" * 3000 + "deep"), (6, "<nav>only a menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("own"))
    found = [r["text"] for r in extract_main_text(pages).orderBy("page_id", F.length("html")).collect()]
    assert found == ["", "", "plain text", "a < b <p", "xy", "deep", ""]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_languages(spark):
    rng = random.Random(1)
    parts = {"aa": ["the", "tion", "wh", "ing"], "bb": ["ung", "ß", "ich", "pf"], "cc": ["ción", "ñ", "os", "que"]}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 300)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 5 <> 0"))
    found = detect_language(docs.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found]) > 0.95 and all(0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 !?", None), (4, "the " * 50_000, None)], docs.schema)
    assert [r["lang_pred"] for r in detect_language(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "aa"]
    assert fit_language_model(odd) is None and detect_language(odd, None).where("lang_pred <> 'und'").count() == 0


def test_excerpts_reach_the_end_of_a_text(spark):
    texts = ["".join(chr(0x4E00 + i) for i in range(n)) for n in (0, 63, 64, 65, 1000)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    *short, over, long, none = [r[0] for r in df.select(excerpt("text", 64)).collect()]
    assert short == texts[:3] and none is None
    assert len(over) == len(long) == 64 and long[-4:] == texts[4][-4:]
    assert max(ord(b) - ord(a) for a, b in zip(long, long[1:])) < 1000 / 15


def test_quality(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["the", "tion", "wh", "ing", "er", "on"]) for _ in range(rng.randint(1, 4)))
    text = lambda good: " ".join(word() + ("" if good else rng.choice(["%%%", "###", "$$$"])) for _ in range(rng.randint(30, 300)))
    docs = spark.createDataFrame([(i, text(i % 3 > 0)) for i in range(600)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 > 0) AS quality")
    model = fit_quality_model(docs, labels.where("doc_id < 400"))
    found = score_quality(docs.where("doc_id >= 400").withColumn("score", F.lit("own")), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 300_000)], docs.schema)
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, model).collect())
    assert fit_quality_model(docs, labels.limit(0)) is None and score_quality(odd, None).where("score < 1").count() == 0


@pytest.mark.parametrize("shard_rows,block_rows", [(8192, 1024), (40, 2)])
def test_nearest_vectors(spark, shard_rows, block_rows):
    rng = np.random.default_rng(3)
    vectors = np.vstack([rng.normal(size=(200, 8)), np.tile(rng.normal(size=8), (120, 1)), np.zeros((5, 8))]).astype("f4")
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(400, None), (500, [None] * 8), (600, [float("nan")] * 8), (None, [1.0] * 8)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 100 = 0", 10, 1024, shard_rows, block_rows).collect()
    whole = np.floor(1024 * vectors.astype("f8")).astype("i8")
    expected = set()
    for q in range(0, len(vectors), 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:10]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0, 5.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest(rows, "vec_id = 0").orderBy("rank").collect()] == [(0, 1, 1, 2 * 1024**2), (0, 2, 2, -(1024**2))]
    assert nearest(rows.limit(0), "vec_id = 0").count() == 0


def test_pipeline_keeps_columns_and_places_documents_once(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("score", F.lit("own")).withColumn("n_lines", F.lit(None).cast("string"))
    seen = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        docs = kept.checkpoint()
        assert docs.where("score <> 'own'").count() == 0 and 0 < docs.count() <= 3 * seen
    last = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert last.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_queries_return_a_row_per_document(spark, sf):
    count = spark.read.parquet(f"{sf}/documents.parquet").count()
    for query in (queries.repeated_lines, queries.source_mix, queries.text_quality):
        assert query(spark, sf).count() == count
