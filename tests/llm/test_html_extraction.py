"""Test article extraction on synthetic HTML pages."""

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paytally.llm.html_article import ArticleExtractor
from paytally.llm.html_blocks import Element, _FastTagParser, parse_page
from paytally.llm.html_extraction import (
    _assign_salted_groups,
    _parse,
    _TokenStream,
    extract_main_text,
)
from paytally.llm.suffix_array import compute_repeat_support, build_suffix_array
from paytally.llm.window_counts import pack_sorted, unpack_sorted
from tests.llm.corpus import generate_text, with_conflicting_columns

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain   text": "plain text",
    "<p>a &amp;\n b&#233;<b>c</b><br>d<p> <p>e &lt;p&gt;<![odd[": "a & béc d\n\ne <p>",
    '<title>t</title><script>"</p>"</script><style>p{}</style><!-- c --><p hidden>h<p>a': "a",
    "<nav>menu</nav><footer>only chrome</footer>": "",
    '<div role="é\n"><pre>a\r\nb&#10;"c"\\n</pre></div>': 'a b "c"\\n',
    """<header><h1>Site</h1></header><div class="cookie-notice">Cookies</div>
    <form><article class="has-comments"><header><h1>Title</h1>By someone</header>
    <p>One <a href="/">link</a><span class="share">Share</span>.<div class="ad">Buy</div>
    <ul><li>Two<li>Three</ul><pre>x <span class="comment"># y</span></pre>
    <article>A reply</article><section id="comments"><p>Another</p></section></article></form>
    <aside><article>Teaser</article></aside><div>Stray</div>""": (
        "Title\n\nOne link.\n\nTwo\n\nThree\n\nx # y"
    ),
    "<div>" * 5000 + "deep": "deep",
    "<article>" + "<p>word word" * 30_000: "\n\n".join(["word word"] * 30_000),
}

# Uppercase fields are article content. Menu, site and legal are the same on all pages of a host.
LAYOUTS = {
    "lower headline": "<div><h1><a href=/>{site}</a></h1>{menu}</div>"
    "<div><h2>{TITLE}</h2><div class=b><p>{ONE}<p>{TWO}</div></div><div>{legal}</div>",
    "own header": "<header><h1>{site}</h1></header>"
    "<article><header><h2>{TITLE}</h2>{name}</header><p>{ONE}</article>",
    "named header": "<div><div class=post-header><h1>{TITLE}</h1></div>"
    "<div class=post-body><p>{ONE}<p>{TWO}</div></div>",
    "headline outside": "<main><h1>{TITLE}</h1><article><p>{ONE}<p>{TWO}</article></main>",
    "in a form": "<form><nav>{menu}</nav><article><h2>{TITLE}</h2><p>{ONE}</article></form>",
    "long list": "<div><h1>{TITLE}</h1><p>{SHORT}<ul><li>{ONE}<li>{LONG}</ul><p>{TWO}</div>",
    "opening quote": "<div><h1>{TITLE}</h1><blockquote><p>{ONE}</blockquote><p>{TWO}</div>",
    "table": "<div><h1>{TITLE}</h1><table><tr><td>{ONE}<td>{TWO}</table><p>{SHORT}</div>",
    "lead": "<div class=l><h1>{TITLE}</h1><p>{ONE}</div><div class=b><p>{TWO}<p>{SHORT}</div>",
    "wrapped paragraphs": "<div><h1>{TITLE}</h1><div><p>{ONE}</div><div><p>{TWO}</div></div>",
    "named anchor": "<div><h1>{TITLE}</h1><p><a name=top>{ONE}<p>{TWO}</div>",
    "column first": "<div><h1>{site}</h1>{menu}</div><div><p>{reply}</div>"
    "<div class=k><h1>{TITLE}</h1><p>{ONE}<p>{TWO}</div><div>{legal}</div>",
    "columns in a table": "<table><tr><td>{menu}<td><h1>{TITLE}</h1><p>{ONE}<p>{TWO}"
    "<td><p>{reply}<tr><td>{legal}</table>",
    "comments by heading": "<article><h1>{TITLE}</h1><p>{ONE}<h3>2 Comments</h3>"
    "<div><h4>{name}</h4><p>{rant}</div><p>{reply}</article>",
    "comments as articles": "<article><h1>{TITLE}</h1><p>{ONE}</article>"
    "<article><h4>{name}</h4><p>{rant}</article>",
    "only a comment is an article": "<div><h1>{TITLE}</h1><p>{ONE}<p>{TWO}</div>"
    "<section><article><p>{rant}</article></section>",
    "tips within": "<article><h1>{TITLE}</h1><p>{ONE}<h2>See also</h2><ul><li><a href=1>{reply}"
    "</a></ul><h2>{SHORT}</h2><p>{TWO}<div role=alert>{name}</div></article>",
}
# Boilerplate in these layouts can only be detected by comparing pages from the same host.
MULTI_PAGE_LAYOUTS = {
    "unnamed comments": "<div class=k><h1>{TITLE}</h1><p>{SHORT}</div><div><h3>{site}</h3>"
    "<div class=r>{name}<p>{rant}</div><div class=r>{name}<p>{reply}</div></div>",
    "recurring subheading": "<article><h1>{TITLE}</h1><p>{ONE}<h2>{site}</h2><ul><li>{TWO}</ul>"
    "<section><h2>{legal}</h2><div class=r><p>{reply}</div></section></article>",
}
FIELD_WORD_COUNTS = dict(
    TITLE=6, SHORT=15, ONE=50, TWO=60, LONG=200, name=3, reply=30, rant=200
)


def run_extraction(spark, rows, **options) -> list[tuple]:
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return list(
        map(
            tuple,
            extract_main_text(
                with_conflicting_columns(pages_df, "text"), **options
            ).collect(),
        )
    )


@pytest.mark.parametrize("length", [1, 2, 5, 8])
def test_suffix_array_and_repeat_support_match_brute_force(length):
    rng = np.random.default_rng(length)
    texts = [[*rng.integers(0, 3, rng.integers(0, 60)), 3 + i] for i in range(12)]
    tokens = np.concatenate(texts)
    page_ids = np.repeat(np.arange(12) // 2, [len(text) for text in texts])
    ngrams = [tuple(tokens[pos : pos + length]) for pos in range(len(tokens))]
    assert [ngrams[pos] for pos in build_suffix_array(tokens, length)[0]] == sorted(
        ngrams
    )
    pages_by_ngram = defaultdict(set)
    for ngram, page_id in zip(ngrams, page_ids):
        pages_by_ngram[ngram].add(page_id)
    page_counts = [len(pages_by_ngram[ngram]) for ngram in ngrams]
    expected = [
        max(page_counts[max(pos - length + 1, 0) : pos + 1])
        for pos in range(len(tokens))
    ]
    assert compute_repeat_support(tokens, page_ids, length).tolist() == expected


def test_handles_edge_case_long_and_duplicate_pages(spark):
    rows = [
        (page_id, f"http://{page_id}.example/", html)
        for page_id, html in enumerate(SINGLE_PAGE_CASES)
    ]
    rows += [rows[3]] * 9 + [(None, None, "plain   text"), (None, "::", None)]
    expected = Counter((*row[:2], SINGLE_PAGE_CASES[row[2]]) for row in rows)
    assert Counter(run_extraction(spark, rows)) == expected


@pytest.mark.parametrize("group_bytes", [1 << 20, 60_000])
def test_removes_boilerplate_without_markup_hints(spark, group_bytes):
    rng, rows, expected = Random(1), [], []
    menu, legal, quote = (generate_text(rng, 25) for _ in range(3))
    ads = [generate_text(rng, 12) for _ in range(3)]
    layouts = {
        "flat": "<p>{menu}<h1>{title}</h1><p>{one}<p>Read on<p>{two}<p>{legal} page {number}",
        "nested": "<div><p>{menu}</div><div><h1>{title}</h1><div><p>{one}<div class=k>{advert}"
        "</div><p>{two}</div></div><div><h3>Replies</h3><div><p>{reply}</div></div><p>{legal}",
        "declared": "<article><h1>{title}</h1><p>{one}<p>{two}<p>{legal}</article><p>{reply}",
    }
    for host, layout in layouts.items():
        for i in range(120):
            title, first_paragraph, reply = (
                generate_text(rng, count) for count in (5, 40, 30)
            )
            second_paragraph = quote if i % 5 == 0 else generate_text(rng, 30)
            boilerplate = dict(menu=menu, legal=legal, advert=ads[i % 3], reply=reply)
            html = layout.format(
                title=title,
                one=first_paragraph,
                two=second_paragraph,
                number=i,
                **boilerplate,
            )
            for url in (
                f"https://{host}.example/{i}",
                f"//{host.upper()}.example:80?copy",
            ):
                rows.append((len(rows), url, html))
                expected.append(
                    (
                        *rows[-1][:2],
                        f"{title}\n\n{first_paragraph}\n\n{second_paragraph}",
                    )
                )
    assert sorted(run_extraction(spark, rows, group_bytes=group_bytes)) == expected


@pytest.mark.parametrize("pages", [1, 3, 30])
def test_extracts_exact_article_text_across_layouts(spark, pages):
    rng, rows, expected = Random(pages), [], []
    layouts = LAYOUTS | (MULTI_PAGE_LAYOUTS if pages == 30 else {})
    for host, layout in layouts.items():
        menu = "".join(f"<a href=/>{generate_text(rng, 1)}</a> " for _ in range(6))
        boilerplate = dict(
            menu=menu, site=generate_text(rng, 2), legal=generate_text(rng, 14)
        )
        for _ in range(pages):
            fields = {
                name: generate_text(rng, count)
                for name, count in FIELD_WORD_COUNTS.items()
            }
            article = (fields[name] for name in re.findall(r"{([A-Z]+)}", layout))
            rows.append(
                (len(rows), f"//{host}", layout.format(**boilerplate, **fields))
            )
            expected.append((*rows[-1][:2], "\n\n".join(article)))
    assert sorted(run_extraction(spark, rows)) == expected


def test_keeps_body_repeated_across_headlines_and_removes_ad_container(spark):
    rng, rows, expected = Random(3), [], []
    bodies, ads = ([generate_text(rng, count) for _ in range(3)] for count in (60, 12))
    for page_id in range(30):
        title = generate_text(rng, 6)
        body = bodies[page_id % 3]
        ad = ads[page_id // 10]
        containers = f"<div class=b><p>{body}</div><div class=k><p>{ad}</div>"
        rows.append(
            (page_id, "//a.example", f"<article><h1>{title}</h1>{containers}</article>")
        )
        expected.append(f"{title}\n\n{body}")
    assert [row[2] for row in sorted(run_extraction(spark, rows))] == expected


@pytest.mark.parametrize("group_bytes", [1, 4000, 1 << 30])
def test_counts_repeats_across_host_regardless_of_group_size(spark, group_bytes):
    rng, rows, expected = Random(5), [], []
    ad, rare_text, legal = (generate_text(rng, 25) for _ in range(3))
    for i in range(50):
        title = generate_text(rng, 5)
        paragraph = generate_text(rng, 40)
        # A container on five distinct pages counts as an ad. Four is too few, even with duplicates.
        container_text = ad if i < 5 else rare_text if i < 9 else ""
        html = f"<article><h1>{title}</h1><p>{paragraph}<div class=k>{container_text}</div><p>{legal} page {i}"
        for copy_index in range(3 if container_text else 1):
            rows.append(
                (len(rows), "//a.example", f"<nav>visit {copy_index}</nav>{html}")
            )
            expected.append(
                "\n\n".join(
                    [title, paragraph, rare_text]
                    if container_text == rare_text
                    else [title, paragraph]
                )
            )
    other_host_cases = {
        None: "",
        "": "",
        f"<article><p>own<div class=k>{ad}": f"own\n\n{ad}",
    }
    for html, text in other_host_cases.items():
        rows.append((len(rows), "//b.example", html))
        expected.append(text)
    assert [
        row[2] for row in sorted(run_extraction(spark, rows, group_bytes=group_bytes))
    ] == expected


@pytest.mark.parametrize("group_bytes", [4000, 1 << 30])
def test_removes_per_section_boilerplate_and_keeps_quotes(spark, group_bytes):
    rng, rows, expected = Random(6), [], []
    layouts_by_url = {
        "https://folders.example/{name}/{number}": "<article>{body}</article>",
        "https://languages.example/{number}": "<html lang={name}><article>{body}</article>",
        "https://templates.example/{number}/": "<div class={name}>{body}</div>",
    }
    quote = generate_text(rng, 30)
    for section, page_count in {"en": 20, "de": 20, "fr": 6}.items():
        notice = generate_text(rng, 20)
        for url, layout in layouts_by_url.items():
            for i in range(page_count):
                article = [
                    generate_text(rng, 5),
                    generate_text(rng, 40),
                    *[quote] * (i % 2),
                ]
                body = (
                    f"<h1>{article[0]}</h1><p>{'<p>'.join(article[1:])}<p>{notice} {i}"
                )
                fields = dict(name=section, number=len(rows), body=body)
                rows.append((len(rows), url.format(**fields), layout.format(**fields)))
                expected.append("\n\n".join(article))
    for i in range(6):
        rows.append((len(rows), f"//folders.example/copies/{i}", f"<p>{notice} {i}"))
        expected.append(f"{notice} {i}")
    assert [
        row[2] for row in sorted(run_extraction(spark, rows, group_bytes=group_bytes))
    ] == expected


def test_keeps_host_wide_quote_in_small_section():
    extractor = ArticleExtractor(parse_page("<article><p>own<p>quoted<p>notice"))
    assert extractor.text([1, 33, 10], 95, [([1, 7, 10], 11)]) == "own\n\nquoted"


def test_salting_splits_duplicate_rows_into_bounded_groups(spark):
    rows = [(None, "//a.example", "<p>again", 1)] * 2000
    rows += [(page_id, "//a.example", "<p>other", 1) for page_id in range(1000)]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, host bigint"
    )
    salted_rows = _assign_salted_groups(pages_df, group_bytes=30_000).collect()
    assert Counter(row[:3] for row in salted_rows) == Counter(row[:3] for row in rows)
    assert max(Counter(row.group for row in salted_rows).values()) < 200


def test_malformed_html_yields_subset_of_blocks_in_page_order():
    rng = Random(4)
    tags = "article main header form aside div section h1 h2 h3 p ul li td blockquote a".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += [
        "<a href=/>",
        "<div class=ad>",
        "<div class=post-header>",
        "<h2>Comments</h2>",
    ]
    for _ in range(3000):
        tag_soup = rng.choices(fragments + ["{}"] * 20, k=rng.randint(0, 50))
        page = parse_page(
            "".join(tag_soup).format(*(generate_text(rng, 4) for _ in tag_soup))
        )
        support = rng.choices([1, 1, 2, 6, 10], k=len(page.blocks))
        text, block_texts = ArticleExtractor(page).text(support, 10), (
            block.text for block in page.blocks
        )
        assert not text or all(
            paragraph in block_texts for paragraph in text.split("\n\n")
        )


def test_classifies_markup_once_and_counts_repeats_without_building_trees(monkeypatch):
    html_pages = [*SINGLE_PAGE_CASES, None, "plain   text"]
    columns = dict.fromkeys(
        ("page_id", "url", "group", "host", "parts", "folder"), [1] * len(html_pages)
    )
    batch = pa.record_batch({**columns, "page": next(_parse([pa.array(html_pages)]))})
    monkeypatch.delattr(ArticleExtractor, "_outside_chrome")
    with monkeypatch.context() as patch:
        patch.delattr(Element, "__init__")
        stream = _TokenStream(batch, min_tokens=8)
        counter = stream.own_counter()
    assert stream.texts(counter)["text"].to_pylist() == [
        SINGLE_PAGE_CASES[html] for html in html_pages
    ]


def test_simple_tags_bypass_standard_parser(monkeypatch):
    for method_name in ("parse_starttag", "parse_endtag"):
        monkeypatch.delattr(HTMLParser, method_name)
    page = parse_page('<div class="post" id="a"><p>one <a href="/">two</a></p></div>')
    [block] = page.blocks
    assert (block.text, block.linked, block.element.box.label) == (
        "one two",
        3,
        "div post a",
    )


def test_fast_parser_matches_standard_parser_on_random_markup():
    def collect_events(parser: HTMLParser, html: str) -> list[tuple]:
        events = []
        for kind in ("starttag", "endtag", "data"):
            setattr(
                parser,
                f"handle_{kind}",
                lambda *args, kind=kind: events.append((kind, *args)),
            )
        parser.feed(html)
        parser.close()
        return events

    # Synthetic markup, deliberately malformed.
    rng = Random(11)
    tag_names = [
        "p",
        "P",
        "h1",
        "a",
        "x-y",
        "script",
        "style",
        "title",
        "textarea",
        "1",
        "",
    ]
    attributes = [
        ' id="a"',
        ' id=""',
        ' b-1="<p> c="',
        ' ID="A"',
        ' a="&amp;"',
        " a='b'",
        " a=b",
    ]
    attributes += [" hidden", '\nid="a\nb"', 'id="a"', ' a="', " ", "/"]
    texts = ["word", "&amp;", "&", "<", ">", '"', "<!--", "-->", "\n", "\0"]

    def generate_fragment() -> str:
        tag_attributes = "".join(rng.choices(attributes, k=rng.choice([0, 0, 1, 2])))
        tag = rng.choice(["<", "</"]) + rng.choice(tag_names) + tag_attributes
        return rng.choice([f"{tag}>"] * 4 + [tag, *rng.sample(texts, 2)])

    for _ in range(5000):
        html = "".join(generate_fragment() for _ in range(rng.randint(0, 12)))
        assert collect_events(_FastTagParser(), html) == collect_events(
            HTMLParser(), html
        ), html


def test_counts_repeats_per_host_and_keeps_near_duplicate_text(spark):
    rng = Random(2)
    shared_text, text_a, text_b = (generate_text(rng, 40) for _ in range(3))
    texts = [
        [shared_text, text_a],
        [shared_text, text_b],
        [text_a + " a"],
        [text_a + " b"],
    ]
    urls = ["//a.example", "//b.example", "//c.example/1", "//c.example/2"]
    rows = [
        (page_id, url, "<p>".join(["", *text]))
        for page_id, (url, text) in enumerate(zip(urls, texts))
    ]
    assert [
        row[2].split("\n\n") for row in sorted(run_extraction(spark, rows))
    ] == texts


def test_large_host_shuffle_size_stays_close_to_input_size(spark, tmp_path):
    rng = Random(7)
    vocabulary = ["".join(rng.choices("etaoinshrdlucmfw", k=5)) for _ in range(20_000)]
    legal, *texts = (
        " ".join(rng.choices(vocabulary, k=n)) for n in [30, *[600] * 1000]
    )
    html_pages = [f"<article><p>{text}<p>{legal}" for text in texts]
    table = pa.table(
        {"page_id": range(1000), "url": ["//a.example"] * 1000, "html": html_pages}
    )
    pq.write_table(table, input_path := tmp_path / "pages.parquet")
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    articles_df = extract_main_text(spark.read.parquet(str(input_path)))
    assert [row.text for row in sorted(articles_df.collect())] == texts
    shuffle_bytes = sum(
        file.stat().st_size for file in list_shuffle_files() - existing_files
    )
    assert 0 < shuffle_bytes < 1.5 * input_path.stat().st_size


@pytest.mark.parametrize("limit", [1, 50, 1 << 20, (1 << 63) - 1])
@pytest.mark.parametrize("count", [1, 2, 1000])
def test_pack_sorted_round_trips(limit, count):
    numbers = np.sort(np.random.default_rng(count).integers(0, limit, count))
    assert unpack_sorted(pack_sorted(numbers)).tolist() == numbers.tolist()
