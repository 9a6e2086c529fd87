"""Test text metrics against a pure Python reference and check per-group quality thresholds."""

import re
from collections import Counter
from random import Random

from paytally.llm.quality_rules import (
    apply_rules,
    filter_quality_documents,
    compute_text_stats,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = (i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1)
    n_repeat_words = len({i + offset for i in repeat_starts for offset in range(5)})
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_text_stats_match_brute_force(spark):
    rng, fragments = Random(1), [
        "a ",
        "b ",
        "a",
        "\n",
        "\r\n",
        " ",
        "#|",
        "😀 ",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(400)]
    ngram = "a b c d e "
    unique_words = "".join(f"w{i} " for i in range(40))
    boundary_cases = [
        ngram + unique_words + ngram,
        ngram + unique_words[3:] + ngram,
        "a " * 6,
        unique_words[:30],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_cases,
        "a b " * 100_000,
        generate_text(rng, 200_000),
    ]
    stats_df = compute_text_stats(
        create_documents_df(spark, texts).repartition(4)
    ).select("doc_id", *METRIC_COLUMNS)
    assert [row[1:] for row in sorted(stats_df.collect())] == [
        compute_expected_metrics(text or "") for text in texts
    ]


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    rng = Random(2)

    def generate_code() -> str:
        return " ".join(
            word + rng.choice(["&&", "*", ""]) for word in generate_words(rng, 60)
        )

    cases = [(generate_text(rng, 60), "en", "web", True) for _ in range(300)]
    cases += [(generate_code(), "en", "code", True) for _ in range(20)]
    cases += [(generate_code(), None, f"site {i % 4}", True) for i in range(20)]
    cases += [
        (generate_code(), "en", "web", False),
        (generate_code(), "en", None, False),
        (generate_code(), "fr", "code", False),
        (generate_text(rng, 60).upper(), "en", "web", False),
        (generate_text(rng, 60).replace(" ", "!! "), "en", "web", False),
        (" ".join(word * 9 for word in generate_words(rng, 60)), "en", "web", False),
        ("\n".join(generate_words(rng, 150, "a b")), "en", "web", False),
        (generate_text(rng, 9), "en", "web", False),
        (None, "xx", "none", False),
    ]
    texts, langs, sources, expected = map(list, zip(*cases))
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, lang=langs, source=sources), "kept", "fences"
    )
    rows = sorted(apply_rules(compute_text_stats(docs), min_documents=20).collect())
    assert [row.kept for row in rows] == expected
    violations = [row.broken_rules for row in rows[-7:-3]]
    assert violations == [["symbols"], ["capitals"], ["exclamations"], ["word_length"]]
    assert_conflicting_columns_preserved(rows)


def test_filter_returns_passing_rows_unchanged(spark):
    valid_text = generate_text(Random(3), 50)
    docs = create_documents_df(
        spark,
        [valid_text] * 3 + EDGE_CASE_TEXTS,
        ids=[None] * 14,
        lang=None,
        source=None,
    )
    docs = with_conflicting_columns(docs, "n_words", "kept")
    assert filter_quality_documents(docs).collect() == docs.take(3)
