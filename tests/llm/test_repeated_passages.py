import random

import pytest
from pyspark.sql import functions as F

from firmfold.llm import remove_repeated_passages
from tests.llm.support import (
    documents,
    replace_random_words,
    random_text,
    brute_force_clusters,
    with_extra_columns,
)
from tests.support.results import assert_rows, collect_tuples


def brute_force_deduplicate_passages(
    texts: list[str], min_words: int
) -> list[list[str]]:
    """Return the words of each text that remain after passage deduplication.

    Compares paragraphs pairwise, and each sliding window with all windows from earlier texts.
    """
    lines = {
        (n, line_idx): line
        for n, text in enumerate(texts)
        for line_idx, line in enumerate(text.split("\n"))
    }
    long_lines = {
        line_key: line
        for line_key, line in lines.items()
        if len(line.split()) >= min_words
    }
    representatives = brute_force_clusters(long_lines, weighted=False)
    seen = set()
    result = []
    for n, text in enumerate(texts):
        words = text.split()
        keep_mask = [
            representatives.get(line_key, line_key)[0] == n
            for line_key, line in lines.items()
            if line_key[0] == n
            for _ in line.split()
        ]
        windows = [
            " ".join(words[start : start + min_words]).lower()
            for start in range(len(words) - min_words + 1)
        ]
        for start, window in enumerate(windows):
            if window in seen:
                keep_mask[start : start + min_words] = [False] * min_words
        seen.update(windows)
        result.append([word for word, is_kept in zip(words, keep_mask) if is_kept])
    return result


@pytest.mark.usefixtures("small_pieces")
def test_passage_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    shared_passages = [
        random_text(("stock", n), num_words)
        for n, num_words in enumerate((12, 30, 49, 50, 51, 80, 120))
    ]

    def make_passage() -> str:
        if rng.random() < 0.4:
            return random_text(rng.random(), rng.randrange(1, 70))
        return replace_random_words(
            rng.choice(shared_passages), rng.random(), rng.choice((0, 0, 1, 2))
        )

    texts = [
        "".join(make_passage() + rng.choice(" \n\n") for _ in range(4))
        for _ in range(50)
    ]
    texts += texts[:3] * 6
    result_df = remove_repeated_passages(
        documents(spark, enumerate(texts)).repartition(3)
    )
    rows = sorted(collect_tuples(result_df))
    assert [text.split() for _, text, *_ in rows] == brute_force_deduplicate_passages(
        texts, 50
    )
    assert all(
        len(texts[n].split()) - len(text.split()) == removed_words
        for n, text, _, removed_words in rows
    )
    assert any(removed_paragraphs for _, _, removed_paragraphs, _ in rows)


def test_removal_leaves_no_extra_whitespace_and_handles_edge_cases(spark):
    shared_text = random_text("shared", 90)
    short_text = random_text("note", 49)
    long_text = random_text("long", 50_000)
    cases = [
        (1, f"{short_text}\n{shared_text}\n{shared_text}", None, 0, 0),
        (
            2,
            f"before\n{replace_random_words(shared_text, 1, 1)}\n\nafter",
            "before\n\nafter",
            1,
            90,
        ),
        (3, f"{long_text} {shared_text.upper()} end", f"{long_text} end", 0, 90),
        (
            4,
            "intro " + shared_text.replace(" ", "\n", 60) + "\noutro",
            "intro\noutro",
            0,
            90,
        ),
        (5, f" {short_text}\n", None, 0, 0),
        *[(6, shared_text, "", 1, 90)] * 2,
        (6, random_text("same id", 60), None, 0, 0),
        (None, shared_text, "", 1, 90),
        (7, None, None, 0, 0),
        (8, "", None, 0, 0),
    ]
    docs_df = documents(spark, (case[:2] for case in cases)).withColumn(
        "n_chars", F.lit(0)
    )
    docs_df = with_extra_columns(
        docs_df, "key", "cuts", "result", "node", "seniority", "removed_words"
    )
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_paragraphs"]
    assert_rows(
        result_df.filter("n_chars <=> length(text) AND key = 'mine'").select(
            "doc_id", "text", "removed_paragraphs", "removed_words"
        ),
        [
            (n, text if remaining is None else remaining, *counts)
            for n, text, remaining, *counts in cases
        ],
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
