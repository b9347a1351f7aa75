import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmfold.functions.rows import create_local_dataframe
from firmfold.llm import ErrorBudget, drop_contaminated, find_leaks
from firmfold.llm.decontamination import substring_edit_distance
from tests.llm.support import (
    documents,
    replace_random_words,
    random_text,
    with_extra_columns,
)
from tests.support.results import assert_rows
from tests.support.sessions import get_query_plan


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, list(items), "item_id bigint, text string")


def explode_leaks(leaks_df):
    return leaks_df.selectExpr("doc_id", "inline(leaks)")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.usefixtures("any_pieces")
def test_finds_exactly_the_leaks_within_error_budget(spark):
    rng, budget = random.Random(1), ErrorBudget()
    items = [
        rng.choices("abcdef", k=n) for n in (3, 5, 8, 9, 10, 14, 15, 21, 33, 80) * 4
    ]

    def perturb(item: list[str]) -> list[str]:
        tokens = list(item)
        for _ in range(rng.randrange(len(item) // 3 + 1)):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randrange(2)] = rng.choices(
                "abz", k=rng.randrange(2)
            )
        return rng.choices("abcdef", k=rng.choice((0, 9))) + tokens

    texts = [perturb(rng.choice(items)) + perturb(rng.choice(items)) for _ in range(40)]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if len(item) >= 5
        and (edits := reference_edit_distance(item, text))
        <= budget.edits(np.array(len(item)))
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    assert len({edits for *_, edits in expected}) > 4
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert_rows(explode_leaks(find_leaks(docs_df, benchmark_df)), expected)


def test_leak_detection_ignores_formatting_and_handles_edge_cases(spark):
    item = random_text("item", 30)
    cjk_item = "某市有三座桥其中哪一座最长"
    items = [(1, item), (1, item), (None, cjk_item), (3, None), (4, ""), (5, "yes")]
    rows = [
        (1, f"{random_text(1, 200_000)} “{item.upper().replace(' ', ',—')}”"),
        *[(2, replace_random_words(item, 1, 6))] * 2,
        (None, f"问题：{cjk_item}？"),
        *[(3, replace_random_words(item, 1, 7)), (4, None), (5, ""), (6, "yes")],
    ]
    docs_df = with_extra_columns(documents(spark, rows), "leaks")
    benchmark_df = make_benchmark_df(spark, items)
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert leaks_df.columns == docs_df.columns and "Exchange" not in get_query_plan(
        leaks_df
    )
    assert_rows(
        explode_leaks(leaks_df), [(1, 1, 0), (2, 1, 6), (2, 1, 6), (None, None, 0)]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df).select("doc_id", "leaks")
    assert_rows(clean_df, [(n, "mine") for n in (3, 4, 5, 6)])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()


def test_shared_prompt_causes_no_false_positives_or_negatives(spark):
    prompt = "answer the following question with one word"
    items = [f"{prompt} {random_text(n, 43)}" for n in range(1_500)]
    rows = [
        (n, f"{random_text(-n, 9)} {items[n] if n % 10 == 0 else prompt}")
        for n in range(1, 200)
    ]
    rows.append((200, f"{prompt} " * 200 + replace_random_words(items[200], 1, 4)))
    leaks_df = find_leaks(
        documents(spark, rows).coalesce(1), make_benchmark_df(spark, enumerate(items))
    )
    assert_rows(
        explode_leaks(leaks_df),
        [*((n, n, 0) for n in range(10, 200, 10)), (200, 200, 4)],
    )


def test_rejects_error_budget_that_matches_any_text():
    with pytest.raises(ValueError, match="at least one word"):
        ErrorBudget(share=1.0)
