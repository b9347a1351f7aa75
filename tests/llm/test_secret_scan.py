"""All credentials in this file are synthetic test data."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firmfold.llm import SecretRules, find_secrets, redact_secrets
from firmfold.llm.secret_scan import ALLOW_LIST, CHARACTER_CLASSES, max_window_entropy
from tests.llm.support import documents, random_text, with_extra_columns
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import get_query_plan

ACCESS_KEY = "AKIA" + "Q7ZX4MW9T2VB6KD3"
RANDOM_TOKEN = "q8Zr2LkP0vXw7NbT4sYc9HdJ1mFg"

_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_pattern_spans(text: str, group: int = 2) -> list[tuple]:
    assignments = (
        match
        for match in re.finditer(_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 6
    )
    candidates = [
        *(("assign", *match.span(group), 6) for match in assignments),
        *(
            ("access", *match.span(), 20)
            for match in re.finditer("AKIA[A-Z0-9]+", text)
        ),
        *(("hex", *match.span(), 24) for match in re.finditer("[0-9a-f]+", text)),
    ]
    spans = [
        (kind, start, end)
        for kind, start, end, min_length in candidates
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_max_entropy(run: str, window_size: int) -> float:
    window_counts = (
        Counter(run[i : i + window_size]).values()
        for i in range(len(run) - window_size + 1)
    )
    return max(
        -sum(n / window_size * math.log2(n / window_size) for n in counts)
        for counts in window_counts
    )


def all_spans(text: str, group: int = 2) -> list[tuple]:
    entropy_spans = [
        (
            char_class.kind,
            candidate.start() + run.start(),
            candidate.start() + run.end(),
        )
        for char_class in CHARACTER_CLASSES
        for candidate in re.finditer("[A-Za-z0-9+/_-]{20,}", text)
        if not any(re.search(pattern, candidate[0]) for pattern in ALLOW_LIST)
        for run in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", candidate[0]
        )
        if brute_force_max_entropy(run[0], char_class.window) >= char_class.min_bits
    ]
    return sorted(
        reference_pattern_spans(text, group) + entropy_spans, key=lambda span: span[1]
    )


def collect_secret_spans(spark, texts: list, *rules: SecretRules) -> list[list[tuple]]:
    result = find_secrets(documents(spark, enumerate(texts)), *rules).orderBy("doc_id")
    return [[tuple(span) for span in row.secrets] for row in result.collect()]


def test_spans_match_reference_implementation(spark):
    rng = random.Random(1)
    tokens = [
        "Token",
        "API_KEY",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "😀é",
        "\n",
        "AKIA",
        ".",
    ]

    def random_fragment() -> str:
        alphabet = rng.choice(CHARACTER_CLASSES).alphabet[: rng.choice([3, 16, 99])]
        run = "".join(rng.choices(alphabet, k=rng.choice([5, 6, 15, 16, 23, 24, 60])))
        return rng.choice(tokens) if rng.random() < 0.75 else run

    texts = [
        "".join(random_fragment() for _ in range(rng.randrange(60))) for _ in range(200)
    ]
    expected = list(map(all_spans, texts))
    assert len({kind for spans in expected for kind, *_ in spans}) == 6
    assert collect_secret_spans(spark, texts) == expected


def test_rejected_match_still_consumes_its_text(spark):
    texts = ["token=token: abcdefg", "😀 passwd = 'abcdef'"]
    assert collect_secret_spans(spark, texts) == [[], [("assign", 12, 18)]]


@pytest.mark.parametrize(
    "character_class", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_brute_force(spark, character_class):
    rng = random.Random(2)
    window_size = character_class.window
    alphabet = character_class.alphabet
    runs = [
        "".join(rng.choices(alphabet[:n], k=window_size + n - 1)) for n in range(1, 50)
    ]
    max_entropies = documents(spark, enumerate(runs)).withColumn(
        "text", max_window_entropy(F.col("text"), character_class)
    )
    expected = {
        doc_id: brute_force_max_entropy(run, window_size)
        for doc_id, run in enumerate(runs)
    }
    assert dict(collect_tuples(max_entropies)) == pytest.approx(expected, abs=1e-9)


def test_detects_mixed_case_tokens_down_to_minimum_length(spark):
    lengths = range(20, 25)
    texts = [f"use {RANDOM_TOKEN[:length]}== here" for length in lengths]
    assert collect_secret_spans(spark, texts) == [
        [("entropy_mixed", 4, 4 + length)] for length in lengths
    ]
    assert collect_secret_spans(spark, [RANDOM_TOKEN[:19], "q8Zr2" * 4]) == [[], []]


def test_padding_does_not_hide_high_entropy_substring(spark):
    padded = "x" * 200 + RANDOM_TOKEN + "x" * 200
    assert collect_secret_spans(spark, [padded]) == [
        [("entropy_mixed", 0, len(padded))]
    ]


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    non_secrets = [
        "3F2504E0-4f89-41D3-9a0c-7B65E82cd1A6",
        f"sha512-{RANDOM_TOKEN}",
        f"EXAMPLE{RANDOM_TOKEN}",
        "org/en/v2/the-quick-brown-fox-jumps-over-a-lazy-dog",
        "parseHTTPQueryWithBackupFixJob2",
    ]
    assert all(collect_secret_spans(spark, non_secrets, SecretRules(allow_list=())))
    *entropy_spans, pattern_spans = collect_secret_spans(
        spark, [*non_secrets, "password=changeme"]
    )
    assert not any(entropy_spans) and pattern_spans == [("assign", 9, 17)]


def test_long_text_is_fully_scanned(spark):
    text = f"{random_text(1, 30)} token=abcdef1 " * 5_000 + ACCESS_KEY
    assert collect_secret_spans(spark, [text]) == [all_spans(text)]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    rows = [(1, f"é token={ACCESS_KEY}.x 😀 {RANDOM_TOKEN}"), (2, None), (None, "")]
    rows += [(3, "clean")] * 2
    docs = with_extra_columns(documents(spark, rows), "secrets").withColumn(
        "n_chars", F.lit(0)
    )
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert_rows(
        redacted.select("doc_id", "text", "n_chars"),
        [(1, "é token=[SECRET] 😀 [SECRET]", 27), (2, None, None), (None, "", 0)]
        + [(3, "clean", 5)] * 2,
    )
    assert_rows(find_secrets(redacted).select(F.size("secrets")), [(0,)] * 5)
    assert (
        find_secrets(docs.limit(0)).isEmpty()
        and redact_secrets(docs.limit(0)).isEmpty()
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    docs = spark.range(3).selectExpr("string(id) AS text")
    assert not re.findall(
        "Python|Arrow|Exchange", get_query_plan(find_secrets(redact_secrets(docs)))
    )
