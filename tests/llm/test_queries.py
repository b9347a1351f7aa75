"""Test the built-in corpus queries on sample tables against reference implementations or labels."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import cycle

import duckdb
import pyarrow.parquet as pq
import pytest

from firmfold.llm import queries, queries_sql
from tests.llm.support import documents
from tests.llm.test_mixing import reference_allocation
from tests.llm.test_secret_scan import all_spans, reference_pattern_spans
from tests.support.results import assert_rows, collect_tuples


@pytest.fixture(scope="module")
def table(sample_tables):
    def read_rows(name: str, *columns: str) -> list[tuple]:
        return collect_tuples(
            pq.read_table(f"{sample_tables}/{name}.parquet").select(columns)
        )

    return read_rows


@pytest.fixture(scope="module")
def texts(table) -> dict[int, str]:
    return dict(table("documents", "doc_id", "text"))


def test_secret_findings(spark, sample_tables, texts):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for doc_id, text in texts.items():
        kind_counts = Counter(kind for kind, *_ in reference_pattern_spans(text))
        checksum = hashlib.sha256(
            format_spans(reference_pattern_spans(text, group=0)).encode()
        ).hexdigest()
        counts = kind_counts["assign"], kind_counts["access"], kind_counts["hex"]
        expected.append(
            (doc_id, *counts, checksum, format_spans(all_spans(text, group=0)))
        )
    assert_rows(queries.secret_findings(spark, sample_tables), expected)


def test_assignment_span_includes_key_but_detection_uses_value(spark, tmp_path):
    # These credentials are synthetic test data.
    rows = [
        (1, "😀 Token = 'abcdef'"),
        (2, "password=abcde"),
        (3, "secret:" + "a" * 24),
        (4, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = queries.secret_findings(spark, str(tmp_path)).select(
        "doc_id", "spans", "base_sha256"
    )
    spans = enumerate(["assign:2:17", "", "assign:0:31,hex:7:31", ""], start=1)
    assert_rows(
        findings_df,
        [(n, text, hashlib.sha256(text.encode()).hexdigest()) for n, text in spans],
    )


def test_toxicity_scores_meet_f1_threshold_on_held_out_labels(
    spark, sample_tables, table, texts
):
    labels = dict(table("labels", "doc_id", "toxic"))
    scored_rows = collect_tuples(queries.toxicity_scores(spark, sample_tables))
    assert sorted(row[:2] for row in scored_rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(texts)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scored_rows
    )
    confusion = Counter(
        (labels.get(n), predicted)
        for n, held_out, _, predicted in scored_rows
        if held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.85
    )


def test_page_main_texts_match_article_content(spark, sample_tables, table):
    expected = []
    for page_id, url, source in table("pages", "page_id", "url", "html"):
        article = (
            source.partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<b>", "")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_main_texts(spark, sample_tables), expected)


def test_exact_duplicates_share_a_cluster(spark, sample_tables, texts):
    clusters_df = queries.near_duplicate_documents(spark, sample_tables)
    cluster_ids = dict(row[:2] for row in collect_tuples(clusters_df))
    assert len({(text, cluster_ids[n]) for n, text in texts.items()}) == len(
        set(texts.values())
    )
    assert 0.7 * len(texts) < len(set(cluster_ids.values())) < len(set(texts.values()))


def test_long_passages_are_deduplicated_across_documents(spark, sample_tables, texts):
    doc_frequencies = Counter()
    deduplicated_df = queries.texts_without_repeats(spark, sample_tables)
    for doc_id, has_repeats, *_, text in collect_tuples(deduplicated_df):
        assert has_repeats == (text != texts[doc_id])
        words = text.split()
        doc_frequencies.update(
            {hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)}
        )
    assert set(doc_frequencies.values()) == {1}


def test_benchmark_leaks_cover_every_verbatim_item(spark, sample_tables, table, texts):
    items = table("benchmark", "item_id", "text")
    verbatim = {
        (n, item_id) for n in texts for item_id, item in items if item in texts[n]
    }
    leaks_df = queries.benchmark_leaks(spark, sample_tables).selectExpr(
        "doc_id", "explode(items)"
    )
    detected = set(collect_tuples(leaks_df))
    assert verbatim <= detected and len(detected) < 1.2 * len(verbatim)


def test_source_mix_meets_targets(spark, sample_tables, table, texts):
    sizes, sampled_words = Counter(), Counter()
    for doc_id, source in table("documents", "doc_id", "source"):
        sizes[source] += len(texts[doc_id].encode().split())
    targets = reference_allocation(
        sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))), 1.5 * sizes.total()
    )
    rows = queries.source_mix(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.02)


def test_url_verdicts_use_matching_rule_or_fall_back_to_reputation(
    spark, sample_tables, table
):
    rows = collect_tuples(queries.url_verdicts(spark, sample_tables))
    assert sorted(row[:1] for row in rows) == sorted(table("pages", "page_id"))
    for _, host, path, rule_name, verdict, bad_rate, lower_bound in rows:
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        fallback = 0, None, "block" if lower_bound > 0.5 else "allow"
        assert (rule_name, verdict) == max(matching_rules, default=fallback)[
            1:
        ] and 0 < lower_bound < bad_rate < 1


def test_nearest_vectors_match_reference_sql(spark, sample_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(queries_sql.NEAREST_VECTORS).to_arrow_table()
    result_df = queries.nearest_vectors(spark, sample_tables)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_tuples(expected))
