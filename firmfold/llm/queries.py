"""Queries that run the corpus operators on a data directory's tables, with production settings."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.functions.rows import create_local_dataframe
from firmfold.joins.skew import join_lookup
from firmfold.llm import mixing, search
from firmfold.llm.corpus import DOC_ID, TEXT
from firmfold.llm.decontamination import find_leaks
from firmfold.llm.near_duplicates import near_duplicate_classes
from firmfold.llm.pages.extraction import extract_main_text
from firmfold.llm.pages.reputation import ALLOW, BLOCK, UrlRule, judge_urls
from firmfold.llm.pages.urls import path_of
from firmfold.llm.repeated_passages import remove_repeated_passages
from firmfold.llm.secret_scan import SECRET_PATTERNS, SecretRules, find_secrets
from firmfold.llm.toxicity.learning import learn_lexicon
from firmfold.llm.toxicity.lexicon import TOXICITY_THRESHOLD, Lexicon, score_toxicity
from firmfold.sources.tables import read_table

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a checksum of known-pattern matches."""
    findings = find_secrets(
        read_table(spark, data_dir, "documents"), SecretRules(whole_matches=True)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return findings.select(
        DOC_ID,
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a lexicon trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_lexicon_from_labels(docs, data_dir)).select(
        DOC_ID,
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", TEXT, F.length(TEXT).cast("bigint").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their minimum edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        DOC_ID,
        (F.size("leaks") > 0).alias("is_contaminated"),
        F.size("leaks").alias("n_items"),
        F.col("leaks.item_id").alias("items"),
        F.array_min("leaks.edits").alias("least_edits"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the paragraphs and passages that appear in an earlier one."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        DOC_ID,
        (F.col("removed_words") > 0).alias("has_repeats"),
        "removed_words",
        "removed_paragraphs",
        TEXT,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    plan = build_weighted_plan(sizes)
    document_key = F.struct(*sizes.columns).alias("document")
    sample_counts = (
        mixing.draw_mix(sizes, plan)
        .groupBy(document_key)
        .agg((F.max("epoch") + 1).alias("uses"))
    )
    quota_rows = [
        (source, quota.size, quota.target) for source, quota in plan.quotas.items()
    ]
    targets = create_local_dataframe(
        spark, quota_rows, "planned string, source_size bigint, target double"
    )
    return (
        sizes.select("*", document_key)
        .join(sample_counts, "document", "left")
        .join(F.broadcast(targets), F.expr("source <=> planned"))
        .withColumn("taken", F.expr("size * coalesce(uses, 0)"))
        .select(DOC_ID, "size", "source_size", "target", "taken", "source")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the URL rules, falling back to host reputation.

    A page inherits the labels of the document whose id ends its URL path, and counts as bad if that
    document is toxic or low quality. Unmatched pages get a verdict but do not affect reputation.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    path_doc_id = F.regexp_extract(path_of(F.col("url")), r"/([0-9]+)(/|\.html?)?$", 1)
    url_doc_ids = pages.select(
        "url", path_doc_id.try_cast("bigint").alias(DOC_ID)
    ).dropna()
    is_bad = F.expr("toxic = 1 OR quality = 0").alias("is_bad")
    labels = read_table(spark, data_dir, "labels").select(DOC_ID, is_bad)
    labeled_urls = join_lookup(url_doc_ids, labels, [DOC_ID])
    return judge_urls(pages, labeled_urls, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every hundredth vector by quantized inner product."""
    vectors = search.quantized_vectors(read_table(spark, data_dir, "embeddings"))
    return search.top_k(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10, skip_own=True
    )


def train_lexicon_from_labels(docs: DataFrame, data_dir: str) -> Lexicon:
    """Train a lexicon on the labels in ``data_dir``, excluding the held-out evaluation split."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return learn_lexicon(docs, labels.filter(~_is_held_out()))


def build_weighted_plan(sizes: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5 times the size of the corpus that samples each document at most twice."""
    weights = dict(zip(mixing.source_names(sizes), cycle(SOURCE_WEIGHTS)))
    return mixing.plan_mix(sizes, weights, volume=1.5, max_passes=2)


def _is_held_out() -> Column:
    return (F.crc32(F.col(DOC_ID).cast("string")) % 4).eqNullSafe(2)
