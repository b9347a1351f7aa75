"""Extract the main text of web pages using a wrapper inferred from all pages of each host.

Pages with the same token stream are pre-aggregated, and only the streams are shuffled. Each host's
streams are then aligned by tree aggregation of partial wrappers, so a skewed host with a third of
the crawl is spread over as many tasks as it needs, and no task holds more than one wrapper at a time.

A host too varied for a single wrapper gets one per *layout*: the set of tag paths to a page's text
nodes. Template detection is shared across a host's layouts, so it also works for rare layouts.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.joins.skew import join_lookup
from firmfold.limits import Limit
from firmfold.llm.corpus import TEXT, unused_column_name, sanitize_text
from firmfold.llm.pages.main_slots import find_article_texts
from firmfold.llm.pages.tokens import TEXT_TOKEN, Page, read_page
from firmfold.llm.pages.urls import host_of
from firmfold.llm.pages.wrappers import (
    MIN_TEMPLATE_PAGES,
    Node,
    Slot,
    from_json,
    generalise,
    build_literal_wrapper,
    slots_by_path,
    build_slots,
    to_json,
    with_repeats,
    with_template,
)
from firmfold.storage.scratch import materialize, scratch_scope

# Number of a host's pages or partial wrappers that are aligned sequentially in one group.
FAN_IN = Limit("spark.firmfold.llm.wrapperFanIn", 2_048)

# Above this size a host is split by layout; otherwise its wrapper could grow as large as all its pages.
_MAX_WRAPPER_NODES = 4_000

_WHOLE_HOST = ""
_LAYOUT_KEY = ["host", "layout"]

_WRAPPERS_PER_BATCH = 256
_TOKENS_PER_BATCH = 400_000


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, one block per line.

    wrappers: output of ``infer_wrappers``; inferred from ``pages`` by default.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments,
    decodes entities and collapses whitespace. A page that matches none of its host's wrappers is
    used as its own wrapper. Null or empty HTML yields empty text, and pages without a valid ``url``
    are grouped under one host. Duplicate rows are preserved, empty input yields empty output, and
    an existing ``text`` column is overwritten.
    """
    temp_cols = [
        unused_column_name(pages, name)
        for name in ("host", "is_split", "wrapper", "layout", "own")
    ]
    host, is_split, wrapper, layout, layout_wrapper = temp_cols
    wrappers_df = infer_wrappers(pages) if wrappers is None else wrappers
    is_host_level = F.col("layout") == _WHOLE_HOST
    hosts = wrappers_df.filter(is_host_level).select("host", "is_split", "wrapper")
    layouts = (
        wrappers_df.filter(~is_host_level)
        .select(*_LAYOUT_KEY, "wrapper")
        .toDF(host, layout, layout_wrapper)
    )

    joined = pages.withColumn(host, host_of(sanitize_text("url")))
    joined = join_lookup(joined, hosts.toDF(host, is_split, wrapper), [host], "left")
    if not layouts.isEmpty():
        layout_hash = F.arrow_udf(_page_layouts, "string")(
            F.when(F.col(is_split), sanitize_text("html"))
        )
        joined = join_lookup(
            joined.withColumn(layout, layout_hash), layouts, [host, layout], "left"
        )
        joined = joined.withColumn(wrapper, F.coalesce(layout_wrapper, wrapper))
    text = F.arrow_udf(_extract_articles, "string")(
        sanitize_text("html"), F.col(wrapper)
    )
    return joined.withColumn(TEXT, text).drop(*temp_cols)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` per ``host`` and ``layout``, independent of input partitioning.

    Every host has a row with an empty layout. If ``is_split`` is set on that row, each of the host's
    layouts also has a row, and the host-level wrapper is only a fallback for unseen layouts.
    """
    sources = pages.select(host_of(sanitize_text("url")), sanitize_text("html")).toDF(
        "host", "html"
    )
    with scratch_scope(pages.sparkSession) as keep:
        drafts = materialize(
            sources.mapInArrow(
                _build_drafts,
                "host string, stream string, pages bigint, wrapper string",
            )
            .withColumn("place", F.xxhash64("stream"))
            .drop("stream")
        )
        wrappers = materialize(
            _align_drafts(drafts.withColumn("layout", F.lit(_WHOLE_HOST)))
        )
        if not (split_hosts := wrappers.filter("is_split").select("host")).isEmpty():
            layout = F.arrow_udf(_draft_layouts, "string")("wrapper")
            layout_drafts = materialize(
                join_lookup(drafts, split_hosts, ["host"]).withColumn("layout", layout)
            )
            wrappers = wrappers.unionByName(
                _mark_template_paths(materialize(_align_drafts(layout_drafts)))
            )
        return keep(wrappers)


def _align_drafts(drafts: DataFrame) -> DataFrame:
    """Merge drafts into one wrapper per host and layout using tree aggregation."""
    fan_in = max(FAN_IN.of(drafts.sparkSession), 2)
    num_parts = F.ceil(F.sum("pages") / fan_in).alias("parts")
    large_groups = materialize(
        drafts.groupBy(_LAYOUT_KEY).agg(num_parts).filter("parts > 1")
    )
    drafts_with_parts = join_lookup(drafts, large_groups, _LAYOUT_KEY, "left").fillna(
        {"parts": 1}
    )
    initial_cols = {"part": F.pmod("place", "parts"), "is_split": F.lit(False)}
    partial_wrappers = _align_parts(drafts_with_parts.withColumns(initial_cols))

    max_parts = large_groups.agg(F.max("parts")).first()[0] or 1
    while max_parts > 1:
        next_level_cols = {"place": F.col("part"), "part": F.expr(f"part div {fan_in}")}
        partial_wrappers = _align_parts(partial_wrappers.withColumns(next_level_cols))
        max_parts = math.ceil(max_parts / fan_in)
    return partial_wrappers.drop("part")


def _layout(wrapper: Node) -> str:
    paths = sorted({path for path, _ in slots_by_path(wrapper)})
    return hashlib.blake2b(" ".join(paths).encode(), digest_size=16).hexdigest()


def _draft_layouts(drafts: pa.Array) -> pa.Array:
    return pa.array(
        [_layout(from_json(draft.as_py())) for draft in drafts], pa.string()
    )


def _page_layouts(sources: pa.Array) -> pa.Array:
    pages = (read_page(source.as_py() or "") for source in sources)
    wrappers = (
        build_literal_wrapper(page.tokens, (Node(TEXT_TOKEN) for _ in page.texts))
        for page in pages
    )
    return pa.array(list(map(_layout, wrappers)), pa.string())


def _mark_template_paths(wrappers: DataFrame) -> DataFrame:
    """Mark each layout's template paths: those with constant text across the host, on enough pages."""

    def extract_slots(documents: pa.Array) -> pa.Array:
        fields = {
            "path": pa.string(),
            "constant": pa.int64(),
            "pages": pa.list_(pa.int64()),
        }
        wrapper_slots = (
            slots_by_path(from_json(document.as_py())) for document in documents
        )
        rows = [
            [(path, slot.constant, slot.pages) for path, slot in pairs]
            for pairs in wrapper_slots
        ]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    def mark_template(documents: pa.Array, paths: pa.Array) -> pa.Array:
        marked = (
            with_template(from_json(document.as_py()), set(layout_paths.as_py() or ()))
            for document, layout_paths in zip(documents, paths)
        )
        return pa.array(list(map(to_json, marked)), pa.string())

    slots_udf = F.arrow_udf(
        extract_slots, "array<struct<path:string,constant:bigint,pages:array<bigint>>>"
    )
    slots = materialize(wrappers.select(*_LAYOUT_KEY, F.inline(slots_udf("wrapper"))))
    is_constant = F.expr(
        "every(constant IS NOT NULL) AND min(constant) = max(constant)"
    )
    template_paths = materialize(
        slots.withColumn("page", F.explode_outer("pages"))
        .groupBy("host", "path")
        .agg(
            (is_constant & (F.count_distinct("page") >= MIN_TEMPLATE_PAGES)).alias(
                "is_template"
            )
        )
        .filter("is_template")
    )
    by_layout = join_lookup(slots, template_paths, ["host", "path"]).groupBy(
        _LAYOUT_KEY
    )
    joined = wrappers.join(
        by_layout.agg(F.collect_set("path").alias("paths")), _LAYOUT_KEY, "left"
    )
    marked = F.arrow_udf(mark_template, "string")("wrapper", "paths")
    return joined.withColumn("wrapper", marked).drop("paths")


def _build_drafts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's pages into literal wrappers by host and token stream."""
    aggregates: dict[tuple[str, str], tuple[int, list[Slot]]] = {}
    buffered_tokens = 0
    for batch in batches:
        for host, source in zip(batch["host"].to_pylist(), batch["html"]):
            page = read_page(source.as_py())
            key = (host, " ".join(page.tokens))
            slots = build_slots(page)
            num_pages, prev_slots = aggregates.get(key, (0, None))
            aggregates[key] = num_pages + 1, (
                list(map(Slot.merged, prev_slots, slots)) if num_pages else slots
            )
            buffered_tokens += 0 if num_pages else len(page.tokens) + 1
            if buffered_tokens >= _TOKENS_PER_BATCH:
                yield _to_record_batch(aggregates)
                aggregates, buffered_tokens = {}, 0
    if aggregates:
        yield _to_record_batch(aggregates)


def _to_record_batch(
    aggregates: dict[tuple[str, str], tuple[int, list[Slot]]],
) -> pa.RecordBatch:
    rows = [
        (
            host,
            stream,
            num_pages,
            to_json(build_literal_wrapper(stream.split(), _text_nodes(slots))),
        )
        for (host, stream), (num_pages, slots) in aggregates.items()
    ]
    return pa.record_batch(
        list(map(list, zip(*rows))), ["host", "stream", "pages", "wrapper"]
    )


def _text_nodes(slots: Iterable[Slot]) -> Iterator[Node]:
    return (Node(TEXT_TOKEN, slot=slot) for slot in slots)


def _align_parts(wrappers: DataFrame) -> DataFrame:
    """Merge wrappers into one per host, layout and ``part``, in ``place`` order."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        merged_rows = (
            {
                "host": host,
                "layout": layout,
                "part": part,
                **_merge_wrappers(group, layout == _WHOLE_HOST),
            }
            for (host, layout, part), group in groupby(
                rows, itemgetter(*_LAYOUT_KEY, "part")
            )
        )
        while chunk := list(islice(merged_rows, _WRAPPERS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    schema = "host string, layout string, part bigint, is_split boolean, wrapper string"
    return (
        wrappers.select(*_LAYOUT_KEY, "part", "place", "is_split", "wrapper")
        .repartition(*_LAYOUT_KEY, "part")
        .sortWithinPartitions(*_LAYOUT_KEY, "part", "place")
        .mapInArrow(align_partition, schema)
    )


def _merge_wrappers(rows: Iterable[dict], can_split: bool) -> dict:
    """Merge drafts. If ``can_split``, skip any that make the wrapper too large and set ``is_split``."""
    wrapper, is_split = build_literal_wrapper((), ()), False

    def parse_row(row: dict) -> Node:
        nonlocal is_split
        is_split |= row["is_split"]
        return from_json(row["wrapper"])

    for _, group in groupby(rows, itemgetter("place")):
        draft = reduce(generalise, map(parse_row, group))
        merged = generalise(wrapper, draft) if wrapper.children else draft
        if _is_too_large(merged):
            merged = with_repeats(merged)
            if can_split and _is_too_large(merged):
                is_split = True
                continue
        wrapper = merged
    return {"is_split": is_split, "wrapper": to_json(wrapper)}


def _is_too_large(wrapper: Node) -> bool:
    return sum(1 for _ in wrapper.walk()) > _MAX_WRAPPER_NODES


def _extract_articles(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    select_texts_cached = lru_cache(maxsize=2_048)(_select_texts_with_wrapper)
    for sources, wrappers in batches:
        encoded = wrappers.fill_null("").dictionary_encode()
        articles = []
        documents = encoded.dictionary.to_pylist()
        for source, wrapper_index in zip(sources, encoded.indices.to_pylist()):
            page = read_page(source.as_py())
            text_indices = select_texts_cached(
                documents[wrapper_index], " ".join(page.tokens)
            )
            text_indices = (
                _select_texts_without_wrapper(page)
                if text_indices is None
                else text_indices
            )
            articles.append(
                "\n".join(line for i in text_indices for line in page.texts[i])
            )
        yield pa.array(articles, pa.string())


def _select_texts_with_wrapper(document: str, stream: str) -> list[int] | None:
    """Return the article's text indices for a token stream, or None if any text has no known slot."""
    if not document:
        return None
    page = build_literal_wrapper(
        stream.split(), (Node(TEXT_TOKEN, holds=(i,)) for i in count())
    )
    aligned = generalise(from_json(document), page)
    if any(node.holds and not node.slot.seen for node in aligned.walk()):
        return None
    return find_article_texts(aligned)


def _select_texts_without_wrapper(page: Page) -> list[int]:
    text_nodes = (
        node._replace(holds=(i,))
        for i, node in enumerate(_text_nodes(build_slots(page)))
    )
    return find_article_texts(build_literal_wrapper(page.tokens, text_nodes))
