"""Extract the main text of web pages with wrappers that are inferred per host.

Pages are first reduced to structural *patterns*: their expressions with the text removed. A host has far fewer
patterns than pages, and evidence for identical patterns is pre-aggregated before the shuffle. Patterns are then
aligned into wrappers by a tree aggregation with fewer shards at each level, which spreads a large host over many tasks.
"""

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import Batches, map_batches, split_batches
from forecourt.llm.articles import Site, observe, parse_page
from forecourt.llm.tables import deduplicate_by_key
from forecourt.llm.wrappers import Evidence, Layout, Pattern, merge_layouts
from forecourt.operators.skew import Lookup, repartition_small_scan
from forecourt.workspace import materialize_measured

HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:]*)"
SHARDS_PER_LEVEL = (1024, 32, 1)
HOST_BATCH_SIZE = 64
# Number of pages served by each replica of a host's large wrappers.
PAGES_PER_REPLICA = 1024


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1)).alias(
        "host"
    )
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
    )
    return repartition_small_scan(deduplicate_by_key(pages, "page_id", "html")).select(
        "*", host
    )


def _aggregate_patterns(pages: DataFrame) -> DataFrame:
    """Return each distinct ``pattern`` per host, with its ``pages`` count and its ``evidence`` in slot order."""

    def collect_slot_evidence(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "html"):
            totals = {}
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                pattern, texts = parse_page(html)
                page_evidence = [
                    observe([texts[text_idx] for text_idx in slot.filling])
                    for slot in pattern.slots()
                ]
                key = host, pattern.dumps(fillings=False).encode()
                totals[key] = (
                    [old + new for old, new in zip(totals[key], page_evidence)]
                    if key in totals
                    else page_evidence
                )
            rows = (
                (
                    host,
                    xxhash.xxh3_64_intdigest(serialized) >> 1,
                    slot,
                    None if slot else zlib.compress(serialized),
                    *evidence,
                )
                for (host, serialized), pattern_evidence in totals.items()
                for slot, evidence in enumerate(pattern_evidence)
            )
            yield list(zip(*rows))

    evidence_schema = ", ".join(f"{name} bigint" for name in Evidence._fields)
    slots = map_batches(
        pages,
        collect_slot_evidence,
        f"host string, share bigint, slot int, pattern binary, {evidence_schema}",
    )
    aggregates = (
        agg(name).alias(name)
        for agg, name in zip((F.sum, F.sum, F.sum, F.min, F.max), Evidence._fields)
    )
    slots = slots.groupBy("host", "share", "slot").agg(
        F.max("pattern").alias("pattern"), *aggregates
    )
    evidence = F.array_sort(F.collect_list(F.array("slot", *Evidence._fields))).alias(
        "evidence"
    )
    return slots.groupBy("host", "share").agg(
        *(F.max(name).alias(name) for name in ("pages", "pattern")), evidence
    )


def _serialize_layouts(layouts: list[Layout]) -> bytes:
    return zlib.compress(
        "\n".join(
            f"{page_count} {wrapper.dumps()}" for wrapper, page_count in layouts
        ).encode()
    )


def _deserialize_layouts(serialized: bytes) -> list[Layout]:
    lines = (line.split(b" ", 1) for line in zlib.decompress(serialized).splitlines())
    return [
        Layout(Pattern.loads(wrapper), int(page_count)) for page_count, wrapper in lines
    ]


def _row_to_layouts(row: dict) -> list[Layout]:
    """Read the layouts from a previous level's row, or build a single layout from an ``_aggregate_patterns`` row."""
    if "layouts" in row:
        return _deserialize_layouts(row["layouts"])
    pattern = Pattern.loads(zlib.decompress(row["pattern"]))
    for slot, (_, *evidence) in zip(pattern.slots(), row["evidence"]):
        slot.filling = Evidence(*evidence)
    return [Layout(pattern, row["pages"])]


def infer_wrappers(
    pages: DataFrame, max_layouts: int = 16, max_slots: int = 250
) -> DataFrame:
    """Return one row per ``host``: its count of ``pages`` with text, wrapper ``expressions`` and binary ``layouts``.

    All pages are aligned, most frequent patterns first, into at most ``max_layouts`` wrappers, which keep the evidence
    for all their slots. ``max_slots`` only affects the join strategy, never the text: a host with more slots is flagged
    ``is_large``, and its wrappers are replicated per shard instead of per page. Pages without a host are dropped.
    """

    def align_patterns(batches: Batches) -> Iterator[list]:
        rows = (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        )
        merged = []
        for (host, shard), group in groupby(rows, itemgetter("host", "share")):
            layouts = merge_layouts(
                chain.from_iterable(map(_row_to_layouts, group)), max_layouts
            )
            wrappers, counts = zip(*layouts)
            is_large = sum(len(wrapper.slots()) for wrapper in wrappers) > max_slots
            merged.append(
                (
                    host,
                    shard,
                    sum(counts),
                    list(map(str, wrappers)),
                    _serialize_layouts(layouts),
                    is_large,
                )
            )
            if len(merged) == HOST_BATCH_SIZE:
                yield list(zip(*merged))
                merged = []
        yield list(zip(*merged))

    patterns = _aggregate_patterns(
        _with_host(pages).filter("host != ''").select("host", "html")
    )
    for num_shards in SHARDS_PER_LEVEL:
        sharded = patterns.drop("expressions").withColumns(
            {"origin": F.col("share"), "share": F.col("share") % num_shards}
        )
        ordered = sharded.repartition("host", "share").sortWithinPartitions(
            "host", "share", F.desc("pages"), "origin"
        )
        schema = "host string, share bigint, pages bigint, expressions array<string>, layouts binary, is_large boolean"
        patterns = map_batches(ordered, align_patterns, schema)
    return patterns.drop("share")


def _join_small_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each page to its host's ``layouts`` (empty if there are none) and sort by host within partitions."""
    joined = Lookup(wrappers.select("host", "layouts"), ["host"]).join(
        pages, spread_by="page_id", how="left"
    )
    return joined.withColumn(
        "layouts", F.coalesce("layouts", F.lit(b""))
    ).sortWithinPartitions("host")


def _replicate_large_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Salt each host's pages into ``copies`` shards, each preceded by one row that holds the ``layouts``."""
    replicas = wrappers.select(
        "host",
        "layouts",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("share"),
    )
    salted_pages = pages.withColumn("share", F.pmod(F.xxhash64("page_id"), "copies"))
    combined = salted_pages.unionByName(replicas, allowMissingColumns=True)
    return combined.repartition("host", "share").sortWithinPartitions(
        "host", "share", F.isnull("layouts")
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the main text of ``pages`` (``page_id``, ``url``, ``html``), inferring ``wrappers`` from them if omitted.

    Returns one row per page: ``page_id``, ``url``, ``text`` and ``n_chars``. Character references are decoded,
    whitespace within a block collapses to one space, and blocks are joined with newlines; ``<br>`` ends a block. Null,
    empty and boilerplate-only pages produce empty text. A page without a URL or a wrapper is processed in isolation.
    """

    def extract_batches(batches: Batches) -> Iterator[tuple]:
        site = Site()
        load_site = lru_cache(1)(
            lambda data: Site(_deserialize_layouts(data) if data else ())
        )
        for batch in split_batches(split_batches(batches, "html"), "layouts"):
            texts = []
            for layouts, html in zip(
                batch["layouts"].to_pylist(), batch["html"].to_pylist()
            ):
                site = site if layouts is None else load_site(layouts)
                if html is not None:
                    texts.append(site.article_text(html))
            page_keys = batch.select(["page_id", "url"]).filter(
                batch["html"].is_valid()
            )
            yield *page_keys.columns, texts, list(map(len, texts))

    def extract_articles(df: DataFrame) -> DataFrame:
        return map_batches(
            df,
            extract_batches,
            "page_id bigint, url string, text string, n_chars bigint",
        )

    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    num_replicas = F.when(
        F.col("is_large"), F.ceil(F.col("pages") / PAGES_PER_REPLICA)
    ).alias("copies")
    wrappers, metrics = materialize_measured(
        wrappers.select("host", "layouts", num_replicas), large=F.count("copies")
    )
    if not metrics.get("large"):
        return extract_articles(_join_small_wrappers(_with_host(pages), wrappers))
    is_large = F.isnotnull("copies")
    large_hosts = Lookup(wrappers.filter(is_large).select("host", "copies"), ["host"])
    joined = large_hosts.join(_with_host(pages), spread_by="page_id", how="left")
    small_host_articles = extract_articles(
        _join_small_wrappers(joined.filter(~is_large), wrappers.filter(~is_large))
    )
    return small_host_articles.unionByName(
        extract_articles(
            _replicate_large_wrappers(
                joined.filter(is_large), wrappers.filter(is_large)
            )
        )
    )
