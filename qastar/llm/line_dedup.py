"""Boilerplate lines, found by how many pages of their own site carry them."""

from __future__ import annotations

from collections.abc import Callable

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qastar.operators.components import connected_components
from qastar.session import stored

#: A line on more than this share of a site's pages is boilerplate.
RATIO = 0.05
#: On fewer pages than this a line is never boilerplate, however small the site.
MIN_PAGES = 3
# Lists of so many lines and sites together fit in every task; longer ones are shuffled.
MAX_BROADCAST_LINES = 500_000
#: Near copies are found by this many keys a page. Each is made of so many of the
#: page's minimums, which are taken in ORDERS orders over a sample of its word pairs.
#: Pages that share about three quarters of their pairs are likely to share a
#: key, those with half of them are not.
KEYS = 12
MINIMUMS = 8
ORDERS = 32
SAMPLE_PAIRS = 64


def _line_key(line: Column) -> Column:
    """128 bits that stand for a line in the counts, so that its text is not shuffled."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(line, F.lit(1)).alias("b"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _copy_keys(site: Column, text: Column) -> Column:
    """KEYS hashes of a page, most of which survive the change of a few words.

    The sample holds the least hashes of the page's word pairs, so near copies
    sample nearly the same pairs. Each minimum is taken in an order of its own.
    """
    pairs = _bound(
        F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "),
        lambda words: F.zip_with(
            words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b)
        ),
    )
    least = F.slice(F.sort_array(F.array_distinct(pairs)), 1, SAMPLE_PAIRS)
    sample = F.transform(least, lambda pair: F.xxhash64(pair))

    def minimum(pairs: Column, number: int) -> Column:
        order = F.lit(xxhash.xxh64_intdigest(str(number)) - (1 << 63))
        return F.array_min(F.transform(pairs, lambda pair: pair.bitwiseXOR(order)))

    def key(minimums: Column, number: int) -> Column:
        # An odd step picks different minimums.
        picked = [(number + n * (2 * number + 1)) % ORDERS for n in range(MINIMUMS)]
        return F.xxhash64(site, F.lit(number), *(F.get(minimums, F.lit(n)) for n in picked))

    minimums = _bound(sample, lambda pairs: F.array(*(minimum(pairs, n) for n in range(ORDERS))))
    return _bound(minimums, lambda found: F.array(*(key(found, n) for n in range(KEYS))))


def _page_groups(pages: DataFrame) -> DataFrame:
    """(page, component) for the pages that are near copies of others on their site."""
    keys = pages.select("page", F.explode("keys").alias("key"))
    shared = stored(
        keys.groupBy("key").agg(F.min("page").alias("first"), F.max("page").alias("last"))
        .where(F.col("first") != F.col("last")).select("key", "first"),
        "shared-keys",
    )
    components = connected_components(keys.join(shared, "key"), "page", "first")
    return components.withColumnRenamed("node", "page")


def boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                      ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, lines): the keys of each site's boilerplate lines, for sites that have some.

    Pages of a site that are copies or near copies of each other count as one,
    so copies of a page do not turn its content into boilerplate, and a line
    counts once a page. A list holds at most the site's mean number of lines a
    page, divided by ``ratio``.
    """
    site, text = F.col("site"), F.col("text")
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    pages = stored(
        docs.select(
            F.coalesce(F.col(f"`{site_col}`").cast("string"), F.lit("")).alias("site"),
            F.col(f"`{text_col}`").alias("text"),
        )
        .where(F.length("text") > 0)
        .select(
            "site",
            F.xxhash64(site, text).alias("page"),
            F.array_distinct(F.transform(lines, _line_key)).alias("lines"),
            _copy_keys(site, text).alias("keys"),
        )
        .distinct(),
        "pages",
    )
    grouped = pages.join(_page_groups(pages), "page", "left").select(
        "site", "lines", F.coalesce("component", "page").alias("page")
    )
    totals = grouped.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    with_line = (
        grouped.select("site", F.explode("lines").alias("line"), "page")
        .distinct()
        .groupBy("site", "line")
        .agg(F.count("*").alias("with_line"))
        .where(F.col("with_line") >= min_pages)
    )
    return (
        with_line.join(totals, "site")
        .where(F.col("with_line") > ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                           ratio: float = RATIO, min_pages: int = MIN_PAGES,
                           removed_col: str | None = None) -> DataFrame:
    """The same rows and columns, with each site's boilerplate lines taken out of the texts.

    A line is boilerplate if more than ``ratio`` of its site's pages, and at
    least ``min_pages``, carry exactly it, where copies and near copies of a page
    count as one; blank lines always stay. Rows without
    a site form one site. NULL and empty texts, and empty tables, stay as they are; a text of
    boilerplate alone becomes empty. ``removed_col`` adds the number of lines
    taken out.
    """
    found = stored(boilerplate_lines(docs, site_col, text_col, ratio, min_pages), "boilerplate")
    held = found.agg(F.coalesce(F.sum(F.size("lines") + 1), F.lit(0))).first()[0]
    found = found.toDF("__site", "__lines")
    site = F.coalesce(F.col(f"`{site_col}`").cast("string"), F.lit(""))
    joined = docs.withColumn("__site", site).join(
        F.broadcast(found) if held <= MAX_BROADCAST_LINES else found, "__site", "left"
    )
    lines = F.split(F.col(f"`{text_col}`"), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("__lines", _line_key(line)))
    joined = joined.withColumn("__kept", F.when(F.col("__lines").isNotNull(), kept))
    cleaned = F.coalesce(F.array_join("__kept", "\n"), F.col(f"`{text_col}`"))
    columns = [
        cleaned.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns
    ]
    if removed_col:
        removed = F.when(F.col("__kept").isNotNull(), F.size(lines) - F.size("__kept"))
        columns.append(F.coalesce(removed, F.lit(0)).alias(removed_col))
    return joined.select(*columns)
