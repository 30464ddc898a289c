"""Remove boilerplate lines that repeat across a site's pages, such as menus and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.expressions import let
from matchlytics.operators.skew import broadcast_if_small, lookup
from matchlytics.sources.scratch import materialize

_WHITESPACE_CHARS = " \t\r\f\v"


def drop_boilerplate(
    documents: DataFrame,
    site: str | Column = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Return all documents with per-``site`` boilerplate lines removed from ``text``.

    A line is boilerplate if it appears on more than ``max_ratio`` of its site's pages and on at
    least ``min_pages`` pages. Text is split on line feeds, and lines are compared after trimming
    ASCII whitespace. Blank lines are never removed. Remaining lines keep their order and content.

    Every row counts as a page, including duplicates and rows without text. Null sites are grouped
    together. Null text stays null, and text that is entirely boilerplate becomes an empty string.
    Adds or overwrites the ``lines_dropped`` column and preserves all other columns.
    """
    site = F.col(site) if isinstance(site, str) else site
    text = F.col("text").cast("string")
    pages = documents.select(
        F.struct("*").alias("row"),
        site.alias("site"),
        F.xxhash64("doc_id", text).alias("page"),
        F.transform(F.split(text, "\n"), _hash_line).alias("lines"),
    )
    boilerplate = _find_boilerplate_lines(
        materialize(pages.drop("row")), max_ratio, min_pages
    )
    joined = lookup(pages.drop("lines"), boilerplate, ["site", "page"], "left")

    def join_retained_lines(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), "drop"
        )
        return F.array_join(F.transform(positions, lambda pos: lines[pos]), "\n")

    text = F.col("row.text").cast("string")
    cleaned = F.when(F.col("drop").isNull(), text).otherwise(
        let(F.split(text, "\n"), join_retained_lines)
    )
    num_dropped = F.coalesce(F.array_size("drop"), F.lit(0))
    row = (
        F.col("row").withField("text", cleaned).withField("lines_dropped", num_dropped)
    )
    return joined.select(row.alias("row")).select("row.*")


def _hash_line(line: Column) -> Column:
    """Return a 64-bit hash of the trimmed line, or null if the line is blank."""
    trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Collect boilerplate line positions into ``drop`` for each affected ``site`` and ``page``."""
    lines = pages.select("site", "page", F.posexplode("lines").alias("place", "line"))
    deduped = pages.select(
        "site", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
    )
    page_counts = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    repeated = (
        deduped.groupBy("site", "line").count().filter(F.col("count") >= min_pages)
    )
    frequent = lookup(repeated, page_counts, ["site"]).filter(
        F.col("count") / F.col("site_pages") > max_ratio
    )
    boilerplate = broadcast_if_small(materialize(frequent.select("site", "line")))
    matched = lookup(
        lines.filter("line IS NOT NULL"), boilerplate, ["site", "line"], "left_semi"
    )
    return matched.groupBy("site", "page").agg(F.collect_set("place").alias("drop"))
