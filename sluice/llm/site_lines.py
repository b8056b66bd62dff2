"""Boilerplate lines: those that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.jaccard_join import jaccard_groups
from sluice.llm.state import settled

# Copies of each site's list of lines, so that a site with most of the pages is spread over as many keys.
SALTS = 16


def _with_site_lines(docs: DataFrame, lines: DataFrame, site: str, text: str) -> DataFrame:
    """Each row of ``docs`` with the list ``_common`` of its site's ``lines``, null where the site has none."""
    lists = (
        lines.groupBy("_site")
        .agg(F.collect_list("_line").alias("_common"))
        .withColumn("_to", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    salted = docs.withColumn("_salt", F.pmod(F.xxhash64(F.col(text)), F.lit(SALTS)).cast("int"))
    return salted.join(lists, F.col(site).eqNullSafe(F.col("_site")) & (F.col("_salt") == F.col("_to")), "left")


def _frequent(lines: DataFrame, totals: DataFrame, most_share: float, least_pages: int) -> DataFrame:
    """The ``lines`` that stand on at least ``least_pages`` pages and over ``most_share`` of their site's."""
    return (
        lines.where(F.col("_with") >= least_pages)
        .join(totals.withColumnRenamed("_site", "_of"), F.col("_site").eqNullSafe(F.col("_of")))
        .where(F.col("_with") > most_share * F.col("_pages"))
        .select("_site", "_line")
    )


def drop_site_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", most_share: float = 0.02, least_pages: int = 5
) -> DataFrame:
    """Remove lines that over ``most_share`` of their site's pages contain.

    A line is compared without outer white space; one repeated on a page counts
    once for it. Copies and near copies of a page count as one page, so a text
    that was published many times keeps its lines. Lines on fewer than
    ``least_pages`` pages stay, so small sites aren't emptied, and so do blank
    lines. Returns all rows and columns of ``docs`` with the text's other lines
    in order, and ``n_dropped_lines``. A null text stays null. Rows without a
    site form one site.

    Near copies are found as in ``jaccard_groups``, among the pages that hold a
    frequent line; of the others, those with the same longest line count as
    one. Pages of a large site are dealt over ``SALTS`` keys.
    """
    split = F.split(F.col(text), "\n")
    hashes = F.transform(split, lambda line: F.xxhash64(F.trim(line)))
    sized = F.transform(split, lambda line: F.struct(F.length(F.trim(line)).alias("chars"), F.xxhash64(F.trim(line)).alias("line")))
    longest = F.coalesce(F.array_max(sized)["line"], F.lit(0))

    pages = docs.select(F.col(site).alias("_site"), F.array_distinct(hashes).alias("_lines"), longest.alias("_longest"))
    totals = pages.groupBy("_site").agg(F.count_distinct("_longest").alias("_pages"))
    lines = pages.select("_site", F.explode("_lines").alias("_line")).where(F.col("_line") != F.xxhash64(F.lit("")))
    frequent = _frequent(lines.groupBy("_site", "_line").agg(F.count("*").alias("_with")), totals, most_share, least_pages)

    found = F.array_intersect(hashes, F.col("_common"))
    marked = settled(
        _with_site_lines(docs, frequent, site, text).select(
            F.monotonically_increasing_id().alias("_page"),
            F.col(site).alias("_site"),
            longest.alias("_longest"),
            found.alias("_found"),
            F.when(F.size(found) > 0, F.col(text)).alias("_text"),
        )
    )
    copies = jaccard_groups(marked.where("_text is not null"), "_page", "_text").select("_page", "component_id")
    counted = marked.drop("_text").join(copies, "_page", "left").withColumn("_first", F.coalesce("component_id", "_longest"))
    totals = counted.groupBy("_site").agg(F.count_distinct("_first").alias("_pages"))
    lines = counted.select("_site", "_first", F.explode("_found").alias("_line"))
    lines = lines.groupBy("_site", "_line").agg(F.count_distinct("_first").alias("_with"))
    joined = _with_site_lines(docs, _frequent(lines, totals, most_share, least_pages), site, text)

    kept = F.filter(split, lambda line: ~F.array_contains("_common", F.xxhash64(F.trim(line))))
    before, after = F.size(split), F.size("_kept")
    return (
        joined.withColumn("_kept", F.when(F.coalesce(F.size(found), F.lit(0)) > 0, kept))
        .withColumn("n_dropped_lines", F.when(F.col("_kept").isNotNull(), before - after).otherwise(0))
        .withColumn(text, F.when(F.col("_kept").isNull(), F.col(text)).otherwise(F.array_join("_kept", "\n")))
        .select(*(c for c in docs.columns if c != "n_dropped_lines"), "n_dropped_lines")
    )
