"""Removal of lines that many pages of the same site share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.staging import Stage

# Keys of frequent lines are sent to every executor up to this size (8 bytes a key);
# a larger table is joined by shuffling instead.
BROADCAST_BYTES = 32 << 20


def _different_texts(pages: DataFrame, site: str) -> DataFrame:
    """site and lines of each different text of a site, however often the site has it.

    A line is described by its key, the keys of its first and last three words, and its length.
    """
    trimmed = F.transform(F.split("text", "\n"), lambda line: F.trim(line))
    lines = F.transform(F.array_distinct(F.filter(trimmed, lambda line: line != "")), lambda line: F.struct(
        F.xxhash64(line).alias("key"), F.xxhash64(F.substring_index(line, " ", 3)).alias("head"),
        F.xxhash64(F.substring_index(line, " ", -3)).alias("tail"), F.length(line).alias("size")))
    return (pages.where(F.col(site).isNotNull() & F.col("text").isNotNull())
            .select(F.col(site).alias("site"), F.xxhash64("text").alias("text_key"), lines.alias("lines"))
            .dropDuplicates(["site", "text_key"]).drop("text_key"))


def _shared_lines(texts: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """site and line of the lines on at least ``ratio`` of a site's texts and on enough of them."""
    totals = texts.groupBy("site").agg(F.count("*").alias("n_total"))
    enough = F.least(F.lit(min_pages), F.greatest(F.lit(2), F.col("n_total") / 2))
    return (texts.select("site", F.explode("lines").alias("line")).groupBy("site", "line")
            .agg(F.count("*").alias("n_pages")).where("n_pages >= 2")
            .join(totals, "site").where((F.col("n_pages") / F.col("n_total") >= ratio) & (F.col("n_pages") >= enough)))


def _if_small(found: DataFrame, keys: str) -> DataFrame:
    """The sites' arrays of keys, marked for broadcasting if they fit the bound."""
    count = found.agg(F.sum(F.size(keys) + 8)).first()[0] or 0
    return F.broadcast(found) if 8 * count <= BROADCAST_BYTES else found


def site_boilerplate(pages: DataFrame, *, site: str = "source", ratio: float = 0.01, min_pages: int = 3) -> DataFrame:
    """Lines found on at least ``ratio`` of a site's pages and on at least ``min_pages`` of them.

    On sites with fewer than twice ``min_pages`` pages, half of the pages are enough, but
    no fewer than two.  Lines of one text only lie far below a hundredth of all but small
    sites, while menus, adverts and footers of a site's sections lie above it.

    Returns one row per site that has such lines: site and line_keys, an array of
    64-bit keys of the trimmed lines.  A site has fewer than (mean distinct lines a
    page / ratio) of them, whatever its size.  Blank lines never count.

    Copies don't make a line boilerplate.  A text counts once per site, and a page counts
    only if a fifth of its text is its own: lines that aren't shared, nor altered forms
    of shared ones, which still begin or end with the same three words.
    """
    stage = Stage(pages.sparkSession, "site-lines")
    texts = stage.write("texts", _different_texts(pages, site))
    # Half the ratio also finds lines whose share is lowered by near copies, up to half of the site.
    shared = stage.write("shared", _shared_lines(texts, ratio / 2, min_pages).groupBy("site").agg(
        F.collect_set("line.key").alias("keys"),
        F.array_distinct(F.concat(F.collect_set("line.head"), F.collect_set("line.tail"))).alias("ends")))
    length = lambda lines: F.aggregate(lines, F.lit(0), lambda total, line: total + line["size"])
    own = F.filter("lines", lambda line: ~F.array_contains("ends", line["head"]) & ~F.array_contains("ends", line["tail"]))
    different = (texts.join(_if_small(shared, "ends"), "site").where(5 * length(own) >= length(F.col("lines")))
                 .where(F.size("lines") > 0)
                 .select("site", F.filter("lines", lambda line: F.array_contains("keys", line["key"])).alias("lines")))
    return _shared_lines(different, ratio, min_pages).groupBy("site").agg(F.collect_set("line.key").alias("line_keys"))


def drop_site_boilerplate(pages: DataFrame, *, site: str = "source", ratio: float = 0.01,
                          min_pages: int = 3) -> DataFrame:
    """Pages with their site's boilerplate lines taken out of ``text``; all rows and other columns stay.

    Adds n_lines and n_dropped_lines, in place of columns with these names.  Lines are compared without the blanks around
    them; kept lines are unchanged and in order.  A null text stays null with no
    lines.  Pages without a site have no page total to compare with and stay as they
    are.  Copies of a page lose the lines that its site's other pages share, not their own.
    """
    stage = Stage(pages.sparkSession, "lines")
    found = stage.write("boilerplate", site_boilerplate(pages, site=site, ratio=ratio, min_pages=min_pages))
    # Names that no column of the pages has.
    mark = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in pages.columns))
    own_site, line_keys, rest = f"{mark}site", f"{mark}line_keys", f"{mark}kept"
    found = _if_small(found, "line_keys").withColumnsRenamed({"site": own_site, "line_keys": line_keys})
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(line_keys, F.xxhash64(F.trim(line))))
    joined = (pages.join(found, pages[site] == F.col(own_site), "left")
              .withColumn(rest, F.when(F.col(line_keys).isNotNull(), kept).otherwise(lines)))
    return (joined.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)))
            .withColumn("n_dropped_lines",
                        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size(rest)))
            .withColumn("text", F.when(F.col("n_dropped_lines") > 0, F.array_join(rest, "\n"))
                        .otherwise(F.col("text")))
            .drop(own_site, line_keys, rest))
