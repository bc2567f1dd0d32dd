"""Removal of lines that many sites share, such as menus, notices and licence lines."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.groups import checkpointed
from strata.llm.simhash import simhash_duplicates
from strata.operators.joins import broadcast_if_small

# What may stand around a line without making it another one.
SPACE = " \t\r\f\v\u00a0"
# A sketch's relative standard error, and how many of them count as near the threshold.
SKETCH_ERROR = 0.1
NEAR = 4


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` hashes found on at least ``min_sites`` distinct sites.

    HyperLogLog sketches of the sites, one per line, merge as partial aggregates.  Lines whose
    estimate lies within four standard errors of the threshold are counted exactly.
    """
    spread = checkpointed(
        lines.groupBy("line")
        .agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - NEAR * SKETCH_ERROR))
    )
    sure = spread.where(F.col("sites") > min_sites * (1 + NEAR * SKETCH_ERROR)).select("line")
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR * SKETCH_ERROR)).select("line")
    counted = lines.join(broadcast_if_small(near), "line", "left_semi").select("line", "site").distinct().groupBy("line")
    return sure.unionByName(counted.agg(F.count("site").alias("n")).where(F.col("n") >= min_sites).select("line"))


def told_apart(pairs: list[tuple[int, object]], enough: int) -> bool:
    """Whether ``enough`` of the (group, site) ``pairs`` have no group and no site in common."""
    sites = defaultdict(list)
    for group, site in pairs:
        sites[group].append(site)
    taken: dict[object, int] = {}

    def placed(group: int, tried: set) -> bool:
        for site in sites[group]:
            if site not in tried:
                tried.add(site)
                if site not in taken or placed(taken[site], tried):
                    taken[site] = group
                    return True
        return False

    return sum(placed(group, set()) for group in sites) >= enough


def independent_lines(found: DataFrame, min_sites: int) -> DataFrame:
    """``line`` hashes on ``min_sites`` sites or more if each ``group`` counts on one site only.

    A group on several sites counts on the one that gives the line the most sites.  No group
    needs more than ``min_sites`` sites to choose from, and no site more groups.  With the
    pairs cut to that, a line of ``min_sites * (min_sites - 1)`` pairs or fewer is worked out,
    and one of more pairs always has enough sites.
    """
    pairs = found.where("site IS NOT NULL").select("line", "group", "site").distinct()
    for one, other in (("group", "site"), ("site", "group")):
        nth = F.row_number().over(Window.partitionBy("line", one).orderBy(other))
        pairs = pairs.withColumn("nth", nth).where(F.col("nth") <= min_sites).drop("nth")
    pairs = checkpointed(pairs)
    sizes = pairs.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites)
    most = min_sites * (min_sites - 1)
    enough = F.udf(lambda items: told_apart(items, min_sites), "boolean")
    few = (
        pairs.join(broadcast_if_small(sizes.where(F.col("n") <= most)), "line", "left_semi")
        .groupBy("line")
        .agg(F.collect_list(F.struct("group", "site")).alias("pairs"))
        .where(enough("pairs"))
    )
    return sizes.where(F.col("n") > most).select("line").unionByName(few.select("line"))


@F.pandas_udf(T.StructType().add("text", T.StringType()).add("removed", T.IntegerType()))
def _without(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    out = []
    for text, drop in zip(texts, places):
        if drop is None or text is None:
            out.append((text, 0))
            continue
        drop = set(drop)
        out.append(("\n".join(line for k, line in enumerate(text.split("\n")) if k not in drop), len(drop)))
    return pd.DataFrame(out, columns=["text", "removed"])


def remove_shared_lines(
    docs: DataFrame,
    min_sites: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """``docs`` without the lines found on at least ``min_sites`` sites, plus ``removed_lines``.

    Lines are compared without the white space around them, and blank lines stay.  Near copies
    of one text, as :func:`simhash_duplicates` finds them, count on one site together, so a
    text doesn't lose its lines because it was copied.  Shared lines go whatever part of a
    document they are; one that has no others keeps its row.

    Documents without a site keep their place but add to no line's count.  Null and empty
    texts stay as they are.  An earlier column ``removed_lines`` is replaced.
    """
    row = F.xxhash64(id_col, text_col)
    lines = (
        docs.select(row.alias("row"), F.col(site_col).alias("site"), F.posexplode(F.split(text_col, "\n")).alias("place", "text"))
        .select("row", "site", "place", F.btrim("text", F.lit(SPACE)).alias("text"))
        .where("text != ''")
        .select("row", "site", "place", F.xxhash64("text").alias("line"))
    )
    spread = checkpointed(shared_lines(lines.select("line", "site"), min_sites))
    found = checkpointed(lines.join(broadcast_if_small(spread), "line", "left_semi"))
    copies = simhash_duplicates(docs.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text")
    groups = copies.select("row", F.col("component_id").alias("group")).distinct()
    grouped = found.select("row", "line", "site").distinct().join(groups, "row")
    shared = checkpointed(independent_lines(grouped, min_sites))
    places = found.join(broadcast_if_small(shared), "line", "left_semi").groupBy("row").agg(F.collect_set("place").alias("places"))
    doc = F.col("doc")
    hit = F.col("places").isNotNull()
    # Only texts that lose lines are sent to Python.
    cleaned = _without(F.when(hit, doc[text_col]), F.col("places")).alias("cleaned")
    kept = [c for c in docs.columns if c != "removed_lines"]
    return (
        docs.select(F.struct(*kept).alias("doc"), row.alias("row"))
        .join(places, "row", "left")
        .select("doc", hit.alias("hit"), cleaned)
        .select(
            *(F.when(F.col("hit"), F.col("cleaned.text")).otherwise(doc[c]).alias(c) if c == text_col else doc[c].alias(c) for c in kept),
            F.col("cleaned.removed").alias("removed_lines"),
        )
    )
