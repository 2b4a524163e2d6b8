"""Tiered name matching of labels against gazetteer areas, without all-pairs joins.

Every tier is an equi-join:

* tier 1 (equal names) joins on the name itself;
* tier 2 (either name contains the other) joins each name's substrings with the other
  side's whole names, which finds exactly the containing pairs. Only substrings as long as
  some whole name are cut, so a long label has few;
* tier 3 (token Jaccard >= threshold) uses prefix filtering: under one global token
  order, two token sets with Jaccard >= t must share a token among the first
  ``n - ceil(t * n) + 1`` tokens of each, so joining on those prefix tokens finds
  every qualifying pair and only then is the exact score computed. Rare tokens come first
  in that order, so common words such as 'lake' hardly ever pair names up.

All joins also carry the blocking keys (state, kind), so work stays proportional to
the candidates that can actually match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.text import tokens, token_jaccard


def with_parts(names: DataFrame, name: str, wholes: DataFrame, whole: str, keys: list[str]) -> DataFrame:
    """``names`` with every substring of ``name`` as ``whole``, if some name in ``wholes`` with
    the same keys is as long. A substring that occurs twice in a name gives two rows."""
    lengths = wholes.groupBy(*keys).agg(F.collect_set(F.length(whole)).alias("lengths"))
    cut = names.join(lengths, keys).select(*keys, name, F.explode("lengths").alias("n")).where(F.col("n") <= F.length(name))
    return (cut.withColumn("at", F.explode(F.sequence(F.lit(1), F.length(name) - F.col("n") + 1)))
            .select(*keys, name, F.substring(F.col(name), F.col("at"), F.col("n")).alias(whole)))


def rarest_tokens(names: DataFrame, name: str, counts: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """(keys, name, tok): the rarest tokens of each distinct name, as many as prefix filtering
    needs. ``counts`` says how many names have a token (tok, names)."""
    split = names.select(*keys, name).distinct().withColumn("toks", tokens(F.col(name)))
    one = split.select(*keys, name, F.size("toks").alias("size"), F.explode("toks").alias("tok")).join(counts, "tok")
    place = F.row_number().over(Window.partitionBy(*keys, name).orderBy("names", "tok"))
    needed = F.col("size") - F.ceil(F.lit(threshold) * F.col("size") - F.lit(1e-9)) + 1
    return one.withColumn("place", place).where(F.col("place") <= needed).select(*keys, name, "tok")


def jaccard_pairs(labels: DataFrame, candidates: DataFrame, keys: list[str],
                  threshold: float = 0.8) -> DataFrame:
    """Label/candidate pairs with token Jaccard >= threshold, with their score.

    ``labels``: keys + ``label``; ``candidates``: keys + ``base`` + any payload.
    """
    names = labels.select(*keys, F.col("label").alias("name")).union(candidates.select(*keys, "base")).distinct()
    counts = names.select(F.explode(tokens(F.col("name"))).alias("tok")).groupBy("tok").agg(F.count(F.lit(1)).alias("names"))
    pairs = (rarest_tokens(labels, "label", counts, keys, threshold)
             .join(rarest_tokens(candidates, "base", counts, keys, threshold), keys + ["tok"]).select(*keys, "label", "base").distinct())
    scored = pairs.withColumn("score", token_jaccard(F.col("label"), F.col("base"))) \
                  .where(F.col("score") >= threshold)
    return scored.join(candidates, keys + ["base"])


def containment_pairs(labels: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (keys, label, base) pairs where either string contains the other."""
    ls = labels.select(*keys, "label").distinct()
    bs = candidates.select(*keys, "base").distinct()
    base_in_label = with_parts(ls, "label", bs, "base", keys).join(bs, keys + ["base"])
    label_in_base = with_parts(bs, "base", ls, "label", keys).join(ls, keys + ["label"])
    return base_in_label.unionByName(label_in_base).distinct()


def tiered_match(labels: DataFrame, candidates: DataFrame, keys: list[str],
                 threshold: float = 0.8) -> DataFrame:
    """Best candidate per label by tier, then (tier 3) score, then candidate priority.

    ``labels``: keys + ``label_id`` columns (any) + ``label``; here ``label_id`` is the
    list of columns in ``labels`` other than keys and label.
    ``candidates``: keys + ``base`` + ``vintage_rank`` (0 is preferred) + ``rank`` (list
    order, lower is preferred) + payload columns. Empty labels and empty base names never match.
    Returns the label columns plus the chosen candidate's payload, ``tier`` and ``score``.
    """
    labels = labels.where(F.col("label") != "")
    candidates = candidates.where(F.col("base") != "")
    uniq = labels.select(*keys, "label").distinct()
    t1 = uniq.join(candidates.withColumnRenamed("base", "label"), keys + ["label"]) \
             .withColumn("base", F.col("label")).withColumn("tier", F.lit(1)).withColumn("score", F.lit(None).cast("double"))
    # nothing beats an equal name of the preferred vintage, so such labels need no other tier
    uniq = uniq.join(t1.where("vintage_rank = 0").select(*keys, "label"), keys + ["label"], "left_anti")
    t2 = containment_pairs(uniq, candidates, keys).join(candidates, keys + ["base"]) \
        .withColumn("tier", F.lit(2)).withColumn("score", F.lit(None).cast("double"))
    t3 = jaccard_pairs(uniq, candidates, keys, threshold).withColumn("tier", F.lit(3))
    cols = t3.columns
    hits = t1.select(*cols).unionByName(t2.select(*cols)).unionByName(t3)
    payload = [c for c in cols if c not in keys + ["label"]]
    order = F.struct(F.col("vintage_rank"), F.col("tier"),
                     F.coalesce(-F.col("score"), F.lit(0.0)), F.col("rank"))
    best = hits.groupBy(*keys, "label").agg(
        F.min_by(F.struct(*payload), order).alias("m"))
    best = best.select(*keys, "label", "m.*")
    return labels.join(best, keys + ["label"])
