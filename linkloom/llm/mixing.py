"""Mix sources to target weights: whole documents, chosen so that each source's words meet its budget."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
# Documents of one source and size are ranked within so many parts, so that no rank needs all of them.
PARTS = 1024


def share_out(sizes: list[int], weights: list[float], total: float, most_repeats: float) -> list[float]:
    """Share ``total`` by weight; none gets over ``most_repeats`` times its size, the excess goes to the others."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, most_repeats * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = most_repeats * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ -= full or open_
    return targets


def fit_budget(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take so that their sizes add up to ``budget``, or come next to it.

    The same share of every size is taken first, then the largest that still
    fit, until the budget left is a few documents.  A bounded knapsack closes
    it: the sums that can be reached are the bits of a number, and each size
    adds its spare documents in groups of one, two, four and so on.
    """
    whole = sum(s * n for s, n in zip(sizes, counts))
    taken = [n * budget // whole if whole else 0 for n in counts]
    left = budget - sum(s * n for s, n in zip(sizes, taken))
    reserve = 4 * sizes[len(sizes) // 2] if sizes else 0  # room for the knapsack to fit
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        more = min(counts[i] - taken[i], max(0, left - reserve) // sizes[i])
        taken[i] += more
        left -= more * sizes[i]
    reachable, steps = 1, []
    mask = (1 << (left + 1)) - 1
    for i in range(len(sizes)):
        spare, group = min(counts[i] - taken[i], left // sizes[i]), 1
        while spare and not reachable >> left & 1:
            n = min(group, spare)
            steps.append((i, n, reachable))
            reachable |= reachable << n * sizes[i] & mask
            spare, group = spare - n, 2 * group
    at = reachable.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * sizes[i]
    return taken


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how often a mix takes each document.

    The mix holds ``total_share`` times the words of all documents.  Sources, in
    the order of their names and null last, get shares by ``weights``, which
    repeat; no source gives more than ``most_repeats`` times its words.  Returns
    ``(id, size, source_size, target, copies, taken)`` for every row: its words,
    its source's words, the source's target, how often the document is taken,
    and the words this adds.

    A source first gives all its documents as often as its target holds them
    whole.  The rest is a subset whose sizes add up to what is missing, found
    over the counts of documents by size; which documents of a size are taken
    follows a seeded hash, so reruns agree.

    Null and blank texts have size 0 and are taken as often as the source is
    given whole.  Rows that repeat an id are separate documents.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"),
    ).withColumn("part", F.pmod("draw", F.lit(PARTS)))
    by_part = rows.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    by_size = by_part.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).toPandas()
    # Strings of a source compare by code point here; the null source comes last.
    ordered = sorted(sources.itertuples(index=False), key=lambda s: (s.source is None, s.source or ""))
    sizes = [int(s.words) for s in ordered]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], total_share * sum(sizes), most_repeats)
    plan = rows.sparkSession.createDataFrame(
        [(s.source, n, float(t), min(most_repeats, int(t // n)) if n else 0) for s, n, t in zip(ordered, sizes, targets)],
        f"source {rows.schema['source'].dataType.simpleString()}, source_size long, target double, whole long",
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        budget = round(group["target"].iat[0] - group["whole"].iat[0] * group["source_size"].iat[0])
        some = group["size"] > 0
        group["extra"] = 0
        group.loc[some, "extra"] = fit_budget(group.loc[some, "size"].tolist(), group.loc[some, "n"].tolist(), budget)
        return group[["source", "size", "source_size", "target", "whole", "extra"]]

    same_source = F.col("s.source").eqNullSafe(F.col("p.source"))
    # One row for each size of document in a source, however many documents there are.
    budgets = (
        by_size.alias("s")
        .join(F.broadcast(plan).alias("p"), same_source)
        .select("s.source", "size", "n", "source_size", "target", "whole")
        .groupBy("source")
        .applyInPandas(
            fit,
            f"source {rows.schema['source'].dataType.simpleString()}, size long, source_size long, target double, whole long, extra long",
        )
    )
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = by_part.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    shares = (
        parts.alias("a")
        .join(budgets.alias("b"), (F.col("a.size") == F.col("b.size")) & F.col("a.source").eqNullSafe(F.col("b.source")))
        .select("a.source", "a.size", "part", "source_size", "target", "whole", (F.col("extra") - F.col("before")).alias("first"))
    )
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "id")))
    copies = F.col("whole") + (F.col("rank") <= F.col("first")).cast("long")
    return (
        ranked.alias("r")
        .join(
            shares.alias("s"),
            (F.col("r.size") == F.col("s.size")) & (F.col("r.part") == F.col("s.part")) & F.col("r.source").eqNullSafe(F.col("s.source")),
        )
        .select(
            F.col("id").alias(id_col),
            F.col("r.size").alias("size"),
            "source_size",
            "target",
            copies.alias("copies"),
            (F.col("r.size") * copies).alias("taken"),
        )
    )
