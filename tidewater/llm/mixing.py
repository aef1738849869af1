"""Mixing documents to target weights along a tree of domain, language and source.

A budget of tokens flows down the tree by the weights of its nodes. A node that has too
few tokens passes the shortage to its siblings; only what they cannot take either goes
to the siblings of the parent. Each leaf then reads its documents in a seeded order,
epoch after epoch, until its budget is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewater.llm.common import prepare, read, small_side

# Parts of a leaf's seeded order whose tokens are summed up before any row is placed.
PARTS = 1 << 14

# Leaves of the tree are broadcast up to this number.
BROADCAST_LEAVES = 500_000

# Shares of the kinds of documents, and of languages within each kind. What has no
# entry weighs 0.1.
WEIGHTS = {"note": 0.2, "article": 0.5, "book": 0.3,
           **{f"{kind}/{lang}": weight for kind in ("note", "article", "book")
              for lang, weight in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))}}


def tokens(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")), F.lit(0))


def text_kind(text: Column) -> Column:
    """Domain of a text by its length: note, article or book."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 2_000, "note").when(size < 20_000, "article").otherwise("book")


def fill(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Share ``amount`` of each parent among its children by ``weight``, none above its
    ``capacity``: the column amount becomes that of the child."""
    order = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "name")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # Tokens per weight if this child and all later ones have room enough.
    level = (F.col("amount") - before) / after
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (nodes.withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("level") * F.col("weight") < F.col("capacity"),
                                                F.col("level")), ignorenulls=True).over(whole))
            .withColumn("amount", F.coalesce(F.least("capacity", F.col("level") * F.col("weight")),
                                             "capacity"))
            .drop("level"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float],
                 total: float | None, max_epochs: int, default: float = 0.1) -> DataFrame:
    """Tokens that each leaf of the tree contributes. ``leaves``: the level columns and
    ``size`` in tokens; ``weights`` by path, such as ``book/en``."""
    known = F.create_map(*(F.lit(x) for path in weights.items() for x in path)) if weights else None
    budget = None
    for depth in range(1, len(levels) + 1):
        here, parents = list(levels[:depth]), list(levels[:depth - 1])
        path = F.concat_ws("/", *here)
        weight = F.coalesce(F.try_element_at(known, path), F.lit(default)) if weights else F.lit(1.0)
        nodes = (leaves.groupBy(*here).agg((F.sum("size") * max_epochs).cast("double")
                                           .alias("capacity"))
                 .withColumn("weight", weight).withColumn("name", F.col(here[-1])))
        if budget is None:
            every = F.sum("capacity").over(Window.partitionBy(F.lit(1)))
            nodes = nodes.withColumn("amount", every / max_epochs if total is None
                                     else F.lit(float(total)))
        else:
            nodes = nodes.join(budget, parents)
        budget = fill(nodes, parents or [F.lit(1)]).select(*here, "amount")
    return budget.join(leaves, list(levels))


def mix(docs: DataFrame, domain: Column, weights: Mapping[str, float] = WEIGHTS,
        total: float | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """The documents of a mixture of ``total`` tokens (by default as many as ``docs`` has).

    ``docs`` has doc_id, text, lang and source; ``domain`` is a column expression over it.
    A document is read at most ``max_epochs`` times. Each leaf's last epoch ends with the
    document that uses up its budget. Nulls in domain, lang and source form a node of
    their own, texts without words are left out, and repeated rows count as often as they
    stand there.

    Returns the columns of ``docs`` with epoch (from 1), domain and n_tokens, one row for
    each time that a document is read; input columns of these names are replaced.
    """
    prepare(docs.sparkSession)
    own = [F.col(c) for c in docs.columns if c not in ("domain", "epoch", "n_tokens")]
    levels = ["mix_domain", "mix_lang", "mix_source"]
    keyed = docs.select(
        *own, *(F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in zip(
            levels, (domain, F.col("lang"), F.col("source")))), tokens(F.col("text")).alias("mix_size")
    ).where("mix_size > 0")
    sizes = keyed.select(*levels, "doc_id", "mix_size").checkpoint()
    leaves = leaf_budgets(sizes.groupBy(*levels).agg(F.sum("mix_size").alias("size")),
                          levels, weights, total, max_epochs)
    leaves = small_side(leaves.select(
        *levels, F.floor(F.col("amount") / F.col("size") + 1e-9).alias("full"),
        (F.col("amount") - F.floor(F.col("amount") / F.col("size") + 1e-9) * F.col("size"))
        .alias("rest")), BROADCAST_LEAVES)
    place = F.xxhash64("doc_id", "full", F.lit(seed))
    part = F.pmod(F.shiftright(place, 20), F.lit(PARTS))

    # The part of the last epoch's order in which a leaf's budget ends.
    in_order = Window.partitionBy(*levels).orderBy("part")
    ends = (sizes.join(leaves, levels).withColumn("part", part)
            .groupBy(*levels, "part").agg(F.sum("mix_size").alias("size"), F.first("rest").alias("rest"))
            .withColumn("before", F.sum("size").over(in_order) - F.col("size"))
            .where("before < rest").groupBy(*levels)
            .agg(F.max("part").alias("last_part"), F.max("before").alias("before")))
    ends = small_side(leaves.join(ends, levels, "left"), BROADCAST_LEAVES)

    placed = keyed.join(ends, levels).withColumn("part", part)
    inside = placed.where("last_part is null or part != last_part").withColumn(
        "times", F.col("full") + F.coalesce(F.col("part") < F.col("last_part"), F.lit(False)).cast("int"))
    row = Window.partitionBy(*levels).orderBy(place, "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    edge = placed.where("part = last_part").withColumn("times", F.col("full") + (
        F.col("before") + F.coalesce(F.sum("mix_size").over(row), F.lit(0)) < F.col("rest")).cast("int"))
    return (inside.unionByName(edge).where("times > 0")
            .select(*own, F.col("mix_domain").alias("domain"), F.col("mix_size").alias("n_tokens"),
                    F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("epoch")))


def document_domain_mix(docs: DataFrame) -> DataFrame:
    """The mixture of ``docs`` by kind of text, language and source."""
    return mix(docs, text_kind(F.col("text")))


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of the mixture over the whole table, without their texts."""
    return document_domain_mix(read(spark, tables, "documents")).select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch")
