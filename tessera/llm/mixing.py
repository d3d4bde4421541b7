"""Sample a corpus so that its mix of sources, languages and topics meets target weights.

Documents fall into cells of source, language and topic.  Iterative proportional
fitting rakes the cells' token weights: in turn, each dimension's sums are
scaled to their targets, until all agree.  A document is then kept with a
probability in proportion to how much its cell's weight rose, where the largest
is 1, so the sample is the largest one whose expected tokens meet the targets.
Cells that rose most but make up only a hundredth of the weight do not set that
scale: they are kept whole and stay somewhat below their targets.

Edge cases: null sources and languages are values of their own (``(none)``);
null and empty texts weigh one token; a value without a stated target gets a
tempered share of what is left; rows that repeat share one decision; an empty
table gives no rows.  All work is DataFrame operations.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored

DIMENSIONS = ("source", "lang", "topic")
#: The first pattern found anywhere in a text names its topic; other texts are prose.
TOPICS = {
    "legal": r"(?i)\b(?:licen[cs]ed?|copyright|warrant(?:y|ies))\b",
    "contact": r"[\w.]+@\w+\.\w|\(\d{3}\) \d{3}",
    "table": r"\|[^|\n]*\|",
    "symbols": r"[#$%&*]{3}",
}


def topic_of(text: str = "text", topics: Mapping[str, str] = TOPICS) -> Column:
    return F.coalesce(*(F.when(F.col(text).rlike(pattern), F.lit(name)) for name, pattern in topics.items()), F.lit("prose"))


def cell_columns(docs: DataFrame) -> DataFrame:
    """Add each document's cell as ``_source, _lang, _topic``."""
    return docs.withColumns({
        "_source": F.coalesce("source", F.lit("(none)")), "_lang": F.coalesce("lang", F.lit("(none)")), "_topic": topic_of()})


def with_targets(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], power: float) -> DataFrame:
    """Add the share that each of a cell's values should have, as ``<dimension>_target``."""
    for name in DIMENSIONS:
        stated = dict(targets.get(name, {}))
        rest = max(0.0, 1.0 - sum(stated.values()))
        sums = cells.groupBy(f"_{name}").agg(F.sum("tokens").alias("m"))
        own = F.coalesce(*(F.when(F.col(f"_{name}") == value, F.lit(float(share))) for value, share in stated.items()), F.lit(None).cast("double"))
        free = F.when(own.isNull(), F.pow("m", F.lit(power)))
        everything = Window.partitionBy(F.lit(0))  # one row for each value of the dimension
        share = F.coalesce(own, free / F.sum(free).over(everything) * (rest if stated else 1.0))
        sums = sums.withColumn("t", share).select(f"_{name}", (F.col("t") / F.sum("t").over(everything)).alias(f"{name}_target"))
        cells = cells.join(sums, f"_{name}")
    return cells


def rake(cells: DataFrame, tolerance: float = 1e-3, sweeps: int = 3, rounds: int = 12) -> DataFrame:
    """Add ``weight``: the cells' tokens scaled until every dimension's sums meet their targets.

    After each ``sweeps`` sweeps the cells are stored and the largest relative
    gap is read; ``rounds`` bounds the work where targets contradict each other, and a
    warning then tells how far the sums stay from them.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(rounds):
        for _ in range(sweeps):
            for name in DIMENSIONS:
                total = F.sum("weight").over(Window.partitionBy(f"_{name}"))
                cells = cells.withColumn("weight", F.col("weight") * F.col(f"{name}_target") / total)
        cells = stored(cells, "raked")
        gaps = [cells.groupBy(f"_{name}").agg(F.abs(F.sum("weight") / F.first(f"{name}_target") - 1).alias("gap")) for name in DIMENSIONS[:-1]]
        gap = gaps[0].select("gap").unionAll(gaps[1].select("gap")).agg(F.max("gap")).first()[0]
        if gap is None or gap <= tolerance:
            return cells
    warnings.warn(f"the targets contradict each other: sums stay up to {gap:.1%} away from them", stacklevel=2)
    return cells


def keep_probabilities(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
                       power: float = 0.95, slack: float = 0.01) -> DataFrame:
    """Each cell's keep probability, ``_source, _lang, _topic, keep_probability, reached``.

    ``targets`` states shares of tokens by dimension and value.  Values that it
    leaves out get shares in proportion to their present tokens to the power
    ``power``, so below 1 small values gain.  Cells with up to a share ``slack``
    of the weight may be too small for their targets; ``reached`` is the part of
    its target that a cell gets.
    """
    words = F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)), F.lit(1))
    cells = cell_columns(docs).groupBy("_source", "_lang", "_topic").agg(F.sum(words).alias("tokens"))
    raked = rake(with_targets(stored(cells, "cells"), targets or {}, power))
    rise = F.col("weight") / F.col("tokens")
    most = raked.agg(F.percentile(rise, 1 - slack, F.round(F.col("weight") * 1e9).cast("long"))).first()[0] or 1.0
    return raked.select("_source", "_lang", "_topic", F.least(rise / most, F.lit(1.0)).alias("keep_probability"),
                        F.least(most / rise, F.lit(1.0)).alias("reached"))


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, power: float = 0.95,
        seed: int = 5) -> DataFrame:
    """Add ``topic``, ``keep_probability``, ``reached`` and ``kept`` to ``docs``; columns of these names are replaced."""
    docs = docs.drop("topic", "keep_probability", "reached", "kept")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.length("text")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    # The cells were stored, so Spark knows their size and broadcasts them only while they are few.
    return (
        cell_columns(docs).join(keep_probabilities(docs, targets, power), ["_source", "_lang", "_topic"])
        .withColumn("kept", draw < F.col("keep_probability"))
        .withColumnRenamed("_topic", "topic").drop("_source", "_lang")
    )


def sample(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, power: float = 0.95, seed: int = 5) -> DataFrame:
    """The documents that ``mix`` keeps, with their own columns as they were, whatever their names."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("row"))
    return mix(rows, targets, power, seed).where("kept").select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a sample with evened-out sources, languages and topics keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix(docs).select("doc_id", "source", "lang", "topic", "keep_probability", "reached", "kept")
