"""Mixing document sources to target weights by iterative proportional fitting.

Tokens are counted for each combination of the given columns (source, language,
topic). The combinations' weights are then scaled to each column's target
shares in turn until all of them hold at once, and each document is sampled
with the probability that its combination needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

# Share of all tokens that the mixture keeps.
SIZE = 0.5
# Targets are the present shares raised to this power, which lifts rare values.
EVENNESS = 0.8
# Each round scales to every column's targets this often; the fit ends once a
# round moves less than the tolerance, as a share of all tokens, or after the
# last round where targets contradict each other.
SWEEPS, ROUNDS = 3, 6
TOLERANCE = 1e-3

# A text's topic is the first of these whose mark it holds, else prose.
TOPIC_MARKS = {"tables": " | ", "contacts": "@", "code": "= \""}


def topic_of(text: Column) -> Column:
    marks = [F.when(text.contains(mark), topic) for topic, mark in TOPIC_MARKS.items()]
    return F.coalesce(*marks, F.lit("prose"))


def token_count(text: Column) -> Column:
    """Words of a text, counted by the blanks and line ends between them; 0 for null and empty texts."""
    gaps = 2 * F.length(text) - F.length(F.replace(text, F.lit(" "))) - F.length(F.replace(text, F.lit("\n")))
    return F.coalesce(F.when(F.length(text) > 0, gaps + 1), F.lit(0)).cast("long")


def target_shares(cells: DataFrame, column: str, evenness: float = EVENNESS) -> DataFrame:
    """``value`` and ``share`` of one column: its present token shares, evened out."""
    raised = cells.groupBy(F.col(column).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(evenness)).alias("raised"))
    return raised.crossJoin(raised.agg(F.sum("raised").alias("total"))).select(
        "value", (F.col("raised") / F.col("total")).alias("share"))


def fitted_rates(docs: DataFrame, columns: list[str], targets: dict[str, DataFrame] | None = None,
                 size: float = SIZE) -> DataFrame:
    """Sampling probability of each combination of ``columns``.

    ``docs`` has those columns and ``tokens``. ``targets`` may give a table of
    ``value`` and ``share`` for a column; a value without a target gets none of
    the mixture. No combination can give more tokens than it has: where targets
    ask for more, it is used whole and the others make up for it.
    """
    cells = stored(docs.groupBy(*columns).agg(F.sum("tokens").cast("double").alias("tokens")).where("tokens > 0"))
    total = (cells.agg(F.sum("tokens")).first()[0] or 0.0) * size
    for n, column in enumerate(columns):
        goal = (targets or {}).get(column, target_shares(cells, column)).select(
            F.col("value").alias(f"_value{n}"), (F.col("share") * total).alias(f"_goal{n}"))
        cells = cells.join(goal, cells[column].eqNullSafe(goal[f"_value{n}"]), "left").drop(f"_value{n}")
    goals = [f"_goal{n}" for n in range(len(columns))]
    weights = cells.fillna(0.0, goals).withColumn("weight", F.col("tokens") * size)
    for _ in range(ROUNDS):
        weights = weights.withColumn("before", F.col("weight"))
        for _ in range(SWEEPS):
            for column, goal in zip(columns, goals, strict=True):
                now = F.sum("weight").over(Window.partitionBy(column))
                scaled = F.when(now > 0, F.col("weight") * F.col(goal) / now).otherwise(0.0)
                weights = weights.withColumn("weight", F.least("tokens", scaled))
        weights = stored(weights)
        moved = weights.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0]
        if moved is None or moved <= TOLERANCE * total:
            break
    return weights.select(*columns, (F.col("weight") / F.col("tokens")).alias("probability"))


def mix_documents(docs: DataFrame, columns: list[str], targets: dict[str, DataFrame] | None = None,
                  size: float = SIZE, seed: int = 0) -> DataFrame:
    """Sample documents so that their tokens follow the target shares of all ``columns``.

    Returns the sampled rows with all their columns and ``probability``, which
    replaces a column of that name. A null value is a value of its own. Null
    and empty texts have no tokens and are left out. A row's fate hangs on a
    hash of its ``doc_id`` (of its text where that is null), so repeated rows
    stay or go together and a rerun gives the same sample.
    """
    docs = docs.drop("probability")
    # Helper columns take a name that no column of the documents begins with.
    own = "_"
    while any(c.startswith(own) for c in docs.columns):
        own += "_"
    counted = docs.withColumn(f"{own}tokens", token_count(F.col("text")))
    rates = fitted_rates(counted.select(*columns, F.col(f"{own}tokens").alias("tokens")), columns, targets, size)
    rates = rates.select(*[F.col(c).alias(f"{own}value{n}") for n, c in enumerate(columns)], "probability")
    same = reduce(lambda a, b: a & b, (counted[c].eqNullSafe(rates[f"{own}value{n}"]) for n, c in enumerate(columns)))
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")), F.lit(seed))
    chance = F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))
    return (counted.where(F.col(f"{own}tokens") > 0).join(rates, same).where(chance < F.col("probability"))
            .select(*docs.columns, "probability"))
