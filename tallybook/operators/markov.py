"""Markov chains estimated from state transition counts.

A chain is a DataFrame of ``source``, ``target`` and ``moves`` (the transition count) that is cheap
to scan. States are taken from ``target``, so a state with no incoming transitions needs a row with
0 ``moves``, whose source is ignored. Each step of the chain is a join followed by a sum.
"""

from collections.abc import Callable
from contextlib import closing
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.operators.lookups import join_lookup
from tallybook.operators.skew import get_block_rows, get_shuffle_partitions
from tallybook.sources.scratch import release_staged_table, stage

# Truncate lineage after this many steps to bound planning time and recomputation after a failure.
_STEPS_PER_STAGE = 6
_WEIGHTS = [f"_weight_{step}" for step in range(_STEPS_PER_STAGE + 1)]

# Join keys between a state's weight and its outgoing edges.
_SENDER = ["source", "part"]

# Extrapolation is faster but may not converge, so use plain iteration after this many stages.
_EXTRAPOLATED_STAGES = 20


def long_run_shares(
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    max_stages: int = 200,
) -> DataFrame:
    """Return each ``state`` with its ``share`` of the stationary distribution (PageRank).

    The random walk follows a transition with probability ``damping``. Otherwise, or if there is
    none, it jumps to a random state. Every share has a relative error of at most ``tolerance``.

    The shares are proportional to the solution of ``weight = 1 + damping * inflow(weight)``. If a
    step changes every weight by at most ``e``, then every weight's relative error is at most
    ``e``. Normalizing can double that error, which gives the convergence criterion.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    with closing(_Chain(transitions, stuck_stay=False)) as chain:
        weights = history = chain.states.withColumn("weight", F.lit(1 / (1 - damping)))
        for stage_index in range(max_stages):
            previous, history = history, chain.walk(
                weights, lambda inflow: 1 + damping * inflow
            )
            release_staged_table(previous)
            if stage_index < _EXTRAPOLATED_STAGES:
                weight, residual = _extrapolate(history)
            else:
                weight, residual = F.col(_WEIGHTS[-1]), _step_deltas()[-1]
            max_residual, total = history.agg(
                F.max(F.abs(residual)), F.sum(weight)
            ).first()
            if max_residual is None or max_residual <= tolerance / (2 + tolerance):
                return history.select("state", (weight / total).alias("share"))
            weights = history.withColumn("weight", weight)
    raise RuntimeError(
        f"The shares did not settle in {max_stages * _STEPS_PER_STAGE} steps"
    )


def project(transitions: DataFrame, start: DataFrame, steps: int) -> DataFrame:
    """Return the expected ``weight`` of each ``state`` after each ``step`` from 1 to ``steps``.

    ``start`` holds the initial ``weight`` of a subset of states, one row per state. A state with no
    outgoing transitions, including one missing from the chain, is absorbing, so the total weight
    is conserved.
    """
    if steps < 1:
        raise ValueError(f"steps must be positive, not {steps}")
    initial_states = start.selectExpr(
        "state AS source", "state AS target", "0 AS moves"
    )
    results = []
    with closing(
        _Chain(transitions.unionByName(initial_states), stuck_stay=True)
    ) as chain:
        weights = chain.states.join(chain.for_join(start), "state", "left").fillna(
            {"weight": 0}
        )
        for step_offset in range(0, steps, _STEPS_PER_STAGE):
            history = chain.walk(weights, lambda inflow: inflow)
            weights = history.withColumn("weight", F.col(_WEIGHTS[-1]))
            step_weights = F.posexplode(F.array(*_WEIGHTS[1:])).alias("step", "weight")
            by_step = history.select("state", step_weights)
            results.append(by_step.withColumn("step", F.col("step") + step_offset + 1))
    return reduce(DataFrame.union, results).filter(F.col("step") <= steps)


class _Chain:
    """A Markov chain stored as a partitioned edge list for iteration.

    Each transition becomes an edge with a probability. Each state also gets a self-loop, which
    keeps it in the result and carries its earlier weights forward. The self-loop has probability
    0, or 1 if ``stuck_stay`` is set and the state has no outgoing transitions. The edges of a
    high-degree state are salted into ``parts`` so that different tasks process them.

    The edges are partitioned once and cached until :meth:`close`, so a step shuffles only weights.
    A lost partition is recomputed from the staged copy.

    Edges compress so well that Spark would treat a million of them as a small table and broadcast
    it at every step. A merge join hint prevents this when there are more than fit in one task.
    """

    def __init__(self, transitions: DataFrame, stuck_stay: bool):
        observed = transitions.filter(F.col("moves") > 0)
        rows_per_task = get_block_rows(transitions.sparkSession)
        num_salts = F.floor(F.count("moves") / rows_per_task) + 1
        sources = stage(
            observed.select("source", "moves")
            .union(transitions.select("target", F.lit(None)))
            .groupBy("source")
            .agg(F.sum("moves").alias("leaving"), num_salts.alias("parts"))
        )
        outgoing_edges = join_lookup(observed, sources, "source").select(
            "source",
            "target",
            F.pmod(F.xxhash64("target"), "parts").alias("part"),
            (F.col("moves") / F.col("leaving")).alias("chance"),
        )
        self_loops = sources.select(
            "source",
            F.col("source").alias("target"),
            F.lit(0).alias("part"),
            (F.col("leaving").isNull() & F.lit(stuck_stay))
            .cast("double")
            .alias("chance"),
            F.col("parts").alias("home_parts"),
        )
        self.states = sources.select(F.col("source").alias("state"), "parts")
        edges = stage(outgoing_edges.unionByName(self_loops, allowMissingColumns=True))
        num_partitions = min(
            edges.count() // rows_per_task + 1,
            get_shuffle_partitions(transitions.sparkSession),
        )
        self._links = (
            edges.repartition(num_partitions, *_SENDER)
            .sortWithinPartitions(*_SENDER)
            .persist()
        )
        # The count materializes the cache; only then does Spark know its partitioning and ordering.
        self._is_large = self._links.count() > rows_per_task
        self._staged = sources, edges

    def close(self) -> None:
        """Release the cached edges and staged tables. Results of :meth:`walk` remain readable."""
        self._links.unpersist()
        for table in self._staged:
            release_staged_table(table)

    def for_join(self, weights: DataFrame) -> DataFrame:
        """Add a merge join hint if the chain is large, so that neither side is broadcast."""
        return weights.hint("merge") if self._is_large else weights

    def walk(self, weights: DataFrame, update: Callable[[Column], Column]) -> DataFrame:
        """Run one stage and return each state's ``parts`` and weight before and after every step.

        ``weights`` has the columns of ``states`` plus ``weight``. ``update`` maps a state's total
        incoming weight in a step to its new weight.
        """
        is_self_loop = F.col("home_parts").isNotNull()
        salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        carry_aggs = [F.max("home_parts").alias("parts")]
        history = weights.select(
            "state", "parts", F.col("weight").cast("double").alias(_WEIGHTS[0])
        )
        for prev_col, next_col in pairwise(_WEIGHTS):
            carry_aggs.append(
                F.max(F.when(is_self_loop, F.col(prev_col))).alias(prev_col)
            )
            salted_weights = history.select("*", salt).withColumnRenamed(
                "state", "source"
            )
            history = (
                self._links.join(self.for_join(salted_weights), _SENDER)
                .groupBy(F.col("target").alias("state"))
                .agg(
                    *carry_aggs,
                    update(F.sum(F.col(prev_col) * F.col("chance"))).alias(next_col),
                )
            )
        return stage(history)


def _step_deltas() -> list[Column]:
    return [
        F.col(next_col) - F.col(prev_col) for prev_col, next_col in pairwise(_WEIGHTS)
    ]


def _extrapolate(history: DataFrame) -> tuple[Column, Column]:
    """Combine a stage's steps to minimize the residual, and return that weight and residual.

    This is reduced rank extrapolation; see A. Sidi, "Vector extrapolation methods with
    applications to solution of large systems of equations and to PageRank computations" (2008).
    """
    deltas = _step_deltas()
    dot_products = history.agg(*[F.sum(a * b) for a in deltas for b in deltas]).first()
    if not any(dot_products):
        return F.col(_WEIGHTS[-1]), deltas[-1]
    gram = np.reshape(dot_products, (len(deltas), len(deltas)))
    # A small ridge term keeps the system solvable when successive deltas are nearly collinear.
    solution = np.linalg.solve(
        gram / np.trace(gram) + 1e-13 * np.eye(len(gram)), np.ones(len(gram))
    )
    coeffs = (solution / solution.sum()).tolist()
    weight = sum(
        F.col(name) * coeff for name, coeff in zip(_WEIGHTS[1:], coeffs, strict=True)
    )
    return weight, sum(
        delta * coeff for delta, coeff in zip(deltas, coeffs, strict=True)
    )
