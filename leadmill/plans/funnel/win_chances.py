"""Estimate each stage's win probability by modeling observed transitions as a Markov chain."""

from collections import Counter, defaultdict
from math import fsum

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from leadmill.functions.literals import or_zero
from leadmill.functions.money import exact_sum
from leadmill.plans.extraction.documents import build_lead_timelines
from leadmill.plans.funnel.stages import STAGE
from leadmill.runtime import materialize
from leadmill.settings import LOST_STATUS_ID, WON_STATUS_ID
from leadmill.sources.landed import read_table

_STAGE_KEY = ["source", *STAGE]
_TRANSITION_KEY = [*_STAGE_KEY, "to_funnel", "to_status"]


def compute_win_probabilities(docs: DataFrame) -> DataFrame:
    """Compute each stage's outgoing transitions, current leads, win probability and expected price.

    Spark aggregates all lead versions to one count per pair of stages. Only those counts go to the
    solver, so its input size depends on the funnel configuration, not on the number of leads.
    """
    versions = build_lead_timelines(docs, *map(or_zero, [*STAGE, "price"])).lead(
        to_funnel=col("pipeline_id"), to_status=col("status_id")
    )
    is_current = col("to_status").isNull()
    is_transition = expr("to_funnel != pipeline_id or to_status != status_id")
    counts = materialize(
        versions.rows.groupBy(*_TRANSITION_KEY).agg(
            count_if(is_transition).alias("moves"),
            count_if(is_current).alias("current_leads"),
            exact_sum(when(is_current, col("price"))).alias("price"),
        )
    )
    transitions = counts.where(
        (col("moves") > 0) & ~col("status_id").isin(WON_STATUS_ID, LOST_STATUS_ID)
    )
    schema = "source string, pipeline_id bigint, status_id bigint, chance double"
    probabilities = transitions.groupBy("source").applyInArrow(
        _make_markov_solver(), schema
    )
    win_probability = when(col("status_id") == WON_STATUS_ID, 1.0).otherwise(
        or_zero("chance")
    )
    return (
        counts.groupBy(*_STAGE_KEY)
        .agg(
            F.sum("moves").alias("moves_out"),
            F.sum("current_leads").alias("current_leads"),
            F.sum("price").alias("price"),
        )
        .join(probabilities, _STAGE_KEY, "left")
        .select(
            *_STAGE_KEY,
            "moves_out",
            "current_leads",
            win_probability.alias("win_probability"),
            (or_zero("price") * win_probability).alias("expected_price"),
        )
    )


def _make_markov_solver():
    """Return the per-account solver as a closure, so executors need not import this package.

    The solver uses state reduction: it eliminates stages one at a time, least connected first, and
    redistributes their incoming transitions to their successors. This is exact for any number of
    stages and however rarely a cycle is exited, because it needs neither iterative approximation
    nor subtraction (Grassmann, Taksar and Heyman, 1985).
    """

    def solve(transitions: pa.Table) -> pa.Table:
        out_edges = defaultdict(Counter)
        predecessors = defaultdict(set)
        for row in transitions.sort_by(
            [(name, "ascending") for name in _TRANSITION_KEY]
        ).to_pylist():
            stage = row["pipeline_id"], row["status_id"]
            target = row["to_funnel"], row["to_status"]
            out_edges[stage][target] = row["moves"]
            predecessors[target].add(stage)

        eliminated = []
        for stage in sorted(
            out_edges,
            key=lambda stage: len(out_edges[stage]) * len(predecessors[stage]),
        ):
            weights = out_edges.pop(stage)
            weights.pop(stage, None)
            total = weights.total()
            exit_probs = {
                target: weight / total for target, weight in weights.items() if weight
            }
            for origin in predecessors[stage] & out_edges.keys():
                incoming_weight = out_edges[origin].pop(stage)
                for target, prob in exit_probs.items():
                    out_edges[origin][target] += incoming_weight * prob
                    predecessors[target].add(origin)
            eliminated.append((stage, exit_probs))

        win_probs = defaultdict(
            float, {stage: 1.0 for stage in predecessors if stage[1] == WON_STATUS_ID}
        )
        for stage, exit_probs in reversed(eliminated):
            win_probs[stage] = min(
                fsum(prob * win_probs[target] for target, prob in exit_probs.items()),
                1.0,
            )
        rows = [
            (transitions["source"][0].as_py(), *stage, win_probs[stage])
            for stage, _ in eliminated
        ]
        return pa.table(list(zip(*rows, strict=True)), names=[*_STAGE_KEY, "chance"])

    return solve


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stage's probability of an eventual win and the expected value of its leads."""
    return compute_win_probabilities(read_table(spark, data_dir, "lead_docs"))
