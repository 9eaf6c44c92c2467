"""Driver and constructor effects, which separate driver skill from car performance.

The model is ``position = mean + driver effect + constructor effect``, fitted by ridge regression. It has a
coefficient for every driver and constructor, too many for a vector on a single machine, so the coefficients stay in
DataFrames.

Given the constructor effects, each driver effect has a closed form. Substituting it leaves a smaller, symmetric
system in the constructors alone, which is solved by the preconditioned conjugate gradient variant that needs one
reduction per iteration (Chronopoulos and Gear, 1989). Alternating least squares would take many times as many
iterations, because a driver who stays with one team is nearly collinear with that team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from pitlake.operators.joins import enrich
from pitlake.racing import RESULTS
from pitlake.sources.archive import Archive
from pitlake.storage.scratch import LatestCheckpoint, save_with_metrics


def fit_effects(
    results: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 0.005,
    max_steps: int = 500,
) -> DataFrame:
    """Return each driver's and constructor's ``entries`` and ``effect`` on finishing position (lower is better).

    The fit converges when refitting any one effect, with the others held fixed, would move it by at most ``tolerance``.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive, or the effects are not unique")
    classified = results.filter("final_position IS NOT NULL")
    pairings = classified.groupBy("driver_id", "constructor_id").agg(
        count("*").alias("entries"), F.sum("final_position").alias("places")
    )
    pairings, (mean,) = save_with_metrics(
        pairings, "coalesce(sum(places) / sum(entries), 0)"
    )
    pairings = pairings.withColumn("excess", col("places") - col("entries") * mean)

    constructors = _solve_constructors(pairings, penalty, tolerance, max_steps)
    with_constructor_effect = pairings.join(
        constructors.select("constructor_id", "effect"), "constructor_id"
    )
    drivers = _fit_driver_effects(
        with_constructor_effect, "excess - entries * effect", penalty
    )
    return drivers.selectExpr(
        "'driver' AS entity_type",
        "driver_id AS entity_id",
        "driver_entries AS entries",
        "driver_effect AS effect",
    ).union(
        constructors.selectExpr("'constructor'", "constructor_id", "entries", "effect")
    )


def _fit_driver_effects(pairings: DataFrame, target: str, penalty: float) -> DataFrame:
    """Fit driver effects to ``target``, a SQL expression measured in finishing positions for each pairing."""
    return pairings.groupBy("driver_id").agg(
        expr("sum(entries) AS driver_entries"),
        expr(f"sum({target}) / (sum(entries) + {penalty}D) AS driver_effect"),
    )


def _with_residuals(pairings: DataFrame, target: str, penalty: float) -> DataFrame:
    """Add ``rest``, each pairing's residual of ``target`` after fitting the driver effects."""
    drivers = _fit_driver_effects(pairings, target, penalty)
    return enrich(pairings, drivers, "driver_id").selectExpr(
        "*", f"{target} - entries * driver_effect AS rest"
    )


def _solve_constructors(
    pairings: DataFrame, penalty: float, tolerance: float, max_steps: int
) -> DataFrame:
    preconditioner = f"(entries + {penalty}D)"
    # ``step`` is the preconditioned residual: how far refitting this one effect would move it.
    state = (
        _with_residuals(pairings, "excess", penalty)
        .groupBy("constructor_id")
        .agg(expr("sum(entries) AS entries"), expr("sum(rest) AS rest"))
        .selectExpr(
            "constructor_id",
            "entries",
            "0D AS effect",
            f"rest / {preconditioner} AS step",
            "0D AS direction",
            "0D AS image",
        )
    )
    checkpoint = LatestCheckpoint()
    state = checkpoint.save(state)
    prev_norm = prev_alpha = None
    for _ in range(max_steps):
        joined = pairings.join(state.select("constructor_id", "step"), "constructor_id")
        responses = _with_residuals(joined, "entries * step", penalty).selectExpr(
            "constructor_id", "rest AS response"
        )
        unioned = state.selectExpr("*", f"{penalty}D * step AS response").unionByName(
            responses, True
        )
        state, (max_residual, norm, curvature) = save_with_metrics(
            unioned.groupBy("constructor_id").agg(
                *(expr(f"sum({name}) AS {name}") for name in unioned.columns[1:])
            ),
            "max(abs(step))",
            f"sum(step * step * {preconditioner})",
            "sum(step * response)",
            save=checkpoint.save,
        )
        if max_residual is None or max_residual <= tolerance:
            return state
        beta = norm / prev_norm if prev_norm else 0.0
        alpha = norm / (curvature - (beta * norm / prev_alpha if prev_norm else 0.0))
        direction = f"(step + {beta}D * direction)"
        matvec = f"(response + {beta}D * image)"
        state = state.selectExpr(
            "constructor_id",
            "entries",
            f"effect + {alpha}D * {direction} AS effect",
            f"step - {alpha}D * {matvec} / {preconditioner} AS step",
            f"{direction} AS direction",
            f"{matvec} AS image",
        )
        prev_norm, prev_alpha = norm, alpha
    raise RuntimeError(f"the effects did not settle within {max_steps} steps")


def driver_constructor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the effects of all drivers and constructors on finishing positions."""
    return fit_effects(Archive(spark, data_dir).current(RESULTS, "final_position"))
