"""Result measures: success rates, rounded means and the nineteen mart measures.

One set of definitions serves the per-table marts, the single-pass marts from
landed responses, the per-season split and the streaming marts, so every
route computes the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlens import schema as S


def success_rate(success: Column, tries: Column) -> Column:
    """Percent of successful attempts for one participant.

    Zero tries gives 0 (even when success is NULL); a NULL tries, or a NULL
    success with tries not 0, gives NULL; otherwise success * 100 / tries as a
    fraction, computed from the exact product so the quotient is rounded once.
    """
    return (
        F.when(tries == 0, F.lit(0.0))
        .when(tries.isNull() | success.isNull(), F.lit(None).cast("double"))
        .otherwise((success * 100).cast("double") / tries.cast("double"))
    )


def rounded_mean(c: Column) -> Column:
    """Mean of the non-NULL values to one decimal, half away from zero.

    Rounding to nine places first makes the result independent of the order in
    which partial sums are combined (a floating-point mean of ratios can land
    on either side of a tie otherwise).
    """
    return F.round(F.round(F.avg(c), 9), 1)


def exact_count(c: Column, value: str) -> Column:
    """Rows whose value equals ``value`` exactly; 0 when there are none."""
    return F.count(F.when(c == value, F.lit(1)))


# Pairs (success, tries) per rate name.
RATE_PAIRS = {
    "pass": ("passSuccess", "passTry"),
    "short_pass": ("shortPassSuccess", "shortPassTry"),
    "long_pass": ("longPassSuccess", "longPassTry"),
    "bouncing_lob_pass": ("bouncingLobPassSuccess", "bouncingLobPassTry"),
    "driven_ground_pass": ("drivenGroundPassSuccess", "drivenGroundPassTry"),
    "through_pass": ("throughPassSuccess", "throughPassTry"),
    "lobbed_through_pass": ("lobbedThroughPassSuccess", "lobbedThroughPassTry"),
    "block": ("blockSuccess", "blockTry"),
    "tackle": ("tackleSuccess", "tackleTry"),
}


def rate_of(name: str) -> Column:
    success, tries = RATE_PAIRS[name]
    return success_rate(F.col(success), F.col(tries))


def match_detail_measures() -> list[Column]:
    return [
        *[exact_count(F.col("controller"), c).alias(f"{c}_count") for c in S.MART_CONTROLLERS],
        F.sum("yellowCards").alias("total_yellow_cards"),
        F.sum("redCards").alias("total_red_cards"),
        F.sum("foul").alias("total_foul"),
        rounded_mean(F.col("dribble")).alias("avg_dribble"),
        rounded_mean(F.col("possession")).alias("avg_possession"),
    ]


def shoot_measures() -> list[Column]:
    return [
        F.sum("effectiveShootTotal").alias("total_effective_shoot_total"),
        F.sum("goalTotal").alias("total_goal_total"),
        F.sum("shootPenaltyKick").alias("total_shoot_penalty_kick"),
    ]


def pass_measures() -> list[Column]:
    return [
        rounded_mean(F.col("passTry")).alias("avg_pass_try"),
        rounded_mean(F.col("passSuccess")).alias("avg_pass_success"),
        rounded_mean(rate_of("pass")).alias("avg_pass_success_rate"),
    ]


def defence_measures() -> list[Column]:
    return [
        rounded_mean(F.col("blockTry")).alias("avg_block_try"),
        rounded_mean(F.col("blockSuccess")).alias("avg_block_success"),
        rounded_mean(rate_of("block")).alias("avg_block_success_rate"),
        rounded_mean(F.col("tackleTry")).alias("avg_tackle_try"),
        rounded_mean(F.col("tackleSuccess")).alias("avg_tackle_success"),
        rounded_mean(rate_of("tackle")).alias("avg_tackle_success_rate"),
    ]


def all_result_measures() -> list[Column]:
    """The nineteen measures of the four marts, in mart column order."""
    return match_detail_measures() + shoot_measures() + pass_measures() + defence_measures()


MART_COLUMNS = {
    "match_detail": ["gamepad_count", "keyboard_count", "total_yellow_cards", "total_red_cards",
                     "total_foul", "avg_dribble", "avg_possession"],
    "shoot": ["total_effective_shoot_total", "total_goal_total", "total_shoot_penalty_kick"],
    "pass": ["avg_pass_try", "avg_pass_success", "avg_pass_success_rate"],
    "defence": ["avg_block_try", "avg_block_success", "avg_block_success_rate", "avg_tackle_try",
                "avg_tackle_success", "avg_tackle_success_rate"],
}
RESULT_MEASURE_COLUMNS = [c for cols in MART_COLUMNS.values() for c in cols]

