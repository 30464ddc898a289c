"""Column expressions for match outcomes and player pairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlytics.schemas import WIN


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as floating point, returning null instead of failing on a zero divisor."""
    return F.try_divide(numerator, denominator)


def match_count_aggregates() -> list[Column]:
    """Return the ``match_cnt`` and ``win_cnt`` aggregates. Draws count only in ``match_cnt``."""
    return [
        F.expr("count(*) AS match_cnt"),
        F.expr(f"count_if(outcome = {WIN}) AS win_cnt"),
    ]


def win_ratio() -> Column:
    """Return wins divided by matches, using the columns from ``match_count_aggregates``."""
    return safe_divide("win_cnt", "match_cnt")


def ordered_pair() -> dict[str, Column]:
    """Return a report's two players in code point order, and whether ``player_a`` sent it."""
    return {
        "player_a": F.expr("least(user_id, opponent_id)"),
        "player_b": F.expr("greatest(user_id, opponent_id)"),
        "by_a": F.expr("user_id < opponent_id"),
    }


def player_a_outcome() -> Column:
    """Return the reported ``outcome`` from the perspective of ``player_a``."""
    return F.expr("if(by_a, outcome, 1 - outcome)")
