"""Elo ratings, updated once a day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.operators.matches import explode_matches_by_player
from matchlytics.operators.skew import lookup
from matchlytics.schemas import DOUBLE, LONG, OUTCOMES, TEXT, build_schema
from matchlytics.sources.scratch import materialize, new_scratch_path

INITIAL_RATING = 1500.0
# A lead of this many points makes a player ten times as likely to win as to lose.
RATING_SCALE = 400

# The ledger stores day numbers as sortable strings. Spark inlines date and numeric literals in
# generated code, which would force a recompile for every day.
_LEDGER_SCHEMA = build_schema(
    user_id=TEXT, date=TEXT, match_cnt=LONG, rating=DOUBLE, due=TEXT
)
_EPOCH_DAY_OFFSET = 2**31
_DAYS_PER_PAGE = 10


def daily_skill_ratings(
    matches: DataFrame, k_factor: float = 32, daily_cap: int = 10
) -> DataFrame:
    """Compute each player's ``rating`` after every date they played a match with a valid outcome.

    All matches on a date use the start-of-day ratings. If a player exceeds ``daily_cap`` matches,
    that day's rating change is scaled by ``daily_cap / match_cnt``.

    Each date depends on earlier ones, so dates are processed sequentially. New ratings are appended
    to a ledger with the player's next match date (``due``), so each iteration joins and writes only
    that day's players. Pending entries periodically roll over to a new partition to limit scans.
    """
    spark = matches.sparkSession
    matchups = _aggregate_opponent_results(
        matches.filter(F.col("outcome").isin(*OUTCOMES)).dropna(subset="date")
    )
    dates = sorted(row.date for row in matchups.select("date").distinct().collect())
    expected = f"1 / (1 + pow(10, (opponent_rating - own_rating) / {RATING_SCALE}))"
    delta = f"{k_factor} * sum(scored - played * {expected}) * least(1, {daily_cap} / sum(played))"
    aggs = [
        F.expr("sum(played) AS match_cnt"),
        F.expr(f"max(own_rating) + {delta} AS rating"),
    ]

    ledger_dir = new_scratch_path(spark, "ratings")
    read = spark.read.schema(_LEDGER_SCHEMA).parquet
    page_dir = f"{ledger_dir}/page=0"
    first_match_dates = matchups.groupBy("user_id").agg(F.min("date").alias("due"))
    first_match_dates.withColumn("rating", F.lit(INITIAL_RATING)).write.parquet(
        page_dir
    )
    for day, date in enumerate(dates, 1):
        prior_ratings = (
            read(page_dir).filter(f"due = '{date}'").selectExpr("user_id", "rating")
        )
        daily_df = matchups.filter(f"date = '{date}'")
        for id_col, rating_col in (
            ("user_id", "own_rating"),
            ("opponent_id", "opponent_rating"),
        ):
            daily_df = lookup(
                daily_df, prior_ratings.toDF(id_col, rating_col), [id_col]
            )
        daily_df.groupBy("user_id", "date", "due").agg(*aggs).write.parquet(
            page_dir, mode="append"
        )
        if day % _DAYS_PER_PAGE == 0:
            pending = read(page_dir).filter(f"due > '{date}'")
            page_dir = f"{ledger_dir}/page={day}"
            pending.select("user_id", "rating", "due").hint("rebalance").write.parquet(
                page_dir
            )
    entries = read(ledger_dir).filter("date IS NOT NULL")
    decoded_date = F.date_from_unix_date(
        (F.col("date").cast(LONG) - _EPOCH_DAY_OFFSET).cast("int")
    )
    return entries.select("user_id", decoded_date.alias("date"), "match_cnt", "rating")


def _to_sortable_date_key(date_col: str) -> Column:
    return F.lpad(
        (F.unix_date(date_col).cast(LONG) + _EPOCH_DAY_OFFSET).cast(TEXT), 10, "0"
    )


def _aggregate_opponent_results(matches: DataFrame) -> DataFrame:
    """Materialize daily ``played`` and ``scored`` totals per player and opponent, in date order."""
    totals = materialize(
        explode_matches_by_player(matches)
        .groupBy("date", "user_id", "opponent_id")
        .agg(F.count("*").alias("played"), F.sum("outcome").alias("scored"))
    )
    next_date = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    schedule = totals.select("user_id", "date").distinct().withColumn("due", next_date)
    joined = lookup(totals, schedule, ["user_id", "date"])
    encoded = joined.withColumns(
        {name: _to_sortable_date_key(name) for name in ("date", "due")}
    )
    return materialize(encoded.orderBy("date", "user_id", "opponent_id"))
