"""Reports on the game score files, whose columns are all strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    desc,
    desc_nulls_last,
    lit,
)

from review_lakehouse.functions.casts import to_double, to_int
from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.functions.times import Clock, now, utc_date
from review_lakehouse.operators.ranking import add_global_row_number, top_k_per_group
from review_lakehouse.sources.catalog import sql_over_views


def filter_by_players(scores: DataFrame, player: str, *other_players: str) -> DataFrame:
    """Return the rows whose player exactly matches any of the given names."""
    return scores.filter(col("player").isin(player, *other_players))


def filter_by_players_sql(
    scores: DataFrame, player: str, *other_players: str
) -> DataFrame:
    """Run the parameterised SQL equivalent of :func:`filter_by_players` against the ``scores`` view."""
    params = {
        f"player{index}": name for index, name in enumerate((player, *other_players))
    }
    query = f"SELECT * FROM scores WHERE player IN ({', '.join(f':{marker}' for marker in params)})"
    return sql_over_views(scores.sparkSession, query, params, scores=scores)


def annotate_scores(scores: DataFrame, clock: Clock = None) -> DataFrame:
    """Prefix the player name and add the UTC run date, the run timestamp and the score plus 100."""
    return scores.withColumns(
        {
            "player": concat(lit("Player name "), "player"),
            "run_date": utc_date(now(clock)),
            "run_time": now(clock),
            "scores_plus_100": to_double(col("score")) + 100,
        }
    )


def losers_to_winners(scores: DataFrame) -> DataFrame:
    """Return each row's player with a row number in ascending score order, omitting the score.

    Sort order follows the column type, so string scores sort lexicographically (``'10'`` before ``'9'``).
    """
    return add_global_row_number(
        scores, ["score", "player"], ["player"]
    ).withColumnRenamed("player", "losers_to_winners")


def top_player(scores: DataFrame) -> DataFrame:
    """Return the player with the highest score, compared without casting. Ties are broken by ascending name."""
    top_row = scores.orderBy(desc_nulls_last("score"), asc_nulls_last("player")).limit(
        1
    )
    return top_row.select(col("player").alias("top_player"))


def leaderboard(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` players per game by best score, parsed as an integer."""
    parsed_scores = scores.filter(all_non_empty("player", "game")).withColumn(
        "points", to_int(col("score"))
    )
    player_stats = parsed_scores.groupBy("game", "player").agg(
        F.max("points").alias("best_score"), count("points").alias("plays")
    )
    top = top_k_per_group(
        player_stats.filter(col("plays") > 0),
        ["game"],
        [desc("best_score"), "player"],
        k,
    )
    return top.select("game", "place", "player", "best_score", "plays")
