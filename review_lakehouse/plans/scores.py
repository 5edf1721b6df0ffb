"""Queries on the game score CSV files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from review_lakehouse.analytics import scores
from review_lakehouse.jobs.outbound import csv_to_json, csv_to_parquet
from review_lakehouse.plans import sql
from review_lakehouse.plans.dataset import Dataset

WATCHED_PLAYERS = ("quenfox", "Torm_Ulvane", "zephlin")


def scores_csv_to_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the score CSV files to JSON, keeping every column as a string."""
    dataset = Dataset(spark, sf_dir)
    return csv_to_json(
        spark, dataset.score_files(), dataset.lake.exchange("scores_json"), replace=True
    )


SCORES_CSV_TO_JSON_SQL = """
    SELECT nullif(player, '') AS player, nullif(game, '') AS game, nullif(score, '') AS score FROM game_scores"""


def scores_csv_to_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the score CSV files as Parquet and verify that a second run cannot overwrite the archive."""
    dataset = Dataset(spark, sf_dir)
    source = dataset.score_files()
    target = dataset.lake.bronze("scores")
    archive_df = csv_to_parquet(spark, source, target)
    try:
        csv_to_parquet(spark, source, target)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_ALREADY_EXISTS":
            return archive_df
        raise
    raise RuntimeError(f"the archive at {target} was not protected from a second run")


SCORES_CSV_TO_PARQUET_SQL = SCORES_CSV_TO_JSON_SQL


def headerless_csv_to_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the score CSV files to JSON with positional column names, treating the header as a data row."""
    dataset = Dataset(spark, sf_dir)
    return csv_to_json(
        spark,
        dataset.score_files(header_in_each=False),
        dataset.lake.exchange("lines_json"),
        header=False,
    )


HEADERLESS_CSV_TO_JSON_SQL = f"""
    SELECT 'player' AS _c0, 'game' AS _c1, 'score' AS _c2 UNION ALL {SCORES_CSV_TO_JSON_SQL}"""


def scores_derived_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scores with a prefixed player name, the run date and time, and the score plus 100."""
    return scores.annotate_scores(Dataset(spark, sf_dir).scores())


BONUS_SCORES_SQL = f"""
    SELECT 'Player name ' || player AS player, game, score,
        CASE WHEN regexp_full_match(score, {sql.DECIMAL_PATTERN}) THEN TRY_CAST(score AS DOUBLE) + 100 END
            AS scores_plus_100
    FROM game_scores"""


def filter_scores_by_player(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the scores to the players in ``WATCHED_PLAYERS``."""
    return scores.filter_by_players(Dataset(spark, sf_dir).scores(), *WATCHED_PLAYERS)


FILTER_SCORES_BY_PLAYER_SQL = (
    f"SELECT * FROM game_scores WHERE player IN {WATCHED_PLAYERS}"
)


def sort_by_hidden_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all players by score in ascending lexicographic order, omitting the score column."""
    return scores.losers_to_winners(Dataset(spark, sf_dir).scores())


SORT_BY_HIDDEN_COLUMN_SQL = """
    SELECT row_number() OVER (ORDER BY score NULLS FIRST, player NULLS FIRST) AS place,
        player AS losers_to_winners
    FROM game_scores"""


def top_by_string_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the player with the lexicographically greatest score."""
    return scores.top_player(Dataset(spark, sf_dir).scores())


TOP_BY_STRING_KEY_SQL = """
    SELECT player AS top_player FROM game_scores ORDER BY score DESC NULLS LAST, player NULLS LAST LIMIT 1"""


def game_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten players per game, ranked by their highest numeric score."""
    return scores.leaderboard(Dataset(spark, sf_dir).scores())


GAME_LEADERBOARD_SQL = f"""
    SELECT game, (row_number() OVER (PARTITION BY game ORDER BY max(points) DESC, player))::INTEGER AS place,
        player, max(points) AS best_score, count(*) AS plays
    FROM (SELECT *, {sql.whole_number("score")} AS points FROM game_scores)
    WHERE points IS NOT NULL AND player <> '' AND game <> ''
    GROUP BY game, player QUALIFY place <= 10"""
