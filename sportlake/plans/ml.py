"""Strikeout-projection and game-winner model runs over a landing folder.

Each run saves its feature table and model under a new folder of the session's
shared folder, and adds its row to the run table that all runs of a model share.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.functions.lineage import season_from_date
from sportlake.operators import features as feat
from sportlake.operators import marts, models, pitch_types, staging
from sportlake.plans.landing import Landing
from sportlake.session import run_dir, shared_dir

LABEL = "strikeouts"
R2_THRESHOLD = 0.3
AUC_THRESHOLD = 0.6
STRIKEOUT_DEFAULTS = models.BoostParams(n_trees=100, max_depth=5, learning_rate=0.1)
WINNER_DEFAULTS = models.BoostParams(n_trees=50, max_depth=3, learning_rate=0.1)
TUNING_GRID = [models.BoostParams(100, d, r) for d in (3, 5, 7) for r in (0.05, 0.1)]

RUN_SCHEMA = ("run_id string, model_path string, n_trees int, max_depth int, learning_rate double, "
              "n_train bigint, n_test bigint, rmse double, mae double, r2 double, quality string")
BACKTEST_SCHEMA = f"{RUN_SCHEMA}, season int, baseline_rmse double"
WINNER_RUN_SCHEMA = ("run_id string, model_path string, n_train bigint, n_test bigint, accuracy double, "
                     "precision double, recall double, auc double, quality string")


def _fct_pitching(land: Landing) -> DataFrame:
    return marts.fct_mlb_pitching_season(staging.stage_pitching(land.pitching_lines, land.franchises))


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_table(spark: SparkSession, model: str) -> str:
    """Path of the table with one row for each run of ``model``."""
    return f"{shared_dir(spark)}/model_runs/{model}"


def _logged(spark: SparkSession, model: str, row: dict, schema: str) -> DataFrame:
    """Add ``row`` to the model's run table; returns that row as stored."""
    path = run_table(spark, model)
    models.append_run(spark, path, row, schema)
    return spark.read.schema(schema).parquet(path).where(F.col("run_id") == row["run_id"])


def _usable_lag_rows(lag: DataFrame) -> DataFrame:
    return lag.where(F.col("prev_outs") > 0)


def pitcher_lag_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Save and return the pitcher lag feature table."""
    root = run_dir(spark, "pitcher_lag_features")
    return _saved(feat.pitcher_lag_features(_fct_pitching(Landing(spark, landing_dir))), f"{root}/features")


def _train_strikeouts(spark: SparkSession, landing_dir: str, root: str,
                      params: models.BoostParams = STRIKEOUT_DEFAULTS) -> models.TrainedModel:
    lag = _saved(feat.pitcher_lag_features(_fct_pitching(Landing(spark, landing_dir))), f"{root}/features")
    trained = models.train_regression(_usable_lag_rows(lag), feat.PITCHER_LAG_FEATURES, LABEL,
                                      ["player_id", "season"], params)
    if trained.model is not None:
        trained.model.write().overwrite().save(f"{root}/model")
    spark.createDataFrame([(json.dumps(params.__dict__),)], "params string") \
        .write.mode("overwrite").json(f"{root}/params")
    return trained


def train_strikeout_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Held-out predictions of the strikeout model with default hyperparameters."""
    root = run_dir(spark, "train_strikeout_model")
    trained = _train_strikeouts(spark, landing_dir, root)
    saved = _saved(trained.predictions, f"{root}/predictions")
    trained.release()
    return saved


def _strikeout_run(spark: SparkSession, landing_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Train with the defaults, evaluate, append the run row; returns (metrics, run row)."""
    root = run_dir(spark, job)
    trained = _train_strikeouts(spark, landing_dir, root)
    pred = _saved(trained.predictions, f"{root}/predictions")
    trained.release()
    metrics = models.regression_metrics(pred, LABEL, R2_THRESHOLD)
    m = metrics.first()
    p = trained.params
    logged = _logged(spark, "strikeouts", {
        "run_id": models.new_run_id(),
        "model_path": f"{root}/model" if trained.model is not None else None,
        "n_trees": p.n_trees, "max_depth": p.max_depth, "learning_rate": p.learning_rate,
        "n_train": trained.n_train, "n_test": trained.n_test, "rmse": m["rmse"], "mae": m["mae"],
        "r2": m["r2"], "quality": m["quality"]}, RUN_SCHEMA)
    return metrics, logged


def evaluate_regression(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Metrics of the strikeout model's held-out predictions, logged as a run."""
    return _strikeout_run(spark, landing_dir, "evaluate_regression")[0]


def strikeout_projection_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Features, training, evaluation and one appended run row."""
    return _strikeout_run(spark, landing_dir, "strikeout_projection_run")[1]


def tune_strikeout_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """RMSE of each grid setting on the held-out season; one row per setting is logged."""
    root = run_dir(spark, "tune_strikeout_model")
    lag = _saved(feat.pitcher_lag_features(_fct_pitching(Landing(spark, landing_dir))), f"{root}/features")
    result = _saved(models.tune_regression(_usable_lag_rows(lag), feat.PITCHER_LAG_FEATURES, LABEL, TUNING_GRID),
                    f"{root}/runs")
    runs = [{"run_id": models.new_run_id(), "model_path": None, "n_trees": params.n_trees, "max_depth": row.max_depth,
             "learning_rate": row.learning_rate, "n_train": row.n_train, "n_test": row.n_test, "rmse": row.rmse,
             "mae": None, "r2": None, "quality": None}
            for params, row in zip(TUNING_GRID, result.orderBy("max_depth", "learning_rate").collect(), strict=True)]
    models.append_runs(spark, run_table(spark, "strikeouts"), runs, RUN_SCHEMA)
    return result


def backtest_strikeout_model(spark: SparkSession, landing_dir: str,
                             params: models.BoostParams = STRIKEOUT_DEFAULTS) -> DataFrame:
    """Predict each season's strikeouts with a model of all earlier seasons.

    Every model is saved, and its run is added to the strikeout runs; returns
    one row per season with its run and the errors of the model and of the
    training mean.
    """
    root = run_dir(spark, "backtest_strikeout_model")
    lag = _saved(feat.pitcher_lag_features(_fct_pitching(Landing(spark, landing_dir))), f"{root}/features")
    usable = _usable_lag_rows(lag).where(F.col(LABEL).isNotNull())
    runs = []
    for found in models.backtest_regression(usable, feat.PITCHER_LAG_FEATURES, LABEL, params, R2_THRESHOLD):
        path = f"{root}/models/season={found.season}"
        found.model.write().overwrite().save(path)
        runs.append({
            "run_id": models.new_run_id(), "model_path": path, "n_trees": params.n_trees, "max_depth": params.max_depth,
            "learning_rate": params.learning_rate, "n_train": found.n_train, "n_test": found.n_test,
            "rmse": found.metrics["rmse"], "mae": found.metrics["mae"], "r2": found.metrics["r2"],
            "quality": found.metrics["quality"], "season": found.season, "baseline_rmse": found.baseline_rmse})
    models.append_runs(spark, run_table(spark, "strikeouts"), runs, BACKTEST_SCHEMA)
    logged = spark.read.schema(BACKTEST_SCHEMA).parquet(run_table(spark, "strikeouts"))
    return logged.where(F.col("run_id").isin([run["run_id"] for run in runs])).select(
        "season", "run_id", "n_train", "n_test", "rmse", "baseline_rmse")


def score_strikeout_projections(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Next-season strikeout projections for pitchers of the latest season."""
    root = run_dir(spark, "score_strikeout_projections")
    fct = _fct_pitching(Landing(spark, landing_dir))
    lag = feat.pitcher_lag_features(fct)
    model = models.fit_regressor(_usable_lag_rows(lag), feat.PITCHER_LAG_FEATURES, LABEL, STRIKEOUT_DEFAULTS)
    model.write().overwrite().save(f"{root}/model")
    latest = fct.agg(F.max("season")).first()[0]
    base = fct.where((F.col("season") == latest) & (F.col("outs") > 0)).select(
        "player_id", "season",
        F.col("strikeouts").alias("prev_strikeouts"), F.col("outs").alias("prev_outs"),
        F.col("walks").alias("prev_walks"), F.col("era").alias("prev_era"),
        F.col("games_started").alias("prev_games_started"),
        F.col("batters_faced").alias("prev_batters_faced"))
    scored = models.predict_regression(model, base, feat.PITCHER_LAG_FEATURES).select(
        "player_id", F.col("season").alias("base_season"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("projected_strikeouts"))
    return _saved(scored, f"{root}/projections")


def _game_features(land: Landing) -> DataFrame:
    return feat.nfl_game_features(staging.stage_league_games(land.league_games))


def nfl_game_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Save and return the football game feature matrix."""
    root = run_dir(spark, "nfl_game_features")
    return _saved(_game_features(Landing(spark, landing_dir)), f"{root}/features")


def _train_winner(spark: SparkSession, landing_dir: str, root: str,
                  params: models.BoostParams = WINNER_DEFAULTS) -> models.TrainedModel:
    games = _saved(_game_features(Landing(spark, landing_dir)), f"{root}/features")
    usable = games.dropna(subset=list(feat.GAME_FEATURES))
    trained = models.train_classification(usable, feat.GAME_FEATURES, "home_win", ["game_id", "season"],
                                          params)
    if trained.model is not None:
        trained.model.write().overwrite().save(f"{root}/model")
    return trained


def train_game_winner(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Held-out home-win probabilities of the football winner model."""
    root = run_dir(spark, "train_game_winner")
    trained = _train_winner(spark, landing_dir, root)
    saved = _saved(trained.predictions, f"{root}/predictions")
    trained.release()
    return saved


def _winner_run(spark: SparkSession, landing_dir: str, job: str) -> tuple[DataFrame, str]:
    root = run_dir(spark, job)
    trained = _train_winner(spark, landing_dir, root)
    pred = _saved(trained.predictions, f"{root}/predictions")
    trained.release()
    m = models.classification_metrics(pred, "home_win", AUC_THRESHOLD).first()
    logged = _logged(spark, "game_winner", {
        "run_id": models.new_run_id(),
        "model_path": f"{root}/model" if trained.model is not None else None, "n_train": trained.n_train,
        "n_test": trained.n_test, "accuracy": m["accuracy"], "precision": m["precision"],
        "recall": m["recall"], "auc": m["auc"], "quality": m["quality"]}, WINNER_RUN_SCHEMA)
    return logged, root


def evaluate_classification(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Metrics of the winner model's held-out predictions, logged as a run."""
    _, root = _winner_run(spark, landing_dir, "evaluate_classification")
    pred = spark.read.parquet(f"{root}/predictions")
    return models.classification_metrics(pred, "home_win", AUC_THRESHOLD)


def game_winner_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Features, training, evaluation and one appended run row."""
    return _winner_run(spark, landing_dir, "game_winner_run")[0]


def predict_upcoming_games(spark: SparkSession, landing_dir: str,
                           params: models.BoostParams = WINNER_DEFAULTS) -> DataFrame:
    """The home team's chance in every football game still to be played, by a model of all finished games.

    A game keeps a null probability if a team has no record of the previous
    season; all do if the finished games hold no home win or no home loss.
    The model and the predictions are saved.
    """
    root = run_dir(spark, "predict_upcoming_games")
    games = _saved(staging.stage_league_games(Landing(spark, landing_dir).league_games), f"{root}/games")
    finished = _saved(feat.nfl_game_features(games).dropna(subset=list(feat.GAME_FEATURES)), f"{root}/features")
    won = finished.agg(F.min("home_win").alias("least"), F.max("home_win").alias("most")).first()
    model = None
    if won.least != won.most:
        model = models.fit_classifier(finished, feat.GAME_FEATURES, "home_win", params)
        model.write().overwrite().save(f"{root}/model")
    predicted = models.predict_classification(model, feat.upcoming_nfl_games(games), feat.GAME_FEATURES,
                                              "home_win_probability")
    winner = (F.when(F.col("home_win_probability") >= 0.5, F.col("home_team"))
              .when(F.col("home_win_probability") < 0.5, F.col("away_team")))
    return _saved(predicted.select("game_id", "season", "game_date", "home_team", "away_team", "home_win_probability",
                                   winner.alias("predicted_winner")), f"{root}/predictions")


def propose_pitch_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A proposed type for every pitch of the latest season, learned from the typed pitches of earlier seasons.

    The current row of each pitch is stored once by season with the few columns
    needed, so training and proposing read only their own seasons.
    """
    root = run_dir(spark, "propose_pitch_types")
    current = staging.dedupe_pitches(Landing(spark, landing_dir).pitches).withColumn("season", season_from_date("game_date"))
    throws = pitch_types.throw_measures(current.where("season IS NOT NULL"), *staging.PITCH_KEY, "pitch_type", "season")
    throws.write.partitionBy("season").parquet(f"{root}/throws")
    stored = spark.read.schema(throws.schema).parquet(f"{root}/throws")
    latest = stored.agg(F.max("season")).first()[0]
    model = _saved(pitch_types.fit_pitch_types(stored.where(F.col("season") < latest)), f"{root}/model")
    return pitch_types.propose_types(stored.where(F.col("season") == latest), model).select(
        *staging.PITCH_KEY, "pitch_type", "proposed_type", "probability")
