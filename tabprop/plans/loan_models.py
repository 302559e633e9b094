"""Loan approval models: a random forest and a regularised linear logistic model
compared by five-fold accuracy; the better one is refitted and scores the new
applications. A random search tunes both families in shared passes over the rows."""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprop.operators.batch_logistic import LogisticModel, fit_logistics
from tabprop.operators.encode import apply_codes, ordinal_dictionary
from tabprop.operators.forests import Forest, ForestGrower, bin_cuts
from tabprop.operators.metrics import accuracy
from tabprop.operators.models import FEATURES, positive_probability, random_forest
from tabprop.operators.row_blocks import pack_rows, score_rows
from tabprop.operators.sampling import stratified_folds
from tabprop.operators.tuning import cv_metric, sample_grid
from tabprop.plans import loan
from tabprop.session import checkpoint_root, materialise
from tabprop.sources.sinks import (committed_attempt, input_fingerprint, read_committed, write_committed,
                                   write_scores)

TEXT = ["gender", "married", "dependents", "education", "self_employed", "property_area"]
NUMERIC = ["applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term", "credit_history",
           "total_income", "ilr", "term_years", "loan_repay_amount", "loan_emi", "iemir"]
MAY_BE_NULL = ["ilr", "iemir"]
FEATURE_COLS = [f"{c}_code" for c in TEXT] + [f"__imp_{c}" if c in MAY_BE_NULL else c for c in NUMERIC]
FOLDS = 5
SEED = 1001
TRIALS = 15
FOREST_GRID = {"trees": [20, 40, 60], "depth": [2, 4, 6], "feature_share": [0.3, 0.6], "min_rows": [5, 20]}
LINEAR_GRID = {"penalty": [0.3, 1.0, 3.0, 10.0, 30.0, 100.0], "l1_share": [0.0, 0.25, 0.5, 0.75, 1.0]}
SEARCH_SCHEMA = "family string, trial int, params string, mean_cv_accuracy double, best boolean"


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = materialise(loan.loan_feature_prep(spark, data_dir))
    return apply_codes(prepared, ordinal_dictionary(prepared, TEXT), TEXT, suffix="_code")


def _impute() -> Imputer:
    return Imputer(inputCols=MAY_BE_NULL, outputCols=[f"__imp_{c}" for c in MAY_BE_NULL], strategy="mean")


def forest_pipeline(_: DataFrame) -> Pipeline:
    rf = random_forest(FEATURE_COLS, "label", num_trees=100, max_depth=6, seed=SEED)
    return Pipeline(stages=[_impute(), *rf.getStages()])


def linear_pipeline(_: DataFrame) -> Pipeline:
    lr = LogisticRegression(featuresCol=FEATURES, labelCol="label", regParam=0.01, elasticNetParam=0.5,
                            standardization=True, maxIter=100)
    return Pipeline(stages=[_impute(), VectorAssembler(inputCols=FEATURE_COLS, outputCol=FEATURES), lr])


FAMILIES = {"random_forest": forest_pipeline, "linear_logistic": linear_pipeline}


def _accuracy(scored: DataFrame) -> float:
    return accuracy(scored, "label", "__p", 0.5).first()["accuracy"]


def compare_families(train: DataFrame, parallelism: int = 16) -> dict[str, float]:
    """Cross-validated accuracy per family; both families' folds are fitted at once."""
    with ThreadPoolExecutor(max_workers=len(FAMILIES)) as pool:
        futures = {name: pool.submit(cv_metric, train, make, _accuracy, "fold", FOLDS,
                                     max(1, parallelism // len(FAMILIES)))
                   for name, make in FAMILIES.items()}
        return {name: f.result() for name, f in futures.items()}


def loan_approval_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      parallelism: int = 16) -> DataFrame:
    """Score new applications with the family of higher cross-validated accuracy.

    Writes ``(loan_id, loan_status)`` as a headed CSV and the per-family
    accuracies as a small report table beside it.
    """
    root = (out_dir or f"{checkpoint_root(spark)}/tabprop-jobs/loan_approval").rstrip("/")
    fp = input_fingerprint(loan.all_apps(spark, data_dir), "loan_approval")
    if committed_attempt(spark, f"{root}/csv", fp) is not None:  # the last of the writes below
        return read_committed(spark, f"{root}/scores", fingerprint=fp)
    table = materialise(model_table(spark, data_dir))
    train = stratified_folds(table.where(F.col("split") == "train"), "loan_id", "label", FOLDS, SEED).persist()
    scores = compare_families(train, parallelism)
    best = max(sorted(scores), key=lambda k: scores[k])
    model = FAMILIES[best](train).fit(train)
    scored = positive_probability(model, table.where(F.col("split") == "test"), "probability").select(
        "loan_id", "probability", F.when(F.col("probability") >= 0.5, "Y").otherwise("N").alias("loan_status"))
    report = spark.createDataFrame([(k, float(v), k == best) for k, v in scores.items()],
                                   "family string, cv_accuracy double, kept boolean")
    write_committed(report.coalesce(1), f"{root}/report", "parquet", fp)
    write_committed(scored, f"{root}/scores", "parquet", fp)
    write_scores(read_committed(spark, f"{root}/scores", fingerprint=fp), "loan_id", "loan_status",
                 f"{root}/csv", fp)
    train.unpersist()
    return read_committed(spark, f"{root}/scores", fingerprint=fp)


def family_report(spark: SparkSession, out_dir: str, fingerprint: str | None = None) -> DataFrame:
    """The per-family accuracies written by the approval job under ``out_dir``."""
    return read_committed(spark, f"{out_dir.rstrip('/')}/report", fingerprint=fingerprint)


def loan_family_cv_accuracy(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            parallelism: int = 16) -> DataFrame:
    """Mean five-fold accuracy of each model family and which one the approval
    job keeps (the job runs first unless its report is already committed)."""
    root = (out_dir or f"{checkpoint_root(spark)}/tabprop-jobs/loan_approval").rstrip("/")
    loan_approval_job(spark, data_dir, root, parallelism)
    return family_report(spark, root, input_fingerprint(loan.all_apps(spark, data_dir), "loan_approval"))


def _models(family: str, setting: dict, held_out: int | None) -> Forest | LogisticModel:
    if family == "forest":
        return Forest(**setting, held_out=held_out)
    penalty, share = setting["penalty"], setting["l1_share"]
    return LogisticModel(l2=penalty * (1 - share), l1=penalty * share, held_out=held_out)


def search_models(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tune both families on the labelled ``rows`` and score the others with the best setting.

    All settings and folds of a family are fitted together. Returns the trials and
    ``(loan_id, probability)``.
    """
    spark = rows.sparkSession
    inputs = [f"{c}_code" for c in TEXT] + NUMERIC
    labelled = stratified_folds(rows.where(F.col("label").isNotNull()), "loan_id", "label", FOLDS, SEED)
    rows = materialise(labelled.unionByName(rows.where(F.col("label").isNull()), allowMissingColumns=True))
    blocks = pack_rows(rows, "loan_id", "label", "fold", inputs, seed=SEED)
    grower = ForestGrower(blocks, bin_cuts(rows, inputs), SEED)
    fits = {"forest": grower.grow, "linear": lambda models: fit_logistics(blocks, models, standardize=True)}
    settings = {"forest": sample_grid(FOREST_GRID, TRIALS, SEED), "linear": sample_grid(LINEAR_GRID, TRIALS, SEED)}

    def tune(family: str) -> list[tuple]:
        fitted = fits[family]([_models(family, s, f) for s in settings[family] for f in range(FOLDS)])
        scored = score_rows(blocks, fitted.predict, "loan_id", "string", "label").where(F.col("label").isNotNull())
        by_trial = scored.select("label", "fold", F.posexplode(F.sequence(F.lit(0), F.lit(TRIALS - 1))).alias("trial", "__t"), "scores")
        right = (F.get("scores", F.col("trial") * FOLDS + F.col("fold")) >= 0.5) == (F.col("label") == 1)
        shares = by_trial.groupBy("trial", "fold").agg(F.avg(right.cast("double")).alias("share")).orderBy("trial", "fold").collect()
        means = {t: math.fsum(r.share for r in shares if r.trial == t) / FOLDS for t in {r.trial for r in shares}}
        return [(family, t + 1, json.dumps(s, sort_keys=True), means.get(t)) for t, s in enumerate(settings[family])]

    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        trials = [row for found in pool.map(tune, sorted(fits)) for row in found]
    best = min(trials, key=lambda t: (-(t[3] or 0.0), t[0], t[1]))
    report = spark.createDataFrame([(*t, t is best) for t in trials], SEARCH_SCHEMA)
    final = fits[best[0]]([_models(best[0], json.loads(best[2]), None)])
    scores = score_rows(blocks, final.predict, "loan_id", "string", "label").where(F.col("label").isNull())
    return report, scores.select("loan_id", F.get("scores", F.lit(0)).alias("probability"))


def loan_model_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Random search over forests and regularised linear models: one row for each family and trial.

    The best setting is refitted on all training applications; its decisions on the new
    ones are written as a headed CSV.
    """
    root = (out_dir or f"{checkpoint_root(spark)}/tabprop-jobs/loan_model_search").rstrip("/")
    fp = input_fingerprint(loan.all_apps(spark, data_dir), "loan_model_search", FOREST_GRID, LINEAR_GRID)
    if committed_attempt(spark, f"{root}/trials", fp) is None:
        trials, scores = search_models(materialise(model_table(spark, data_dir)))
        decided = scores.withColumn("loan_status", F.when(F.col("probability") >= 0.5, "Y").otherwise("N"))
        write_scores(decided, "loan_id", "loan_status", f"{root}/csv", fp)
        write_committed(trials.coalesce(1), f"{root}/trials", "parquet", fp)  # last, since a rerun stops at it
    return read_committed(spark, f"{root}/trials", SEARCH_SCHEMA, fingerprint=fp)
