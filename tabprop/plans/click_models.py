"""Click stacking: three class-weighted logistic models over first-level scores
and the blended propensity written for every pending email.

The first-level scores (open rate ``op``, click rate ``cp`` and Bayes score
``nb``) are computed for history and pending rows in one table, which is
checkpointed once into the shared checkpoint folder and cached, because the
three fits read it many times.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprop.functions.columns import hours_between, send_time
from tabprop.operators.frames import distinct_rows
from tabprop.operators.models import blend_weighted, class_weight_column, fit_logistic, positive_probability
from tabprop.operators.ordering import positions
from tabprop.plans.click import ClickData, campaign_profile, first_level_scores
from tabprop.session import checkpoint_root, materialise
from tabprop.sources.sinks import committed_attempt, input_fingerprint, read_committed, write_scores

# Feature sets of the three stackers and the blend weights (the Bayes score
# enters the blend directly).
STACKERS = {"lr1": ["op", "cp", "nb"], "lr2": ["op", "cp"], "lr3": ["nb", "cp"]}
BLEND = {"lr1": 0.4, "lr2": 0.4, "lr3": 0.1, "nb": 0.1}
CLASS_WEIGHTS = {0: 1.0, 1: 100.0}


def score_table(history: DataFrame, pending: DataFrame, campaigns: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """First-level scores for every row; a missing Bayes score counts as 0.

    History rows only train the stackers, so they have no ``id`` here: it is their widest
    column, and the joins and the stored table would carry it along.
    """
    scores = first_level_scores(history.withColumn("id", F.lit(None).cast("string")), pending,
                                campaign_profile(campaigns), pairs)
    return materialise(scores.select("id", "split", "is_click", "op", "cp", F.coalesce("nb", F.lit(0.0)).alias("nb"),
                                     class_weight_column("is_click", CLASS_WEIGHTS).alias("__w")))


def fit_stackers(table: DataFrame) -> dict:
    """The three logistic stackers fitted on the history rows of a score table.

    The fits are independent, so they are submitted together and share the cluster.
    """
    train = table.where(F.col("split") == "history")
    with ThreadPoolExecutor(max_workers=len(STACKERS)) as pool:
        futures = {name: pool.submit(fit_logistic, train, feats, "is_click", "__w", 1.0, 100)
                   for name, feats in STACKERS.items()}
        return {name: f.result() for name, f in futures.items()}


def apply_stackers(models: dict, rows: DataFrame) -> DataFrame:
    scored = rows
    for name, model in models.items():
        scored = positive_probability(model, scored, name)
    return scored


def stacked_probabilities(history: DataFrame, pending: DataFrame, campaigns: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``lr1``, ``lr2``, ``lr3`` and ``nb`` for every pending row."""
    table = score_table(history, pending, campaigns, pairs)
    rows = table.where(F.col("split") == "pending").select("id", "op", "cp", "nb")
    return apply_stackers(fit_stackers(table), rows)


def propensity(history: DataFrame, pending: DataFrame, campaigns: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Blended click propensity per pending row (not clipped to [0, 1])."""
    probs = stacked_probabilities(history, pending, campaigns, pairs)
    return blend_weighted(probs, BLEND, "is_click").select("id", "is_click")


# ---------------------------------------------------------------- queries

def click_stacked_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ClickData.load(spark, data_dir)
    return stacked_probabilities(d.history, d.pending, d.campaigns, d.pairs).select("id", "lr1", "lr2", "lr3")


def click_propensity_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every pending email and write ``(id, is_click)`` as a headed CSV folder."""
    d = ClickData.load(spark, data_dir)
    root = (out_dir or f"{checkpoint_root(spark)}/tabprop-jobs/click_propensity").rstrip("/")
    fp = input_fingerprint(d.every_input(), "click_propensity")
    if committed_attempt(spark, root, fp) is None:
        write_scores(propensity(d.history, d.pending, d.campaigns, d.pairs), "id", "is_click", root, fp)
    return read_committed(spark, root, "id string, is_click double", {"header": "true"}, fp)


def holdout_scores(history: DataFrame, campaigns: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Train on history sent before a cut-off and score the later history.

    The cut-off is the approximate ``1 - holdout_share`` quantile of valid send
    times, so the later part holds about that share of rows. Returns the later
    rows with their label, every first-level score, the three stackers and the
    blend, plus the cut-off.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    minutes = F.round(hours_between(epoch, send_time("send_date")) * 60).cast("bigint")
    timed = materialise(history.withColumn("__t", minutes).where(F.col("__t").isNotNull()))
    cut = timed.agg(F.percentile_approx("__t", 1.0 - holdout_share, 10000).alias("__cut"))
    split = timed.crossJoin(cut)
    early = split.where(F.col("__t") < F.col("__cut")).drop("__t", "__cut")
    late = split.where(F.col("__t") >= F.col("__cut"))
    pending = late.select("id", "user_id", "campaign_id", "send_date", "received_at")
    probs = blend_weighted(stacked_probabilities(early, pending, campaigns), BLEND, "blend")
    labels = late.select("id", "is_click", (epoch + F.make_dt_interval(mins=F.col("__cut").cast("int"))).alias("cutoff"))
    return materialise(probs.join(labels, "id"))


def click_blend_holdout_auc(spark: SparkSession, data_dir: str, holdout_share: float = 0.2) -> DataFrame:
    """Exact ROC AUC on the latest sends of the blend, each stacker and each
    first-level score, all trained only on earlier sends."""
    from tabprop.operators.metrics import roc_auc

    d = ClickData.load(spark, data_dir)
    scored = holdout_scores(d.history, d.campaigns, holdout_share)
    names = ["blend", "lr1", "lr2", "lr3", "cp", "op", "nb"]
    long = scored.select("cutoff", "is_click", F.explode(F.array(*[
        F.struct(F.lit(n).alias("score_name"), F.col(n).cast("double").alias("score")) for n in names])).alias("s")
    ).select("cutoff", "is_click", "s.*")
    return roc_auc(long, "is_click", "score", by=["cutoff", "score_name"]).select(
        "cutoff", "score_name", "rows", "positives", "auc")


def click_score_lift(spark: SparkSession, data_dir: str, groups: int = 10) -> DataFrame:
    """Clicks that the highest scores capture on the latest fifth of the sends.

    The scores are those of ``propensity``, learned from the earlier sends. Held-out
    sends fall into ``groups`` groups of like size, highest scores first.
    """
    d = ClickData.load(spark, data_dir)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    sends = distinct_rows(d.sends, "id", ["user_id", "campaign_id", "send_date", "is_open", "is_click"]).withColumn(
        "minute", F.round(hours_between(epoch, send_time("send_date")) * 60).cast("bigint"))
    ordered = materialise(positions(sends.where(F.col("minute").isNotNull()), ["minute", "id"], "place"))
    n = ordered.count()
    early, late = (ordered.where(F.col("place") <= n - n // 5), ordered.where(F.col("place") > n - n // 5))
    scores = propensity(early, late.select("id", "user_id", "campaign_id"), d.campaigns)
    scored = late.select("id", F.col("is_click").alias("click")).join(
        scores.select("id", F.col("is_click").alias("score"), (-F.col("is_click")).alias("order")), "id")
    ranked = positions(materialise(scored), ["order", "id"], "place")

    size, larger = divmod(n // 5, groups)
    at = F.col("place") - 1
    group = F.when(at < larger * (size + 1), F.floor(at / (size + 1))).otherwise(
        larger + F.floor((at - larger * (size + 1)) / max(size, 1))) + 1
    report = ranked.groupBy(group.cast("int").alias("score_group")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("click").cast("bigint").alias("clicks"), F.avg("score").alias("mean_score"))
    higher = Window.orderBy("score_group")
    every = Window.partitionBy()
    return report.select(
        "score_group", "rows", "clicks", "mean_score", (F.col("clicks") / F.col("rows")).alias("click_rate"),
        F.try_divide(F.sum("clicks").over(higher), F.sum("clicks").over(every)).alias("click_share"))
