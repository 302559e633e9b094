"""Campaign email click propensity: statistics, first-level scores and reports.

History is the labelled send table with repeated send ids counted once; the
rows to score are the pending sends, likewise de-duplicated. A campaign's
attributes are the least value among its (possibly repeated) campaign rows.

Scale notes: per-user statistics grow with the data and are stored before rows
are joined to them by ``user_id``. Adaptive execution can then split the rows of one
shared inbox among tasks; it can't where the other side is an aggregate of the same
plan. Per-campaign and per-type tables are small; the planner broadcasts them when
their measured size allows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprop.functions.columns import contains_any, hour_band, hours_between, iso_weekday, send_hour, send_time
from tabprop.operators.frames import dedupe, distinct_rows, enrich, stack_splits
from tabprop.operators.growing import growing_sums
from tabprop.operators.metrics import roc_auc
from tabprop.operators.profile import compare_rates, first_groups, unpivot_text
from tabprop.session import checkpoint_root, materialise
from tabprop.sources.tables import read_table

ATTRIBUTES = ["communication_type", "total_links", "no_of_internal_links", "no_of_images", "no_of_sections"]
HACK_WORDS = ["Hack", "hack"]


class ClickData:
    """The three click tables, read lazily with declared schemas."""

    def __init__(self, campaigns: DataFrame, sends: DataFrame, pending: DataFrame, folder: str):
        self.folder = folder
        self.campaigns = campaigns
        self.sends = sends
        self.pending_raw = pending

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "ClickData":
        return cls(read_table(spark, data_dir, "campaigns"), read_table(spark, data_dir, "email_sends"),
                   read_table(spark, data_dir, "pending_sends"),
                   f"{checkpoint_root(spark)}/tabprop-jobs/click_pairs/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")

    def every_input(self) -> DataFrame:
        """One column over all three tables, to tell whether any of their files changed."""
        return self.sends.select("campaign_id").union(self.pending_raw.select("campaign_id")).union(
            self.campaigns.select("campaign_id"))

    @property
    def history(self) -> DataFrame:
        return dedupe(self.sends, "id")

    @property
    def pairs(self) -> DataFrame:
        """``pair_stats`` of the whole history, kept from one query to the next: only new files are read."""
        used = self.sends.select("id", "user_id", "campaign_id", "is_open", "is_click")
        return growing_sums(used, ["user_id", "campaign_id"], PAIR_SUMS, self.folder, "id")

    @property
    def pending(self) -> DataFrame:
        return dedupe(self.pending_raw, "id")

    def sent(self, *cols: str) -> DataFrame:
        """``id`` and ``cols`` of history and pending rows, tagged by ``split``; outcomes of pending rows are null."""
        known = [c for c in cols if c in self.pending_raw.columns]
        return all_rows(distinct_rows(self.sends, "id", cols), distinct_rows(self.pending_raw, "id", known))

    @property
    def profile(self) -> DataFrame:
        return campaign_profile(self.campaigns)


def campaign_profile(campaigns: DataFrame) -> DataFrame:
    """One row per campaign id: least value of each attribute, number of rows and
    whether any row's subject mentions a hackathon."""
    return campaigns.groupBy("campaign_id").agg(
        *[F.min(a).alias(a) for a in ATTRIBUTES],
        F.count(F.lit(1)).alias("campaign_rows"),
        F.bool_or(contains_any("subject", HACK_WORDS)).alias("has_hackathon"))


PAIR_SUMS = {"p_sends": "count(1)", "p_clicks": "sum(is_click)", "p_opens": "count_if(is_open = 1)", "p_known": "count(is_open)"}


def pair_stats(history: DataFrame) -> DataFrame:
    """Per (user, campaign): sends, clicks, opens and rows with a known open flag.

    User and type statistics are both sums over this table, so it is stored and the
    history is scanned and shuffled once for both; the pair key also spreads a very
    active user over many campaigns.
    """
    return materialise(history.groupBy("user_id", "campaign_id").agg(*[F.expr(v).alias(name) for name, v in PAIR_SUMS.items()]))


def _sum_stats(pairs: DataFrame, key: str, prefix: str) -> DataFrame:
    return pairs.groupBy(key).agg(*[F.sum(f"p_{m}").alias(f"{prefix}_{m}")
                                    for m in ("sends", "clicks", "opens", "known")])


def user_stats(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per user: sends, clicks, opens and rows with a known open flag; stored, so that joins can be split."""
    return materialise(_sum_stats(pairs if pairs is not None else pair_stats(history), "user_id", "u"))


def type_stats(history: DataFrame, profile: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per communication type of the history rows' campaigns, the same counts.

    Stored, so that Spark knows how small the table is when it joins rows to it;
    otherwise it would shuffle all of them by a key of a few values.
    """
    pairs = pairs if pairs is not None else pair_stats(history)
    typed = pairs.join(profile.select("campaign_id", "communication_type"), "campaign_id", "inner")
    return materialise(_sum_stats(typed.where(F.col("communication_type").isNotNull()), "communication_type", "t"))


def _rate(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.nullif(F.col(den), F.lit(0)))


def campaign_stats(pairs: DataFrame) -> DataFrame:
    """Per campaign: history sends and clicks (sums over the pair table)."""
    return pairs.groupBy("campaign_id").agg(F.sum("p_sends").alias("h_sends"), F.sum("p_clicks").alias("h_clicks"))


def with_rates(rows: DataFrame, history: DataFrame, profile: DataFrame,
               pairs: DataFrame | None = None) -> DataFrame:
    """Add ``cp`` and ``op``: the user's click and open rate over history, else the
    rate of the campaign's type, else 0. History rows include their own label."""
    typed = rows.join(profile.select("campaign_id", "communication_type"), "campaign_id", "left")
    pairs = pairs if pairs is not None else pair_stats(history)
    joined = (typed.join(user_stats(history, pairs), "user_id", "left")
              .join(type_stats(history, profile, pairs), "communication_type", "left"))
    return joined.withColumns({
        "cp": F.coalesce(_rate("u_clicks", "u_sends"), _rate("t_clicks", "t_sends"), F.lit(0.0)),
        "op": F.coalesce(_rate("u_opens", "u_known"), _rate("t_opens", "t_known"), F.lit(0.0)),
    }).drop("u_sends", "u_clicks", "u_opens", "u_known", "t_sends", "t_clicks", "t_opens", "t_known")


def all_rows(history: DataFrame, pending: DataFrame) -> DataFrame:
    """History and pending rows together, tagged by ``split``."""
    return stack_splits({"history": history, "pending": pending})


def campaign_share(history: DataFrame, pending: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Rows per campaign over history and pending, and their share of all rows."""
    pairs = pairs if pairs is not None else pair_stats(history)
    hist = campaign_stats(pairs).select("campaign_id", F.col("h_sends").alias("__n"))
    pend = pending.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("__n"))
    counts = hist.unionByName(pend).groupBy("campaign_id").agg(F.sum("__n").cast("bigint").alias("sends"))
    total = counts.agg(F.sum("sends").alias("__total"))
    return counts.crossJoin(total).select(
        "campaign_id", "sends", (F.col("sends") / F.col("__total")).cast("double").alias("share"))


def attribute_likelihoods(history: DataFrame, profile: DataFrame, fields: list[str],
                          pairs: DataFrame | None = None) -> DataFrame:
    """Share of clicked history rows carrying each non-null value of each field.

    The denominator counts every clicked row, including those whose value is null.
    Attributes belong to campaigns, so clicks are first summed per campaign.
    """
    pairs = pairs if pairs is not None else pair_stats(history)
    clicked = (campaign_stats(pairs).where(F.col("h_clicks") > 0)
               .join(profile.select("campaign_id", *ATTRIBUTES), "campaign_id", "left"))
    total = clicked.agg(F.sum("h_clicks").alias("__n"))
    long = unpivot_text(clicked, fields, keep=["h_clicks"], name="field").where(F.col("value").isNotNull())
    counts = long.groupBy("field", "value").agg(F.sum("h_clicks").cast("bigint").alias("clicked"))
    return counts.crossJoin(total).select(
        "field", "value", "clicked", (F.col("clicked") / F.col("__n")).cast("double").alias("likelihood"))


def bayes_campaign_factor(history: DataFrame, pending: DataFrame, profile: DataFrame,
                          pairs: DataFrame | None = None) -> DataFrame:
    """Per campaign id seen in history or pending: product of its five attribute
    likelihoods divided by its share of all rows.

    A value that no clicked row has, or a null value, takes the mean likelihood
    of the field's known values. The factor is null when history has no click.
    """
    pairs = pairs if pairs is not None else pair_stats(history)
    lik = attribute_likelihoods(history, profile, ATTRIBUTES, pairs)
    fallback = lik.groupBy("field").agg(F.avg("likelihood").alias("__fallback"))
    share = campaign_share(history, pending, pairs)
    attrs = share.select("campaign_id").join(profile.select("campaign_id", *ATTRIBUTES), "campaign_id", "left")
    long = unpivot_text(attrs, ATTRIBUTES, keep=["campaign_id"], name="field")
    looked = (long.join(lik.select("field", "value", "likelihood"), ["field", "value"], "left")
              .join(fallback, "field", "left")
              .withColumn("__l", F.coalesce("likelihood", "__fallback")))
    prod = looked.groupBy("campaign_id").agg(
        F.product("__l").alias("__prod"), F.count_if(F.col("__l").isNull()).alias("__missing"))
    return (prod.join(share, "campaign_id", "inner")
            .select("campaign_id", F.when(F.col("__missing") == 0, F.col("__prod") / F.col("share")).alias("nb_factor")))


def first_level_scores(history: DataFrame, pending: DataFrame, profile: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``op``, ``cp`` and ``nb`` for every history and pending row (split column).

    History rows' rates include their own label, as when the stackers were
    trained on them.
    """
    rows = all_rows(history.select("id", "user_id", "campaign_id", "is_click"),
                    pending.select("id", "user_id", "campaign_id"))
    pairs = pairs if pairs is not None else pair_stats(history)
    rated = with_rates(rows, history, profile, pairs)
    factor = bayes_campaign_factor(history, pending, profile, pairs)
    return (rated.join(factor, "campaign_id", "left")
            .withColumn("nb", F.col("cp") * F.col("nb_factor")).drop("nb_factor"))


def send_features(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """Send hour, its time-of-day band, ISO weekday and the hackathon flag."""
    hour = send_hour("send_date")
    out = rows.withColumns({"send_hour": hour, "weekday_type": iso_weekday("send_date")})
    out = out.withColumn("send_hour_category", hour_band("send_hour"))
    return out.join(profile.select("campaign_id", "has_hackathon"), "campaign_id", "left")


# ---------------------------------------------------------------- queries

def click_user_rate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """cp per pending email: user click rate, else type click rate, else 0."""
    d = ClickData.load(spark, data_dir)
    return with_rates(d.pending.select("id", "user_id", "campaign_id"), d.history, d.profile, d.pairs).select("id", "cp")


def click_open_rate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """op per pending email: user open rate, else type open rate, else 0."""
    d = ClickData.load(spark, data_dir)
    return with_rates(d.pending.select("id", "user_id", "campaign_id"), d.history, d.profile, d.pairs).select("id", "op")


def click_bayes_attribute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """nb per pending email: cp times the campaign's attribute likelihoods over its send share."""
    d = ClickData.load(spark, data_dir)
    scores = first_level_scores(d.history, d.pending, d.profile, d.pairs)
    return scores.where(F.col("split") == "pending").select("id", F.col("nb").cast("double"))


def click_bayes_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based score for history and pending rows: the pair's click rate, else
    the campaign's share of clicks, times cp over the campaign's send share."""
    d = ClickData.load(spark, data_dir)
    h, p = d.history, d.pending
    rows = all_rows(h.select("id", "user_id", "campaign_id"), p.select("id", "user_id", "campaign_id"))
    pairs = d.pairs
    rated = with_rates(rows, h, d.profile, pairs)
    pair = pairs.select("user_id", "campaign_id", (F.col("p_clicks") / F.col("p_sends")).alias("__pair"))
    per_campaign = campaign_stats(pairs)
    n_clicks = per_campaign.agg(F.coalesce(F.sum("h_clicks"), F.lit(0)).alias("__n"))
    click_share = per_campaign.where(F.col("h_clicks") > 0).select("campaign_id", F.col("h_clicks").alias("__c"))
    share = campaign_share(h, p, pairs).select("campaign_id", F.col("share").alias("__pc"))
    out = (rated.join(pair, ["user_id", "campaign_id"], "left")
           .join(click_share, "campaign_id", "left").join(share, "campaign_id", "left").crossJoin(n_clicks))
    r_or_s = F.coalesce(F.col("__pair"), F.coalesce(F.col("__c"), F.lit(0)) / F.col("__n"))
    return out.select("id", "split", F.when(F.col("__n") > 0, r_or_s * F.col("cp") / F.col("__pc"))
                      .cast("double").alias("score"))


def leave_one_out_user_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per history row computed without the row's own outcome."""
    d = ClickData.load(spark, data_dir)
    h = d.history
    typed = h.join(d.profile.select("campaign_id", "communication_type"), "campaign_id", "left")
    pairs = d.pairs
    j = typed.join(user_stats(h, pairs), "user_id", "left").join(type_stats(h, d.profile, pairs),
                                                                  "communication_type", "left")
    own_open = F.coalesce(F.col("is_open"), F.lit(0))
    own_known = F.col("is_open").isNotNull().cast("int")

    def loo(total, count, own, own_n):
        return F.try_divide((F.col(total) - own).cast("double"), F.nullif(F.col(count) - own_n, F.lit(0)))

    return j.select(
        "id",
        F.coalesce(loo("u_clicks", "u_sends", F.col("is_click"), F.lit(1)),
                   loo("t_clicks", "t_sends", F.col("is_click"), F.lit(1)), F.lit(0.0)).alias("cp_loo"),
        F.coalesce(loo("u_opens", "u_known", own_open, own_known),
                   loo("t_opens", "t_known", own_open, own_known), F.lit(0.0)).alias("op_loo"))


def click_user_rate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the in-sample user click rate over history rows."""
    d = ClickData.load(spark, data_dir)
    h = d.history
    scored = h.join(user_stats(h, d.pairs).select("user_id", (F.col("u_clicks") / F.col("u_sends")).alias("score")),
                    "user_id", "left")
    return roc_auc(scored, "is_click", "score").select("rows", "positives", "auc")


def user_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user sends, opens, clicks and both rates over history."""
    return compare_rates(ClickData.load(spark, data_dir).history, "user_id", "user_id")


def open_click_rates_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and click rates per communication type of history rows."""
    d = ClickData.load(spark, data_dir)
    typed = d.history.join(d.profile.select("campaign_id", "communication_type"), "campaign_id", "inner")
    return compare_rates(typed, "communication_type", "communication_type")


def open_click_rates_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and click rates per send hour of history rows."""
    sends = distinct_rows(ClickData.load(spark, data_dir).sends, "id", ["send_date", "is_open", "is_click"])
    return compare_rates(sends, send_hour("send_date"), "send_hour")


def open_click_rates_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and click rates per ISO weekday of history rows."""
    sends = distinct_rows(ClickData.load(spark, data_dir).sends, "id", ["send_date", "is_open", "is_click"])
    return compare_rates(sends, iso_weekday("send_date"), "weekday_type")


def first_types_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five communication types by name with their rates."""
    d = ClickData.load(spark, data_dir)
    typed = d.history.join(d.profile.select("campaign_id", "communication_type"), "campaign_id", "inner")
    rates = compare_rates(typed, "communication_type", "communication_type")
    return first_groups(rates, ["communication_type"], 5).select("communication_type", "open_rate", "click_rate")


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and pending volumes, opens, clicks and click rate per campaign."""
    d = ClickData.load(spark, data_dir)
    hist = d.history.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("history_sends"), F.count_if(F.col("is_open") == 1).cast("bigint").alias("opens"),
        F.count_if(F.col("is_click") == 1).cast("bigint").alias("clicks"))
    pend = d.pending.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("pending_sends"))
    out = (hist.join(pend, "campaign_id", "full")
           .join(d.profile.select("campaign_id", "communication_type", "campaign_rows"), "campaign_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "campaign_id", "communication_type",
        F.coalesce("campaign_rows", zero).alias("campaign_rows"),
        F.coalesce("history_sends", zero).alias("history_sends"),
        F.coalesce("pending_sends", zero).alias("pending_sends"),
        F.coalesce("opens", zero).alias("opens"), F.coalesce("clicks", zero).alias("clicks"),
        F.try_divide(F.col("clicks").cast("double"), F.nullif(F.col("history_sends"), F.lit(0))).alias("click_rate"))


def campaign_send_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's share of all history and pending sends."""
    d = ClickData.load(spark, data_dir)
    return campaign_share(d.history, d.pending, d.pairs)


def click_attribute_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clicked history rows with each value of the campaign id and five attributes."""
    d = ClickData.load(spark, data_dir)
    return attribute_likelihoods(d.history, d.profile, ["campaign_id", *ATTRIBUTES], d.pairs)


def user_campaign_click_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long user-by-campaign table of sends, clicks and click rate (present pairs only)."""
    return ClickData.load(spark, data_dir).pairs.select(
        "user_id", "campaign_id", F.col("p_sends").alias("sends"), F.coalesce("p_clicks", F.lit(0)).cast("bigint").alias("clicks")
    ).withColumn("click_rate", (F.col("clicks") / F.col("sends")).cast("double"))


def pending_user_history_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each pending email's recipient has send history."""
    d = ClickData.load(spark, data_dir)
    counts = materialise(d.pairs.groupBy("user_id").agg(F.sum("p_sends").alias("history_sends")))
    out = d.pending.select("id", "user_id").join(counts, "user_id", "left")
    n = F.coalesce(F.col("history_sends"), F.lit(0)).cast("bigint")
    return out.select("id", "user_id", (n > 0).alias("known_user"), n.alias("history_sends"))


def pending_unseen_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communication types of pending emails and whether history has them."""
    d = ClickData.load(spark, data_dir)
    types = d.profile.select("campaign_id", "communication_type")
    pend = (d.pending.join(types, "campaign_id", "left").groupBy("communication_type")
            .agg(F.count(F.lit(1)).alias("pending_sends")))
    hist = (d.history.join(types, "campaign_id", "inner").where(F.col("communication_type").isNotNull())
            .groupBy("communication_type").agg(F.count(F.lit(1)).alias("history_sends")))
    out = pend.join(hist, pend["communication_type"].eqNullSafe(hist["communication_type"]), "left")
    n = F.coalesce(hist["history_sends"], F.lit(0)).cast("bigint")
    return out.select(pend["communication_type"], pend["pending_sends"], n.alias("history_sends"),
                      (n > 0).alias("seen"))


def send_feature_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send hour, band, ISO weekday and hackathon flag for history and pending emails."""
    d = ClickData.load(spark, data_dir)
    return send_features(d.sent("campaign_id", "send_date"), d.profile).select(
        "id", "split", "send_hour", "send_hour_category", "weekday_type", "has_hackathon")


def send_campaign_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored send row with its campaign rows' attributes (left join).

    Sends are sorted by campaign first, while they are small. Equal texts then follow each
    other, so columnar files hold an email's body about once instead of once a send. They
    are stored in that order, since Spark drops a sort that comes right before a join.
    """
    d = ClickData.load(spark, data_dir)
    sends = materialise(d.sends.repartitionByRange("campaign_id", "id").sortWithinPartitions("campaign_id"))
    return enrich(sends, d.campaigns, "campaign_id").select(
        "id", "user_id", "campaign_id", "send_date", "is_open", "is_click", "received_at",
        "communication_type", "total_links", "no_of_internal_links", "no_of_images", "no_of_sections",
        "email_body", "subject", "email_url")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per send day: rows, rows stored more than a day late, and the largest delay."""
    d = ClickData.load(spark, data_dir)
    rows = d.sent("send_date", "received_at").withColumn("__ts", send_time("send_date"))
    rows = rows.where(F.col("__ts").isNotNull())
    delay = hours_between(F.col("__ts"), F.col("received_at"))
    return (rows.withColumns({"send_day": F.to_date("__ts"), "__delay": delay}).groupBy("send_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("__delay") > 24).cast("bigint").alias("late_rows"),
        F.max("__delay").cast("double").alias("max_delay_hours")))


def approx_distinct_users_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct recipients per campaign (1% relative error)."""
    d = ClickData.load(spark, data_dir)
    rows = d.sends.select("campaign_id", "user_id").unionByName(d.pending_raw.select("campaign_id", "user_id"))
    return rows.groupBy("campaign_id").agg(F.approx_count_distinct("user_id", 0.01).cast("double").alias("approx_users"))


def approx_user_send_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of history sends per user."""
    h = ClickData.load(spark, data_dir).history
    per_user = h.groupBy("user_id").agg(F.count(F.lit(1)).alias("x"))
    probs = [0.5, 0.9, 0.99]
    q = per_user.agg(F.percentile_approx("x", probs, 10000).alias("v"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("v").alias("s"))).alias("z")
                    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.s").cast("double").alias("sends_per_user"))


# ------------------------------------------------- expected results as SQL (DuckDB)
# Each constant states one query's result over views named like the tables.

def _unpivot_sql(src: str, fields: list[str], keep: str = "") -> str:
    lead = f"{keep}, " if keep else ""
    return " UNION ALL ".join(
        f"SELECT {lead}'{f}' AS field, CAST({f} AS VARCHAR) AS value FROM {src}" for f in fields)


HISTORY_SQL = "h AS (SELECT DISTINCT * FROM email_sends)"
PENDING_SQL = "p AS (SELECT DISTINCT * FROM pending_sends)"
PROFILE_SQL = ("prof AS (SELECT campaign_id, " + ", ".join(f"min({a}) AS {a}" for a in ATTRIBUTES)
                + ", count(*) AS campaign_rows, bool_or(contains(subject, 'Hack') OR contains(subject, 'hack'))"
                " AS has_hackathon FROM campaigns GROUP BY campaign_id)")
VALID_SQL = ("(regexp_full_match(send_date, '\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}') "
              "AND try_strptime(send_date, '%d-%m-%Y %H:%M') IS NOT NULL)")
_RATES_SQL = ("count(*)::BIGINT AS sends, count(*) FILTER (WHERE is_open = 1)::BIGINT AS opens, "
              "count(*) FILTER (WHERE is_click = 1)::BIGINT AS clicks, "
              "count(*) FILTER (WHERE is_open = 1)::DOUBLE / nullif(count(is_open), 0) AS open_rate, "
              "count(*) FILTER (WHERE is_click = 1)::DOUBLE / count(*) AS click_rate")
_SCORES_SQL = f"""{HISTORY_SQL}, {PENDING_SQL}, {PROFILE_SQL},
us AS (SELECT user_id, avg(is_click) AS ucr, avg(is_open) AS uor FROM h GROUP BY user_id),
ts AS (SELECT prof.communication_type, avg(is_click) AS tcr, avg(is_open) AS tor
       FROM h JOIN prof USING (campaign_id) WHERE prof.communication_type IS NOT NULL GROUP BY 1),
allr AS (SELECT id, user_id, campaign_id, 'history' AS split FROM h
         UNION ALL SELECT id, user_id, campaign_id, 'pending' FROM p),
rated AS (SELECT allr.*, coalesce(ucr, tcr, 0)::DOUBLE AS cp, coalesce(uor, tor, 0)::DOUBLE AS op
          FROM allr LEFT JOIN prof USING (campaign_id) LEFT JOIN us USING (user_id)
          LEFT JOIN ts USING (communication_type)),
pc AS (SELECT campaign_id, count(*)::DOUBLE / (SELECT count(*) FROM allr) AS pc FROM allr GROUP BY 1),
clk AS (SELECT h.campaign_id, {", ".join("prof." + a for a in ATTRIBUTES)}
        FROM h LEFT JOIN prof USING (campaign_id) WHERE h.is_click = 1),
lik AS (SELECT field, value, count(*)::DOUBLE / (SELECT count(*) FROM clk) AS l
        FROM ({_unpivot_sql("clk", ATTRIBUTES)}) WHERE value IS NOT NULL GROUP BY 1, 2),
fb AS (SELECT field, avg(l) AS fb FROM lik GROUP BY 1),
ca AS (SELECT pc.campaign_id, {", ".join("prof." + a for a in ATTRIBUTES)}
       FROM pc LEFT JOIN prof USING (campaign_id)),
fac AS (SELECT u.campaign_id, product(coalesce(lik.l, fb.fb)) AS prod,
               count(*) FILTER (WHERE coalesce(lik.l, fb.fb) IS NULL) AS miss
        FROM ({_unpivot_sql("ca", ATTRIBUTES, "campaign_id")}) u
        LEFT JOIN lik USING (field, value) LEFT JOIN fb USING (field) GROUP BY 1),
scored AS (SELECT rated.*, rated.cp * CASE WHEN fac.miss = 0 THEN fac.prod / pc.pc END AS nb
           FROM rated LEFT JOIN fac USING (campaign_id) LEFT JOIN pc USING (campaign_id))"""

USER_TARGET_RATES_SQL = f"WITH {HISTORY_SQL} SELECT user_id, {_RATES_SQL} FROM h GROUP BY user_id"

OPEN_CLICK_RATES_BY_TYPE_SQL = f"""WITH {HISTORY_SQL}, {PROFILE_SQL}
SELECT prof.communication_type, {_RATES_SQL} FROM h JOIN prof USING (campaign_id)
WHERE prof.communication_type IS NOT NULL GROUP BY 1"""

OPEN_CLICK_RATES_BY_HOUR_SQL = f"""WITH {HISTORY_SQL}
SELECT hour(strptime(send_date, '%d-%m-%Y %H:%M'))::INT AS send_hour, {_RATES_SQL}
FROM h WHERE {VALID_SQL} GROUP BY 1"""

OPEN_CLICK_RATES_BY_WEEKDAY_SQL = f"""WITH {HISTORY_SQL}
SELECT isodow(strptime(send_date, '%d-%m-%Y %H:%M'))::INT AS weekday_type, {_RATES_SQL}
FROM h WHERE {VALID_SQL} GROUP BY 1"""

FIRST_TYPES_BY_NAME_SQL = f"""SELECT communication_type, open_rate, click_rate
FROM ({OPEN_CLICK_RATES_BY_TYPE_SQL}) ORDER BY communication_type LIMIT 5"""

CAMPAIGN_PERFORMANCE_SQL = f"""WITH {HISTORY_SQL}, {PENDING_SQL}, {PROFILE_SQL},
hs AS (SELECT campaign_id, count(*) AS hs, count(*) FILTER (WHERE is_open = 1) AS o, count(*) FILTER (WHERE is_click = 1) AS c
       FROM h GROUP BY 1),
ps AS (SELECT campaign_id, count(*) AS ps FROM p GROUP BY 1),
ids AS (SELECT campaign_id FROM hs UNION SELECT campaign_id FROM ps)
SELECT ids.campaign_id, prof.communication_type, coalesce(prof.campaign_rows, 0)::BIGINT AS campaign_rows,
       coalesce(hs.hs, 0)::BIGINT AS history_sends, coalesce(ps.ps, 0)::BIGINT AS pending_sends,
       coalesce(hs.o, 0)::BIGINT AS opens, coalesce(hs.c, 0)::BIGINT AS clicks,
       hs.c::DOUBLE / nullif(hs.hs, 0) AS click_rate
FROM ids LEFT JOIN prof USING (campaign_id) LEFT JOIN hs USING (campaign_id) LEFT JOIN ps USING (campaign_id)"""

CAMPAIGN_SEND_SHARE_SQL = """WITH r AS (SELECT DISTINCT id, campaign_id FROM email_sends
                UNION ALL SELECT DISTINCT id, campaign_id FROM pending_sends)
SELECT campaign_id, count(*)::BIGINT AS sends, count(*)::DOUBLE / (SELECT count(*) FROM r) AS share
FROM r GROUP BY 1"""

CLICK_ATTRIBUTE_LIKELIHOODS_SQL = f"""WITH {HISTORY_SQL}, {PROFILE_SQL},
clk AS (SELECT h.campaign_id, {", ".join("prof." + a for a in ATTRIBUTES)}
        FROM h LEFT JOIN prof USING (campaign_id) WHERE h.is_click = 1)
SELECT field, value, count(*)::BIGINT AS clicked, count(*)::DOUBLE / (SELECT count(*) FROM clk) AS likelihood
FROM ({_unpivot_sql("clk", ["campaign_id", *ATTRIBUTES])}) WHERE value IS NOT NULL GROUP BY 1, 2"""

USER_CAMPAIGN_CLICK_MATRIX_SQL = f"""WITH {HISTORY_SQL}
SELECT user_id, campaign_id, count(*)::BIGINT AS sends, count(*) FILTER (WHERE is_click = 1)::BIGINT AS clicks,
       count(*) FILTER (WHERE is_click = 1)::DOUBLE / count(*) AS click_rate FROM h GROUP BY 1, 2"""

PENDING_USER_HISTORY_FLAG_SQL = f"""WITH {HISTORY_SQL}, {PENDING_SQL},
u AS (SELECT user_id, count(*) AS n FROM h GROUP BY 1)
SELECT p.id, p.user_id, coalesce(u.n, 0) > 0 AS known_user, coalesce(u.n, 0)::BIGINT AS history_sends
FROM p LEFT JOIN u USING (user_id)"""

PENDING_UNSEEN_TYPES_SQL = f"""WITH {HISTORY_SQL}, {PENDING_SQL}, {PROFILE_SQL},
pt AS (SELECT prof.communication_type, count(*) AS n FROM p LEFT JOIN prof USING (campaign_id) GROUP BY 1),
ht AS (SELECT prof.communication_type, count(*) AS n FROM h JOIN prof USING (campaign_id)
       WHERE prof.communication_type IS NOT NULL GROUP BY 1)
SELECT pt.communication_type, pt.n::BIGINT AS pending_sends, coalesce(ht.n, 0)::BIGINT AS history_sends,
       coalesce(ht.n, 0) > 0 AS seen
FROM pt LEFT JOIN ht ON pt.communication_type IS NOT DISTINCT FROM ht.communication_type"""

CLICK_USER_RATE_SCORES_SQL = f"WITH {_SCORES_SQL} SELECT id, cp FROM scored WHERE split = 'pending'"
CLICK_OPEN_RATE_SCORES_SQL = f"WITH {_SCORES_SQL} SELECT id, op FROM scored WHERE split = 'pending'"
CLICK_BAYES_ATTRIBUTE_SCORES_SQL = f"WITH {_SCORES_SQL} SELECT id, nb FROM scored WHERE split = 'pending'"

CLICK_BAYES_ITEM_SCORES_SQL = f"""WITH {_SCORES_SQL},
pair AS (SELECT user_id, campaign_id, avg(is_click) AS r FROM h GROUP BY 1, 2),
cs AS (SELECT campaign_id, count(*) AS c FROM h WHERE is_click = 1 GROUP BY 1),
n AS (SELECT count(*) AS n FROM h WHERE is_click = 1)
SELECT scored.id, scored.split,
       CASE WHEN n.n > 0 THEN coalesce(pair.r, coalesce(cs.c, 0)::DOUBLE / n.n) * scored.cp / pc.pc END AS score
FROM scored LEFT JOIN pair USING (user_id, campaign_id) LEFT JOIN cs USING (campaign_id)
LEFT JOIN pc USING (campaign_id) CROSS JOIN n"""

LEAVE_ONE_OUT_USER_CLICK_RATES_SQL = f"""WITH {HISTORY_SQL}, {PROFILE_SQL},
t AS (SELECT h.*, prof.communication_type FROM h LEFT JOIN prof USING (campaign_id)),
us AS (SELECT user_id, count(*) AS n, sum(is_click) AS c, count(is_open) AS k, sum(is_open) AS o
       FROM h GROUP BY 1),
ts AS (SELECT communication_type, count(*) AS n, sum(is_click) AS c, count(is_open) AS k, sum(is_open) AS o
       FROM t WHERE communication_type IS NOT NULL GROUP BY 1)
SELECT t.id,
  coalesce((us.c - t.is_click)::DOUBLE / nullif(us.n - 1, 0),
           (ts.c - t.is_click)::DOUBLE / nullif(ts.n - 1, 0), 0) AS cp_loo,
  coalesce((coalesce(us.o, 0) - coalesce(t.is_open, 0))::DOUBLE
             / nullif(us.k - CASE WHEN t.is_open IS NULL THEN 0 ELSE 1 END, 0),
           (coalesce(ts.o, 0) - coalesce(t.is_open, 0))::DOUBLE
             / nullif(ts.k - CASE WHEN t.is_open IS NULL THEN 0 ELSE 1 END, 0), 0) AS op_loo
FROM t LEFT JOIN us USING (user_id) LEFT JOIN ts USING (communication_type)"""

CLICK_USER_RATE_AUC_SQL = f"""WITH {HISTORY_SQL},
us AS (SELECT user_id, sum(is_click)::DOUBLE / count(*) AS s FROM h GROUP BY 1),
sc AS (SELECT us.s AS score, count(*) FILTER (WHERE is_click = 1) AS pos, count(*) FILTER (WHERE is_click <> 1) AS neg
       FROM h JOIN us USING (user_id) GROUP BY 1),
cum AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                                 AND 1 PRECEDING), 0) AS below FROM sc)
SELECT (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM cum"""

SEND_FEATURE_DERIVATION_SQL = f"""WITH {HISTORY_SQL}, {PENDING_SQL}, {PROFILE_SQL},
allr AS (SELECT id, campaign_id, send_date, 'history' AS split FROM h
         UNION ALL SELECT id, campaign_id, send_date, 'pending' FROM p),
v AS (SELECT allr.*, CASE WHEN {VALID_SQL} THEN strptime(send_date, '%d-%m-%Y %H:%M') END AS ts FROM allr)
SELECT id, split, hour(ts)::INT AS send_hour,
       CASE WHEN hour(ts) BETWEEN 1 AND 6 THEN 'EM' WHEN hour(ts) BETWEEN 7 AND 12 THEN 'M'
            WHEN hour(ts) BETWEEN 13 AND 18 THEN 'AN' WHEN hour(ts) BETWEEN 19 AND 23 THEN 'N' END
         AS send_hour_category,
       isodow(ts)::INT AS weekday_type, prof.has_hackathon
FROM v LEFT JOIN prof USING (campaign_id)"""

SEND_CAMPAIGN_ENRICH_SQL = """SELECT s.id, s.user_id, s.campaign_id, s.send_date, s.is_open, s.is_click, s.received_at,
       c.communication_type, c.total_links, c.no_of_internal_links, c.no_of_images, c.no_of_sections,
       c.email_body, c.subject, c.email_url
FROM email_sends s LEFT JOIN campaigns c USING (campaign_id)"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {HISTORY_SQL}, {PENDING_SQL},
allr AS (SELECT send_date, received_at FROM h UNION ALL SELECT send_date, received_at FROM p),
v AS (SELECT strptime(send_date, '%d-%m-%Y %H:%M') AS ts, received_at FROM allr WHERE {VALID_SQL})
SELECT ts::DATE AS send_day, count(*)::BIGINT AS rows,
       count_if(epoch_us(received_at) - epoch_us(ts) > 24 * 3600e6)::BIGINT AS late_rows,
       max((epoch_us(received_at) - epoch_us(ts)) / 3600e6) AS max_delay_hours
FROM v GROUP BY 1"""
