"""What earlier emails say about the next one: recency, past outcomes, and the words that recipients open and click."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprop.functions.columns import hours_between, send_time
from tabprop.operators.frames import distinct_rows
from tabprop.operators.ordering import running_totals
from tabprop.plans.click import HISTORY_SQL, PENDING_SQL, VALID_SQL, ClickData
from tabprop.session import materialise

WORD = r"(\p{L}+)"
# Recipients' emails that are compared with texts in one group.
EMAILS_PER_GROUP = 200_000


def email_recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per email: hours since the recipient's previous one, and their sends, opens and clicks before it.

    Emails are first summed per recipient and minute. Totals and the previous minute
    come from ranges of time, so one shared inbox with many emails doesn't end up in one task.
    """
    sends = ClickData.load(spark, data_dir).sent("user_id", "send_date", "is_open", "is_click")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    sends = materialise(sends.withColumn("minute", F.round(hours_between(epoch, send_time("send_date")) * 60).cast("bigint")))
    minutes = sends.where(F.col("minute").isNotNull() & F.col("user_id").isNotNull()).groupBy("user_id", "minute").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_open") == 1).alias("opens"),
        F.count_if(F.col("is_click") == 1).alias("clicks"))
    totals = running_totals(minutes, ["minute"], {
        "sends_so_far": F.col("n"), "opens_so_far": F.col("opens"), "clicks_so_far": F.col("clicks")},
        ["user_id"], highest={"previous": F.col("minute")})
    # Stored, so that Spark can split the emails of one inbox when they are joined.
    before = materialise(totals.select(
        "user_id", "minute", "previous", (F.col("sends_so_far") - F.col("n")).alias("sends"),
        (F.col("opens_so_far") - F.col("opens")).alias("opens"), (F.col("clicks_so_far") - F.col("clicks")).alias("clicks")))

    def known(name: str):
        return F.when(F.col("minute").isNotNull(), F.coalesce(name, F.lit(0))).cast("bigint").alias(f"earlier_{name}")

    return sends.join(before, ["user_id", "minute"], "left").select(
        "id", "split", known("sends"), known("opens"), known("clicks"),
        ((F.col("minute") - F.col("previous")) / 60.0).cast("double").alias("hours_since_previous"))


def campaign_words(campaigns: DataFrame) -> DataFrame:
    """The distinct lower-cased words of each campaign's subjects and bodies."""
    words = F.regexp_extract_all(F.concat_ws(" ", "subject", "email_body"), F.lit(WORD), F.lit(1))
    return campaigns.select("campaign_id", F.explode(words).alias("word")).select(
        "campaign_id", F.lower("word").alias("word")).distinct()


def subject_word_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and click rates of emails with each subject word, beside those of all emails without it.

    Outcomes are summed by campaign before words are attached, so the size of the
    history never meets the number of words.
    """
    d = ClickData.load(spark, data_dir)
    words = d.campaigns.select("campaign_id", F.explode(F.regexp_extract_all("subject", F.lit(WORD), F.lit(1))).alias("word")).select(
        "campaign_id", F.lower("word").alias("word")).distinct()
    names = ("sends", "opens", "known", "clicks")
    sums = materialise(d.pairs.groupBy("campaign_id").agg(*[F.sum(f"p_{n}").cast("bigint").alias(n) for n in names])
                       .join(d.campaigns.select("campaign_id").distinct(), "campaign_id", "left_semi"))
    every = sums.agg(*[F.sum(n).alias(f"all_{n}") for n in names])
    found = sums.join(words, "campaign_id").groupBy("word").agg(
        F.count(F.lit(1)).alias("campaigns"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).crossJoin(every)

    def other(name: str):
        return F.coalesce(f"all_{name}", F.lit(0)) - F.col(name)

    return found.select(
        "word", "campaigns", "sends", "opens", "clicks",
        F.try_divide("opens", "known").alias("open_rate"), F.try_divide("clicks", "sends").alias("click_rate"),
        F.try_divide(other("opens"), other("known")).alias("other_open_rate"),
        F.try_divide(other("clicks"), other("sends")).alias("other_click_rate"))


def _affinities(emails: pa.Table, texts: pa.Table) -> pa.Table:
    """Cosines of some recipients' pending campaigns with the words that they clicked.

    ``emails`` has a row per recipient and campaign with the number of clicks; ``texts`` has the
    distinct words of every campaign named there.
    """
    words = texts["words"].combine_chunks()
    codes = words.flatten().dictionary_encode()
    ends = np.cumsum(words.value_lengths().to_numpy())[:-1]
    own = dict(zip(texts["campaign"].to_pylist(), np.split(codes.indices.to_numpy(), ends)))
    profile = np.zeros(len(codes.dictionary))
    emails = emails.sort_by("user_id")
    users, campaigns, clicks = (emails[c].to_numpy() for c in ("user_id", "campaign_id", "clicks"))
    pending = emails["pending"].to_numpy()
    affinity = np.full(len(users), np.nan)
    starts = np.flatnonzero(np.diff(users, prepend=users[0] - 1))
    for start, end in zip(starts, [*starts[1:], len(users)]):
        rows = range(start, end)
        clicked = [i for i in rows if clicks[i] and campaigns[i] in own]
        for i in clicked:
            profile[own[campaigns[i]]] += clicks[i]
        length = np.sqrt(profile @ profile)
        for i in rows:
            if clicked and pending[i] and campaigns[i] in own:
                found = own[campaigns[i]]
                affinity[i] = min(profile[found].sum() / (length * np.sqrt(len(found))), 1.0)
        for i in clicked:
            profile[own[campaigns[i]]] = 0
    return pa.table({"user_id": users, "campaign_id": campaigns, "affinity": pa.array(affinity, from_pandas=True)}).filter(pending)


def email_text_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between each pending email's words and those of the emails its recipient clicked.

    Recipients are dealt into groups, and each group gets the texts of its campaigns once. Word
    counts are made and compared there, so no row per recipient and word is ever moved or stored.
    Emails to recipients without a click need no texts.
    """
    d = ClickData.load(spark, data_dir)
    texts = materialise(campaign_words(d.campaigns).groupBy("campaign_id").agg(F.collect_list("word").alias("words")))
    clicked = materialise(distinct_rows(d.sends, "id", ["user_id", "campaign_id", "is_click"])
                          .where((F.col("is_click") == 1) & F.col("user_id").isNotNull())
                          .groupBy("user_id", "campaign_id").agg(F.count(F.lit(1)).alias("clicks")))
    users = materialise(clicked.groupBy("user_id").agg(F.sum("clicks").alias("clicked_sends")))
    pending = distinct_rows(d.pending_raw, "id", ["user_id", "campaign_id"])
    asked = pending.select("user_id", "campaign_id").distinct().join(users, "user_id", "left_semi")
    emails = materialise(clicked.withColumn("pending", F.lit(False)).unionByName(
        asked.withColumn("pending", F.lit(True)), allowMissingColumns=True).where(F.col("campaign_id").isNotNull())
        .groupBy("user_id", "campaign_id").agg(F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"), F.bool_or("pending").alias("pending")))
    groups = max(spark.sparkContext.defaultParallelism, emails.count() // EMAILS_PER_GROUP)
    emails = emails.withColumn("group", F.pmod(F.xxhash64("user_id"), F.lit(groups)))
    needed = emails.select(F.col("group").alias("part"), F.col("campaign_id").alias("campaign")).distinct().join(
        texts.withColumnRenamed("campaign_id", "campaign"), "campaign")
    compared = emails.groupBy("group").cogroup(needed.groupBy("part")).applyInArrow(
        _affinities, "user_id bigint, campaign_id bigint, affinity double")
    return (pending.join(users, "user_id", "left").join(materialise(compared), ["user_id", "campaign_id"], "left")
            .select("id", F.coalesce("clicked_sends", F.lit(0)).cast("bigint").alias("clicked_sends"), "affinity"))


# ------------------------------------------------- expected results as SQL (DuckDB)

EMAIL_RECENCY_FEATURES_SQL = f"""WITH {HISTORY_SQL}, {PENDING_SQL},
r AS (SELECT id, user_id, send_date, is_open, is_click, 'history' AS split FROM h
      UNION ALL SELECT id, user_id, send_date, NULL, NULL, 'pending' FROM p),
v AS (SELECT r.*, CASE WHEN {VALID_SQL} THEN strptime(send_date, '%d-%m-%Y %H:%M') END AS ts FROM r)
SELECT id, split,
       CASE WHEN ts IS NOT NULL THEN count(user_id) OVER w END AS earlier_sends,
       CASE WHEN ts IS NOT NULL THEN count(CASE WHEN user_id IS NOT NULL AND is_open = 1 THEN 1 END) OVER w END AS earlier_opens,
       CASE WHEN ts IS NOT NULL THEN count(CASE WHEN user_id IS NOT NULL AND is_click = 1 THEN 1 END) OVER w END AS earlier_clicks,
       CASE WHEN user_id IS NOT NULL AND ts IS NOT NULL THEN epoch(ts - max(ts) OVER w) / 3600 END AS hours_since_previous
FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)"""

SUBJECT_WORD_RESPONSE_SQL = rf"""WITH {HISTORY_SQL},
k AS (SELECT * FROM h WHERE campaign_id IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)),
w AS (SELECT DISTINCT campaign_id, lower(word) AS word FROM (
        SELECT campaign_id, unnest(regexp_extract_all(subject, '\p{{L}}+')) AS word FROM campaigns)),
v AS (SELECT DISTINCT word FROM w WHERE campaign_id IN (SELECT campaign_id FROM k)),
f AS (SELECT v.word, k.*, EXISTS (SELECT 1 FROM w WHERE w.word = v.word AND w.campaign_id = k.campaign_id) AS has FROM v, k)
SELECT word, count(DISTINCT campaign_id) FILTER (WHERE has) AS campaigns, count(*) FILTER (WHERE has) AS sends,
       count(*) FILTER (WHERE has AND is_open = 1) AS opens, count(*) FILTER (WHERE has AND is_click = 1) AS clicks,
       avg(CASE WHEN is_open = 1 THEN 1.0 WHEN is_open IS NOT NULL THEN 0 END) FILTER (WHERE has) AS open_rate,
       avg(CASE WHEN is_click = 1 THEN 1.0 ELSE 0 END) FILTER (WHERE has) AS click_rate,
       avg(CASE WHEN is_open = 1 THEN 1.0 WHEN is_open IS NOT NULL THEN 0 END) FILTER (WHERE NOT has) AS other_open_rate,
       avg(CASE WHEN is_click = 1 THEN 1.0 ELSE 0 END) FILTER (WHERE NOT has) AS other_click_rate
FROM f GROUP BY word"""

EMAIL_TEXT_AFFINITY_SQL = rf"""WITH {HISTORY_SQL}, {PENDING_SQL},
w AS (SELECT DISTINCT campaign_id, lower(word) AS word FROM (
        SELECT campaign_id, unnest(regexp_extract_all(concat_ws(' ', subject, email_body), '\p{{L}}+')) AS word FROM campaigns)),
prof AS (SELECT user_id, word, count(*) AS n FROM h JOIN w USING (campaign_id) WHERE is_click = 1 GROUP BY 1, 2),
len AS (SELECT user_id, sqrt(sum(n * n)) AS l FROM prof GROUP BY 1),
c AS (SELECT user_id, count(*) AS clicked FROM h WHERE is_click = 1 GROUP BY 1),
size AS (SELECT campaign_id, sqrt(count(*)) AS s FROM w GROUP BY 1),
dot AS (SELECT p.id, sum(prof.n) AS d FROM p JOIN w USING (campaign_id) JOIN prof USING (user_id, word) GROUP BY 1)
SELECT p.id, coalesce(c.clicked, 0)::BIGINT AS clicked_sends,
       CASE WHEN len.l * size.s > 0 THEN least(coalesce(dot.d, 0) / (len.l * size.s), 1) END AS affinity
FROM p LEFT JOIN c USING (user_id) LEFT JOIN len USING (user_id) LEFT JOIN size USING (campaign_id) LEFT JOIN dot USING (id)"""
