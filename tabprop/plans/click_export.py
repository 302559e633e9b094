"""Click feature encodings: equal-width bins, ordinal codes, the shared field
dictionary and the field-aware factorisation text export, plus the seeded
shuffle of the history used for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprop.functions.columns import value_text
from tabprop.operators.encode import equal_width_bins, field_dictionary, ordinal_dictionary
from tabprop.operators.sampling import shuffle_positions
from tabprop.plans.click import ATTRIBUTES, ClickData, all_rows, send_features, with_rates
from tabprop.session import checkpoint_root, materialise
from tabprop.sources.sinks import input_fingerprint, read_committed, write_lines

COUNTS = ["total_links", "no_of_internal_links", "no_of_images", "no_of_sections"]
# Field order of the export lines: field i is written as "i:code:1".
FFM_FIELDS = ["communication_type", "total_links", "no_of_internal_links", "no_of_images", "no_of_sections",
              "send_hour", "weekday_type", "cp", "op"]
BINNED = COUNTS + ["cp", "op"]
MISSING = "NA"


def ffm_rows(d: ClickData, with_ids: bool = True) -> DataFrame:
    """Every history and pending row with its nine field values as text ('NA' for null).

    With ids, each send comes once, with its ``id``, ``split`` and ``label``. Without them the
    rows hold the same values, but copies of a send stay, which saves a shuffle of all sends.
    """
    cols = ["user_id", "campaign_id", "send_date"]
    sent = d.sent(*cols, "is_click") if with_ids else all_rows(d.sends.select(*cols), d.pending_raw.select(*cols))
    # Hour and weekday first: the join by user then carries them instead of the longer send date.
    sent = send_features(sent, d.profile).drop("send_date")
    rated = with_rates(sent, d.history, d.profile, d.pairs).drop("communication_type")
    feats = rated.join(d.profile.select("campaign_id", *ATTRIBUTES), "campaign_id", "left")
    keep = ["id", "split", "label"] if with_ids else []
    if with_ids:
        feats = feats.withColumn("label", F.when(F.col("split") == "history", F.col("is_click")).otherwise(F.lit(0)))
    # The bin ranges, the dictionary and the lines all read these rows: write them
    # once to the shared checkpoint folder instead of recomputing them per use.
    feats = materialise(feats.select(*keep, *FFM_FIELDS))
    binned = equal_width_bins(feats, BINNED, 6, suffix="_bin")
    values = {f: F.coalesce(value_text(f"{f}_bin" if f in BINNED else f,
                                       "int" if f in BINNED else dict(binned.dtypes)[f]), F.lit(MISSING))
              for f in FFM_FIELDS}
    return binned.select(*keep, *[v.alias(f) for f, v in values.items()])


def dictionary_of(rows: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(i).alias("field_index"), F.col(f).alias("value"))
                      for i, f in enumerate(FFM_FIELDS)])
    long = rows.select(F.explode(pairs).alias("p")).select("p.*")
    return field_dictionary(long)


def ffm_lines(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One line per row: label, then ``i:code:1`` for each field. The
    dictionary holds bins, hours, weekdays and campaign types, so it travels as one
    row of maps and rows are never regrouped."""
    entry = F.struct("value", "code")
    codes = dictionary.agg(*[F.map_from_entries(F.collect_list(F.when(F.col("field_index") == i, entry))).alias(f"__c{i}")
                             for i in range(len(FFM_FIELDS))])
    tokens = [F.col("label").cast("string")] + [
        F.concat(F.lit(f"{i}:"), F.try_element_at(f"__c{i}", F.col(f)).cast("string"), F.lit(":1"))
        for i, f in enumerate(FFM_FIELDS)]
    return rows.crossJoin(codes).select("id", "split", F.concat_ws(" ", *tokens).alias("line"))


def export_ffm(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, DataFrame]:
    """Write the export lines as text part files, once per input fingerprint; the folder and the lines."""
    d = ClickData.load(spark, data_dir)
    rows = ffm_rows(d)
    lines = materialise(ffm_lines(rows, dictionary_of(rows)))
    return write_lines(lines, "line", out_dir, input_fingerprint(d.every_input(), "ffm")), lines


# ---------------------------------------------------------------- queries

def campaign_equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickData.load(spark, data_dir).campaigns
    return equal_width_bins(c, COUNTS, 6).select("campaign_id", *[f"{x}_bin" for x in COUNTS])


def send_feature_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ClickData.load(spark, data_dir)
    rows = send_features(d.sent("campaign_id", "send_date"), d.profile)
    return ordinal_dictionary(d.campaigns, ["communication_type"]).unionByName(
        ordinal_dictionary(rows, ["send_hour", "send_hour_category", "weekday_type"]))


def ffm_field_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary_of(ffm_rows(ClickData.load(spark, data_dir), with_ids=False)).select("field", "field_index", "value", "code")


def ffm_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines to a folder of text files and return them with their send ids."""
    return export_ffm(spark, data_dir, out_dir or f"{checkpoint_root(spark)}/tabprop-jobs/ffm_export")[1]


def history_shuffle(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    h = ClickData.load(spark, data_dir).history.select("id")
    return shuffle_positions(h, "id", seed).select("id", "position")


def read_ffm(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_committed(spark, out_dir, "value string")


# ------------------------------------------------- expected results as SQL (DuckDB)
# Each constant states one query's result over views named like the tables.

CAMPAIGN_EQUAL_WIDTH_BINS_SQL = "WITH r AS (SELECT " + ", ".join(
    f"min({c})::DOUBLE AS m_{c}, max({c})::DOUBLE AS x_{c}" for c in COUNTS) + " FROM campaigns) SELECT campaign_id, " + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN (" + " + ".join(
        f"CASE WHEN m_{c} + {k} * (x_{c} - m_{c}) / 6 < {c} THEN 1 ELSE 0 END" for k in range(1, 6))
    + f")::INT END AS {c}_bin" for c in COUNTS) + " FROM campaigns CROSS JOIN r"
