"""Stored rows of click jobs hold no more than later steps read."""

from tabprop.plans import click, click_export, click_models


def stored(df) -> set[str]:
    """Columns of the files that ``df`` reads."""
    return set(df.sparkSession.read.parquet(*df.inputFiles()).columns)


def test_history_rows_are_scored_without_their_ids(spark, sf0001):
    d = click.ClickData.load(spark, sf0001)
    table = click_models.score_table(d.history, d.pending, d.campaigns)
    assert stored(table) == {"id", "split", "is_click", "op", "cp", "nb", "__w"}
    known = {r.split: r.n for r in table.groupBy("split").agg({"id": "count"}).toDF("split", "n").collect()}
    assert known == {"history": 0, "pending": d.pending.count()}


def test_a_dictionary_needs_no_ids(spark, sf0001):
    d = click.ClickData.load(spark, sf0001)
    assert stored(click_export.ffm_rows(d)) == {"id", "split", "label", *click_export.FFM_FIELDS}
    alone = click_export.ffm_rows(d, with_ids=False)
    assert stored(alone) == set(click_export.FFM_FIELDS)
    whole = click_export.dictionary_of(click_export.ffm_rows(d))
    assert sorted(click_export.dictionary_of(alone).collect()) == sorted(whole.collect())
