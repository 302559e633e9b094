"""Long email texts must not be repeated per send or per recipient. All rows here are made up for the tests."""

import os
import random

import pytest

from tabprop.plans import recipients
from tabprop.plans.click import send_campaign_enrich
from tabprop.session import materialise
from tabprop.sources.tables import SCHEMAS, table_path


def _write(spark, folder: str, **tables) -> None:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))


def _campaign(number: int, subject: str, body: str) -> tuple:
    return number, "Others", 1, 1, 1, 1, body, subject, "https://example.com"


def _bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder))


def test_enriched_sends_store_each_text_about_once(spark, tmp_path):
    draw = random.Random(5)
    campaigns = [_campaign(c, "news", draw.randbytes(2000).hex()) for c in range(500)]
    sends = [(str(i), i % 50, draw.randrange(500), None, 0, 0, None) for i in range(10_000)]
    _write(spark, str(tmp_path), campaigns=campaigns, email_sends=sends, pending_sends=[])
    out = str(tmp_path / "out")
    send_campaign_enrich(spark, str(tmp_path)).write.parquet(out)
    assert spark.read.parquet(out).where("email_body is not null").count() == 10_000
    assert _bytes(out) < 3 * 500 * 4000


def test_text_affinity_moves_no_row_per_recipient_and_word(spark, tmp_path, monkeypatch):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(600)]
    draw = random.Random(6)
    campaigns = [_campaign(c, "news", " ".join(draw.sample(words, 300))) for c in range(20)] + [_campaign(20, "", "1 2")]
    sends = [(f"h{i}", i, i % 20, None, 1, 1, None) for i in range(400)] + [("h", 1000, 20, None, 1, 1, None)]
    pending = [(f"p{i}-{c}", i, c, None, None) for i in range(400) for c in (i % 20, 20)] + [("p", 1000, 1, None, None), ("q", 2000, 1, None, None)]
    _write(spark, str(tmp_path), campaigns=campaigns, email_sends=sends, pending_sends=pending)
    stored = []
    monkeypatch.setattr(recipients, "materialise", lambda df: stored.append(materialise(df)) or stored[-1])
    found = {r.id: (r.clicked_sends, r.affinity) for r in recipients.email_text_affinity(spark, str(tmp_path)).collect()}
    same = [a for i, (n, a) in found.items() if a is not None]
    assert len(found) == 802 and len(same) == 400 and same == pytest.approx([1.0] * 400)
    assert found["p"] == (1, None) and found["q"] == (0, None)
    assert max(df.count() for df in stored) <= 1300
