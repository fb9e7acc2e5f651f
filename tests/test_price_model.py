"""The price model beats the training mean on held-out offers and scores every unpriced offer."""

from __future__ import annotations

from pagewright import jobs
from pagewright.plans.price_model import held_out_errors, training_rows, unpriced_offers
from pagewright.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    history = read_table(spark, f"{data_root}/sf0.1", "offer_history")
    errors = held_out_errors(history).collect()[0]
    assert errors["test_rows"] > 100
    assert errors["model_mae"] < errors["mean_mae"]


def test_every_unpriced_offer_is_scored(spark, sf001):
    out = jobs.offer_price_model(spark, sf001)
    expected = unpriced_offers(read_table(spark, sf001, "offer_history"), read_table(spark, sf001, "offer_batches")).count()
    rows = out.collect()
    assert len(rows) == expected > 0
    assert all(r["price_per_m2"] is not None for r in rows)


def test_training_does_not_look_up_current_versions_again(spark, sf001):
    rows = training_rows(read_table(spark, sf001, "offer_history"))
    assert rows.count() > 0
    assert "Join" not in rows._jdf.queryExecution().toString()
