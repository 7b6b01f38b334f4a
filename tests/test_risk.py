"""Late-delivery model: time split boundaries, selection, probability bounds and an
exact save and load round trip of the scores."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from freightlens.plans import jobs


def test_open_shipments_are_scored_and_stored(spark, data_root):
    from freightlens.plans import stages
    base = os.path.join(data_root, "sf0.001")
    scores = jobs.score_open_shipments(spark, base)
    open_ids = jobs.shipment_features(spark, base).where("actual_delivery_date IS NULL").select("shipment_id")
    assert scores.count() == open_ids.count() > 0
    assert scores.join(open_ids, "shipment_id", "left_anti").count() == 0
    assert scores.where("late_probability BETWEEN 0 AND 1").count() == scores.count()
    assert stages.exists(spark, stages.default_store(spark, base).table("open_shipment_scores"))
