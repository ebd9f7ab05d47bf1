"""Revenue movements, activity before churn and feedback words against plain Python."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest

from churnlens.operators import movements as M
from churnlens.operators.typing import clean_tables
from tests.helpers import raw_tables


def test_no_retained_account_and_empty_tables(spark):
    rows = {"accounts": [{"account_id": "a"}], "churn_events": [{"account_id": "a", "churn_date": "2024-03-01"}]}
    found = M.usage_before_churn(clean_tables(raw_tables(spark, **rows))).collect()
    assert [(r.window_days, r.usage_count, r.retained_mean_usage_count) for r in sorted(found, key=lambda r: r.window_days)] == [(30, 0, None), (60, 0, None), (90, 0, None)]
    empty = clean_tables(raw_tables(spark))
    assert M.usage_before_churn(empty).count() == M.mrr_movements(empty["subscriptions"]).count() == M.feedback_words(empty["churn_events"]).count() == 0


def test_feedback_words_count_once_per_comment(spark):
    rows = [{"reason_code": "price", "feedback_text": "Café CAFÉ, too-dear\nCafé2"}, {"reason_code": "support", "feedback_text": "too slow"}]
    found = M.feedback_words(clean_tables(raw_tables(spark, churn_events=rows))["churn_events"]).where("reason_code = 'price'").orderBy("rank").collect()
    assert [(r.word, r.comments, r.other_share) for r in found] == [("café", 1, 0.0), ("dear", 1, 0.0), ("too", 1, 1.0)]
