"""Tests for the models on held-out rows and degenerate input."""

from datetime import timedelta

import numpy as np
import pytest
from leadmill.models.forecast import FORECAST_START_DATE, forecast_revenue
from leadmill.models.segments import patient_segments
from leadmill.runtime import create_metadata_df
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("folder", ["tables", "large_tables"])
def test_segments_are_compact(spark, request, warehouse, folder):
    patients_pdf = patient_segments(
        spark, request.getfixturevalue(folder), warehouse.folder.path
    ).toPandas()
    log_features = np.log(
        [
            patients_pdf.recency_days + 1,
            patients_pdf.pay_days,
            patients_pdf.revenue.clip(0) + 1,
        ]
    ).T
    scaled_features = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = patients_pdf.segment_no.to_numpy()
    centroids = np.array(
        [scaled_features[labels == label].mean(0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(2)

    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.45 * (
        scaled_features**2
    ).sum()
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    stored_segments = (
        warehouse.table("patient_segments").read().orderBy("segment_no").collect()
    )
    assert [row.patients for row in stored_segments] == list(np.bincount(labels))
    assert np.allclose([row.centre for row in stored_segments], centroids)


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    def make_daily_row(day_offset: int) -> tuple:
        return (
            "A",
            FORECAST_START_DATE + timedelta(day_offset),
            day_offset % 7 * 100.0 if day_offset < 0 else 1e9,
        )

    daily_df = create_metadata_df(
        spark,
        list(map(make_daily_row, range(-70, 7))),
        "clinic string, pay_date date, revenue double",
    )
    forecasts = collect_sorted_rows(
        forecast_revenue(daily_df, FORECAST_START_DATE, 7), "pay_date", "forecast"
    )
    assert [value for _, value in forecasts] == pytest.approx(
        [100.0 * n for n in range(7)]
    )
