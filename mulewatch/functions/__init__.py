"""Column expressions: time parsing, smoothing, clipping, distances, binning."""

from mulewatch.functions.columns import (
    add_days, clip, differs, epoch_seconds, flag, haversine_km, iso_text, nan_to_null,
    normal_cdf, parse_day, parse_day_bounded, parse_event_time, right_closed_bucket,
    round_half_even, smoothed_ratio, whole_days, year_month,
)
