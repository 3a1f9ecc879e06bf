"""Physical plan checks: no Python on the data path, pruned scans and bounded broadcasts."""

import pytest

from meterlab.jobs import loading, meters, segments, weather
from meterlab.plans import summary as S


@pytest.fixture
def plan(capsys):
    def text(df) -> str:
        capsys.readouterr()
        df.explain(mode="formatted")
        return capsys.readouterr().out

    return text


@pytest.mark.parametrize(
    "job",
    [segments.peak_weekday, segments.monthly_profile_pivot, weather.condition_ranking, weather.usage_with_weather_asof,
     meters.meter_gaps, meters.zero_usage_runs, meters.top_meters_per_segment, loading.validation_summary],
)
def test_no_python_evaluation(spark, data_dir, plan, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_weather_is_broadcast_and_readings_pruned(spark, data_dir, plan):
    df = weather.usage_with_weather(spark, f"{data_dir}/sf0.001")
    text = plan(df)
    assert "BroadcastHashJoin" in text
    # Only the columns the result needs are read from the readings.
    assert "ReadSchema: struct<lclid:string,tstp:string,energy_kwh_hh:string>" in text
    assert "received_at" not in text


def test_top_k_limits_before_shuffle(spark, data_dir, plan):
    text = plan(meters.top_meters_per_segment(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_profiles_aggregate_before_the_register_join(spark, data_dir, plan):
    root = f"{data_dir}/sf0.001"
    summary = S.usage_summary(loading.read_readings(spark, root))
    text = plan(S.weekday_profile(S.with_segments(summary, loading.read_households(spark, root), whole=True)))
    join_at = text.index("HashJoin")
    # The per-meter partial sums are computed below the join, not above it only.
    assert "HashAggregate" in text[join_at:] or "SortAggregate" in text[join_at:]
    assert "partial_sum" in text
