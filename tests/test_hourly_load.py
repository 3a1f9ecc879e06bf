"""The hourly load stream works out the versions of a batch once."""

from counting import watched

from meterlab.sources.tables import read_households
from meterlab.streaming import jobs as S


def test_versions_of_a_batch_are_worked_out_once(spark, data_dir, tmp_path, monkeypatch):
    counts, latest = [], S.latest_versions

    def watch(batch):
        versions, seen = watched(latest(batch))
        counts.append((seen, latest(batch).count()))
        return versions

    monkeypatch.setattr(S, "latest_versions", watch)
    root = f"{data_dir}/odd"
    assert S.stream_hourly_segment_load(spark, root, str(tmp_path), read_households(spark, root)).count() > 0
    assert counts and all(seen.value == n for seen, n in counts)
