"""Jobs that were stopped, and streams whose input was replaced. The ratings are made up."""

from __future__ import annotations

import pytest

from starlens.plans import refresh
from starlens.streaming.jobs import stream_delivery_rmse, stream_global_mean, stream_movie_rating_counts

RATINGS = "user_id long, movie_id long, rating double, rated_at long"


def write(spark, folder, rows, stars, mode="overwrite", first=0):
    spark.createDataFrame([(first + i, 1, stars, i) for i in range(rows)], RATINGS).coalesce(1).write.mode(mode).parquet(
        str(folder / "ratings.parquet"))


def test_streams_start_afresh_when_their_input_is_replaced(spark, tmp_path):
    folder = str(tmp_path)
    write(spark, tmp_path, 10, 4.0)
    assert tuple(stream_global_mean(spark, folder).first()) == (10, 4.0)
    assert stream_movie_rating_counts(spark, folder).first()["n_rows"] == 10
    write(spark, tmp_path, 20, 3.0)
    assert tuple(stream_global_mean(spark, folder).first()) == (20, 3.0)
    assert stream_movie_rating_counts(spark, folder).first()["n_rows"] == 20
    # A file that is merely added continues the stream: it is the only one read.
    write(spark, tmp_path, 5, 5.0, mode="append", first=100)
    assert tuple(stream_global_mean(spark, folder).first()) == (25, 3.4)
    assert tuple(stream_global_mean(spark, folder).first()) == (25, 3.4)


def test_rewritten_deliveries_are_scored_once(spark, tmp_path):
    write(spark, tmp_path, 10, 4.0)
    lines = spark.createDataFrame([(1, "f", None, "1::1::5::20"), (2, "f", None, "2::1::3::20")],
                                  "line_id long, file_name string, received_at timestamp, line string")
    for _ in range(2):
        lines.write.mode("overwrite").parquet(str(tmp_path / "rating_lines.parquet"))
        assert [(r["n_scored"], r["rmse"]) for r in stream_delivery_rmse(spark, str(tmp_path)).collect()] == [(2, 1.0)]


def test_refresh_goes_on_within_a_step(spark, sf001, tmp_path, monkeypatch):
    expected = sorted(map(tuple, refresh.daily_model_refresh(spark, sf001, out_dir=str(tmp_path / "whole")).collect()), key=repr)
    score, out = refresh.score_files, str(tmp_path / "stopped")

    def stop(*args):
        score(*args)
        raise InterruptedError

    monkeypatch.setattr(refresh, "score_files", stop)
    with pytest.raises(InterruptedError):
        refresh.daily_model_refresh(spark, sf001, out_dir=out)
    monkeypatch.setattr(refresh, "score_files", score)
    written = {p for p in (tmp_path / "stopped").rglob("attempt=*")}
    assert any("versions" in str(p) for p in written) and any("movie_effects" in str(p) for p in written)
    found = sorted(map(tuple, refresh.daily_model_refresh(spark, sf001, out_dir=out).collect()), key=repr)
    assert len(found) == len(expected) and [r[0] for r in found] == [r[0] for r in expected]
    again = [p for p in (tmp_path / "stopped").rglob("attempt=*") if p.parent in {w.parent for w in written}]
    assert set(again) == written
