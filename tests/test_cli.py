"""Test the command-line interface."""

import pytest

from kerbline.cli import STREAMING_JOBS, main
from tests.support.building import (
    GLYPHS,
    append_table_file,
    render_image,
    photo,
    make_reading,
)
from tests.support.comparing import collect_sorted_values


def test_speed_radar_applies_cli_options(spark, tmp_path):
    glyphs = [{"glyph": glyph, "pixels": pixels} for glyph, pixels in GLYPHS.items()]
    readings = [make_reading(1, 0, "a", 30), make_reading(2, 20, "a", 40)]
    options = {
        "--telemetry": append_table_file(tmp_path, "telemetry_messages", readings),
        "--photos": append_table_file(
            tmp_path, "vehicle_photos", [photo(1, 1, "a", render_image("ABC-1234"))]
        ),
        "--load-model": "glyphs=" + append_table_file(tmp_path, "glyph_model", glyphs),
        "--output-topic": tmp_path / "verdicts",
        "--checkpoint": tmp_path / "checkpoint",
        "--mode": "drain",
        "--gap": 30,
        "--limit": 34.5,
    }
    main(
        ["speed-radar", *(f"{flag}={value}" for flag, value in options.items())], spark
    )
    (payload,) = collect_sorted_values(
        spark.read.parquet(str(tmp_path / "verdicts")), "payload"
    )
    assert b'"avg_speed":35.0' in payload and b'"license_plate":"ABC-1234"' in payload


def test_lists_queries_and_writes_query_output(spark, awkward_data, tmp_path, capsys):
    main(["list"])
    assert "interpolate_route" in capsys.readouterr().out
    main(
        ["query", "interpolate_route", awkward_data, f"--output={tmp_path / 'points'}"],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "points")).count() == 60


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_every_streaming_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "--help"])
    assert "--checkpoint" in capsys.readouterr().out
