"""Test the refresh job that runs all imports."""

from dataclasses import replace

import pytest

from civicspark import cli


def test_cli_runs_single_import_into_configured_target(
    odd, warehouse, tmp_path, capsys
):
    (tmp_path / "settings.toml").write_text(f"""
        warehouse = "{warehouse.folder}"
        [inputs]
        sites = "{odd.location("sites")}"
        wfs_responses = "{odd.location("wfs_responses")}"
        [targets.boundary]
        table = "service_area"
        columns.geom = "outline"
        """)
    cli.main([str(tmp_path / "settings.toml"), "--run-id", "1", "--only", "boundary"])
    assert "outline" in warehouse.read("service_area").columns
    assert "bad_settings" in capsys.readouterr().out
