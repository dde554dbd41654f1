"""Tests for directory listing."""

from unittest.mock import patch

from varve.files import HadoopFileSystem


def test_listing_preserves_special_characters_and_skips_hidden_entries(spark, tmp_path):
    visible_names = ["a b", "drop=2025-03-03+clubs", "line\nbreak", "x, y", "å%20"]
    for name in (*visible_names, "_staging", ".hidden"):
        (tmp_path / name).mkdir()
    fs = HadoopFileSystem(spark, str(tmp_path))
    assert fs.names(str(tmp_path)) == visible_names
    assert fs.names(str(tmp_path / "a b")) == fs.names(str(tmp_path / "missing")) == []


def test_large_listing_makes_few_jvm_calls(spark, tmp_path):
    for number in range(500):
        (tmp_path / f"{number:03d}").touch()
    fs = HadoopFileSystem(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(client, "send_command", wraps=client.send_command) as send_spy:
        assert fs.names(str(tmp_path)) == [f"{number:03d}" for number in range(500)]
    assert (
        0 < sum(call.args[0].startswith("c\n") for call in send_spy.call_args_list) < 20
    )
