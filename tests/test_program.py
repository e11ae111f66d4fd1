"""End-to-end CLI tests, from synthetic text files to the run's output directory."""

import re
from dataclasses import replace

import pytest
from wordloom.__main__ import main

SAMPLE_TEXT = (
    "  The kettle sang.\r\n\r\nThe owl\tpoured the tea, and the kettle sang again.\nEnd\n"
    * 20
)


@pytest.fixture
def workplace(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wordloom.__main__.build_session", lambda: spark)
    (tmp_path / "story.txt").write_text(SAMPLE_TEXT, newline="")
    (tmp_path / "prompt.txt").write_text("Nobody asked the")
    (tmp_path / "settings.toml").write_text(f"""
        common = {{ vocab_size = 8, generated_words = 30, window = 2 }}
        test = {{ input = "{tmp_path}/story.txt", output = "{tmp_path}/output", epochs = 2 }}
        """)
    return tmp_path


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["test"],
        ["staging", "prompt.txt"],
        ["cloud", "prompt.txt"],
        ["test", "missing.txt"],
    ],
)
def test_invalid_arguments_exit_before_writing_output(workplace, arguments):
    resolved_args = arguments[:1] + [str(workplace / name) for name in arguments[1:]]
    with pytest.raises(SystemExit):
        main([*resolved_args, "--config", str(workplace / "settings.toml")])
    assert not (workplace / "output").exists()
