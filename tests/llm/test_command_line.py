"""Tests for running the corpus jobs from the command line."""

from __future__ import annotations

import runpy
import sys

import pytest
from tests.llm.corpus import document


def test_cli_writes_job_output(spark, sample_dir, output_dir, monkeypatch):
    arguments = ["page_texts", sample_dir, "--save-to", output_dir, "--show", "0"]
    monkeypatch.setattr(sys, "argv", ["chargelens.llm", *arguments])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("chargelens.llm", run_name="__main__")
    assert spark.read.parquet(f"{output_dir}/page_texts").count() == 250
