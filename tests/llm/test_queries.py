"""Tests for behaviour shared by all corpus queries."""

import re
import runpy

import pytest

from lotledger.llm import queries


def test_query_runs_from_cli(spark, corpus_dir, out_dir, monkeypatch):
    data_dir = corpus_dir([(1, "one"), (2, "two")])
    cli_args = ["shard_manifest", data_dir, "--shards", "2", "--save", out_dir]
    monkeypatch.setattr("sys.argv", ["lotledger.llm", *cli_args])
    runpy.run_module("lotledger.llm", run_name="__main__")
    assert sorted(spark.read.parquet(out_dir)["doc_id", "shard"].collect()) == [
        (1, 0),
        (2, 1),
    ]
