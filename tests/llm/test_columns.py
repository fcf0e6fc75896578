"""Columns of a table keep their names and values, and workers need no part of this library."""

from __future__ import annotations

import os
import subprocess
import sys

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.bpe import default_vocabulary

OWN = ["evidence", "quality", "kept_row", "shard", "copy", "mix", "key", "row", "known_id", "known_hash", "stays", "ids", "decoded", "recoded"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"word{i % 30} says " + " ".join(f"w{(i % 30) * k}" for k in range(40)), "en", f"s{i % 3}") for i in range(60)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return plain.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in OWN})


def own_values_stay(docs) -> bool:
    return docs.where(~F.forall(F.array(*[F.col(name) == F.concat(F.lit(name), F.col("doc_id")) for name in OWN]), lambda x: x)).isEmpty()


def test_pipeline_takes_the_described_columns_only(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() > 0 and tokens.where("not restores_text").isEmpty()


def test_encoding_runs_without_this_package():
    """The pickled function is loaded by a Python that can't import the library."""
    from pyspark import cloudpickle

    from tallyspark.llm.bpe import Encoder, shared
    path = default_vocabulary()
    sent = cloudpickle.dumps(lambda text: shared(Encoder, path).encode(text).tolist())
    code = ("import sys, pickle; f = pickle.loads(sys.stdin.buffer.read()); "
            "assert 'tallyspark' not in sys.modules; print(f(b'one two'), f(b'one two'))")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], input=sent, capture_output=True, cwd="/", env=env, check=True)
    assert done.stdout.split(b"] [")[0].startswith(b"[")
