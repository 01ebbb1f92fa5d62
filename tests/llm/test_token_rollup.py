"""Totals after made-up changes against a recount, with batches sent again and broken off."""

import pytest
from pyspark.errors import PySparkException

from sanitas.llm.shared import shared_folder, tokenizer_file
from sanitas.llm.token_rollup import TokenRollup, count_tokens

CHANGES = "source string, lang string, tokenizer string, change string, n_tokens long, before long, attempt int"


def test_totals_follow_changes(spark):
    rollup = TokenRollup(spark, folder := shared_folder(spark))
    assert rollup.totals().count() == 0
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None, 0), ("a", "en", "v1", "insert", 5, None, 0), (None, None, "v1", "insert", 7, None, 0), ("b", "de", "v1", "insert", None, None, 0)], CHANGES)
    second = spark.createDataFrame([("a", "en", "v1", "delete", 5, None, 0), ("a", "en", "v1", "revise", 12, 10, 0), ("b", "de", "v1", "delete", None, None, 0), ("a", "en", "v2", "insert", 9, None, 0)], CHANGES)
    assert rollup.apply("1", first) and not rollup.apply("1", first)
    assert rollup.apply("2", second) and not TokenRollup(spark, folder).apply("2", second)
    expected = {("a", "en", "v1", 1, 12), (None, None, "v1", 1, 7), ("a", "en", "v2", 1, 9)}
    assert set(map(tuple, rollup.totals().collect())) == expected
    # a batch that broke off before its commit, then two attempts at one batch that both committed
    spark.createDataFrame([("a", "en", "v1", 5, 500, "lost")], rollup.spark.read.parquet(rollup.deltas).schema).write.mode("append").parquet(rollup.deltas)
    attempt = rollup.committed().where("batch = '1'").first().attempt
    spark.createDataFrame([("1", "z" + attempt)], "batch string, attempt string").write.mode("append").parquet(rollup.commits)
    assert set(map(tuple, rollup.totals().collect())) == expected
    assert rollup.apply("3", first.limit(0))
    with pytest.raises(PySparkException):
        rollup.apply("4", first.selectExpr("source", "lang", "tokenizer", "'rename' as change", "n_tokens", "before"))
    assert set(map(tuple, rollup.totals().collect())) == expected


def test_count_tokens(spark, odd_docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    lib = Tokenizer.from_file(path)
    expected = sorted(len(lib.encode(r.text or "", add_special_tokens=False).ids) for r in odd_docs.collect())
    assert sorted(r.n_tokens for r in count_tokens(odd_docs, path, "v1").collect()) == expected
