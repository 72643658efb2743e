import os

import pytest
from pyspark.sql import functions as F

from tripvault.llm.common import keep, keep_only
from tripvault.llm.line_dedup import without_repeated_lines
from tripvault.llm.near_dedup import without_near_duplicates
from tripvault.llm.quality_rules import good_documents
from tripvault.session import shared_folder


def _kept(spark):
    folder = f"{shared_folder(spark)}/text-work"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_the_result_is_kept(spark):
    outside, before = keep(spark.range(3), "outside"), _kept(spark)
    out = keep_only("sums", lambda: keep_only("inner", lambda: keep(outside, "step")).agg(F.sum("id")))
    assert out.first()[0] == 3 and outside.count() == 3
    assert [n.rsplit("-", 1)[0] for n in _kept(spark) - before] == ["sums"]


@pytest.mark.parametrize("operator", [good_documents, without_repeated_lines, without_near_duplicates])
def test_no_texts_stay_on_disk(spark, documents, operator):
    """Only ids and places do."""
    before = _kept(spark)
    out = operator(documents)
    folder = f"{shared_folder(spark)}/text-work"
    for name in _kept(spark) - before:
        assert not {"text", "doc", "norm"} & set(spark.read.parquet(f"{folder}/{name}").columns)
    assert 0 < out.count() <= documents.count()


def test_shuffles_go_with_their_query(spark):
    local = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f.getName() for f in map(local.getAllFiles().apply, range(local.getAllFiles().size())) if f.getName().endswith(".data")}
    before = files()
    keep(spark.range(1000).repartition(3, "id"), "dealt")
    assert not files() - before
