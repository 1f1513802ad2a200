from __future__ import annotations

from unittest import mock

import pytest

from lauter.storage import VersionedJsonStore, materialize, create_scratch_folder
from tests.support.frames import collect_tuples


def test_versioned_store_returns_latest_document(spark, tmp_path):
    store = VersionedJsonStore(spark, str(tmp_path / "log"))
    assert store.latest() is None
    for version in range(1, 8):
        assert store.add({"é": version}) == version
        assert store.latest() == {"é": version}


def test_materialize_writes_to_checkpoint_dir_and_computes_once(spark):
    materialized_df = materialize(
        spark.range(5).selectExpr("current_timestamp() AS now")
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert collect_tuples(materialized_df.select("now")) == collect_tuples(
        materialized_df.select("now")
    )


def test_scratch_folder_requires_checkpoint_dir_on_a_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
