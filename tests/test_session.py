from __future__ import annotations

import pytest

from lauter.session import (
    SHUFFLE_PARTITIONS,
    shuffle_partitions,
    using_defaults,
    using_settings,
)


def test_shuffle_partitions_default_to_core_count_in_local_mode(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, "200")
    assert shuffle_partitions(session) == 200
    session.conf.unset(SHUFFLE_PARTITIONS)
    assert shuffle_partitions(session) == spark.sparkContext.defaultParallelism


def test_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), using_settings(
        spark, {SHUFFLE_PARTITIONS: "77", "lauter.unset": "now set"}
    ):
        assert shuffle_partitions(spark) == 77
        raise OSError
    assert spark.conf.getAll == original_conf


def test_defaults_do_not_override_explicit_session_settings(spark):
    configured_partitions = shuffle_partitions(spark)
    with using_defaults(spark, {SHUFFLE_PARTITIONS: "77", "lauter.unset": "now set"}):
        assert shuffle_partitions(spark) == configured_partitions
        assert spark.conf.get("lauter.unset") == "now set"
