import pytest

from tripvault.functions.contract import check_feeds
from tripvault.functions.paths import landing_folder, monthly_file_name, run_folder


def test_unknown_feed_lists_supported():
    with pytest.raises(ValueError, match="supported feeds: yellow, green"):
        check_feeds(["yellow", "fhv"])
    with pytest.raises(ValueError):
        check_feeds([])


def test_run_id_required():
    for bad in (None, ""):
        with pytest.raises(ValueError, match="run_id"):
            run_folder("/lake", bad)
    assert landing_folder("/lake/", "manual test", "green") == "/lake/manual test/landing/green"


def test_monthly_file_name():
    assert monthly_file_name("yellow", 2023, 5) == "yellow_tripdata_2023-05.parquet"
    assert monthly_file_name("green", 23, 11) == "green_tripdata_23-11.parquet"


def test_shuffle_partitions_follow_input_size(spark):
    from tripvault.session import (
        PARTITION_TARGET_BYTES, RECOMMENDED_CONF, apply_recommended_conf, shuffle_partitions_for,
    )

    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * PARTITION_TARGET_BYTES + 1) == 200
    assert shuffle_partitions_for(1000 * PARTITION_TARGET_BYTES) == 1000
    assert shuffle_partitions_for(1000 * PARTITION_TARGET_BYTES + 1) == 1001
    assert shuffle_partitions_for(100 * 2**40) == 409600
    with pytest.raises(ValueError):
        shuffle_partitions_for(-1)
    keys = [*RECOMMENDED_CONF, "spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        apply_recommended_conf(spark, 300 * PARTITION_TARGET_BYTES)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "300"
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "256m"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_period_with_too_many_digits_is_a_format_error():
    from tripvault.functions.periods import parse_bound

    assert parse_bound("9" * 5000 + "/01") == (None, None, "format")
