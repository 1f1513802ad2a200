"""Test that sketch estimates stay within their error bounds."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from lauter.sketches import queries
from lauter.sketches.bloom import probe_bloom_filter, write_bloom_filter
from lauter.sketches.distinct import store_daily_sketches, estimate_rolling_distinct
from lauter.sketches.distributions import find_frequent_values
from tests.support.frames import assert_rows_equal, stored, collect_tuples


def is_close(estimate, ids):
    exact_count = len(set(ids) - {None})
    return abs(estimate - exact_count) <= max(0.05 * exact_count, min(exact_count, 2))


def test_approx_distinct_by_state(spark, archive):
    ids_by_state = defaultdict(list)
    for record in stored(archive, "bronze_records"):
        ids_by_state[record["state"]].append(record["id"])
    result = collect_tuples(queries.approx_distinct_by_state(spark, archive))
    assert_rows_equal(
        [row[:2] for row in result],
        [(state, len(ids)) for state, ids in ids_by_state.items()],
    )
    assert all(is_close(estimate, ids_by_state[state]) for state, _, estimate in result)


def test_approx_rolling_distinct(spark, archive):
    ids_by_country_day = defaultdict(list)
    for record in stored(archive, "bronze_records"):
        if record["id"] is not None:
            ids_by_country_day[record["country"], record["fetched_at"].date()].append(
                record["id"]
            )
    result = collect_tuples(queries.approx_rolling_distinct(spark, archive))
    assert_rows_equal(
        [row[:3] for row in result],
        [(*key, len(ids)) for key, ids in ids_by_country_day.items()],
    )
    for country, day, _, estimate in result:
        assert is_close(
            estimate,
            [
                key
                for offset in range(7)
                for key in ids_by_country_day[country, day - timedelta(days=offset)]
            ],
        )


def test_approx_landing_delay(spark, archive):
    delays_by_country = defaultdict(list)
    for record in stored(archive, "bronze_records"):
        delays_by_country[record["country"]].append(
            int(record["landed_at"].timestamp()) - int(record["fetched_at"].timestamp())
        )
    result = collect_tuples(queries.approx_landing_delay(spark, archive))
    assert_rows_equal(
        [(*row[:2], row[5]) for row in result],
        [(key, len(delays), max(delays)) for key, delays in delays_by_country.items()],
    )
    for country, count, *estimates, _ in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays_by_country[country]
            assert (
                sum(delay <= estimate for delay in delays_by_country[country])
                >= (quantile - 0.005) * count
            )
            assert (
                sum(delay < estimate for delay in delays_by_country[country])
                <= (quantile + 0.005) * count
            )


def test_approx_merge_prefilter(spark, archive):
    existing_ids = {row["id"] for row in stored(archive, "silver_history")}
    listings = [
        (row["listing_id"], row["id"])
        for row in stored(archive, "brewery_listings")
        if row["id"] is not None
    ]
    result = collect_tuples(queries.approx_merge_prefilter(spark, archive))
    assert_rows_equal([row[:2] for row in result], listings)
    assert all(might_exist for _, key, might_exist in result if key in existing_ids)
    false_positives = {
        key for _, key, might_exist in result if might_exist
    } - existing_ids
    assert (
        len(false_positives)
        <= 0.03 * len({key for _, key in listings} - existing_ids) + 3
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(lake):
    keys_df = lake.spark.range(100_000).selectExpr(
        "md5(string(id)) AS key", "id % 2 AS odd"
    )
    table = lake.table("filter")
    write_bloom_filter(keys_df.filter("odd = 1"), "key", table)
    hit_counts = dict(
        collect_tuples(
            probe_bloom_filter(keys_df, "key", table, "maybe")
            .groupBy("odd")
            .agg(count_if("maybe"))
        )
    )
    assert hit_counts[1] == 50_000
    assert hit_counts[0] < 500
    assert table.files().agg(F.sum("bytes")).first()[0] < 50_000 * 32 / 8


def test_late_load_adds_to_existing_daily_sketches(lake):
    table = lake.table("sketches")
    constant_columns = {
        "country": lit("A"),
        "fetched_at": lit(datetime(2026, 1, 1, tzinfo=UTC)),
    }
    for load_id, start_id in [("on time", 0), ("late", 50_000), ("late", 50_000)]:
        records = lake.spark.range(start_id, start_id + 100_000).withColumns(
            constant_columns
        )
        store_daily_sketches(records, "country", table, load_id)
    [(_, _, records, estimate)] = collect_tuples(
        estimate_rolling_distinct(table.read(), "country", 7, "estimate")
    )
    assert records == 200_000
    assert is_close(estimate, range(150_000))


def test_finds_frequent_values_in_long_tailed_distribution(spark):
    id_col = col("id")
    value_col = (
        when(id_col < 1_000, -1)
        .when(id_col % 100 == 1, -2)
        .when(id_col % 3 == 0, -3)
        .otherwise(id_col)
    )
    frequent_df = find_frequent_values(
        spark.range(0, 100_000, 1, 7).withColumn("value", value_col), "value", 0.01
    )
    assert_rows_equal(frequent_df.select("value"), [(-1,), (-3,)])
