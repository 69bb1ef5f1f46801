"""The building blocks for crowded keys must give what the plain, single-task way gives."""

import random
from functools import partial
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import to_sorted_tuples
from tests.comparing import assert_matches_sql, get_reference_sql
from wickwork.operators.components import find_connected_components
from wickwork.operators.joins import lookup_join, salted_join, split_skewed_groups
from wickwork.operators.ordering import (
    split_into_ranges,
    descending_ranks,
    number_rows,
    with_prefix_sum,
    with_new_ids,
    with_previous,
)
from wickwork.queries import archive, downloads, quality, warehouse
from wickwork.session import run_concurrently
from wickwork.sources.tables import create_literal_table


@pytest.fixture(scope="module")
def wide(spark):
    """A session that treats small tables as a cluster treats large ones: many partitions, no broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def rows(wide):
    dice = random.Random(4)
    keys = ["hot"] * 300 + [None] * 80 + [f"key{index % 40}" for index in range(220)]
    ids = dice.sample(range(-(10**6), 10**6), len(keys))
    values = [dice.choice([None, 1, 2, 3, 50]) for _ in keys]
    return create_literal_table(
        wide,
        {"key": "string", "id": "bigint", "value": "bigint"},
        list(zip(keys, ids, values)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_measured_joins_equal_a_plain_join(wide, rows, how, monkeypatch):
    monkeypatch.setattr("wickwork.operators.joins.ROWS_PER_TASK", 25)
    labels = [("hot", "a"), ("hot", "b"), ("key1", "c"), (None, "d"), ("unused", "e")]
    lookup = create_literal_table(wide, {"key": "string", "label": "string"}, labels)
    expected = to_sorted_tuples(rows.join(lookup, "key", how))
    assert to_sorted_tuples(salted_join(rows, lookup, ["key"], how)) == expected
    assert to_sorted_tuples(lookup_join(rows, lookup, ["key"], how)) == expected


@pytest.mark.parametrize(
    ("limit", "strategy"), [(6000, "BroadcastHashJoin"), (5000, "SortMergeJoin")]
)
def test_a_lookup_is_broadcast_only_while_it_is_small(
    wide, rows, monkeypatch, limit, strategy
):
    monkeypatch.setattr("wickwork.operators.joins.BROADCAST_BYTES", limit)
    joined = lookup_join(
        rows,
        create_literal_table(
            wide, {"key": "string", "label": "string"}, [("hot", "x" * 5000)]
        ),
        ["key"],
    )
    assert f"{strategy} [key" in joined._jdf.queryExecution().sparkPlan().toString()
    assert joined.count() == 300


def test_splitting_off_crowded_groups_loses_no_row(rows):
    ordinary, crowded = split_skewed_groups(rows, ["key"], limit=50)
    assert to_sorted_tuples(crowded.select("key").distinct()) == [(None,), ("hot",)]
    assert to_sorted_tuples(ordinary.union(crowded)) == to_sorted_tuples(rows)
    assert split_skewed_groups(rows, ["key"], limit=300)[1] is None


@pytest.mark.parametrize("crowd", [1, 50, 1000])
def test_previous_rows_equal_a_plain_lag(rows, crowd, monkeypatch):
    monkeypatch.setattr("wickwork.operators.ordering.CROWD_ROWS", crowd)
    expected = rows.withColumn(
        "previous",
        F.lag(F.struct("id", "value")).over(Window.partitionBy("key").orderBy("id")),
    )
    assert to_sorted_tuples(
        with_previous(rows, ["key"], ["id"], ["id", "value"])
    ) == to_sorted_tuples(expected)


def test_rows_are_numbered_across_partitions(rows):
    numbered = number_rows(rows, ["key", "id"], "position")
    assert numbered.select(F.spark_partition_id()).distinct().count() == 8
    assert to_sorted_tuples(numbered) == [
        (position, *row) for position, row in enumerate(to_sorted_tuples(rows), start=1)
    ]


def test_running_totals_and_ranks_cross_partitions(rows):
    weighted = rows.dropna(subset="value")
    ids, values = zip(*to_sorted_tuples(weighted, "id", "value"))
    totals = with_prefix_sum(weighted, ["id"], "value", "before")
    assert to_sorted_tuples(totals, "id", "before") == list(
        zip(ids, accumulate(values, initial=0))
    )
    ranks = {value: 1 + sum(other > value for other in values) for value in values}
    assert dict(descending_ranks(rows, "value", "rank").collect()) == ranks


def test_new_ids_depend_on_the_keys_alone(rows):
    numbered = to_sorted_tuples(
        with_new_ids(rows, ["id"], "new_id", above=70, lanes=16), "new_id", "id"
    )
    assert numbered == to_sorted_tuples(
        with_new_ids(rows.repartition(5), ["id"], "new_id", above=70, lanes=16),
        "new_id",
        "id",
    )
    assert numbered[0][0] > 70 and len(dict(numbered)) == rows.count()


def test_consecutive_parts_hold_every_row_once_and_in_order(rows):
    parts = [to_sorted_tuples(part, "id") for part in split_into_ranges(rows, "id", 3)]
    assert sum(parts, []) == to_sorted_tuples(rows, "id")
    assert all(190 <= len(part) <= 210 for part in parts)


def test_components_follow_chains_of_any_length(spark):
    dice = random.Random(5)
    chain = dice.sample(range(60), 60)
    star = range(100, 130)
    edges = [*zip(chain, chain[1:]), *((129, leaf) for leaf in star), (200, 200)]
    labels = dict(
        find_connected_components(
            create_literal_table(spark, {"one": "bigint", "other": "bigint"}, edges)
        ).collect()
    )
    assert labels == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(star[1:], 100)


def test_queries_give_the_same_results_when_nothing_counts_as_small(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr("wickwork.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("wickwork.operators.joins.ROWS_PER_TASK", 40)
    monkeypatch.setattr("wickwork.operators.ordering.CROWD_ROWS", 20)
    monkeypatch.setattr("wickwork.operators.downloads.PAGES_PER_TASK", 1)

    def check(query) -> None:
        found = query(spark, data_dirs["awkward"]).toArrow()
        assert_matches_sql(
            query.__name__, found, data_dirs["awkward"], get_reference_sql(query)
        )

    queries = (
        downloads.download_resume_points,
        archive.candle_revisions,
        archive.extract_requested_ranges,
        quality.candle_spacing,
        warehouse.load_warehouse_job,
        warehouse.merge_staged_facts,
    )
    run_concurrently(spark, *[partial(check, query) for query in queries])
