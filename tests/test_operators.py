"""Test the generic operators against plain Python, covering hot keys, null keys and empty inputs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from lotledger.operators import cleaning, dedupe, joins, ordering, reshape, upserts
from lotledger.operators.pairing import assign_merge_rounds
from lotledger.operators.similarity import find_one_edit_pairs
from tests.helpers import to_multiset, make_df, settings, collect_tuples


def largest_partition_share(df) -> float:
    partition_sizes = Counter(collect_tuples(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_cleaning_handles_dots_in_column_names(spark):
    rows = [("", None), (None, None), (None, "x")]
    df = make_df(spark, "`C.lot` string, b string, c string", rows)
    assert df.agg(cleaning.columns_have_values(df.columns)).first()[0] == [
        True,
        True,
        False,
    ]
    assert cleaning.drop_empty_rows(df, df.columns).count() == 2
    with pytest.raises(
        cleaning.MissingColumnsError, match="log lacks required columns: d, e"
    ):
        cleaning.require_columns(df, ["b", "d", "e"], "log")


def test_drops_all_copies_of_duplicated_rows(spark):
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None), (6, "")]
    unique_df = dedupe.drop_all_duplicated_rows(
        make_df(spark, "id int, `C.lot` string", rows), ignore=["id"]
    )
    assert to_multiset(unique_df) == to_multiset([(3, "b"), (6, "")])


def test_masks_duplicates_per_file_including_null_keys(spark):
    rows = [("f", 9000, "T", 0), ("f", 2, "T", 5), ("f", 3, "T", 6), ("g", 3, "T", 7)]
    rows += [("g", 4, None, 8), ("g", 5, None, 9)]
    df = make_df(spark, "file string, line int, id string, amount int", rows)
    flagged_df = dedupe.flag_duplicates(df, "file", "id", "line")
    assert to_multiset(
        dedupe.mask_duplicates(flagged_df, spared=["file", "line"])
    ) == to_multiset(
        [("f", 9000, "", ""), ("f", 2, "T", "5"), ("f", 3, "", "")]
        + [("g", 3, "T", "7"), ("g", 4, None, "8"), ("g", 5, "", "")]
    )


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("10MB", True), ("20b", False), ("-1", False)]
)
def test_lookup_join_broadcasts_only_below_threshold(
    spark, as_if_large, limit, is_broadcast
):
    keys = ["hot"] * 900 + ["rare", "unknown", None]
    df = make_df(spark, "key string, id int", list(zip(keys, range(1000)))).repartition(
        8
    )
    values = {"hot": 1, "rare": 2, "unused": 3}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        lookup_table = joins.measure(
            make_df(spark, "key string, value int", values.items())
        )
        joined_df = joins.lookup_join(df, lookup_table, ["key"], spread_by="id")
        assert lookup_table.fits_broadcast == is_broadcast
        assert to_multiset(joined_df) == to_multiset(
            (key, n, values.get(key)) for n, key in enumerate(keys)
        )
        assert (
            largest_partition_share(joined_df.filter("value IS NULL OR value > 0"))
            < 0.6
        )


def test_mark_membership_does_not_drop_or_duplicate_rows(spark):
    df = make_df(spark, "key string", [("a",), ("b",), ("A",)])
    members_df = make_df(spark, "member string", [("a",), ("a",), ("z",), (None,)])
    flagged_df = joins.mark_membership(df, members_df, "key", "is_member")
    assert to_multiset(flagged_df) == to_multiset(
        [("a", True), ("b", False), ("A", False)]
    )


@pytest.mark.parametrize("within", [["group"], []])
def test_running_totals_split_skewed_group_across_partitions(
    spark, as_if_large, within
):
    rng = random.Random(1)
    groups = rng.choices(["hot", "a", "z", None], [20, 1, 1, 4], k=2000)
    rows = [(group, n, rng.choice([None, -2, 0, 5])) for n, group in enumerate(groups)]
    counts, sums, expected = Counter(), Counter(), []
    for group, position, amount in reversed(rows):
        group_key = group if within else "all"
        counts[group_key] += 1
        sums[group_key] += amount or 0
        expected.append((group, position, amount, counts[group_key], sums[group_key]))
    df = make_df(spark, "group string, position int, amount int", rows)
    totals = {"number": lit(1), "so_far": col("amount")}
    result_df = ordering.add_running_totals(df, totals, [desc("position")], within)
    assert to_multiset(result_df) == to_multiset(expected)
    assert largest_partition_share(result_df.filter("number > 0")) < 0.6


def test_value_runs_span_partition_boundaries(spark, as_if_large):
    rng = random.Random(8)
    series_by_key = {
        "a": "x",
        "busy": rng.choices("xy", k=60),
        "calm": "x" * 70 + "y" * 50 + "x",
    }
    expected = []
    for key, series in series_by_key.items():
        starts = [
            n for n, value in enumerate(series) if n == 0 or value != series[n - 1]
        ]
        spans = enumerate(zip(starts, [*starts[1:], None]), 1)
        expected += [
            (key, run_no, series[start], start, end) for run_no, (start, end) in spans
        ]
    rows = [
        (key, *indexed_value)
        for key, series in series_by_key.items()
        for indexed_value in enumerate(series)
    ]
    runs_df = ordering.find_value_runs(
        make_df(spark, "key string, position int, value string", rows)
    )
    assert to_multiset(runs_df) == to_multiset(expected)


def test_add_row_numbers_handles_empty_input(spark):
    numbered_df = ordering.add_row_numbers(make_df(spark, "a int", []), "n", ["a"])
    assert (numbered_df.dtypes, numbered_df.count()) == (
        [("a", "int"), ("n", "bigint")],
        0,
    )


@pytest.mark.parametrize("waiting", [None, "s", "p"])
@pytest.mark.parametrize(
    "kinds",
    ["", "s", "sp" * 20 + "s", "s" * 20, "".join(random.Random(2).choices("sp", k=45))],
)
def test_merge_rounds_match_sequential_reference(spark, as_if_large, kinds, waiting):
    pending_kinds, round_no, expected_rounds = {waiting} - {None}, 1, []
    for kind in kinds:
        pending_kinds.add(kind)
        expected_rounds.append(round_no)
        if len(pending_kinds) == 2:
            pending_kinds, round_no = set(), round_no + 1
    deliveries_df = make_df(spark, "place int, kind string", list(enumerate(kinds)))
    rounds = assign_merge_rounds(deliveries_df, "kind", ["place"], waiting)
    assert sorted(collect_tuples(rounds.deliveries)) == [
        (position, kinds[position], number, number < round_no)
        for position, number in enumerate(expected_rounds)
    ]
    assert (rounds.closed, {rounds.waiting} - {None}) == (round_no - 1, pending_kinds)


def test_latest_version_wins_regardless_of_batching_order_or_replays(spark):
    rng = random.Random(3)
    columns = ["a", "b", "c"]
    expected = {}
    rows = []
    for version in range(200):
        key, missing_columns = f"k{rng.randrange(50)}", sorted(
            rng.sample(columns, rng.randrange(3))
        )
        values = {
            c: rng.choice([None, f"v{version}"])
            for c in columns
            if c not in missing_columns
        }
        expected.setdefault(key, dict.fromkeys(columns)).update(values)
        rows.append(
            {"key": key, "version": version, "lacking": missing_columns, **values}
        )
    rng.shuffle(rows)

    def make_batch_df(batch_rows):
        schema = "key string, a string, b string, c string, version int, lacking array<string>"
        raw_df = make_df(spark, schema, batch_rows)
        versioned_df = raw_df.withColumnRenamed("version", upserts.VERSION)
        return upserts.mark_unsupplied_columns(versioned_df, raw_df.lacking).drop(
            "lacking"
        )

    merged_df = make_batch_df([])
    for batch_rows in (rows[:70], rows[70:], rows[:100], []):
        merged_df = upserts.latest_cells(
            merged_df.unionByName(make_batch_df(batch_rows)), ["key"]
        )
    assert to_multiset(upserts.drop_version_columns(merged_df)) == to_multiset(
        (k, *v.values()) for k, v in expected.items()
    )


def test_coalescing_upsert_never_overwrites_with_null_and_is_idempotent(spark):
    target_rows = [
        ("kept", "a", "T", "s"),
        ("changed", "a", None, "s"),
        ("nulled", "a", "T", "s"),
    ]
    change_rows = [("changed", "b", "U"), ("nulled", None, None), ("new", "c", "V")]
    target_df = make_df(
        spark, "key string, name string, type string, status string", target_rows
    )
    changes_df = make_df(spark, "key string, name string, type string", change_rows)
    upserted_df = upserts.upsert_coalesce(
        target_df, changes_df, "key", insert_only=["type"]
    )
    replayed_df = upserts.upsert_coalesce(
        upserted_df, changes_df, "key", insert_only=["type"]
    )
    expected = [
        target_rows[0],
        ("changed", "b", None, "s"),
        target_rows[2],
        ("new", "c", "V", None),
    ]
    assert to_multiset(upserted_df) == to_multiset(replayed_df) == to_multiset(expected)


def test_pivot_orders_columns_by_first_appearance_and_raises_above_max_width(spark):
    rows = [
        (2, [("a", "3"), ("it's", "4")]),
        (1, [("z.z", "1"), ("a", "2")]),
        (3, None),
    ]
    df = make_df(spark, "line int, cells map<string, string>", rows)
    pivoted_df = reshape.pivot_map_column(
        df, "cells", reshape.collect_ordered_keys(df, "cells", "line")
    )
    assert pivoted_df.columns == ["line", "z.z", "a", "it's"]
    assert sorted(collect_tuples(pivoted_df)) == [
        (1, "1", "2", ""),
        (2, "", "3", "4"),
        (3, "", "", ""),
    ]
    with pytest.raises(reshape.TooManyColumnsError):
        reshape.collect_ordered_keys(df, "cells", "line", max_width=2)


def test_finds_all_pairs_at_edit_distance_one(spark):
    def is_within_one_edit(a, b):
        edits = ((1, 1), (0, 1), (1, 0))
        positions = range(max(len(a), len(b)))
        return any(
            a[:i] == b[:i] and a[i + x :] == b[i + y :]
            for i in positions
            for x, y in edits
        )

    rng = random.Random(4)
    words = sorted(
        {"".join(rng.choices("aé😀", k=rng.randrange(6))) for _ in range(250)}
    )
    pairs_df = find_one_edit_pairs(
        make_df(spark, "word string", [(word,) for word in words])
    )
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in combinations(words, 2) if is_within_one_edit(*pair)
    )
