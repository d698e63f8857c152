"""Tests for the generic operators against brute-force Python reference implementations."""

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from splitbook.operators import ranges, spelling
from splitbook.operators.checks import (
    DataQualityError,
    find_null_rows,
    find_duplicate_keys,
    count_failures,
    failing_values,
    assert_no_violations,
)
from splitbook.operators.clustering import cluster_centers, nearest_center
from splitbook.operators.graphs import (
    shortest_paths,
    aggregate_descendants,
    with_component,
)
from splitbook.operators.joins import lookup_join
from splitbook.operators.latest import latest_per_key
from splitbook.operators.numbering import number_rows
from splitbook.operators.ordered import with_window_columns, with_rank
from splitbook.operators.quantiles import exact_medians
from splitbook.operators.running import with_totals_to_date
from splitbook.operators.skew import max_group_size, split_skewed_groups
from splitbook.operators.targets import MAX_DIRECT_JOIN_PERIODS, progress_to_target
from splitbook.operators.versions import join_effective_config
from tests.support import rows_of, format_rows

few_examples = hypothesis_settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@pytest.fixture(params=["whole groups", "heavy groups spread"])
def either_plan(request):
    if request.param == "heavy groups spread":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def entries():
    """Return skewed `(key, place, day, value)` rows: a third share one key, many have null keys."""
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 6 + list("abcdefghijklmn")
    days = [None, *(date(2026, 1, 1) + timedelta(n) for n in range(9))]
    values = [None, *range(-5, 20)]
    return [
        (rng.choice(keys), n, rng.choice(days), rng.choice(values)) for n in range(500)
    ]


@pytest.fixture(scope="module")
def frame(spark, entries):
    return spark.createDataFrame(entries, "key string, place int, day date, value int")


def group_by_key(entries):
    groups = defaultdict(list)
    for entry in entries:
        groups[entry[0]].append(entry)
    return groups


@few_examples
@given(
    st.dictionaries(st.integers(-(2**63), 2**63 - 1), st.integers(0, 9), max_size=200)
)
def test_rows_are_numbered_in_order_for_any_position_distribution(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "at long, n int").selectExpr(
        "*", "at as was"
    )
    positions = sorted(sizes)
    starts = accumulate((sizes[position] for position in positions), initial=1)
    numbered_df = number_rows(df.repartition(5), "at", size=F.col("n"))
    assert rows_of(numbered_df, "was", "at") == Counter(zip(positions, starts))


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("broadcast_blocks", [2, 1000])
def test_subset_is_numbered_relative_to_full_dataset(
    spark, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(
        "splitbook.operators.numbering.MAX_BROADCAST_BLOCKS", broadcast_blocks
    )
    full_df = spark.range(1, 301).selectExpr("id", "(id - 90) * 9973 as at")
    numbered_df = number_rows(full_df.filter("id % 7 = 1"), "at", among=full_df)
    assert rows_of(numbered_df) == Counter(
        (number, number) for number in range(1, 301, 7)
    )


def test_latest_per_key_deduplicates_before_filtering(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, 1, "old"),
            ("a", 2, 2, None),
            (None, None, 3, "x"),
            (None, None, 4, "y"),
        ],
        "key string, moment int, place int, text string",
    )
    order_cols = ["moment", "place"]
    assert format_rows(latest_per_key(df, ["key"], order_cols), "place") == ["2", "4"]
    filtered_df = latest_per_key(df, ["key"], order_cols, keep=F.col("text") != "")
    assert format_rows(filtered_df) == ["None | None | 4 | y"]


def test_lookup_join_is_null_safe(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, found int")
    assert format_rows(lookup_join(df, lookup_df, ["key"])) == [
        " | None",
        "None | 1",
        "a | 2",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_skew_split_keeps_groups_intact(frame, entries):
    regular_df, skewed_df = split_skewed_groups(frame, ["key"])
    regular_keys = rows_of(regular_df, "key")
    skewed_keys = rows_of(skewed_df, "key")
    assert {("hot",), (None,)} <= set(skewed_keys) and not set(skewed_keys) & set(
        regular_keys
    )
    assert regular_keys + skewed_keys == rows_of(frame, "key")
    assert max_group_size(frame, ["key"]) == len(group_by_key(entries)["hot"])


@pytest.mark.usefixtures("either_plan")
def test_window_columns_compute_lag_lead_and_preceding_totals(frame, entries):
    expected = Counter()
    for group in group_by_key(entries).values():
        group.sort(key=lambda entry: (entry[2] or date.min, entry[1]))
        positions = [None, *(entry[1] for entry in group), None]
        totals = accumulate((entry[3] or 0 for entry in group), initial=0)
        expected.update(zip(positions[1:-1], positions, positions[2:], totals))
    result_df = with_window_columns(
        frame,
        ["key"],
        ["day", "place"],
        totals_before={"total": "value"},
        previous=["place"],
        following=["place"],
    ).selectExpr(
        "place", "previous.place as before", "following.place as after", "total"
    )
    assert rows_of(result_df) == expected


@pytest.mark.usefixtures("either_plan")
def test_totals_to_date_sort_null_dates_first_and_include_same_day_rows(frame, entries):
    groups = group_by_key(entries)

    def sum_to_date(key, day):
        values = [
            v for _, _, d, v in groups[key] if (d or date.min) <= (day or date.min)
        ]
        return sum(filter(None, values)) if any(v is not None for v in values) else None

    result_df = with_totals_to_date(frame, ["key"], "day", {"total": "value"})
    assert rows_of(result_df, "place", "total") == Counter(
        (n, sum_to_date(k, d)) for k, n, d, _ in entries
    )


@pytest.mark.usefixtures("either_plan")
def test_tied_values_have_equal_rank(frame, entries):
    values = [value for *_, value in entries if value is not None]
    expected = Counter(
        (
            value,
            1 + sum(v > value for v in values),
            sum(v for v in values if v >= value),
        )
        for value in values
    )
    ranked_df = with_rank(frame.dropna(subset="value"), [], "value")
    assert rows_of(ranked_df, "value", "rank", "cumulative") == expected


@pytest.mark.usefixtures("either_plan")
def test_medians_are_exact(frame, entries):
    expected = Counter()
    for key, group in group_by_key(entries).items():
        values = sorted(value for *_, value in group if value is not None)
        expected[key, values[(len(values) - 1) // 2], len(values)] = 1
    assert rows_of(exact_medians(frame, ["key"], "value")) == expected


@pytest.mark.parametrize("page_size", [3, 64, 1000])
def test_range_index_finds_containing_interval_at_any_depth(
    spark, monkeypatch, page_size
):
    monkeypatch.setattr(ranges, "PAGE_SIZE", page_size)
    rng = random.Random(5)
    bounds = [None, *sorted(rng.sample(range(-900, 900), 120)), None]
    intervals = [
        ("hot", *pair) for n, pair in enumerate(zip(bounds, bounds[1:])) if n % 7 != 3
    ]
    intervals += [("few", 0, 10), ("few", 20, None)]
    points = [
        (key, point)
        for key in ("hot", "few", "unknown")
        for point in [None, *range(-950, 950)]
    ]

    def find_interval(key, point):
        matches = (
            (low, high)
            for interval_key, low, high in intervals
            if interval_key == key and point is not None
            if (low is None or low <= point) and (high is None or point < high)
        )
        return next(matches, (None, None))

    intervals_df = spark.createDataFrame(intervals, "key string, low int, high int")
    result_df = ranges.RangeIndex(
        intervals_df, ["key"], "low", "high", len(intervals)
    ).find(
        spark.createDataFrame(points, "key string, at int"),
        F.expr("(low is null or low <= at) and (high is null or at < high)"),
    )
    assert rows_of(result_df) == Counter(
        (*point, *find_interval(*point)) for point in points
    )


@pytest.mark.parametrize("hot_ranges", [20, ranges.PAGE_SIZE + 50])
def test_overlapping_ranges_are_flattened_to_max_value(spark, hot_ranges):
    rng = random.Random(hot_ranges)
    limit = 10**14 - 1
    bounds = [
        -limit,
        limit,
        *range(-40, 40),
        *(rng.randint(-limit, limit) for _ in range(30)),
    ]
    intervals = [
        (key, rng.choice(bounds), rng.choice([None, *bounds]), rng.random())
        for key in ["hot"] * hot_ranges + ["few"] * 4
    ]
    expected = Counter()
    for key, group in group_by_key(intervals).items():
        expected[key, None, None] = 1
        for point in {bound for _, *endpoints, _ in group for bound in endpoints} - {
            None
        }:
            matches = [
                v
                for _, low, high, v in group
                if low <= point and (high is None or point < high)
            ]
            expected[key, point, max(matches, default=None)] = 1
    df = spark.createDataFrame(
        intervals, "key string, low long, high long, offer double"
    )
    assert Counter(ranges.flatten_ranges(df, ["key"], hot_ranges).collect()) == expected


@pytest.mark.parametrize("version_count", [5, ranges.PAGE_SIZE + 50])
def test_events_join_to_effective_config_version(spark, version_count):
    days = [date(2025, 1, 1) + timedelta(n) for n in range(450)]
    start_dates = random.Random(2).sample(days[10:], version_count)
    config_df = spark.createDataFrame(
        [("a", start) for start in start_dates * 2] + [("a", None), (None, days[0])],
        "key string, effective_from date",
    )
    events = [(key, day) for key in ("a", "b", None) for day in [None, *days]]
    events_df = spark.createDataFrame(events, "key string, day date")
    result_df = join_effective_config(events_df, config_df, "key", "day")
    assert Counter(result_df.collect()) == Counter(
        (
            key,
            day,
            max(
                (s for s in start_dates if key == "a" and day and s <= day),
                default=None,
            ),
        )
        for key, day in events
    )


def distances_from(start, edges):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for src, dst in edges:
            if src == node and dst not in distances:
                distances[dst] = distances[node] + 1
                frontier.append(dst)
    return distances


def test_shortest_paths_handle_long_chains_and_cycles(spark):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(21)] + [(9, 4), (3, 3), (0, 1)]
    edges += [(rng.randrange(30, 50), rng.randrange(30, 50)) for _ in range(30)]
    expected = Counter(
        (start, end, distance)
        for start in range(50)
        for end, distance in distances_from(start, edges).items()
        if distance
    )
    assert (
        rows_of(shortest_paths(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_descendants_are_counted_once_with_trees_multiple_parents_and_cycles(
    spark, seed
):
    rng = random.Random(seed)
    edges = [(n, n + 1) for n in range(20)] + [(20, 15), (3, 3), (0, 1)]
    edges += [(n, rng.randrange(21, 120)) for n in range(21, 115)]
    edges += [(rng.randrange(21, 120), rng.randrange(21, 120)) for _ in range(6 * seed)]
    descendants_by_node = defaultdict(dict)
    for start in range(120):
        for end, distance in distances_from(start, edges).items():
            if distance:
                descendants_by_node[end][start] = distance
    expected = Counter(
        (
            node,
            len(descendants),
            sum(n for n in descendants if n % 3),
            max(depths),
            depths.count(1),
        )
        for node, descendants in descendants_by_node.items()
        for depths in [list(descendants.values())]
    )
    values_df = (
        spark.range(130).filter("id % 3 != 0").selectExpr("int(id) as node", "id")
    )
    totals_df = aggregate_descendants(
        spark.createDataFrame(edges, "a int, b int"), values_df
    ).fillna(0)
    assert rows_of(totals_df, "node", "count", "total", "depth", "direct") == expected


def test_connected_components_handle_chains_and_stars(spark):
    edges = (
        [(n + 1, n) for n in range(120)]
        + [(200, n) for n in range(201, 260)]
        + [(300, 300)]
    )
    nodes_df = spark.range(305).selectExpr("int(id) as node")
    labeled_df = with_component(
        nodes_df, "node", spark.createDataFrame(edges, "a int, b int")
    )
    components_df = labeled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    singletons = [[n] for n in [*range(121, 200), *range(260, 305)]]
    assert sorted(row.nodes for row in components_df.collect()) == sorted(
        [list(range(121)), list(range(200, 260)), *singletons]
    )


def normalize_name(name):
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("names_per_signature", [2, spelling.MAX_NAMES_PER_SIGNATURE])
def test_fuzzy_match_finds_nearest_name_within_two_edits(
    spark, monkeypatch, names_per_signature
):
    monkeypatch.setattr(spelling, "MAX_NAMES_PER_SIGNATURE", names_per_signature)
    rng = random.Random(11)
    alphabet = [
        "a",
        "b",
        "B",
        "c",
        " ",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{GRINNING FACE}",
    ]
    known_names = {
        "x" + "".join(rng.choices(alphabet, k=rng.randint(0, 24))) for _ in range(60)
    }
    known_names |= {
        f"Temporary recruiter, desk number {rng.randrange(10**6):06}" for _ in range(25)
    }
    known_names |= {"y", "yz"}
    input_names = set()
    for name in sorted(known_names) * 8:
        characters = list(name)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(characters))
            characters[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        input_names.add("".join(characters))

    def find_nearest_name(name):
        distance, best_match = min(
            (edit_distance(normalize_name(name), normalize_name(k)), k)
            for k in known_names
        )
        return (best_match, distance) if distance <= 2 else (None, None)

    input_df, known_df = (
        spark.createDataFrame([(name,) for name in names], "name string")
        for names in (input_names, known_names)
    )
    result_df = spelling.with_nearest_name(input_df, "name", known_df)
    assert rows_of(result_df) == Counter(
        (name, *find_nearest_name(name)) for name in input_names
    )


@pytest.mark.parametrize(("distinct", "used"), [(3, 3), (6, 5), (40, 5)])
def test_clustering_produces_no_empty_clusters(spark, distinct, used):
    points = [([0.0, 0.0],)] * 500 + [([n / 50, n % 3 / 9],) for n in range(distinct)]
    df = spark.createDataFrame(points, "point array<double>")
    labels_df = df.select(nearest_center("point", cluster_centers(df, "point", 5)))
    assert set(rows_of(labels_df)) == {(label,) for label in range(used)}


def test_quality_checks_detect_duplicates_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", None), ("a", ""), ("A", None), (None, "x"), (None, None)],
        "key string, name string",
    )
    assert format_rows(find_duplicate_keys(df, "key")) == ["a | 3"]
    assert find_null_rows(df, "name").count() == 3
    assert format_rows(count_failures(df, "key", ["name"])) == [
        "key | not_null | 2 | 6",
        "key | unique | 1 | 6",
        "name | not_null | 3 | 6",
    ]
    assert format_rows(failing_values(df, "key", ["name"])) == [
        "key | not_null | None | 2",
        "key | unique | a | 3",
        "name | not_null | None | 3",
    ]
    with pytest.raises(DataQualityError, match="keys are unique.*'key': 'a'"):
        assert_no_violations(find_duplicate_keys(df, "key"), "keys are unique")


@pytest.mark.parametrize(
    "most_per_key",
    [MAX_DIRECT_JOIN_PERIODS, MAX_DIRECT_JOIN_PERIODS + 1],
    ids=["days", "months"],
)
def test_target_is_reached_when_end_of_day_total_first_meets_it(spark, most_per_key):
    rng = random.Random(5)
    days = [date(2025, 12, 1) + timedelta(n) for n in range(150)] + [
        date.min,
        date.max,
    ] * 3
    amounts = [
        (
            rng.choice(["hot"] * 9 + ["rare", None]),
            rng.choice([*days, None]),
            rng.randint(-9, 10),
        )
        for _ in range(400)
    ]
    periods = [
        (
            period_id,
            rng.choice(["hot", "hot", "rare", "idle", None]),
            rng.choice(days),
            rng.choice(days + [None] * 50),
            rng.randint(-5, 40),
        )
        for period_id in range(900)
    ]
    expected = Counter()
    for period_id, key, first_day, last_day, target in periods:
        daily_totals = defaultdict(int)
        for amount_key, day, amount in amounts:
            if amount_key == key and day and first_day <= day <= (last_day or day):
                daily_totals[day] += amount
        running_totals = zip(
            sorted(daily_totals),
            accumulate(daily_totals[day] for day in sorted(daily_totals)),
            strict=True,
        )
        first_hit = next(
            ((str(day), total) for day, total in running_totals if total >= target),
            (None, None),
        )
        if daily_totals:
            period = (
                period_id,
                key,
                str(first_day),
                last_day and str(last_day),
                target,
            )
            expected[(*period, sum(daily_totals.values()), *first_hit)] += 1

    result_df = progress_to_target(
        spark.createDataFrame(amounts, "key string, day date, amount bigint"),
        spark.createDataFrame(
            periods,
            "number int, key string, first_day date, last_day date, target bigint",
        ),
        ["key"],
        most_per_key,
    )
    assert rows_of(result_df) == expected
