"""Check distributed algorithms against brute force, using low thresholds to cover every path."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadbay.functions.distance import bounded_edit_distance
from loadbay.operators.components import connected_components
from loadbay.operators.hierarchy import resolve_hierarchy, aggregate_subtrees
from loadbay.operators.intervals import count_following_events
from loadbay.operators.near_matches import find_near_duplicates
from loadbay.operators.offsets import get_first_offsets
from loadbay.operators.ordering import (
    count_before,
    max_before,
    quantile_ordering,
    min_after,
    sequential_ordering,
    with_running_aggregates,
)
from loadbay.operators.versions import build_scd2_history
from loadbay.plans import contacts, contacts_sql, employees_sql
from loadbay.sources.datasets import read_table
from tests.builders import make_df, message, make_messages_df
from tests.compare import assert_same_result, collect_sorted_rows, run_sql


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def test_running_aggregates_carry_across_blocks(dice):
    serials = [*dice.sample(range(-50_000, 50_000), 200), -(2**63), 2**40, 2**63 - 1]
    rows = [
        (dice.choice("aab"), serial, dice.choice([None, *range(99)]))
        for serial in serials
    ]

    def expected_row(key, serial, value):
        preceding = [other for other in rows if other[0] == key and other[1] < serial]
        following = [other for other in rows if other[0] == key and other[1] > serial]
        preceding_max = max(
            (other[2] for other in preceding if other[2] is not None), default=None
        )
        following_min = min(
            (other[2] for other in following if other[2] is not None), default=None
        )
        return key, serial, value, len(preceding), preceding_max, following_min

    result_df = with_running_aggregates(
        make_df("key string, serial bigint, value int", rows),
        sequential_ordering(["key"], "serial"),
        earlier=count_before(),
        highest=max_before("value"),
        lowest=min_after("value"),
    )
    assert collect_sorted_rows(result_df) == sorted(expected_row(*row) for row in rows)


@pytest.mark.parametrize(
    "columns",
    [
        ["xxhash64(id)"],
        ["timestamp_micros(id * 1000)"],
        ["timestamp_seconds(IF(id % 10 = 0, id, 0))", "xxhash64(id)"],
    ],
    ids=["hashes", "within one hour", "mostly one instant"],
)
def test_quantile_ordering_bounds_block_count_and_size_for_any_distribution(
    spark, columns
):
    order_cols = [f"c{i}" for i in range(len(columns))]
    df = (
        spark.range(40_000)
        .selectExpr("IF(id % 4 = 0, 1, 0)", *columns)
        .toDF("key", *order_cols)
    )
    ordering = quantile_ordering(df, ["key"], *order_cols)
    block_sizes = [
        row["count"] for row in df.groupBy("key", ordering.block).count().collect()
    ]
    assert len(block_sizes) < 300 and max(block_sizes) < 2000
    row_index = F.row_number().over(Window.partitionBy("key").orderBy(*order_cols)) - 1
    numbered_df = with_running_aggregates(
        df, ordering, earlier=count_before()
    ).withColumn("plain", row_index)
    assert numbered_df.filter("earlier = plain").count() == 40_000


def test_scd2_history_is_unchanged_when_skewed_keys_are_split(spark, odd_data_dir):
    records_df = read_table(spark, odd_data_dir, "emp_records")
    tracked_cols = ("job_id", "salary", "manager_id", "is_active")
    history_df = build_scd2_history(
        records_df, "employee_id", "updated_at", tracked_cols, rows_per_window=3
    )
    assert_same_result(
        history_df, run_sql(employees_sql.EMPLOYEE_VERSIONS, odd_data_dir)
    )


@pytest.mark.parametrize("cap", [3, 1500])
def test_batch_selects_lowest_distinct_offsets(cap):
    messages_df = make_messages_df(
        [*map(message, 2 * [*range(0, 40_000, 20)]), message(5, partition=1)]
    )
    batch = collect_sorted_rows(
        get_first_offsets(messages_df, cap), "partition_id", "msg_offset"
    )
    assert batch == [*((0, 20 * i) for i in range(cap)), (1, 5)]


def test_counts_events_in_window_after_each_probe(dice):
    def random_event():
        return dice.choice("ab"), dice.randint(-20, 20) * 500_000 + dice.choice(
            [-1, 0, 0, 1]
        )

    probes = [random_event() for _ in range(80)]
    events = [random_event() for _ in range(40)]

    def expected_row(key, start):
        times = [
            ts
            for event_key, ts in events
            if event_key == key and 0 <= ts - start <= 2_000_000
        ]
        return key, start, len(times), min(times, default=None)

    schema = "key string, micros bigint"
    counts_df = count_following_events(
        make_df(schema, probes), make_df(schema, events), "key", seconds=2
    )
    assert collect_sorted_rows(counts_df) == sorted(
        expected_row(*probe) for probe in probes
    )


@pytest.mark.parametrize("edges_per_chunk", [60, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(dice, edges_per_chunk):
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, -node) for node in range(2, 300)
    ]
    edges += [tuple(dice.sample(range(1000, 1400), 2)) for _ in range(200)]
    dice.shuffle(edges)
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = make_df(
        "left bigint, right bigint", [*edges, *edges[:9], (5000, 5000), (5001, None)]
    )
    actual = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(edges_df, edges_per_chunk)
    ):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(
        map(sorted, set(component_by_node.values()))
    )


class TestHierarchy:
    @pytest.fixture
    def parents(self, dice) -> dict[int, int | None]:
        deep_chain = {node: node - 1 if node else None for node in range(70)}
        invalid_links = {100: 999, 101: 101, 102: 103, 103: 104, 104: 102}
        parents = deep_chain | invalid_links
        for node in range(200, 400):
            parents[node] = dice.choice(
                [5, dice.choice(list(invalid_links)), dice.choice(list(parents))]
            )
        return parents

    @staticmethod
    def chain(parents, node) -> list[int] | None:
        """Return the node followed by its ancestors, or None if the path contains a cycle."""
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return None
            path.append(parents[path[-1]])
        return path

    def test_resolves_root_depth_and_state(self, parents):
        def expected_row(node):
            path = self.chain(parents, node)
            if path is None:
                return node, None, None, "cyclic"
            state = "rooted" if parents[path[-1]] is None else "orphaned"
            return node, path[-1], len(path) - 1, state

        resolved_df = resolve_hierarchy(
            make_df("node bigint, parent bigint", parents.items())
        )
        assert collect_sorted_rows(resolved_df) == [
            expected_row(node) for node in sorted(parents)
        ]

    def test_aggregates_subtrees(self, parents):
        subtrees = defaultdict(dict)
        for node in parents:
            for depth, ancestor in enumerate(self.chain(parents, node) or []):
                subtrees[ancestor][node] = depth
        expected = [
            (
                root,
                [*subtree.values()].count(1),
                len(subtree) - 1,
                max(subtree.values()),
                sum(subtree),
            )
            for root, subtree in sorted(subtrees.items())
        ]
        edges_df = make_df("node bigint, parent bigint", parents.items())
        assert (
            collect_sorted_rows(
                aggregate_subtrees(edges_df.withColumn("weight", edges_df.node))
            )
            == expected
        )


def edit_distance(left: str, right: str) -> int:
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(rng: random.Random, text: str, count: int) -> str:
    for _ in range(count):
        pos = rng.choice([0, len(text), rng.randint(0, len(text))])
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_bounded_edit_distance_on_short_and_long_strings(dice):
    texts = ["".join(dice.choices("aab😀", k=length)) for length in 40 * [5, 210]]
    pairs = [(text, add_typos(dice, text, dice.randint(0, 4))) for text in texts]
    distances_df = make_df("a string, b string", pairs).select(
        bounded_edit_distance("a", "b")
    )
    assert distances_df.collect() == [(min(3, edit_distance(*pair)),) for pair in pairs]


@pytest.mark.parametrize("members_per_bucket", [1, 4, 10**6])
def test_finds_all_near_duplicates_in_oversized_buckets(dice, members_per_bucket):
    originals = 40 * [("ann lee", "1 long way"), ("a", "b"), ("abab", "ababab")]
    variants = {
        tuple(add_typos(dice, text, dice.randint(0, 2)) for text in row)
        for row in originals
    }
    records = [
        (record_id, *fields) for record_id, fields in enumerate(sorted(variants))
    ]
    pair_distances = [
        (left[0], right[0], sum(map(edit_distance, left[1:], right[1:])))
        for left, right in combinations(records, 2)
    ]
    records_df = make_df("id bigint, a string, b string", records)
    pairs_df = find_near_duplicates(records_df, "a", "b", members_per_bucket)
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in pair_distances if pair[2] <= 2
    ]


def test_long_value_shared_by_many_records_is_not_split(spark):
    records_df = spark.range(100).selectExpr(
        "id",
        "md5(string(id DIV 2)) || id % 2 AS name",
        "repeat('long way ', 5000) AS address",
    )
    pairs = collect_sorted_rows(find_near_duplicates(records_df, "name", "address"))
    assert pairs == [(record_id, record_id + 1, 1) for record_id in range(0, 100, 2)]


def test_contact_typo_pairs_match_reference_sql(spark, odd_data_dir):
    expected = run_sql(contacts_sql.TYPO_PAIRS, odd_data_dir)
    assert_same_result(contacts.contact_typo_pairs(spark, odd_data_dir), expected)
