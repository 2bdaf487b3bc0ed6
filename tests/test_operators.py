"""Test the operators against brute-force implementations, using data with a hot key, null keys and null values."""

import random
import unicodedata
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import get_query_plan, rows
from tillcraft import World
from tillcraft.operators.graphs import traverse_chains, transitive_closure
from tillcraft.operators.hierarchies import assign_node_ids, rollup_with_distinct
from tillcraft.operators.joins import lookup, apply_updates, with_cumulative_totals
from tillcraft.operators.matching import match_phrases
from tillcraft.operators.ordering import (
    large_groups,
    with_global_row_number,
    with_group_row_number,
    with_running_aggregates,
    take_until_target,
)
from tillcraft.operators.ranking import (
    discrete_median,
    exact_sample,
    latest_per_group,
    mode_per_group,
)
from tillcraft.operators.stacking import (
    explode_true_conditions,
    first_true_condition,
    summarize_frames,
)
from tillcraft.operators.transitions import reapply_transitions, overruled
from tillcraft.operators.workdays import WorkingDays


@pytest.fixture(scope="module")
def records():
    rng = random.Random(5)
    groups = ["hot"] * 8 + ["a", "b", "z", None]
    data = [
        (rng.choice(groups), n * 3 - 200, rng.choice([None, *range(-3, 9)]))
        for n in range(400)
    ]
    rng.shuffle(data)
    return data


@pytest.fixture(scope="module")
def frame(spark, records):
    return spark.createDataFrame(records, "g string, k bigint, v int")


def fold(agg_func, values):
    non_null = [value for value in values if value is not None]
    return agg_func(non_null) if non_null else None


def test_global_row_number(frame, records):
    expected = [
        (k, 100 + n)
        for n, k in enumerate(sorted((k for _, k, _ in records), reverse=True))
    ]
    assert rows(
        with_global_row_number(frame, [F.desc("k")], "n", start=100), "k", "n"
    ) == sorted(expected)
    assert with_global_row_number(frame.where("k > 1e9"), ["k"], "n").count() == 0


@pytest.mark.parametrize("large", [None, [], ["hot", "z"]])
def test_group_row_number_is_independent_of_large_group_hint(
    spark, frame, records, large
):
    large = (
        None
        if large is None
        else spark.createDataFrame([(g,) for g in large], "g string")
    )
    expected = [
        (k, sum(other_g == g and other_k <= k for other_g, other_k, _ in records))
        for g, k, _ in records
    ]
    assert rows(
        with_group_row_number(frame, ["g"], ["k"], "n", large), "k", "n"
    ) == sorted(expected)


def test_running_aggregates_carry_across_blocks(frame, records):
    v = F.col("v")
    for hot_key in ("hot", None):
        relabelled = [
            (hot_key if g == "hot" else g, k, value) for g, k, value in records
        ]
        df = frame.sparkSession.createDataFrame(relabelled, frame.schema)
        result = with_running_aggregates(
            df, ["g"], ["k"], sums={"s": v}, minimums={"m": v}, totals={"t": v}
        )
        expected = []
        for g, k, _ in relabelled:
            group = [row for row in relabelled if row[0] == g]
            window_values = [row[2] for row in group if row[1] <= k]
            expected.append(
                (
                    k,
                    fold(sum, window_values),
                    fold(min, window_values),
                    fold(sum, [row[2] for row in group]),
                )
            )
        assert rows(result, "k", "s", "m", "t") == sorted(expected)


def test_take_until_target_includes_row_that_reaches_target(spark):
    orders = [(1, 1, 4), (1, 2, 1), (1, 3, 5), (2, 1, 0), (3, 1, 1), (3, 2, 9)]
    df = spark.createDataFrame(orders, "g int, k int, v int")
    result = take_until_target(df, ["g"], ["k"], "v", F.col("group_value") / 2)
    assert rows(result, "g", "k") == [(1, 1), (1, 2), (3, 1), (3, 2)]


def test_mode_and_median(frame, records):
    values = {
        g: sorted(v for other_g, _, v in records if other_g == g and v is not None)
        for g, _, _ in records
    }
    modes = {
        g: min(Counter(vs).items(), key=lambda pair: (-pair[1], pair[0]))[0]
        for g, vs in values.items()
    }
    assert dict(rows(mode_per_group(frame, ["g"], {"v": F.col("v")}))) == modes
    medians = discrete_median(
        frame.dropna(subset="v").groupBy("g", "v").count(), ["g"], "v", "count"
    )
    assert dict(rows(medians)) == {
        g: vs[(len(vs) - 1) // 2] for g, vs in values.items()
    }


def test_rollup_with_distinct_is_independent_of_large_group_hint(spark, frame):
    members = spark.range(30).selectExpr(
        "id AS member", "nullif(id % 3, 1) AS a", "nullif(id % 4, 1) AS b"
    )
    facts = frame.selectExpr(
        "pmod(k, 31L) AS member", "if(g = 'hot', 0, nullif(k % 40, 7)) AS key", "v"
    )
    depth = (2 - F.bit_count(F.grouping_id())).alias("depth")
    measures = depth, F.sum("v").alias("total"), F.count_distinct("key").alias("keys")
    expected = facts.join(members, "member").rollup("a", "b").agg(*measures)
    for large_keys in (spark.range(0), spark.range(5)):
        nodes = rollup_with_distinct(
            facts, members, {"total": F.col("v")}, "keys", large_keys.toDF("key")
        )
        assert rows(nodes, *expected.columns) == rows(expected)
    lines = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, -1, id div 50) AS key", "id"
    )
    assert rows(large_groups(lines, ["key"], "id")) == [(-1,)]


def test_node_id_is_min_key_under_full_path(spark):
    paths = [
        (5, "a", "x"),
        (3, "a", "y"),
        (9, "a", "x"),
        (7, "b", "x"),
        (8, "a", None),
        (6, None, "a"),
    ]
    node_ids = assign_node_ids(
        spark.createDataFrame(paths, "key int, top string, leaf string")
    )
    assert rows(node_ids) == [
        (3, 3, 3),
        (5, 3, 5),
        (6, 6, 6),
        (7, 7, 7),
        (8, 3, 8),
        (9, 3, 5),
    ]


def test_latest_per_group_handles_ties_and_nulls(spark):
    versions = [(1, 2, "a"), (1, 2, "b"), (1, None, "c"), (None, None, "d")]
    df = spark.createDataFrame(versions, "g int, t int, x string")
    assert rows(latest_per_group(df, ["g"], ["t"], keep_ties=True), "x") == [
        ("a",),
        ("b",),
        ("d",),
    ]
    assert rows(latest_per_group(df, ["g"], ["t", "x"]), "x") == [("b",), ("d",)]


def test_exact_samples_are_nested_and_independent_of_partitioning(frame):
    def sample_rows(df, n):
        return rows(exact_sample(df, ["k"], n, "salt"), "draw_no", "k")

    full_sample = sample_rows(frame, 1000)
    assert [draw_no for draw_no, _ in full_sample] == list(range(1, 401))
    assert sample_rows(frame.repartition(7), 25) == full_sample[:25]


def test_cumulative_totals(spark, records):
    history = [(g, k, v) for g, k, v in records if k % 4 == 0 and g != "z"]
    probes = [(n, g, k - k % 2) for n, (g, k, _) in enumerate(records)]
    probes_df = spark.createDataFrame(probes, "n int, g string, k bigint")
    history_df = spark.createDataFrame(history, "g string, k bigint, v int")
    history_by_probe = {
        n: sorted((t, v) for h, t, v in history if g and h == g and t <= k)
        for n, g, k in probes_df.collect()
    }

    expected = {
        n: fold(sum, [v for _, v in entries]) for n, entries in history_by_probe.items()
    }
    assert (
        dict(rows(with_cumulative_totals(probes_df, history_df, ["g"], "k"), "n", "v"))
        == expected
    )


def test_apply_updates_overwrites_values_including_with_nulls(spark):
    df = spark.createDataFrame(
        [("x", 1, 10), ("y", 2, 20), ("z", 3, 30)], "name string, k int, v int"
    )
    updated_df = apply_updates(
        df, spark.createDataFrame([(1, None), (2, 5), (9, 9)], "k int, v bigint"), "k"
    )
    assert updated_df.dtypes == df.dtypes
    assert rows(updated_df) == [("x", 1, None), ("y", 2, 5), ("z", 3, 30)]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(3), spark.range(3).select(F.col("id").cast("int")), "id")


def test_lookup_triggers_aqe_skew_join_unlike_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    lines = session.range(60_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    key_counts = lines.groupBy("k").count()

    def uses_skew_join(joined):
        result = joined.groupBy("k").agg(F.max("v"), F.max("count"))
        result.toArrow()
        return "skew=true" in get_query_plan(result)

    assert uses_skew_join(lookup(lines, key_counts, "k"))
    assert not uses_skew_join(lines.join(key_counts, "k", "left"))


def test_null_conditions_are_treated_as_false(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "v int")
    conditions = {"large": F.col("v") > 3, "positive": F.col("v") > 0}
    assert rows(df.select("v", first_true_condition(conditions, "other"))) == [
        (1, "positive"),
        (5, "large"),
        (None, "other"),
    ]
    assert rows(df.select("v", explode_true_conditions(conditions))) == [
        (1, "positive"),
        (5, "large"),
        (5, "positive"),
    ]


def test_transitions_are_reapplied_only_to_unchanged_or_lagging_rows(spark):
    state_machine = {
        "new": ("open", "void", "paused"),
        "open": ("done",),
        "paused": ("paused", "done"),
    }
    # Each case is (current source state, transitions recorded while the source state was "new", expected state).
    cases = [
        ("new", ["done"], "done"),
        ("void", ["open"], "void"),
        ("done", ["open"], "done"),
        ("new", [], "new"),
        ("open", ["done"], "open"),
        ("open", ["open", "done"], "done"),
        ("paused", ["paused", "done"], "paused"),
        ("done", ["open", "done"], "done"),
    ]
    current_df = spark.createDataFrame(
        [(k, case[0]) for k, case in enumerate(cases)], "k int, state string"
    )
    transitions = [
        (k, state, ("new",), n)
        for k, case in enumerate(cases)
        for n, state in enumerate(case[1])
    ]
    transitions = spark.createDataFrame(
        transitions, "k int, state string, seen struct<state: string>, n int"
    )
    args = current_df, transitions, "k", ["state"], state_machine, ["n"]
    assert rows(reapply_transitions(*args)) == [
        (k, case[2]) for k, case in enumerate(cases)
    ]
    assert rows(overruled(*args), "k", "found.state") == [
        (1, "void"),
        (2, "done"),
        (4, "open"),
        (6, "paused"),
    ]


def test_summarize_frames_includes_empty_dataframes(spark):
    summary = summarize_frames(
        "name", {"none": spark.range(0), "some": spark.range(4)}, F.sum("id")
    )
    assert rows(summary) == [("none", 0, None), ("some", 4, 6)]


def test_working_days(spark, make_world):
    world = World.open(spark, make_world())
    calendar = rows(world["date_dim"], "d_date", "d_holiday")
    working_dates = [
        day for day, holiday in calendar if day.weekday() < 5 and holiday == "N"
    ]
    days = [date(2025, 12, 18) + timedelta(n) for n in range(22)]
    days += [date(1999, 1, 1), date(2029, 12, 28), date(2040, 1, 1)]
    workdays = WorkingDays(world)
    day = F.col("day")
    end = date(2026, 1, 5)
    result = spark.createDataFrame([(d,) for d in [*days, None]], "day date")
    result = result.withColumn("n", workdays.between(day, F.lit(end)))
    result = workdays.shift(workdays.shift(result, day, 3, "later"), day, -2, "earlier")

    expected = []
    for start in sorted(days):
        after, on_or_before = [d for d in working_dates if d > start], [
            d for d in working_dates if d <= start
        ]
        later = after[2] if len(after) > 2 else None
        earlier = on_or_before[-3] if on_or_before else None
        expected.append((start, sum(d <= end for d in after), later, earlier))
    assert rows(result, "day", "n", "later", "earlier") == [*expected, (None,) * 4]


def test_transitive_closure_finds_shortest_paths_in_cyclic_graph(spark):
    edges = [(1, 2), (1, 2), (2, 3), (3, 4), (1, 3), (4, 2), (8, 9)]
    hops = dict.fromkeys(edges, 1)
    for length in range(2, 6):
        for (a, b), (c, d) in [(pair, edge) for pair in hops for edge in edges]:
            if b == c:
                hops.setdefault((a, d), length)
    closure = transitive_closure(spark.createDataFrame(edges, "source int, target int"))
    assert rows(closure) == sorted((*pair, n) for pair, n in hops.items())


def test_traverse_chains_returns_only_nodes_reachable_from_start_nodes(spark):
    edges = spark.createDataFrame(
        [(n, n + 1) for n in range(20)] + [(50, 51), (60, 7)], "source int, target int"
    )
    reachable = traverse_chains(spark.createDataFrame([(2,), (99,)], "node int"), edges)
    assert [node for (node,) in rows(reachable)] == [*range(2, 21), 99]


def test_match_phrases_agrees_with_pairwise_comparison(spark):
    # Synthetic test data: the phrases are random and intentionally garbled.
    rng = random.Random(3)
    alphabet = ["a", "b", "A", "á", "á", "😀", " ", " "]
    phrases = ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(300)]
    terms = [
        *enumerate(phrases[:150]),
        (150, None),
        (151, "long " * 400 + "x"),
        (152, "long " * 400 + "xy"),
    ]
    members = sorted({*phrases[150:], "long " * 400 + "y"})

    def normalize(phrase):
        return " ".join(unicodedata.normalize("NFC", phrase or "").lower().split())

    def strip_accents(phrase):
        return unicodedata.normalize("NFD", phrase).replace("́", "")

    def classify_match(a, b):
        shorter, longer = sorted((a, b), key=len)
        first_diff = next(
            (n for n, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter)
        )
        within_one_edit = (
            longer[first_diff + 1 :] == shorter[first_diff + (len(a) == len(b)) :]
        )
        checks = {
            "exact": a == b,
            "typo": within_one_edit,
            "folded": strip_accents(a) == strip_accents(b),
        }
        return next(
            (name for name, is_match in checks.items() if is_match),
            "tokens" if {*a.split()} <= {*b.split()} else None,
        )

    pairs = [
        (n, m, classify_match(normalize(term), normalize(m)))
        for n, term in terms
        for m in members
        if normalize(term) and normalize(m)
    ]
    matches = match_phrases(
        spark.createDataFrame(terms, "term_sk bigint, text string"),
        spark.createDataFrame(
            [("brand", member) for member in [*members, None]],
            "attribute string, member string",
        ),
    )
    expected = sorted(pair for pair in pairs if pair[2])
    assert {name for _, _, name in expected} == {"exact", "typo", "folded", "tokens"}
    assert rows(matches, "term_sk", "member", "method") == expected
