"""Mix sources to target weights by hierarchical token budget allocation.

The token budget is allocated top-down over a tree of domains, languages and sources, with each node splitting its
budget by its children's weights. Each child is capped at its available tokens, and any shortfall is redistributed to
its siblings. Only what they cannot cover moves up to the parent's siblings, so deviations from the target weights stay
as low in the tree as possible. Each leaf is then sampled with one seeded shuffle per epoch until its budget is reached.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.columns import (
    WORD_PATTERN,
    count_matches,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from tillcraft.operators.joins import lookup
from tillcraft.operators.ordering import with_running_aggregates
from tillcraft.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")

# Weights are scaled to integers relative to their level's maximum, so sums do not depend on the order of addition.
_WEIGHT_SCALE = 10**9


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a data mixture from a corpus.

    ``weights`` maps each level to the weights of its values relative to their siblings. Unlisted values, including
    null, default to 1, and a weight of 0 excludes a subtree. ``domains`` maps sources to domains. The budget is
    ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. No document is sampled more than
    ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"weights are given for {sorted(unknown)}, but the levels are {LEVELS}"
            )
        weights = chain.from_iterable(level.values() for level in self.weights.values())
        if (
            min(self.total_tokens or 0, self.corpus_share, self.max_epochs, *weights)
            < 0
        ):
            raise ValueError("weights, budgets and epochs cannot be negative")


def mix_documents(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Sample documents and return one row per sample, adding ``domain``, ``n_tokens``, ``epoch`` and ``draw``.

    ``tokens`` is the token count of a document and defaults to its word count. Sorting a leaf by ``epoch`` and ``draw``
    gives its sampling order. Documents are never split, so a leaf may exceed its budget by less than the size of its
    last document. The result is deterministic for given rows and seed. Only document sizes are shuffled, and range
    partitioning splits up large leaves.

    A null language or source is treated as a regular node. Null and empty texts use no budget and are sampled in the
    normal order, but a leaf with no tokens produces no rows. Ids may be null; rows with the same id and text tie and
    are included or excluded together. Texts are counted in full regardless of length, and empty input returns no rows.
    Other columns are preserved unless their names collide with an added column.
    """
    nested_docs = _with_leaf_and_tokens(docs, mixture, tokens)
    doc_sizes = materialize(nested_docs.drop("row"))
    leaves = _allocate_budgets(doc_sizes, mixture).where("budget > 0")
    leaves = materialize(
        leaves.selectExpr(
            "leaf", "budget DIV tokens AS full_epochs", "budget % tokens AS rest"
        )
    )

    def build_sort_key(epoch_col: str) -> Column:
        return F.xxhash64(F.lit(mixture.seed), F.col(epoch_col).cast("int"), "identity")

    last_epoch = lookup(
        doc_sizes, leaves.where("rest > 0"), "leaf", "inner"
    ).withColumn("draw", build_sort_key("full_epochs"))
    running_totals = with_running_aggregates(
        last_epoch.drop("identity", "full_epochs"),
        ["leaf"],
        ["draw"],
        sums={"read": F.col("tokens")},
    )
    cutoffs = (
        running_totals.where("read - tokens < rest")
        .groupBy("leaf")
        .agg(F.max("draw").alias("last_draw"))
    )

    budgeted_docs = lookup(
        nested_docs, materialize(leaves.join(cutoffs, "leaf", "left")), "leaf", "inner"
    )
    n_repeats = F.col("full_epochs") + F.when(
        build_sort_key("full_epochs") <= F.col("last_draw"), 1
    ).otherwise(0)
    sampled = budgeted_docs.select(
        "*",
        F.posexplode(F.array_repeat(F.lit(0), n_repeats.cast("int"))).alias(
            "epoch", "unused"
        ),
    )
    added_columns = {
        "domain": F.col("leaf.domain"),
        "n_tokens": F.col("tokens"),
        "epoch": F.col("epoch"),
    }
    return unnest_columns(sampled, {**added_columns, "draw": build_sort_key("epoch")})


def mixture_budgets(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's path, ``tokens`` and ``budget``, as a dry run of :func:`mix_documents`."""
    return _allocate_budgets(
        _with_leaf_and_tokens(docs, mixture, tokens), mixture
    ).select("leaf.*", "tokens", "budget")


def _with_leaf_and_tokens(
    docs: DataFrame, mixture: Mixture, tokens: Column | None
) -> DataFrame:
    tokens = (
        count_matches(text_or_empty(), WORD_PATTERN)
        if tokens is None
        else F.greatest(tokens.cast("bigint"), F.lit(0))
    )
    lang, source = (
        F.col(name).cast("string").alias(name) for name in ("lang", "source")
    )
    leaf = F.struct(
        _map_lookup(source, mixture.domains, mixture.default_domain).alias("domain"),
        lang,
        source,
    )
    return nest_columns(
        docs, leaf=leaf, identity=F.xxhash64("doc_id", "text"), tokens=tokens
    )


def _map_lookup(key: Column, mapping: Mapping, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    return F.coalesce(
        F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key),
        F.lit(default),
    )


def _scaled_weight(value: Column, weights: Mapping[str, float]) -> Column:
    scale_factor = _WEIGHT_SCALE / max([1, *weights.values()])
    scaled_weights = {
        name: ceil(weight * scale_factor) for name, weight in weights.items()
    }
    return _map_lookup(value, scaled_weights, ceil(scale_factor))


def _allocate_budgets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``tokens`` and ``budget`` per ``leaf``. Runs in Spark because there may be millions of sources."""
    leaves = materialize(doc_sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens")))
    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = round(
            mixture.corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    weights = [
        _scaled_weight(F.col("leaf")[level], mixture.weights.get(level, {}))
        for level in LEVELS
    ]
    supply = F.when(
        F.least(*weights) > 0, F.col("tokens") * mixture.max_epochs
    ).otherwise(0)
    path = F.array(*[F.col("leaf")[level] for level in LEVELS])

    budgets = None
    for depth, weight in enumerate(weights):
        nodes = leaves.where(supply > 0).groupBy(
            F.slice(path, 1, depth + 1).alias("node"), weight.alias("weight")
        )
        nodes = nodes.agg(F.sum(supply).alias("supply")).withColumn(
            "parent", F.slice("node", 1, depth)
        )
        if budgets is None:
            budgets = _split_parent_budgets(
                nodes.withColumn("parent_budget", F.lit(total_budget))
            )
        else:
            budgets = _split_parent_budgets(
                nodes.join(budgets.toDF("parent", "parent_budget"), "parent")
            )
    return (
        leaves.withColumn("node", path)
        .join(budgets, "node", "left")
        .select("leaf", "tokens", "budget")
        .fillna(0)
    )


def _split_parent_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children in proportion to weight, capping each child at its supply.

    Children are processed in ascending order of supply per weight. Range partitioning splits up large sibling groups.
    """
    supply = F.col("supply")
    weight = F.col("weight")
    budget = F.col("parent_budget")
    running_sums = {"supply_so_far": supply, "weight_so_far": weight}
    nodes = with_running_aggregates(
        nodes,
        ["parent"],
        [supply / weight, "node"],
        sums=running_sums,
        totals={"family_weight": weight},
    )
    running_supply, running_weight, total_weight = map(
        F.col, [*running_sums, "family_weight"]
    )

    # A child is capped if the budget covers the full supply of it and all earlier children, plus the remaining
    # children at its tokens-per-weight rate.
    is_capped = (
        running_supply + (total_weight - running_weight) * (supply / weight) <= budget
    )
    capped_totals = nodes.groupBy("parent").agg(
        F.max(F.when(is_capped, running_supply).otherwise(0)).alias("dry_supply"),
        F.max(F.when(is_capped, running_weight).otherwise(0)).alias("dry_weight"),
    )
    capped_supply = F.col("dry_supply")
    capped_weight = F.col("dry_weight")

    def allocate_up_to(cumulative_weight: Column) -> Column:
        # Round the running total instead of each share so that the shares sum exactly.
        return F.round(
            (budget - capped_supply)
            * ((cumulative_weight - capped_weight) / (total_weight - capped_weight))
        )

    share = (
        allocate_up_to(running_weight) - allocate_up_to(running_weight - weight)
    ).cast("bigint")
    allocation = F.when(running_supply <= capped_supply, supply).otherwise(
        F.least(share, supply)
    )
    return lookup(nodes, capped_totals, "parent").select(
        "node", allocation.alias("budget")
    )
