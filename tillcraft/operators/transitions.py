"""State machine transitions for DataFrame rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.operators.stacking import first_true_condition

# Maps each state to its allowed next states. A state that lists itself allows a silent self-transition.
StateMachine = Mapping[str, Sequence[str]]


def transition_outcome(
    machine: StateMachine,
    current_state: Column,
    target_state: Column,
    needs_approval: Column,
) -> Column:
    """Classify a requested transition from ``current_state`` to ``target_state``.

    The outcome is ``untouched`` if none was requested, ``rejected`` if the state machine does not allow it,
    ``waiting`` if it is pending approval, ``silent`` for a self-transition, and otherwise ``applied``.
    """
    is_allowed = _is_transition_allowed(machine, current_state, target_state)
    outcomes = {
        "untouched": target_state.isNull(),
        "rejected": ~is_allowed,
        "waiting": needs_approval,
        "silent": current_state == target_state,
    }
    return first_true_condition(outcomes, otherwise="applied")


def is_effective_outcome(outcome: Column) -> Column:
    """Return whether a transition with this outcome updates its row."""
    return outcome.isin("applied", "silent")


def reapply_transitions(
    snapshot: DataFrame,
    transitions: DataFrame,
    key: str,
    columns: Sequence[str],
    machine: StateMachine,
    order_by: Sequence[str],
) -> DataFrame:
    """Reapply each row's latest transition to a new table snapshot, using compare-and-set.

    A transition sets ``columns`` (state column first) and records their prior values in the ``seen`` struct. It applies
    if the snapshot row still matches ``seen``. It also applies if the row has only caught up with an earlier
    transition, unless the resulting state is part of a cycle. After any other change, the snapshot row is kept.
    """
    values = F.struct(*columns)
    latest_transition = F.max_by(
        F.struct(values.alias("set"), "seen"), F.struct(*order_by)
    ).alias("_last")
    joined = snapshot.join(
        transitions.groupBy(key).agg(
            latest_transition, F.collect_set(values).alias("_passed")
        ),
        key,
        "left",
    )
    is_applicable = _is_transition_applicable(
        machine,
        columns[0],
        F.col("_last.seen"),
        F.col("_last.set"),
        F.col("_passed"),
        values,
    )
    updates = {
        name: F.when(is_applicable, F.col("_last.set")[name]).otherwise(F.col(name))
        for name in columns
    }
    return joined.withColumns(updates).select(snapshot.columns)


def overruled(
    snapshot: DataFrame,
    transitions: DataFrame,
    key: str,
    columns: Sequence[str],
    machine: StateMachine,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the transitions that no longer apply in :func:`reapply_transitions` because of a conflicting update.

    Adds the ``set`` and ``found`` structs. ``found`` is the next transition's ``seen`` or, if ``is_last``, the
    values in the snapshot row.
    """
    values = F.struct(*columns)
    window = Window.partitionBy(key).orderBy(*order_by)
    history_cols = {
        "set": values,
        "_passed": F.collect_set(values).over(window),
        "_next": F.lead("seen").over(window),
    }
    joined = transitions.withColumns(history_cols).join(
        snapshot.select(key, values.alias("_fresh")), key, "left"
    )
    joined = joined.withColumns(
        {"found": F.coalesce("_next", "_fresh"), "is_last": F.isnull("_next")}
    )
    expected, target, actual = map(F.col, ("seen", "set", "found"))
    has_conflict = (
        (expected != target)
        & (actual != target)
        & ~_is_transition_applicable(
            machine, columns[0], expected, target, F.col("_passed"), actual
        )
    )
    return joined.where(has_conflict).drop("_passed", "_next", "_fresh")


def states_reaching(machine: StateMachine, states: Sequence[str]) -> list[str]:
    """Return ``states`` plus every state from which one of them is reachable."""
    return sorted(
        {
            *states,
            *[
                start
                for start in machine
                if _reachable_states(machine, start).intersection(states)
            ],
        }
    )


def _is_transition_applicable(
    machine: StateMachine,
    state_col: str,
    expected: Column,
    target: Column,
    history: Column,
    actual: Column,
) -> Column:
    acyclic_reachability = {
        start: sorted(reachable)
        for start in machine
        if start not in (reachable := _reachable_states(machine, start))
    }
    is_catching_up = F.array_contains(history, actual) & _is_transition_allowed(
        acyclic_reachability, actual[state_col], target[state_col]
    )
    return (actual == expected) | (is_catching_up & (expected != target))


def _is_transition_allowed(
    machine: StateMachine, current_state: Column, target_state: Column
) -> Column:
    return F.coalesce(
        *[
            F.when(current_state == state, target_state.isin(*next_states))
            for state, next_states in machine.items()
        ],
        F.lit(False),
    )


def _reachable_states(machine: StateMachine, start: str) -> set[str]:
    reachable = set(machine[start])
    for _ in machine:
        reachable |= {
            next_state for state in reachable for next_state in machine.get(state, ())
        }
    return reachable
