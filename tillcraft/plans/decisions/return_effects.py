"""Apply the return recipes' verdicts to return lines and their obligations."""

from pyspark.sql import functions as F

from tillcraft.functions.subjects import build_subject_key
from tillcraft.operators.stacking import first_true_condition
from tillcraft.plans.decisions.focus import prune_to_keys, prune_ledger_to_cases
from tillcraft.plans.decisions.recipe import DecisionResult
from tillcraft.plans.ledger.actions import obligation_changes
from tillcraft.plans.ledger.entries import OBLIGATION_CHANGES_TABLE, current_obligations
from tillcraft.sources.moves import LINE_TRANSITION_LOG
from tillcraft.sources.workspace import Step

RETURN_LINES_TABLE = "return_request_line"
RETURN_LINE_KEY = LINE_TRANSITION_LOG.key
LINE_SUBJECT = {"line_id": RETURN_LINE_KEY}


def advance_lines(step: Step, decided: DecisionResult, renew: bool = False) -> None:
    """Add line state transitions, including who decided them, and opened and closed obligations to a step.

    Each verdict must carry the line's resulting ``rl_way``. For ``renew``, see :func:`obligation_changes`.
    """
    verdicts = decided.verdicts
    state_conditions = {
        rule.argument: rule.applies()
        for rule in decided.recipe.actions
        if rule.action == "set_state"
    }
    decided_by_col = "replied_by" if "replied_by" in verdicts.columns else "recipe"
    transitions = verdicts.withColumns(
        {
            "rl_state": first_true_condition(state_conditions),
            "decided_by": F.col(decided_by_col),
        }
    )
    transitions = transitions.select(
        RETURN_LINE_KEY, *LINE_TRANSITION_LOG.columns, "run_id", "as_of", "decided_by"
    ).dropna(subset="rl_state")
    step.move(
        prune_to_keys(
            decided.world,
            transitions.select(RETURN_LINE_KEY),
            RETURN_LINES_TABLE,
            RETURN_LINE_KEY,
        ),
        RETURN_LINES_TABLE,
        transitions,
    )
    obligations = current_obligations(
        prune_ledger_to_cases(decided.world, verdicts, build_subject_key(LINE_SUBJECT))
    )
    step.append(
        OBLIGATION_CHANGES_TABLE,
        obligation_changes(obligations, decided.actions, renew),
    )
