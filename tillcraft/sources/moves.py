"""State transition logs for the tables that decisions update.

The order system owns these tables and keeps updating them, so decisions never copy them. Instead, a run appends its
transitions to a narrow table, each with the source values it observed. Readers see the current source rows with those
transitions applied, unless the source values have since changed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.operators.transitions import StateMachine, reapply_transitions, overruled

_ORDER_BY_COLUMNS = ("move_no", "as_of")


@dataclass(frozen=True)
class TransitionLog:
    """A ``table`` of transitions, each of which updates ``columns`` in the row identified by ``key``.

    The first column holds the state. Transitions overridden by the source are listed in the ``conflicts`` table.
    """

    table: str
    conflicts: str
    key: str
    columns: tuple[str, ...]
    machine: StateMachine

    def with_seen(self, transitions_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Add the current source values to new transitions as ``seen``, dropping those for rows in a terminal state."""
        non_terminal_df = source_df.where(F.col(self.columns[0]).isin(*self.machine))
        return transitions_df.join(
            non_terminal_df.select(self.key, F.struct(*self.columns).alias("seen")),
            self.key,
        )

    def applied(self, source_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
        """Apply each row's latest transition. Spark eliminates this join from queries that read no updated column."""
        return reapply_transitions(
            source_df,
            transitions_df,
            self.key,
            self.columns,
            self.machine,
            _ORDER_BY_COLUMNS,
        )

    def overruled(self, source_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
        """Return the transitions overridden by a later change in the source."""
        return overruled(
            source_df,
            transitions_df,
            self.key,
            self.columns,
            self.machine,
            _ORDER_BY_COLUMNS,
        )


ORDER_TRANSITION_LOG = TransitionLog(
    "order_moves",
    "order_conflicts",
    "so_order_number",
    ("so_state", "so_held_for"),
    {
        "placed": ("held", "released", "cancelled"),
        "held": ("held", "released", "cancelled"),
    },
)
LINE_TRANSITION_LOG = TransitionLog(
    "line_moves",
    "line_conflicts",
    "rl_line_id",
    ("rl_state", "rl_way"),
    {
        "received": ("rejected", "settling", "awaiting_goods"),
        "awaiting_goods": ("goods_received", "not_returned"),
        "goods_received": ("closed",),
        "settling": ("closed",),
    },
)
TRANSITION_LOGS = {
    "sales_order": ORDER_TRANSITION_LOG,
    "return_request_line": LINE_TRANSITION_LOG,
}
