"""Run the full suite of profiling reports on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillcraft.errors import Refused
from tillcraft.operators.stacking import union_with_label, summarize_frames
from tillcraft.plans.analytics.customers import customer_channel_overlap
from tillcraft.plans.analytics.returns import returns_by_reason
from tillcraft.plans.analytics.revenue import category_revenue
from tillcraft.plans.model.summaries import with_summaries
from tillcraft.plans.recon import reports
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target

ROW_COUNTS = "row_counts"

# Maps each report to the sort key of its export.
RECON_REPORTS = {
    reports.recon_channel_year: ("channel", "d_year"),
    reports.recon_channel_month: ("channel", "d_year", "d_moy"),
    reports.recon_geography: ("lens", "channel", "state", "d_year"),
    reports.recon_buyer_age: ("channel", "d_year"),
    reports.recon_income_band_mix: ("channel", "ib_lower_bound", "ib_upper_bound"),
    reports.recon_stock_zeroes: ("d_year", "warehouse_sk"),
    reports.recon_warehouse_share: ("channel", "warehouse", "d_year"),
    reports.recon_hygiene: ("metric",),
    category_revenue: ("channel", "d_year", "category"),
    returns_by_reason: ("channel", "d_year", "reason"),
    customer_channel_overlap: (
        "d_year",
        "bought_store",
        "bought_web",
        "bought_marketplace",
    ),
}
# These reports count orders or do not read sales, so they need not wait for the shared summary tables.
UNSUMMARIZED_REPORTS = (
    reports.recon_channel_year,
    reports.recon_channel_month,
    reports.recon_stock_zeroes,
    returns_by_reason,
)


def recon_battery(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    only: str | None = None,
) -> DataFrame:
    """Export table row counts and all profiling reports (or the one named by ``only``) as sorted CSV.

    The reports run concurrently and are published together. A rerun supersedes earlier exports; use
    ``Workspace.export_folder`` to locate the current ones. Returns the row count of each export and table.
    """
    selected_reports = {
        report.__name__: report
        for report in RECON_REPORTS
        if only in (None, report.__name__)
    }
    if not selected_reports:
        raise Refused(
            f"unknown report {only!r}; choose from {[report.__name__ for report in RECON_REPORTS]}"
        )

    workspace = Workspace(spark, source, target)
    step = workspace.step("recon", reports=list(selected_reports))
    world, summarized_reports = workspace.world, {}
    step.export(ROW_COUNTS, reports.recon_rowcounts(spark, world), ["table_name"])
    for name, report in selected_reports.items():
        if only or report in UNSUMMARIZED_REPORTS:
            step.export(name, report(spark, world), RECON_REPORTS[report])
        else:
            summarized_reports[name] = report
    if summarized_reports:
        world = with_summaries(world)
    for name, report in summarized_reports.items():
        step.export(name, report(spark, world), RECON_REPORTS[report])
    step.publish()

    sections = {
        "report": summarize_frames(
            "name",
            {name: workspace.exported(name).select() for name in selected_reports},
        ),
        "table": workspace.exported(ROW_COUNTS).toDF("name", "row_count"),
    }
    return union_with_label("section", sections)
