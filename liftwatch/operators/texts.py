"""Message formatting for reports and alerts. Callers may pass their own templates, in any language."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from liftwatch.functions.text import (
    escape_braces_except,
    format_exact_percentage,
    fill_template,
    format_percentage,
    format_two_decimals,
)

FEED_SUMMARY_TEMPLATE = (
    "<b>Feed on {date}</b>\ndau: {dau}\nviews: {views}\nlikes: {likes}\nctr: {ctr}"
)
APP_SUMMARY_TEMPLATE = "<b>App on {date}</b>\nlikes: {likes}\nviews: {views}\nctr: {ctr}\nmessages_sent: {messages_sent}"
OS_SUMMARY_TEMPLATE = APP_SUMMARY_TEMPLATE.replace("App on", "App ({os}) on")
FEED_LINE_TEMPLATE = (
    "<b>{date}</b> dau: {dau}, views: {views}, likes: {likes}, ctr: {ctr}"
)
APP_LINE_TEMPLATE = (
    "Résumé {date}: {messages_sent} sent; {likes}/{views} = {ctr} (100% of {date})"
)
ALERT_MESSAGE_TEMPLATE = "Alert for {metric} in {slice} ({reason}): the value is {value}, the usual range {low} to {high}"


def with_feed_summary(
    kpis: DataFrame, condition: str = "true", template: str = FEED_SUMMARY_TEMPLATE
) -> DataFrame:
    """Add a ``summary`` of the daily feed KPIs to the rows that match the SQL predicate ``condition``."""
    return kpis.withColumn(
        "summary",
        when(expr(condition), fill_template(template, ctr=format_percentage("ctr"))),
    )


def with_app_summary(
    metrics: DataFrame, by: Sequence[str] = (), template: str = APP_SUMMARY_TEMPLATE
) -> DataFrame:
    """Add a ``summary`` to the latest row of each group. Expects one row per group and date."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    is_latest = expr(f"date = max(date) OVER ({partition_clause})")
    return metrics.withColumn(
        "summary",
        when(is_latest, fill_template(template, ctr=format_percentage("ctr"))),
    )


def with_daily_message(daily_metrics: DataFrame, template: str) -> DataFrame:
    """Add a ``message`` by filling the template's ``{column}`` and ``{ctr}`` placeholders, leaving other text as is."""
    ctr_sql = f"nvl({format_exact_percentage('likes', 'views')}, 'n/a')"
    return daily_metrics.withColumn(
        "message",
        fill_template(
            escape_braces_except(template, [*daily_metrics.columns, "ctr"]), ctr=ctr_sql
        ),
    )


def with_alert_messages(
    alerts: DataFrame,
    template: str = ALERT_MESSAGE_TEMPLATE,
    messenger_template: str | None = None,
) -> DataFrame:
    """Add a ``message`` to rows whose ``reason`` is not ``ok``. Messenger rows use ``messenger_template`` if given."""
    formatted_values = {
        name: format_two_decimals(name) for name in ("value", "low", "high")
    }
    default_message, messenger_message = (
        fill_template(text, **formatted_values)
        for text in (template, messenger_template or template)
    )
    message = when(col("slice") == "messenger", messenger_message).otherwise(
        default_message
    )
    return alerts.withColumn("message", when(col("reason") != "ok", message))
