"""The three bot detection rules, evaluated on ``clicks``, ``views`` and ``n_categories``."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, greatest, lit

from clicksieve.settings import Thresholds


def is_click(event_type: Column) -> Column:
    """Return whether the event type is exactly ``click``. Every other type counts as a view."""
    return event_type == "click"


def rule_metrics(
    clicks_col: str = "clicks", views_col: str = "views"
) -> dict[str, Column]:
    """Return the rule metrics. The ratio uses integer division: 11 clicks to 2 views give 5."""
    return {
        "total": col(clicks_col) + col(views_col),
        "ratio": call_function(
            "div", col(clicks_col), greatest(col(views_col), lit(1))
        ),
        "categories": col("n_categories"),
    }


def evaluate_rules(
    thresholds: Thresholds = Thresholds(),
    clicks_col: str = "clicks",
    views_col: str = "views",
) -> dict[str, Column]:
    """Return a boolean column per rule, true when its metric strictly exceeds the threshold."""
    metrics = rule_metrics(clicks_col, views_col)
    return {
        "volume": metrics["total"] > thresholds.max_total,
        "ratio": metrics["ratio"] > thresholds.max_ratio,
        "categories": metrics["categories"] > thresholds.max_categories,
    }


def is_bot(
    thresholds: Thresholds = Thresholds(),
    clicks_col: str = "clicks",
    views_col: str = "views",
) -> Column:
    """Return whether any rule fires."""
    rule_flags = evaluate_rules(thresholds, clicks_col, views_col)
    return rule_flags["volume"] | rule_flags["ratio"] | rule_flags["categories"]


def is_suspect(thresholds: Thresholds = Thresholds()) -> Column:
    """Return whether these running totals could have been flagged at any point so far.

    Later views can lower the ratio and clear a flag. This predicate is monotonic (once true, it
    stays true), so it is safe to apply before merging the versions of a window.
    """
    rule_flags = evaluate_rules(thresholds)
    return (
        rule_flags["volume"]
        | rule_flags["categories"]
        | (col("clicks") > thresholds.max_ratio)
    )
