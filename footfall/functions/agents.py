"""Device classification based on the user agent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword in the lowercased user agent -> device class. The first matching entry takes precedence.
DEVICE_KEYWORDS = {"mobile": "mobile", "tablet": "tablet", "web": "desktop"}
OTHER_DEVICE = "other"
DEVICES = (*DEVICE_KEYWORDS.values(), OTHER_DEVICE)


def device_class(user_agent: Column | str) -> Column:
    """Classify a user agent as one of ``DEVICES``. The result is never null."""
    agent = F.lower(user_agent)
    (keyword, device), *remaining_rules = DEVICE_KEYWORDS.items()
    case_expr = F.when(agent.contains(keyword), device)
    for keyword, device in remaining_rules:
        case_expr = case_expr.when(agent.contains(keyword), device)
    return case_expr.otherwise(OTHER_DEVICE)


def device_keywords(user_agent: Column | str) -> Column:
    """Return all device keywords found in the user agent as a comma-separated string."""
    agent = F.lower(user_agent)
    return F.concat_ws(
        ",", *(F.when(agent.contains(word), word) for word in DEVICE_KEYWORDS)
    )
