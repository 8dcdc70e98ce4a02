"""A small hand-written delivery database whose report results are worked out by hand.

All rows are made up for the tests. Two families: 'shop' (root 1 with four
children) and 'blog' (root 6). Times are UTC.
"""

from datetime import datetime

from cadence.operators.frequency import derive_deployment_month
from cadence.sources.schemas import TABLE_DDL
from cadence.sources.tables import DeliveryTables

JAN1 = 1704067200  # 2024-01-01 00:00:00 UTC

APPLICATION = [
    (1, "shop", None, 10, "N", JAN1),
    (2, "shop;2", 1, 10, "N", 1704844800),
    (3, "shop;10", 1, 10, "N", 1709251200),
    (4, "shop;11", 1, 10, "D", 1711929600),
    (5, "shop;12", 1, 10, "N", None),
    (6, "blog", None, 20, "N", JAN1),
]
ENVIRONMENT = [(1, "dev"), (2, "test"), (3, "prod"), (4, "edge")]
ENV_ORDER = [(1, "dev"), (2, "test"), (3, "prod")]
DEPLOYMENT = [
    (0, 3, 4, datetime(2024, 3, 9)),
    (1, 1, 1, datetime(2024, 1, 2, 12)),
    (2, 2, 1, datetime(2024, 1, 20)),
    (3, 2, 1, datetime(2024, 1, 12)),
    (4, 2, 2, datetime(2024, 1, 13)),
    (5, 2, 3, datetime(2024, 3, 10)),
    (6, 3, 1, datetime(2024, 3, 1, 3, 0, 0, 400000)),
    (7, 3, 2, datetime(2024, 3, 1, 3, 0, 0, 600000)),
    (8, 4, 1, datetime(2024, 3, 31)),
    (9, 5, 1, None),
    (10, 6, 4, datetime(2024, 2, 1)),
]
COMPONENT = [(100, "api", "N"), (101, "web", "N"), (102, "old", "D"), (103, "docs", "N"), (104, "job", "N")]
APPLICATION_COMPONENT = [(1, 100), (2, 100), (2, 100), (2, 101), (2, 102), (3, 100), (3, 103), (3, 104),
                         (4, 100), (6, 101)]
COMPONENT_METRIC = [
    (100, "license", "Y"), (100, "readme", "Y"), (100, "GitLinesAdded", "20"), (100, "GitLinesDeleted", "9"),
    (100, "GitLinesTotal", "100"), (100, "GitCommittersCnt", "1"), (100, "GitTotalCommittersCnt", "8"),
    (100, "JobTriggeredBy", "SCM change"), (100, "SonarBugs", "0"), (100, "SonarProjectStatus", "OK"),
    (100, "VeracodeScore", "80"),
    (101, "GitLinesAdded", "5"), (101, "GitLinesTotal", "n/a"), (101, "GitCommittersCnt", "4.9"),
    (101, "GitTotalCommittersCnt", "5"), (101, "JobTriggeredBy", "scm"), (101, "SonarBugs", "3"),
    (101, "VeracodeScore", "49"),
    (102, "swagger", "Y"),
    (104, "VeracodeScore", "50"), (104, "BuildURL", "x"),
]


def golden_tables(spark, **overrides) -> DeliveryTables:
    """The golden relations; ``overrides`` replace rows of named relations."""
    rows = {
        "application": APPLICATION, "environment": ENVIRONMENT, "env_order": ENV_ORDER,
        "deployment": DEPLOYMENT, "component": COMPONENT, "application_component": APPLICATION_COMPONENT,
        "component_metric": COMPONENT_METRIC, "deployment_month": [],
    }
    rows.update(overrides)
    frames = {name: spark.createDataFrame(data, TABLE_DDL[name]) for name, data in rows.items()}
    t = DeliveryTables(**frames)
    if "deployment_month" not in overrides:
        t = t.with_tables(deployment_month=derive_deployment_month(t))
    return t
