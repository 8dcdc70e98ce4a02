"""Metric names the compliance scorecard recognises, after normalisation.

Matching is case-sensitive. Every other stored name only makes its component
present in the report.
"""

# The fourteen recognised metric names, as they read after normalisation.
RECOGNISED_METRICS = (
    "license",
    "readme",
    "swagger",
    "Git_Committers_Cnt",
    "Git_Total_Committers_Cnt",
    "Job_Triggered_By",
    "Sonar_Bugs",
    "Sonar_Code_Smells",
    "Sonar_Violations",
    "Sonar_Project_Status",
    "Veracode_Score",
    "Git_Lines_Added",
    "Git_Lines_Deleted",
    "Git_Lines_Total",
)

# The three yes/no flags that fall back to 'N' when nobody in a scope reports them.
FLAG_METRICS = ("license", "readme", "swagger")


def column_name(metric: str) -> str:
    """Lower-case column name of a recognised metric (``Sonar_Bugs`` -> ``sonar_bugs``)."""
    return metric.lower()
