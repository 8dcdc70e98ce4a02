"""Report documents: one JSON document per scope, as the report pages consume them.

Each document is assembled from JSON fragments built row by row on the
executors; only the final per-scope concatenation gathers a scope's rows, and
that is the size of the document itself. Environment labels (a bounded list,
at most one per environment) are the only values brought to the Spark driver.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.expressions import json_string, lenient_number, month_label, natural_sort_key
from cadence.operators.lead_time import version_days
from cadence.operators.scorecard import rating_number, score_rating, sonar_rating

# Documents returned when a request selects nothing, per report.
EMPTY_FREQUENCY = '{"domain":"","columns":["Environment"],"data":[]}'
EMPTY_LEAD_TIME = '{"domain":"","columns":["Application"],"data":[]}'
EMPTY_SCORECARD = '{"domain":"","columns":[],"data":[]}'

RECORD_KEYS = ["application", "component", "sonar_bugs", "sonar_code_smells", "sonar_violations",
               "sonar_project_status", "veracode_score", "git_trigger", "contributing_committers",
               "total_committers", "lines_changed", "swagger", "readme", "license"]
NUMERIC_KEYS = {"contributing_committers", "total_committers", "lines_changed"}


def _document(columns_json: F.Column, rows_json: F.Column) -> F.Column:
    return F.concat(F.lit('{"domain":"","columns":'), columns_json, F.lit(',"data":['), rows_json, F.lit("]}"))


def _ordered_join(entries: F.Column, field: str) -> F.Column:
    """Join the ``field`` of a sorted array of structs with commas."""
    return F.array_join(F.transform(F.array_sort(entries), lambda e: e[field]), ",")


def frequency_series_export(pairs: DataFrame, axis: DataFrame) -> DataFrame:
    """``(scope, document)``: month labels and one count series per version and environment.

    ``pairs`` and ``axis`` come from :func:`cadence.operators.frequency.pair_months`.
    Each series reads its counts from the pair's month map along the scope's
    axis (0 where the pair has none), so the zero-filled grid is never built.
    Series are ordered by application then environment; each starts with the
    environment name.
    """
    counts = F.transform("months", lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0)).cast("string"))
    series = pairs.join(axis, "scope").select(
        "scope", "application", "environment",
        F.concat(F.lit("["), json_string(F.col("environment")), F.lit(","), F.array_join(counts, ","),
                 F.lit("]")).alias("fragment"))
    rows = series.groupBy("scope").agg(
        _ordered_join(F.collect_list(F.struct("application", "environment", "fragment")), "fragment").alias("rows"))
    labels = axis.select("scope", F.to_json(F.transform("months", month_label)).alias("columns"))
    return rows.join(labels, "scope").select("scope", _document(F.col("columns"), F.col("rows")).alias("document"))


def lead_time_series_export(versions: DataFrame, axes: DataFrame, scopes: DataFrame) -> DataFrame:
    """``(scope, document)``: environment labels and one days series per kept version.

    ``versions`` and ``axes`` come from :func:`cadence.operators.lead_time.lead_time_rows`
    and ``scopes`` lists every scope with history; a scope whose versions
    were all removed keeps its labels and has no series. Each series reads a
    version's map along its scope's axis, so the zero-filled grid is never
    built.
    """
    labels = axes.select("scope", F.to_json(F.transform("axis", lambda e: e["environment"])).alias("columns"))
    days = F.transform("axis", lambda e: F.concat(F.lit(","), version_days(F.col("cells"), e["environment"])
                                                  .cast("string")))
    series = versions.join(axes, "scope").select(
        "scope", "application",
        F.concat(F.lit("["), json_string(F.col("application")), F.concat_ws("", days), F.lit("]")).alias("fragment"))
    rows = series.groupBy("scope").agg(
        _ordered_join(F.collect_list(F.struct("application", "fragment")), "fragment").alias("rows"))
    docs = scopes.select("scope").distinct().join(labels, "scope", "left").join(rows, "scope", "left")
    return docs.select("scope", _document(F.coalesce(F.col("columns"), F.lit("[]")),
                                          F.coalesce(F.col("rows"), F.lit(""))).alias("document"))


def environment_keys(names: list[str]) -> tuple[list[str], dict[str, str]]:
    """Record keys for environments in display order, and which name each key shows.

    Keys are ``env:_`` plus the lower-cased name; when two names give the
    same key, the later name's value is the one recorded.
    """
    keys = [f"env:_{n.lower()}" for n in names]
    last = {}
    for key, name in zip(keys, names):
        last[key] = name
    return keys, last


def _environment_list(names: list[str]) -> F.Column:
    """The record keys, headers and names of all environments as one literal, so that plans don't grow with them."""
    keys, shown = environment_keys(names)
    entries = [{"key": k, "json": json.dumps(k, ensure_ascii=False), "header": title_case(k), "name": shown[k]} for k in keys]
    return F.from_json(F.lit(json.dumps(entries, ensure_ascii=False)),
                       "array<struct<key:string,json:string,header:string,name:string>>")


def _value_json(column: str) -> F.Column:
    col = F.col(column)
    if column in NUMERIC_KEYS:
        return F.coalesce(col.cast("string"), F.lit('""'))
    return F.when(col.isNull(), F.lit('""')).otherwise(json_string(col))


def scorecard_record_export(report: DataFrame, environment_names: list[str]) -> DataFrame:
    """``(scope, document)``: column descriptors and one record per report row.

    ``environment_names`` are all environment names in display order (from
    ``environment_order``). Records follow ``row_no``, or the rule it is made by
    where ``report`` has none; missing values are ``""`` and numbers stay JSON numbers.
    """
    env_keys, shown = environment_keys(environment_names)
    all_keys = RECORD_KEYS + env_keys
    flags = F.transform(_environment_list([shown[k] for k in dict.fromkeys(env_keys)]), lambda e: F.concat(
        F.lit(","), e["json"], F.when(F.array_contains("environments", e["name"]), F.lit(':"Y"')).otherwise(F.lit(':""'))))
    columns_json = json.dumps([{"name": k, "data": k} for k in all_keys], ensure_ascii=False)
    pieces = []
    for key in RECORD_KEYS:
        pieces += [F.lit(json.dumps(key) + ":"), _value_json(key), F.lit(",")]
    record = F.concat(F.lit("{"), *pieces[:-1], F.array_join(flags, ""), F.lit("}"))
    if "row_no" in report.columns:
        place, sort = [F.col("row_no")], F.array_sort
    else:  # version order, then component name, both descending
        place = [natural_sort_key(F.col("application")).alias("version"), F.col("component")]
        sort = lambda entries: F.reverse(F.array_sort(entries))
    # Dealt out before records are made: with their keys, these are far longer than the report's rows.
    rows = (report.repartition("scope").select("scope", F.struct(*place, record.alias("record")).alias("entry")).groupBy("scope")
            .agg(F.array_join(sort(F.collect_list("entry"))["record"], ",").alias("rows")))
    return rows.select("scope", _document(F.lit(columns_json), F.col("rows")).alias("document"))


def title_case(key: str) -> str:
    """Header text of a record key, as the report page writes it."""
    words = key.lower().split("_")
    title = " ".join(w[:1].upper() + w[1:] for w in words)
    return f"{title} Version" if title in ("Application", "Component") else title


def _display_number(value: F.Column) -> F.Column:
    """A double shown as a browser shows a number: ``12.0`` as ``12``."""
    return F.when(value == F.floor(value), value.cast("long").cast("string")).otherwise(value.cast("string"))


def scorecard_display_export(report: DataFrame, environment_names: list[str]) -> DataFrame:
    """One row per report cell as the report page renders it.

    ``(scope, row_no, application, column_no, header, text, colour, icon)``:
    ``application`` is the row-group heading (the page leaves that cell
    blank); -1 is blanked in the committer, lines and flag columns; percentages
    gain ``%``; ``Y`` and ``N`` become pass and fail icons; Sonar, Veracode
    and contributing-committer cells are coloured green, goldenrod or red.
    """
    cells = []
    for position, key in enumerate(RECORD_KEYS):
        col = F.col(key)
        if key in NUMERIC_KEYS:
            text = F.coalesce(_display_number(col) if key != "total_committers" else col.cast("string"), F.lit(""))
        else:
            text = F.coalesce(col, F.lit(""))
        if key in ("total_committers", "lines_changed", "swagger", "readme", "license"):
            text = F.when(lenient_number(text) == -1, F.lit("")).otherwise(text)
        if key in ("contributing_committers", "lines_changed"):
            text = F.when(text != "", F.concat(text, F.lit("%"))).otherwise(text)
        if key == "application":
            text = F.lit("")
        if key.startswith("sonar_"):
            colour = sonar_rating(col)
        elif key == "veracode_score":
            colour = score_rating(rating_number(col))
        elif key == "contributing_committers":
            colour = score_rating(col)
        else:
            colour = F.lit(None).cast("string")
        colour = F.when(colour == "amber", F.lit("goldenrod")).otherwise(colour)
        raw = col.cast("string")
        icon = F.when(raw == "Y", F.lit("pass")).when(raw == "N", F.lit("fail"))
        cells.append(F.struct(F.lit(position).alias("column_no"), F.lit(title_case(key)).alias("header"),
                              text.alias("text"), colour.alias("colour"), icon.alias("icon")))
    def environment_cell(e: F.Column, place: F.Column) -> F.Column:
        deployed = F.array_contains("environments", e["name"])
        return F.struct((F.lit(len(RECORD_KEYS)) + place).alias("column_no"), e["header"].alias("header"),
                        F.when(deployed, F.lit("Y")).otherwise(F.lit("")).alias("text"),
                        F.lit(None).cast("string").alias("colour"), F.when(deployed, F.lit("pass")).alias("icon"))

    flags = F.transform(_environment_list(environment_names), environment_cell)
    exploded = report.select("scope", "row_no", "application", F.explode(F.concat(F.array(*cells), flags)).alias("cell"))
    return exploded.select("scope", "row_no", "application", "cell.column_no", "cell.header", "cell.text",
                           "cell.colour", "cell.icon")


def write_documents(documents: DataFrame, path: str) -> None:
    """Write ``(scope, document)`` rows as JSON lines, one document per scope.

    Each line is ``{"scope": ..., "document": {...}}`` with the document
    embedded as an object, so the folder can be read back with any JSON
    reader. The files are compressed with gzip: documents repeat their keys in every record.
    """
    scope_json = F.to_json(F.array(F.col("scope")))
    line = F.concat(F.lit('{"scope":'), scope_json.substr(F.lit(2), F.length(scope_json) - 2),
                    F.lit(',"document":'), F.col("document"), F.lit("}"))
    documents.select(line.alias("value")).write.mode("errorifexists").text(path, compression="gzip")
