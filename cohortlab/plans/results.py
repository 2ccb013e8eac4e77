"""Earlier evaluation result files (one cell per class and '<cutoff> - <cohort>' header, holding
dict text of metric -> [mean, low, high]) decoded into rows and laid out as report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import distinct_rows
from cohortlab.functions.formatting import fixed
from cohortlab.plans.sheets import trimmed

REPORT_METRICS = ("AUC", "Accuracy", "Precision", "Recall", "F1")
PERCENT_METRICS = ("Precision", "Recall")
CUTOFF_COLUMNS = {"no cutoff": "no_cutoff", "overall": "overall", "confident": "confident"}
RESULT_COLUMNS = ("file_name", "site", "column_header", "class", "cell")


def _headers(cells: DataFrame) -> DataFrame:
    df = distinct_rows(cells, ["class", "column_header", "file_name"], RESULT_COLUMNS)
    return df.select(
        "file_name", "site", "class", "cell",
        trimmed(F.split_part(F.col("column_header"), F.lit(" - "), F.lit(1))).alias("cutoff"),
        trimmed(F.split_part(F.col("column_header"), F.lit(" - "), F.lit(2))).alias("cohort"),
    )


def decode(cells: DataFrame) -> DataFrame:
    """One row per (file, cutoff, cohort, class, metric) present in a decodable cell; a 'nan'
    list element becomes null. The dict text is turned into JSON (quotes, nan) and read as
    map<string, array<double>>; unparsable cells give no rows."""
    df = _headers(cells)
    js = F.regexp_replace(F.regexp_replace(F.col("cell"), "'", '"'), r"\bnan\b", "null")
    parsed = F.when(trimmed(F.col("cell")) != "nan", F.from_json(js, "map<string,array<double>>"))
    out = df.select("file_name", "site", "cutoff", "cohort", "class", F.explode(parsed).alias("metric", "_v"))
    return out.select(
        "file_name", "site", "cutoff", "cohort", "class", "metric",
        F.col("_v")[0].alias("mean"), F.col("_v")[1].alias("low"), F.col("_v")[2].alias("high"),
    )


def _value_text(metric: Column, v: Column) -> Column:
    """One value as text: two decimals, or for percent metrics times 100 with one decimal."""
    pct = metric.isin(*PERCENT_METRICS)
    return fixed(F.when(pct, v * 100.0).otherwise(v), F.when(pct, F.lit(1)).otherwise(F.lit(2)))


def interval_text(metric: Column, mean: Column, low: Column, high: Column) -> Column:
    """'m.mm [l.ll-h.hh]', or for percent metrics 'm.m% [l.l-h.h]' of the values times 100;
    'N/A' when any value is missing."""
    pct = metric.isin(*PERCENT_METRICS)
    ok = mean.isNotNull() & low.isNotNull() & high.isNotNull()
    text = F.concat(
        _value_text(metric, mean), F.when(pct, F.lit("% [")).otherwise(F.lit(" [")),
        _value_text(metric, low), F.lit("-"), _value_text(metric, high), F.lit("]"),
    )
    return F.when(ok, text).otherwise(F.lit("N/A"))


def _pivot_cutoffs(d: DataFrame, keys: list[str]) -> DataFrame:
    """Numbers per cutoff side by side (a numeric aggregate), then one text per cutoff."""
    aggs = []
    for k, v in CUTOFF_COLUMNS.items():
        for part in ("mean", "low", "high"):
            aggs.append(F.max(F.when(F.col("cutoff") == k, F.col(part))).alias(f"{v}_{part}"))
    wide = d.groupBy(*keys).agg(*aggs)
    return wide.select(
        *keys,
        *[interval_text(F.col("metric"), F.col(f"{v}_mean"), F.col(f"{v}_low"), F.col(f"{v}_high")).alias(v) for v in CUTOFF_COLUMNS.values()],
    )


def _metric_grid(keys: DataFrame, metrics: Sequence[str] = REPORT_METRICS) -> DataFrame:
    return keys.withColumn("metric", F.explode(F.array(*[F.lit(m) for m in metrics])))


def performance_table(cells: DataFrame) -> DataFrame:
    """Per (file, cohort, class, metric): the interval text under each cutoff, 'N/A' where the
    cell, the metric or a value is missing."""
    grid = _metric_grid(_headers(cells).select("file_name", "cohort", "class").distinct())
    wide = _pivot_cutoffs(decode(cells), ["file_name", "cohort", "class", "metric"])
    out = grid.join(wide, ["file_name", "cohort", "class", "metric"], "left")
    return out.select("file_name", "cohort", "class", "metric", *[F.coalesce(F.col(v), F.lit("N/A")).alias(v) for v in CUTOFF_COLUMNS.values()])


def site_performance_table(cells: DataFrame) -> DataFrame:
    """Performance table per site: each cell from the site's largest file name with a value;
    every site appears for every cohort, class and metric, with has_results false (and 'N/A')
    for a (site, cohort) without any decodable value. Cohorts and classes are those named in the
    cells, a handful, so the grid explodes them per distinct site and pairs no data set with another."""
    named = _headers(cells).agg(F.sort_array(F.collect_set("cohort")).alias("cohorts"), F.sort_array(F.collect_set("class")).alias("classes")).first()
    d = decode(cells).filter(F.col("mean").isNotNull() & F.col("low").isNotNull() & F.col("high").isNotNull())
    best = d.groupBy("site", "cohort", "class", "metric", "cutoff").agg(
        F.max_by(F.struct("mean", "low", "high"), "file_name").alias("_v")
    ).select("site", "cohort", "class", "metric", "cutoff", "_v.*")
    wide = _pivot_cutoffs(best, ["site", "cohort", "class", "metric"])
    has = d.select("site", "cohort").distinct().withColumn("has_results", F.lit(True))
    grid = distinct_rows(cells, ["site"], []).select(
        "site",
        F.explode(F.array(*[F.lit(c) for c in named["cohorts"]]).cast("array<string>")).alias("cohort"),
    ).select("site", "cohort", F.explode(F.array(*[F.lit(c) for c in named["classes"]]).cast("array<string>")).alias("class"))
    grid = _metric_grid(grid)
    out = grid.join(wide, ["site", "cohort", "class", "metric"], "left").join(has, ["site", "cohort"], "left")
    has_results = F.coalesce(F.col("has_results"), F.lit(False))
    return out.select(
        "site", "cohort", "class", "metric",
        *[F.when(has_results, F.coalesce(F.col(v), F.lit("N/A"))).otherwise(F.lit("N/A")).alias(v) for v in CUTOFF_COLUMNS.values()],
        has_results.alias("has_results"),
    )
