"""Daily features by name, such as `0.2 m_mean` or `grad_0.0 m_to_0.2 m`.

Layouts differ between files, so feature names stay data: rows of a long table, or keys of a map.
They become columns or vector slots only against a *vocabulary*, the names that a set of files has.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from driftgauge.config import Preset
from driftgauge.errors import TooManyFeaturesError
from driftgauge.functions.arrays import array_literal
from driftgauge.operators import rollup
from driftgauge.operators.catalog import SensorData
from driftgauge.operators.lookup import LookupTable, hash_salt
from driftgauge.operators.screening import header_is_usable, filter_usable_channel_days
from driftgauge.storage.workspace import checkpoint_rows

# Session config key for the feature limit of a model or wide table. Exceeding it is an error; unlimited if unset.
MAX_FEATURES_KEY = "spark.driftgauge.maxFeatures"

_NAMES_PER_PAGE = 1_000


def _append_gradient(
    stat_columns: list[Column], gradient: Column, level: Column, preset: Preset
) -> Column:
    has_gradient = F.lit(preset.gradients) & (level + 1 < F.size("channel_heights"))
    return F.when(has_gradient, F.array(*stat_columns, gradient)).otherwise(
        F.array(*stat_columns)
    )


def _channel_feature_names(level: Column, preset: Preset) -> Column:
    """Return the feature names for the channel at `level` in a catalog row."""
    channel = F.get("channel_names", level)
    upper_channel = F.get("channel_names", level + 1)
    stat_names = [
        F.concat(channel, F.lit(f"_{statistic}")) for statistic in preset.statistics
    ]
    return _append_gradient(
        stat_names,
        F.concat(F.lit("grad_"), channel, F.lit("_to_"), upper_channel),
        level,
        preset,
    )


def _channel_feature_values(preset: Preset) -> Column:
    """Return a channel day's feature values in `_channel_feature_names` order. Requires the catalog columns."""
    statistics = {
        "mean": rollup.mean_temp(),
        "min": F.col("min_temp"),
        "max": F.col("max_temp"),
        "var": rollup.var_temp(),
    }
    stat_values = [statistics[statistic] for statistic in preset.statistics]
    return _append_gradient(stat_values, rollup.mean_gradient(), F.col("level"), preset)


def extract_statistic_name(feature: Column) -> Column:
    """Extract the statistic from a sensor feature name: `gradient`, `mean`, `min`, `max` or `var`."""
    return F.coalesce(
        F.regexp_substr(feature, F.lit(r"(mean|min|max|var)\z")), F.lit("gradient")
    )


def build_usable_channel_days(sensors: SensorData, preset: Preset) -> DataFrame:
    """Aggregate raw lines into usable channel days in a single pass, skipping files with an unusable header."""
    candidates = sensors.where(header_is_usable(preset.strict))
    channel_days_df = rollup.channel_days(candidates, preset.zone)
    return filter_usable_channel_days(channel_days_df, candidates.catalog, preset)


def build_long_features(
    usable_days_df: DataFrame, preset: Preset, *extra_columns: str
) -> DataFrame:
    """Return one row per file, day and feature, passing through `extra_columns`."""
    return (
        usable_days_df.where(~F.col("is_dropped"))
        .withColumn("values", _channel_feature_values(preset))
        .select(
            "*",
            F.posexplode(_channel_feature_names(F.col("level"), preset)).alias(
                "index", "feature"
            ),
        )
        .select(
            "site_id",
            "source_file",
            "date",
            "feature",
            F.get("values", "index").alias("value"),
            *extra_columns,
        )
    )


def feature_days(
    usable_days_df: DataFrame, catalog: LookupTable, preset: Preset, *extra_aggs: Column
) -> DataFrame:
    """Return one row per file and day with its catalog columns, `n_samples` and a `features` map.

    Days are retained even if all of a file's channels were dropped. `extra_aggs` are additional daily aggregates.
    """
    # Collect only the numeric values; feature names are added after the aggregation.
    channel = F.when(
        ~F.col("is_dropped"),
        F.struct("level", _channel_feature_values(preset).alias("values")),
    )
    daily_df = (
        usable_days_df.withColumn("channel", channel)
        .groupBy("file_id", "date")
        .agg(
            F.max("n_lines").alias("n_samples"),
            F.collect_list("channel").alias("channels"),
            *extra_aggs,
        )
    )
    names = F.flatten(
        F.transform(
            "channels.level", lambda level: _channel_feature_names(level, preset)
        )
    )
    values = F.flatten("channels.values")
    if preset.site_id_is_feature:
        names = F.array_append(names, F.lit("site_id"))
        values = F.array_append(values, F.col("site_id").cast("double"))
    return (
        catalog.attach(daily_df)
        .withColumn("features", F.map_from_arrays(names, values))
        .drop("channels")
    )


def explode_features(df: DataFrame, *keep: str) -> DataFrame:
    """Explode the `features` map into rows of `feature` and `value`."""
    return df.select(*keep, F.explode("features").alias("feature", "value"))


def collect_feature_rows(per_feature_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per feature, sorted by name in code point order.

    Raises `TooManyFeaturesError` if the `MAX_FEATURES_KEY` limit is exceeded. The result grows with the number of
    distinct channel names, not with the data volume.
    """
    limit = per_feature_df.sparkSession.conf.get(MAX_FEATURES_KEY, None)
    rows = (
        per_feature_df if limit is None else per_feature_df.limit(int(limit) + 1)
    ).collect()
    if limit is not None and len(rows) > int(limit):
        raise TooManyFeaturesError(
            f"over {limit} features; unify the channels' spelling, or raise {MAX_FEATURES_KEY}"
        )
    return sorted(rows, key=lambda row: row.feature)


def _distinct_feature_names(df: DataFrame) -> DataFrame:
    return explode_features(df).select("feature").distinct()


def collect_vocabulary(df: DataFrame) -> list[str]:
    """Collect the distinct keys of the `features` maps, including those with only null values."""
    return [row.feature for row in collect_feature_rows(_distinct_feature_names(df))]


def _feature_values_or_defaults(defaults: Column) -> Column:
    """Return the row's `features` value for each key in `defaults`, falling back to the default value."""
    # map_zip_with makes one hash-based pass, whereas each per-name lookup would scan the whole map. The
    # merged map starts with the keys of `defaults` in order, followed by any unrequested features.
    merged = F.map_zip_with(
        defaults, "features", lambda _, default, value: F.coalesce(value, default)
    )
    return F.slice(F.map_values(merged), 1, F.size(defaults))


def build_feature_array(
    names: Sequence[str], defaults: Sequence[float] | None = None
) -> Column:
    """Return the row's `features` as an array ordered by `names`. Missing values use the default, or null."""
    default_values = array_literal(defaults or [None] * len(names), "double")
    return _feature_values_or_defaults(
        F.map_from_arrays(array_literal(names, "string"), default_values)
    )


def align_to_vocabulary(df: DataFrame, *keep: str) -> DataFrame:
    """Return `feature` and `value` (null if missing) for every input row and every name in the input's vocabulary.

    `df` should be checkpointed. The vocabulary is not collected to the driver; it is split into bounded-size
    pages, and each row is joined to every page.
    """
    vocabulary_df = checkpoint_rows(_distinct_feature_names(df))
    n_pages = max(1, math.ceil(vocabulary_df.count() / _NAMES_PER_PAGE))
    null_defaults = F.map_from_entries(
        F.collect_list(F.struct("feature", F.lit(None).cast("double")))
    )
    pages_df = vocabulary_df.groupBy(
        F.pmod(F.hash("feature"), n_pages).alias("page")
    ).agg(null_defaults.alias("blanks"))
    replicated_df = df.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
    )
    aligned_features = F.map_from_arrays(
        F.map_keys("blanks"), _feature_values_or_defaults(F.col("blanks"))
    )
    joined_df = LookupTable.of(pages_df, ["page"]).attach(
        replicated_df, slice_by=hash_salt(*keep)
    )
    return explode_features(joined_df.withColumn("features", aligned_features), *keep)


def pivot_features(df: DataFrame, names: Sequence[str], *keep: str) -> DataFrame:
    """Pivot the `features` map into one column per name, with null for missing features.

    Spark cannot write columns whose names differ only in case, so later duplicates get a numeric suffix.
    """
    columns, name_counts = [], Counter()
    for index, name in enumerate(names):
        name_counts[name.lower()] += 1
        suffix = (
            f"_{name_counts[name.lower()]}" if name_counts[name.lower()] > 1 else ""
        )
        columns.append(F.col("values")[index].alias(name + suffix))
    return df.withColumn("values", build_feature_array(names)).select(*keep, *columns)
