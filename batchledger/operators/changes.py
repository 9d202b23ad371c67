"""What changed in the cloud store since the last listing that worked."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.operators.cloud import cloud_batch_key, site_allowlist
from batchledger.rules import Rules
from batchledger.sources.listing import clean_lines, listing_stage_lines, parse_lines


def accepted_lines(listing: DataFrame, rules: Rules, *carried: str) -> DataFrame:
    """(stage, path, size_bytes) of every line that parses, repeats kept."""
    cleaned = clean_lines(listing_stage_lines(listing, rules, *carried), *carried)
    good = parse_lines(cleaned, rules, *carried).where(F.col("reason").isNull())
    return good.select("stage", "path", "size_bytes", *carried)


def _containers(stage: str, rules: Rules) -> Column:
    return F.col("container").isin([name for name, of in rules.containers if of == stage])


def listed_stages(listing: DataFrame, rules: Rules = Rules()) -> list[str]:
    """The stages whose listing worked: at least one line of it parses.

    One such line settles a stage, so reading stops at the first.
    """
    stages = dict.fromkeys(stage for _, stage in rules.containers)
    return [s for s in stages if not accepted_lines(listing.where(_containers(s, rules)), rules).isEmpty()]


def last_listing(history: DataFrame, before: _dt.date, rules: Rules = Rules()) -> DataFrame:
    """Of each container, the accepted lines of its latest run before a date
    that has any.  Other runs are not parsed."""
    runs = history.where(F.col("run_date") < F.lit(before)).select("run_date").distinct().collect()
    latest: dict[str, _dt.date] = {}
    for day in sorted((run["run_date"] for run in runs), reverse=True):
        if len(latest) == len({stage for _, stage in rules.containers}):
            break
        for stage in listed_stages(history.where(F.col("run_date") == F.lit(day)), rules):
            latest.setdefault(stage, day)
    wanted = F.lit(False)
    for stage, day in latest.items():
        wanted = wanted | (_containers(stage, rules) & (F.col("run_date") == F.lit(day)))
    return accepted_lines(history.where(wanted), rules)


def listing_changes(
    listing: DataFrame, history: DataFrame, sites: DataFrame, entries: DataFrame, as_of: _dt.date, rules: Rules = Rules()
) -> DataFrame:
    """Cloud files that were added, removed or resized since the last listing
    of their container that worked, and whether the archive holds them.

    Columns: stage, batch, path, change, old_size_bytes, new_size_bytes,
    archived (a file of that stage and path is on any mount).  A container
    whose listing failed this time has no changes; one that was never listed
    before has all its files added.
    """
    size, held = F.lit(None).cast("decimal(38,2)"), F.lit(False)
    old = last_listing(history, as_of, rules).select("stage", "path", F.col("size_bytes").alias("old"), size.alias("new"), held.alias("archived"))
    new = accepted_lines(listing, rules).select("stage", "path", size.alias("old"), F.col("size_bytes").alias("new"), held.alias("archived"))
    files = entries.where(~F.col("is_dir")).select(
        "stage", F.col("rel_path").alias("path"), size.alias("old"), size.alias("new"), F.lit(True).alias("archived")
    )
    # One shuffle by path serves both listings and the archive; a path counts with its largest size.
    sizes = (
        old.unionByName(new).unionByName(files)
        .where(F.col("stage").isin(listed_stages(listing, rules)))
        .repartition("stage", "path")
        .groupBy("stage", "path")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"), F.bool_or("archived").alias("archived"))
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("resized")
    changed = sizes.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "stage", "path", change.alias("change"), F.col("new").alias("size_bytes"), "old", "new", "archived"
    )
    return site_allowlist(cloud_batch_key(changed), sites).select(
        "stage", "batch", "path", "change", F.col("old").alias("old_size_bytes"), F.col("new").alias("new_size_bytes"), "archived"
    )


def failed_containers(listing: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(container, stage) of the known containers without any accepted line."""
    listed = listed_stages(listing, rules)
    failed = [(container, stage) for container, stage in rules.containers if stage not in listed]
    return listing.sparkSession.createDataFrame(failed, "container string, stage string")
