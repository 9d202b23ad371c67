"""Which plant species the collection holds, from the cutouts' sidecars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.functions.dates import batch_state
from batchledger.functions.paths import first_part
from batchledger.functions.sidecar import is_json_object
from batchledger.rules import Rules
from batchledger.sources.archive import is_batch_name

UNKNOWN_SPECIES = "unknown"


def species_label(content: str) -> Column:
    """The text at ``species.label`` of a sidecar; null if the sidecar is no
    JSON object or holds anything but a text there."""
    parsed = F.try_parse_json(content)
    label = F.try_variant_get(parsed, "$.species.label", "variant")
    is_text = F.schema_of_variant(label) == "STRING"
    return F.when(is_json_object(content) & is_text, F.try_variant_get(parsed, "$.species.label", "string"))


def species_distribution(sidecars: DataFrame, locations: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(state, species, crops, batches): crops and their batches per species.

    A crop is one cutout sidecar, however many mounts hold it.  Its species is
    the one named by the first copy, in search order of the mounts, that names
    any; without one it is 'unknown', so the crops add up to all crops.
    """
    ranks = locations.groupBy("location").agg(F.min("location_rank").alias("rank"))
    copies = (
        sidecars.where(F.col("stage") == "cutouts")
        .select("location", "rel_path", first_part("rel_path").alias("batch"), species_label("content").alias("species"))
        .where(is_batch_name("batch", rules))
        .join(ranks, "location")
    )
    named = F.min(F.when(F.col("species").isNotNull(), F.struct("rank", "species")))
    crops = copies.groupBy("batch", "rel_path").agg(F.coalesce(named["species"], F.lit(UNKNOWN_SPECIES)).alias("species"))
    per_batch = crops.groupBy("batch", "species").agg(F.count("*").alias("crops"))
    return per_batch.groupBy(batch_state("batch").alias("state"), "species").agg(
        F.sum("crops").alias("crops"), F.count("*").alias("batches")
    )
