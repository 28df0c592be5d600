"""Canonicalization of brokerage names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions import cells
from homeledger.functions.text import strip_company_suffix
from homeledger.operators.components import add_component_labels
from homeledger.operators.homes import get_latest_records
from homeledger.operators.joins import join_lookup
from homeledger.operators.ordering import with_row_ids
from homeledger.operators.spelling import link_by_single_edit
from homeledger.runtime import checkpoint
from homeledger.sources.tables import Tables, load_table

# Shorter names that differ by one character are more likely to be different firms than typos.
MIN_FUZZY_STEM_LENGTH = 8


def group_office_names(name_counts: DataFrame) -> DataFrame:
    """Add ``canonical_name`` and ``group_size`` to distinct normalized ``office_name`` rows with ``mentions`` counts."""
    # collect_list is bounded at three names per stem: no suffix, inc and llc.
    stems = name_counts.groupBy(strip_company_suffix("office_name").alias("stem")).agg(
        F.expr("collect_list(struct(office_name, mentions)) AS names")
    )
    stems = checkpoint(with_row_ids(stems, "stem", "stem_id")).frame
    edges = link_by_single_edit(
        stems.filter(F.length("stem") >= MIN_FUZZY_STEM_LENGTH), "stem_id", "stem"
    )

    labeled_stems = add_component_labels(stems, "stem_id", edges, "office_id")
    variants = checkpoint(labeled_stems.select("office_id", F.inline("names"))).frame
    canonical_names = variants.groupBy("office_id").agg(
        F.expr("min(struct(-mentions, office_name)).office_name AS canonical_name"),
        F.count("*").alias("group_size"),
    )
    return join_lookup(variants, canonical_names, ["office_id"]).drop("office_id")


def office_name_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map each brokerage's name variants to the most frequent one, so that it is ranked as a single office.

    Names match if they differ only by a trailing ``inc`` or ``llc``, or by a single edit.
    Matches are transitive.
    """
    offices = F.array(cells.folded("listofficename"), cells.folded("buyerofficename"))
    sales = get_latest_records(
        load_table(spark, tables, "sold_history"), offices=offices
    )
    mentions = sales.select(F.explode("offices").alias("office_name")).dropna()
    return group_office_names(
        mentions.groupBy("office_name").agg(F.count("*").alias("mentions"))
    )
