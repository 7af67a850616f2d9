"""Find likely duplicate companies and inventors by grouping on a normalized name key, without pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patloom.functions.text import word_key
from patloom.operators.skew import lookup
from patloom.plans.model import ExtractModel, PatentModel
from patloom.plans.rankings import count_patents
from patloom.schemas import UNKNOWN_COMPANY, UNKNOWN_INVENTOR
from patloom.storage.scratch import materialize

# Company name suffixes that only indicate the legal form.
LEGAL_SUFFIXES = (
    "inc",
    "corp",
    "corporation",
    "co",
    "ltd",
    "limited",
    "llc",
    "gmbh",
    "ag",
)


def normalize_company_name(name: Column | str) -> Column:
    """Normalize a company name and strip trailing legal suffixes. The first word is always kept."""
    return F.regexp_replace(
        word_key(name), rf"(?: (?:{'|'.join(LEGAL_SUFFIXES)})(?![^ ]))++\z", ""
    )


def _find_duplicate_names(
    entities: DataFrame, id_column: str, unknown_name: str, name_key: Column
) -> DataFrame:
    """Return the id and ``name_key`` of entities that share their key with another entity.

    Unique names are removed with an anti join on id, so very common names cannot skew the join.
    """
    named_entities = entities.filter(F.col("name") != unknown_name).select(
        id_column, name_key.alias("name_key")
    )
    entity_keys = materialize(named_entities, "name-keys").filter("name_key != ''")
    key_counts = entity_keys.groupBy("name_key").agg(
        F.min(id_column).alias(id_column), F.count("*").alias("ids")
    )
    return entity_keys.join(
        key_counts.filter("ids = 1").select(id_column), id_column, "left_anti"
    )


def company_name_variants(model: ExtractModel) -> DataFrame:
    """Return company ids whose names differ only in case, punctuation or legal suffix.

    Each row includes its group's ``canonical_id`` (the id with the most patents) and distinct patent count.
    """
    variants = materialize(
        _find_duplicate_names(
            model.companies,
            "company_id",
            UNKNOWN_COMPANY,
            normalize_company_name("name"),
        )
    )
    variant_patents = model.hot_companies.lookup(model.company_pairs, variants)
    negated_count = -F.coalesce("patent_count", F.lit(0))
    canonical_ids = (
        variants.join(
            count_patents(variant_patents, "company_id"), "company_id", "left"
        )
        .groupBy("name_key")
        .agg(
            F.min_by("company_id", F.struct(negated_count, "company_id")).alias(
                "canonical_id"
            )
        )
    )
    totals = variant_patents.groupBy("name_key").agg(
        F.count_distinct("patent_id").alias("group_patent_count")
    )
    groups = canonical_ids.join(totals, "name_key", "left").fillna(
        0, ["group_patent_count"]
    )
    return lookup(variants, groups, "name_key").select(
        "company_id", "name_key", "canonical_id", "group_patent_count"
    )


def find_duplicate_inventors(model: PatentModel) -> DataFrame:
    """Find inventor ids that share a name and company and are therefore likely the same person."""
    candidates = _find_duplicate_names(
        model.inventor_names, "inventor_id", UNKNOWN_INVENTOR, word_key("name")
    )
    return (
        model.hot_inventors.lookup(model.relationships, candidates)
        .groupBy("company_id", "name_key")
        .agg(
            F.sort_array(F.collect_set("inventor_id")).alias("inventor_ids"),
            F.count_distinct("patent_id").alias("patent_count"),
        )
        .filter(F.size("inventor_ids") > 1)
    )
