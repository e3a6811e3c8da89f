"""Donor entity resolution: identify gifts from the same person across ids, spellings and addresses.

Records are never compared pairwise. Each generates a few blocking keys, records that share a key are linked
to the one with the smallest id, and the links are resolved into connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.money import total
from fundtrail.functions.names import (
    generation,
    extract_middle_initial,
    name_key,
    non_empty,
    organization_name,
    person_name,
    normalize_name,
    resolve_gender,
)
from fundtrail.functions.values import has_type, is_not_blank, zip5
from fundtrail.operators.edit_distance import explode_deletion_variants
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.graph import components_by_shared_key
from fundtrail.operators.joins import lookup_join
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize

_RAW_PROFILE_COLUMNS = [
    "contrib",
    "gender",
    "street",
    "zip_code",
    "state_code",
    "employer",
]

# Columns that must match, besides the name, to assign a gift without an id to a person. In priority order.
_EXACT_RULES = {
    "name_and_zip": ["zip"],
    "name_and_street": ["state", "street"],
    "name_and_employer": ["state", "employer"],
}
_FUZZY_RULES = {
    "near_name_and_zip": ["zip"],
    "near_name_and_employer": ["state", "employer"],
}
_FALLBACK_RULE = {"name_and_state": ["state"]}
_RULES = [*_EXACT_RULES, *_FUZZY_RULES, *_FALLBACK_RULE]

# Traits that distinguish people with the same name. Conflicting values prevent a match; null matches anything.
_TRAITS = ["gender", "initial"]


def donor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster donor ids that share a name and zip code, and sum each person's gifts.

    Names must match, ignoring case and surrounding spaces. Returns one row per donor id. `person_id` is the smallest
    id in the cluster, and `person_amount` is the total of that person's supporting gifts across all cycles.
    """
    identity_totals = materialize(
        read_table(spark, data_dir, "individual_gifts")
        .filter(is_not_blank("contrib_id"))
        .groupBy(
            "contrib_id",
            name_key("contrib").alias("name"),
            zip5("zip_code").alias("zip"),
        )
        .agg(total(where=has_type()).alias("amount"))
    )
    id_mapping = components_by_shared_key(
        identity_totals, "contrib_id", ["name", "zip"]
    )
    donors = materialize(
        _with_person_id(
            identity_totals.groupBy("contrib_id").agg(total().alias("amount")),
            id_mapping,
        )
    )
    person_totals = donors.groupBy("person_id").agg(
        F.count("*").alias("id_count"), total().alias("person_amount")
    )
    return lookup_join(donors, person_totals, ["person_id"]).select(
        "contrib_id", "person_id", "id_count", "person_amount"
    )


def link_donors(gifts: DataFrame, min_typo_length: int = 8) -> DataFrame:
    """Assign a `person_id` to each gift and record the matching rule in `matched_by`.

    Ids are merged if they share a name and a zip code, street or employer, or if their names differ by one
    typo and they share both street and zip code. The last character of an id identifies the household member
    and must also match, so members of one household are never merged, even transitively. A gift without an id
    is assigned by the highest-priority rule that matches exactly one person, allowing for one typo; it never links
    two ids. An unmatched gift becomes a ``new_person`` keyed on name and zip code, or stays ``unidentified``
    with a null `person_id` if either is missing. A conflicting gender or middle initial prevents any match.

    Fuzzy matching requires at least `min_typo_length` letters, since short names of different people are often alike.
    """
    has_id = is_not_blank("contrib_id").eqNullSafe(True)
    profiles = materialize(
        _build_profiles(
            gifts.select(
                F.when(has_id, F.col("contrib_id")).alias("contrib_id"),
                *_RAW_PROFILE_COLUMNS,
            )
        )
    )
    identified = profiles.filter(has_id)
    unidentified = profiles.filter(~has_id)

    id_mapping = materialize(_merge_ids(identified, min_typo_length))
    assignments = _place(
        unidentified, _with_person_id(identified, id_mapping), min_typo_length
    )

    id_match_type = F.when(
        F.col("person_id") == F.col("contrib_id"), "own_id"
    ).otherwise("merged_id")
    with_id = _with_person_id(gifts.filter(has_id), id_mapping).withColumn(
        "matched_by", id_match_type
    )
    without_id = lookup_join(
        gifts.filter(~has_id).withColumn("profile", _profile_key()),
        assignments,
        ["profile"],
    )
    linked = union_by_name([with_id, without_id.fillna("unidentified", "matched_by")])
    return linked.select(*gifts.columns, "person_id", "matched_by")


def _profile_key() -> Column:
    return F.md5(F.to_json(F.struct(*_RAW_PROFILE_COLUMNS)))


def _with_person_id(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    person_id = F.coalesce("component", "contrib_id")
    return (
        lookup_join(df, id_mapping, ["contrib_id"])
        .withColumn("person_id", person_id)
        .drop("component")
    )


def _build_profiles(gifts: DataFrame) -> DataFrame:
    """Return one normalized profile for each distinct raw donor record that has a name."""
    return gifts.distinct().select(
        "contrib_id",
        F.when(F.isnull("contrib_id"), _profile_key()).alias("profile"),
        F.explode(F.array_compact(F.array(person_name("contrib")))).alias("name"),
        generation("contrib").alias("generation"),
        resolve_gender("gender", "contrib").alias("gender"),
        extract_middle_initial("contrib").alias("initial"),
        non_empty(normalize_name("street")).alias("street"),
        zip5("zip_code").alias("zip"),
        name_key("state_code").alias("state"),
        organization_name("employer").alias("employer"),
    )


def _build_blocking_keys(
    profiles: DataFrame, id_col: str, rules: dict[str, list[str]]
) -> DataFrame:
    """Return one row per profile and `rule` whose columns are all non-null, with their hash in `context`."""

    def build_key(rule_name: str) -> Column:
        rule_idx = F.lit(_RULES.index(rule_name))
        is_complete = F.concat(*rules[rule_name]).isNotNull()
        key_hash = F.when(
            is_complete, F.xxhash64(rule_idx, "generation", *rules[rule_name])
        )
        return F.struct(rule_idx.alias("rule"), key_hash.alias("context"))

    return profiles.select(
        id_col, "name", *_TRAITS, F.inline(F.array(*map(build_key, rules)))
    ).dropna(subset="context")


def _unanimous_value(trait: str) -> Column:
    """Aggregate `trait` to its only distinct non-null value, or to null if there isn't exactly one."""
    return F.when(F.min(trait) == F.max(trait), F.min(trait))


def _with_trait_group(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add a `kind` column that splits rows with the same `keys` into subgroups when their non-null traits conflict."""
    conflict_flags = [
        (F.min(trait) != F.max(trait)).alias(f"{trait}_differs") for trait in _TRAITS
    ]
    subgroup_parts = (
        F.coalesce(F.when(F.col(f"{trait}_differs"), F.col(trait)), F.lit("-"))
        for trait in _TRAITS
    )
    conflicts = (
        df.groupBy(*keys)
        .agg(*conflict_flags)
        .filter(" OR ".join(f"{trait}_differs" for trait in _TRAITS))
    )
    return lookup_join(df, conflicts, keys).select(
        *df.columns, F.concat(*subgroup_parts).alias("kind")
    )


def _merge_ids(identified: DataFrame, min_typo_length: int) -> DataFrame:
    """Map each linked `contrib_id` to the smallest id in its cluster, returned as `component`."""
    household_member = F.substring("contrib_id", -1, 1)
    with_address = (
        identified.filter(F.length("name") >= min_typo_length)
        .dropna(subset=["street", "zip"])
        .withColumn(
            "context", F.xxhash64(household_member, "generation", "street", "zip")
        )
    )
    ids_and_names_differ = (
        _unanimous_value("contrib_id").isNull() & _unanimous_value("name").isNull()
    )
    fuzzy_blocks = (
        with_address.groupBy("context")
        .agg(ids_and_names_differ.alias("mixed"))
        .filter("mixed")
    )
    name_variants = explode_deletion_variants(
        lookup_join(with_address, fuzzy_blocks, ["context"], "left_semi"), "name", 1
    )

    exact_keys = _build_blocking_keys(identified, "contrib_id", _EXACT_RULES).drop(
        "rule"
    )
    key_cols = ["member", "context", "name"]
    blocking_keys = materialize(
        exact_keys.union(name_variants.select(exact_keys.columns)).withColumn(
            "member", household_member
        )
    )
    components = materialize(
        components_by_shared_key(
            _with_trait_group(blocking_keys, key_cols),
            "contrib_id",
            [*key_cols, "kind"],
        )
    )

    # An id with null traits can link two conflicting ids, so check each whole component for conflicts.
    grouped = lookup_join(identified, components, ["contrib_id"], "inner").groupBy(
        "contrib_id", "component"
    )
    ids = _with_trait_group(
        materialize(
            grouped.agg(*(_unanimous_value(trait).alias(trait) for trait in _TRAITS))
        ),
        ["component"],
    )
    canonical_ids = ids.groupBy("component", "kind").agg(
        F.min("contrib_id").alias("least")
    )
    return lookup_join(ids, canonical_ids, ["kind", "component"]).selectExpr(
        "contrib_id", "least AS component"
    )


def _place(
    unidentified: DataFrame, identified: DataFrame, min_typo_length: int
) -> DataFrame:
    """Assign `person_id` and `matched_by` to each `profile` that matches a known person or qualifies as a new one."""
    has_zip = F.isnotnull("zip")
    identity_cols = ["generation", "zip", "name"]
    new_person_id = F.concat(
        F.lit("new-"), F.md5(F.concat_ws(" ", *identity_cols, "kind"))
    )
    matches = _find_best_matches(unidentified, identified, min_typo_length)
    return (
        _with_trait_group(unidentified, identity_cols)
        .join(matches, "profile", "left")
        .select(
            "profile",
            F.coalesce("person_id", F.when(has_zip, new_person_id)).alias("person_id"),
            F.coalesce("matched_by", F.when(has_zip, "new_person")).alias("matched_by"),
        )
    )


def _find_best_matches(
    unidentified: DataFrame, identified: DataFrame, min_typo_length: int
) -> DataFrame:
    """Apply the exact rules, then the more expensive fuzzy rules to profiles without a higher-priority match."""
    exact_rules = _EXACT_RULES | _FALLBACK_RULE
    exact_matches = materialize(
        _find_unambiguous_matches(
            _build_blocking_keys(unidentified, "profile", exact_rules),
            _build_blocking_keys(identified, "person_id", exact_rules),
        )
    )
    unmatched = unidentified.join(
        exact_matches.filter(F.col("rule") < len(_EXACT_RULES)), "profile", "left_anti"
    )
    query_keys = materialize(
        _build_blocking_keys(
            unmatched.filter(F.length("name") >= min_typo_length),
            "profile",
            _FUZZY_RULES,
        )
    )

    # A single typo leaves either the first or the last three letters unchanged, which cheaply filters out most people.
    affix_hash = F.explode(
        F.array(
            *(F.xxhash64("context", F.substring("name", start, 3)) for start in (1, -3))
        )
    )
    reference_keys = _build_blocking_keys(
        identified, "person_id", _FUZZY_RULES
    ).withColumn("end", affix_hash)
    prefiltered_keys = (
        lookup_join(
            reference_keys,
            query_keys.select(affix_hash.alias("end")).distinct(),
            ["end"],
            "left_semi",
        )
        .drop("end")
        .distinct()
    )
    fuzzy_matches = _find_unambiguous_matches(
        explode_deletion_variants(query_keys, "name", 1),
        explode_deletion_variants(prefiltered_keys, "name", 1),
    )

    return (
        union_by_name([exact_matches, fuzzy_matches])
        .groupBy("profile")
        .agg(
            F.min_by("person_id", "rule").alias("person_id"),
            F.get(F.lit(_RULES), F.min("rule")).alias("matched_by"),
        )
    )


def _find_unambiguous_matches(
    query_keys: DataFrame, reference_keys: DataFrame
) -> DataFrame:
    """Return a match per profile and rule if exactly one person has the same name and context and no trait conflict."""
    join_keys = ["context", "name"]
    person_id_bounds = (
        lookup_join(
            reference_keys,
            query_keys.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .groupBy(
            *join_keys, *(F.col(trait).alias(f"known_{trait}") for trait in _TRAITS)
        )
        .agg(F.min("person_id").alias("least"), F.max("person_id").alias("greatest"))
    )
    return (
        lookup_join(query_keys, person_id_bounds, join_keys, "inner")
        .filter(
            " AND ".join(f"({trait} != known_{trait}) IS NOT TRUE" for trait in _TRAITS)
        )
        .groupBy("profile", "rule")
        .agg(F.min("least").alias("person_id"), F.max("greatest").alias("greatest"))
        .filter("person_id = greatest")
        .drop("greatest")
    )


def fuzzy_donor_linkage(
    spark: SparkSession, data_dir: str, min_typo_length: int = 8
) -> DataFrame:
    """Assign every individual gift to a person, allowing for missing ids, typos and address changes.

    Returns one row per gift. See `link_donors` for the matching rules.
    """
    linked = link_donors(
        read_table(spark, data_dir, "individual_gifts"), min_typo_length
    )
    return linked.select(
        "row_no", "cycle_year", "contrib_id", "contrib", "person_id", "matched_by"
    )
