"""Entity resolution for inventors: map each mention of an inventor on a patent to a person.

A mention's features (the ``mark`` column) are its location, its patent's owners and its co-inventors. Two mentions
that share a feature are linked, unless the feature is so common that different people often share it by chance.

1. Split: within a source id, each connected component of mentions forms a *profile*. A profile that is disconnected
   from the id's main profile is a different person, unless it has a similar name and either has too little evidence
   or covers a non-overlapping range of years, as after a relocation.
2. Merge: linked profiles with the same name are one person. Two inventors on the same patent are never merged.

Ids and names are the blocking keys. Each node is linked to the first node in its block with the same feature, which
avoids pairwise comparisons. Ids are only tested for equality, so relabelling them does not change the clusters.

Features are hashed to integers, and are stored and scored once per patent. They are joined only to the mentions whose
result they can affect: those of an id not already connected by a single location, and those of same-name profiles.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patloom.functions.text import word_key
from patloom.graph.components import connected_components
from patloom.operators.conform import union_tables
from patloom.operators.dedupe import keep_first
from patloom.operators.skew import HotKeys, LargeGroups, lookup, tiled_join
from patloom.plans import cleaning
from patloom.plans.model import ExtractModel
from patloom.schemas import ROW_ID, UNKNOWN_INVENTOR
from patloom.storage.scratch import materialize, materialize_all

# Maximum expected number of chance matches in a block for a feature to count as a link. The threshold is lenient for
# mentions with the same source id, stricter for same-name profiles, and strictest when those share an owner.
MAX_MATCH_PROB_WITHIN_ID = 0.2
MAX_MATCH_PROB_BETWEEN_IDS = {"place": 0.1, "colleague": 0.1, "owner": 0.02}

# Pseudocount added to the inventor and patent totals. Without it, no feature in a small table would be rare.
_SMOOTHING_COUNT = 100

_MAX_CAREER_YEARS = 50


def _code(kind: str, column: str, seed: int) -> Column:
    """Hash an id column to an integer feature, namespaced by ``kind``."""
    return F.xxhash64(F.lit(seed), F.lit(kind), column)


def _find_collision_free_seed(model: ExtractModel) -> int:
    """Return the first seed with no hash collisions between features, so that comparing hashes is exact."""
    inventors = cleaning.inventor_rows(model.raw("inventors"))
    owners = cleaning.company_rows(model.raw("companies"))
    ids_by_kind = {
        "place": inventors.select("location_id"),
        "colleague": inventors.select("inventor_id"),
        "owner": owners.select("company_id"),
    }

    def has_collision(seed: int) -> bool:
        hashes = union_tables(
            ids.toDF("id").distinct().select(_code(kind, "id", seed).alias("code"))
            for kind, ids in ids_by_kind.items()
        )
        return hashes.groupBy("code").count().filter("count > 1").count() > 0

    return next(seed for seed in count() if not has_collision(seed))


def _build_mentions(model: ExtractModel, seed: int) -> DataFrame:
    """Return one row per patent and inventor id, with a ``mention`` id, name key, year and hashed ``inventor, place``.

    The name key is null for a single word, or an initial and one word, as these are too ambiguous to match on.
    """
    rows = cleaning.inventor_rows(model.raw("inventors")).dropna(subset="patent_id")
    rows = rows.withColumns(
        {
            "place": _code("place", "location_id", seed),
            "placed": F.isnotnull("location_id"),
        }
    )
    deduped = keep_first(
        model.large_teams.cluster(rows.drop("location_id", "country")),
        ["patent_id", "inventor_id"],
    )
    with_year = model.large_teams.lookup(
        deduped, model.patent_years, "left"
    ).withColumn("key", word_key("name"))
    name_key = F.when(
        (F.col("name") != UNKNOWN_INVENTOR) & F.col("key").rlike(r"\S\S .*\S\S"),
        F.col("key"),
    )
    id_columns = {
        "inventor": _code("colleague", "inventor_id", seed),
        "mention": F.monotonically_increasing_id(),
    }
    return materialize(
        with_year.withColumns({"name_key": name_key, **id_columns}).drop("name", "key"),
        "mentions",
    )


class _MentionFeatures:
    """Mention features, each with the probability (``chance``) that another person has the same feature.

    The probability is the feature's frequency among the other inventors or the other patents, whichever is lower, so
    a single prolific inventor or large team cannot make a feature look common.

    * ``stays``: the ``first`` mention id and the number of ``mentions`` per ``inventor, place, placed``.
    * ``places``: the match probability of each location, as ``place, chance``.
    * ``lone``: the ``patent_id`` of each patent with one inventor and no owner.
    """

    def __init__(self, model: ExtractModel, mentions: DataFrame, seed: int):
        patent_inventors = mentions.select("patent_id", "inventor")
        large_teams = self._teams = LargeGroups(patent_inventors, "patent_id")
        owners = model.company_pairs.select(
            "patent_id", _code("owner", "company_id", seed).alias("mark")
        )
        by_location = mentions.groupBy("inventor", "place", "placed")
        tables = materialize_all(
            {
                "stays": by_location.agg(
                    F.min("mention").alias("first"), F.count("*").alias("mentions")
                ),
                "owners": owners,
                "teams": patent_inventors.groupBy("patent_id").agg(
                    F.count("*").alias("size")
                ),
            }
        )
        self.stays, owners, team_sizes = tables.values()
        self.lone = team_sizes.filter("size = 1").join(
            owners.select("patent_id").distinct(), "patent_id", "left_anti"
        )
        coinventors = patent_inventors.toDF("patent_id", "mark")
        totals = self.stays.select("inventor").distinct().count(), team_sizes.count()

        def estimate_match_prob(
            by_inventor: DataFrame, by_patent: DataFrame
        ) -> DataFrame:
            """Compute ``mark, chance`` from one row per inventor and one row per patent with each feature."""
            occurrences = by_inventor.select("mark", F.lit(True).alias("own")).union(
                by_patent.select("mark", F.lit(False))
            )
            counts = F.count_if("own"), F.count_if(~F.col("own"))
            frequencies = (
                F.greatest(n - 1, F.lit(1)) / (total + _SMOOTHING_COUNT)
                for n, total in zip(counts, totals)
            )
            return occurrences.groupBy("mark").agg(
                F.least(*frequencies).alias("chance")
            )

        def select_locations(df: DataFrame, *extra_columns: str) -> DataFrame:
            return df.filter("placed").select(
                F.col("place").alias("mark"), *extra_columns
            )

        def join_to_inventors(
            patent_features: DataFrame, hot_keys: HotKeys
        ) -> DataFrame:
            return (
                tiled_join(patent_inventors, patent_features, large_teams, hot_keys)
                .select("inventor", "mark")
                .distinct()
            )

        # Co-inventor edges are symmetric, so keep only one direction.
        edges = join_to_inventors(coinventors, large_teams).filter("inventor < mark")
        match_probs = materialize_all(
            {
                "place": estimate_match_prob(
                    select_locations(self.stays),
                    select_locations(mentions, "patent_id").distinct(),
                ),
                "owner": estimate_match_prob(
                    join_to_inventors(owners, model.large_consortia),
                    model.large_consortia.lookup(owners, team_sizes),
                ),
                "colleague": estimate_match_prob(
                    edges.select(F.explode(F.array("inventor", "mark")).alias("mark")),
                    large_teams.lookup(coinventors, team_sizes.filter("size > 1")),
                ),
            }
        )
        self.places = match_probs["place"].withColumnRenamed("mark", "place")
        scored_features = (
            lookup(df, match_probs[kind], "mark").withColumn(
                "is_owner", F.lit(kind == "owner")
            )
            for kind, df in (("owner", owners), ("colleague", coinventors))
        )
        self._by_patent = materialize(union_tables(scored_features), "rated-marks")
        self._crowded = LargeGroups(self._by_patent, "patent_id")

    def through_patents(self, mentions: DataFrame) -> DataFrame:
        """Join mentions to their patents' features: one row with ``mark, is_owner, chance`` per owner and co-inventor."""
        return tiled_join(mentions, self._by_patent, self._teams, self._crowded).filter(
            "mark != inventor"
        )


def _connect(holdings: DataFrame) -> DataFrame:
    """Return connected components as ``node, component``, linking nodes that share a ``block`` and ``mark``."""
    join_keys = ["block", "mark"]
    holdings = materialize(holdings.select("node", *join_keys).distinct(), "ties")
    first_nodes = holdings.groupBy(join_keys).agg(
        F.min("node").alias("neighbour"), F.count("*").alias("holders")
    )
    return materialize(
        connected_components(
            lookup(holdings, first_nodes.filter("holders > 1"), join_keys)
        ),
        "groups",
    )


def _most_common_name() -> Column:
    return F.mode("name_key", deterministic=True)


def _compare_with_main_cluster(parts: DataFrame, *keys: str) -> DataFrame:
    """Add the summary of the ``main`` cluster for each key, and flag whether each cluster ``belongs`` to it."""
    main_clusters = parts.groupBy(*keys).agg(
        F.expr("min_by(own, (NOT own.telling, own.standing))").alias("main")
    )
    years_disjoint = F.expr("own.since > main.until OR main.since > own.until")
    within_career_span = (
        F.expr("greatest(own.until - main.since, main.until - own.since)")
        <= _MAX_CAREER_YEARS
    )
    names_compatible = F.coalesce(
        F.arrays_overlap("own.name", "main.name"), F.lit(True)
    )
    is_match = names_compatible & (
        ~F.col("own.telling")
        | F.coalesce(years_disjoint & within_career_span, F.lit(False))
    )
    return lookup(parts, main_clusters, keys).withColumn(
        "belongs", F.expr("own.standing = main.standing") | is_match
    )


def _group_mentions_by_location(
    mentions: DataFrame, features: _MentionFeatures
) -> DataFrame:
    """Assign one ``node`` to mentions linked by location, and add ``rivals``: how many extra people an id may cover."""
    # Assume an id covers at most one additional person per additional location.
    n_groups = F.sum(F.when(F.col("placed"), 1).otherwise(F.col("mentions")))
    id_stats = features.stays.groupBy("inventor").agg(
        (F.count_if("placed") - 1).alias("rivals"), n_groups.alias("pieces")
    )
    ambiguous = lookup(features.stays, id_stats.filter("pieces > 1"), "inventor")
    scored = HotKeys(features.stays, "place").lookup(ambiguous, features.places, "left")
    node_id = F.when(
        F.col("chance") * F.col("rivals") <= MAX_MATCH_PROB_WITHIN_ID, F.col("first")
    )
    location_nodes = materialize(
        scored.select("inventor", "place", "rivals", node_id.alias("node")), "anchors"
    )
    with_nodes = lookup(mentions, location_nodes, ["inventor", "place"], "left")
    return materialize(
        with_nodes.withColumn("node", F.coalesce("node", "mention")).drop("mention"),
        "anchored",
    )


def _split_ids(mentions: DataFrame, features: _MentionFeatures) -> DataFrame:
    """Add each mention's ``profile``: its inventor id, suffixed with its cluster's first patent id if split off."""
    with_nodes = _group_mentions_by_location(mentions, features)
    ambiguous = with_nodes.filter("rivals IS NOT NULL")
    unambiguous = with_nodes.filter("rivals IS NULL")
    node_features = features.through_patents(
        ambiguous.select("patent_id", "inventor", "node", "rivals")
    )
    rare_features = node_features.filter(
        F.col("chance") * F.col("rivals") <= MAX_MATCH_PROB_WITHIN_ID
    )
    components = _connect(rare_features.withColumnRenamed("inventor", "block"))
    solo_patents = materialize(
        features.lone.select("patent_id", F.lit(True).alias("lone")), "lone-patents"
    )
    clustered = HotKeys(ambiguous, "node").lookup(
        lookup(ambiguous, solo_patents, "patent_id", "left"), components, "left"
    )
    clustered = materialize(
        clustered.withColumn("part", F.coalesce("component", "node")).drop(
            "component", "node"
        ),
        "part",
    )

    cluster_summary = F.struct(
        F.struct(-F.count("*"), F.min(ROW_ID)).alias("standing"),
        (F.bool_or("placed") & F.bool_or(F.isnull("lone"))).alias("telling"),
        F.split(_most_common_name(), " ").alias("name"),
        F.min("year").alias("since"),
        F.max("year").alias("until"),
        F.min("patent_id").alias("first_patent"),
    )
    clusters = materialize(
        clustered.groupBy("inventor_id", "part").agg(cluster_summary.alias("own")),
        "parts",
    )
    # Clusters that do not match an id's main cluster may still match each other.
    unmatched = (
        _compare_with_main_cluster(clusters, "inventor_id")
        .filter("NOT belongs")
        .drop("main", "belongs")
    )
    unmatched = materialize(
        unmatched.withColumn("name", F.concat_ws(" ", "own.name")), "other-parts"
    )
    profile_id = F.concat_ws(
        "#", "inventor_id", F.expr("if(belongs, main, own).first_patent")
    )
    split_clusters = _compare_with_main_cluster(
        unmatched, "inventor_id", "name"
    ).select("part", profile_id.alias("profile"))
    with_profiles = lookup(
        clustered, materialize(split_clusters, "cut-parts"), "part", "left"
    )
    columns = ["patent_id", "inventor_id", "inventor", "place", "name_key"]
    resolved = materialize(
        with_profiles.select(
            *columns, F.coalesce("profile", "inventor_id").alias("profile")
        ),
        "profiles",
    )
    return resolved.union(
        unambiguous.select(*columns, F.col("inventor_id").alias("profile"))
    )


def _find_shared_patent_values(mentions: DataFrame, column: str) -> DataFrame:
    """Return ``patent_id`` and ``column`` for each value shared by multiple inventors on the same patent."""
    return (
        mentions.groupBy("patent_id", column).count().filter("count > 1").drop("count")
    )


def _was_split() -> Column:
    return F.col("profile") != F.col("inventor_id")


def _merge_same_name_profiles(
    profiles: DataFrame, hot_profiles: HotKeys, features: _MentionFeatures
) -> DataFrame:
    """Return ``profile, person_id`` for each profile that is merged with at least one other."""
    aggregates = _most_common_name().alias("name"), F.bool_and(_was_split()).alias(
        "was_split"
    )
    names = profiles.groupBy("profile").agg(*aggregates).dropna()
    names = materialize(
        names.withColumn("node", F.monotonically_increasing_id()), "names"
    )
    blocks = names.groupBy("name").agg(
        F.min("node").alias("block"), (F.count("*") - 1).alias("rivals")
    )
    same_name_profiles = lookup(names, blocks.filter("rivals > 0"), "name").select(
        "profile", "node", "block", "rivals"
    )
    candidates = hot_profiles.lookup(
        profiles.drop("inventor_id", "name_key"),
        materialize(same_name_profiles, "namesakes"),
    )
    candidates = materialize(candidates.drop("profile"), "candidates")

    # Same-name inventors on one patent trivially share its owners and co-inventors, so this is not evidence of a match.
    eligible = lookup(
        candidates,
        _find_shared_patent_values(candidates, "block"),
        ["patent_id", "block"],
        "left_anti",
    )
    eligible = materialize(eligible, "apart")
    expected_matches = F.col("chance") * F.col("rivals")
    thresholds = MAX_MATCH_PROB_BETWEEN_IDS
    feature_threshold = F.when(F.col("is_owner"), thresholds["owner"]).otherwise(
        thresholds["colleague"]
    )
    rare_features = (
        lookup(eligible, features.places, "place")
        .filter(expected_matches <= thresholds["place"])
        .withColumnRenamed("place", "mark"),
        features.through_patents(eligible.drop("place")).filter(
            expected_matches <= feature_threshold
        ),
    )
    components = _connect(
        union_tables(df.select("node", "block", "mark") for df in rare_features)
    )

    # Reject components that would put the same person on a patent twice, as they must contain a false match.
    patent_components = lookup(
        candidates.select("patent_id", "node"), components, "node"
    )
    rejected = (
        _find_shared_patent_values(patent_components, "component")
        .select("component")
        .distinct()
    )
    merged = materialize(
        names.drop("name").join(
            lookup(components, rejected, "component", "left_anti"), "node"
        ),
        "joined",
    )
    canonical_id = F.min_by("profile", F.struct("was_split", "profile")).alias(
        "person_id"
    )
    people = lookup(merged, merged.groupBy("component").agg(canonical_id), "component")
    return materialize(people.select("profile", "person_id"), "people")


def resolve_people(model: ExtractModel) -> DataFrame:
    """``patent_id, inventor_id, person_id, resolution`` for every distinct mention.

    ``resolution`` is ``split`` for a mention that was cut off from its id, ``merged`` for one whose id joins a smaller
    id, and otherwise ``kept``. A kept id is its own ``person_id``.
    """
    seed = _find_collision_free_seed(model)
    mentions = _build_mentions(model, seed)
    features = _MentionFeatures(model, mentions, seed)
    profiles = _split_ids(mentions, features)
    hot_profiles = HotKeys(profiles, "profile")
    people = _merge_same_name_profiles(profiles, hot_profiles, features)
    person_id = F.coalesce("person_id", "profile")
    resolution = (
        F.when(_was_split(), "split")
        .when(person_id != F.col("inventor_id"), "merged")
        .otherwise("kept")
    )
    resolved = hot_profiles.lookup(
        profiles.select("patent_id", "inventor_id", "profile"), people, "left"
    )
    return resolved.select(
        "patent_id",
        "inventor_id",
        person_id.alias("person_id"),
        resolution.alias("resolution"),
    )
