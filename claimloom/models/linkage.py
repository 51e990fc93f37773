"""Probabilistic record linkage: identify the records that belong to the same person.

Records that share an identifier are compared field by field. Field weights are learned without labels, by
fitting a Fellegi-Sunter mixture to the counts of agreement patterns. In addition to "same person" and "unrelated",
the model has a "same household" class (Winkler, 1992), which avoids merging couples who share a phone number.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.contact import email_key, phone_key
from claimloom.functions.text import ColumnOrName, normalize_text, full_name
from claimloom.operators.frames import union_by_name
from claimloom.operators.graphs import connected_components
from claimloom.operators.ranking import top_per_group
from claimloom.operators.skew import find_hot_buckets, join_lookup, key_bucket
from claimloom.reporting.spend import valid_age_or_null
from claimloom.sources.scratch import materialize

CLASSES = ("same_person", "same_household", "unrelated")
LEVELS = ("equal", "near", "different")

# Initial values for EM: each field's probability of exact agreement, in the order of CLASSES.
STARTING_AGREEMENT = {
    "mrn": (0.9, 0.001, 0.001),
    "first_name": (0.9, 0.01, 0.01),
    "last_name": (0.9, 0.7, 0.01),
    "born": (0.95, 0.01, 0.01),
    "home_phone": (0.9, 0.8, 0.1),
    "cell_phone": (0.9, 0.1, 0.1),
    "email": (0.9, 0.2, 0.1),
    "address": (0.9, 0.9, 0.01),
}

# The match threshold is high because merging two patients' records is more harmful than missing a match.
MIN_CHANCE = 0.9

# Values that front desk staff enter when the real one is unknown.
_PLACEHOLDERS = ("", "1900-01-01", "0000000000")
# Other placeholders, and front desks' own contact details, are detected by how many people share them.
# Maps each identifier to the field used to count distinct people.
_SHARERS = {
    "mrn": "first_name",
    "home_phone": "mrn",
    "cell_phone": "mrn",
    "email": "mrn",
    "address": "mrn",
}
MAX_SHARERS = 10
# Unrelated people rarely agree on these fields. Fixing those probabilities during EM keeps the "unrelated" class,
# which has few candidate pairs, from drifting into "the same person with a new MRN".
_PERSONAL_FIELDS = ("first_name", "born")
_PRIOR_PAIRS = 20
_EM_STEPS = 50


def _known(value: Column) -> Column:
    return F.when(~value.isin(*_PLACEHOLDERS), value)


def record_key(source: str, id_col: str) -> Column:
    """Build a key from a record's source and id, e.g. ``patients:17``. A person's id is one of their record keys."""
    return F.concat_ws(":", F.lit(source), id_col).alias("record")


def person_index(linked_df: DataFrame) -> DataFrame:
    """Return the ``source``, ``record_id`` and ``person_id`` of each linked record."""
    source, record_id = (
        F.split_part("record", F.lit(":"), F.lit(part)) for part in (1, 2)
    )
    return linked_df.select(
        source.alias("source"),
        record_id.try_cast("long").alias("record_id"),
        "person_id",
    )


def standardize_records(rows: DataFrame, source: str) -> DataFrame:
    """Convert roster rows to a ``record`` key and normalized comparison fields, with null for unknown values."""
    fields = {
        "mrn": normalize_text("mrn"),
        "first_name": normalize_text("first_name"),
        "last_name": normalize_text("last_name"),
        "born": F.trim("pat_dob") if "pat_dob" in rows.columns else F.lit(""),
        "home_phone": phone_key("home_phone"),
        "cell_phone": phone_key("cell_phone"),
        "email": email_key("email"),
        "address": F.concat(
            F.substring("zip", 1, 5),
            F.lit(" "),
            _known(normalize_text("address_line1")),
        ),
    }
    return rows.select(
        record_key(source, "row_id"),
        *(_known(value).alias(name) for name, value in fields.items()),
    )


def nullify_placeholders(records: DataFrame) -> DataFrame:
    """Replace with null every identifier value shared by more than ``MAX_SHARERS`` people."""
    structs = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("value"),
            F.col(person_col).alias("person"),
        )
        for field, person_col in _SHARERS.items()
    ]
    unpivoted = (
        records.select(F.inline(F.array(*structs)))
        .dropna()
        .withColumn("hash", F.xxhash64("field", "value"))
    )
    # Prefilter on hash counts: few values occur this often, and counting hashes avoids shuffling the strings.
    frequent = materialize(
        unpivoted.groupBy("hash")
        .count()
        .where(F.col("count") > MAX_SHARERS)
        .select("hash")
    )
    person_counts = (
        join_lookup(unpivoted, frequent, ["hash"], "left_semi")
        .distinct()
        .groupBy("field", "value")
        .count()
    )
    placeholders = materialize(person_counts.where(F.col("count") > MAX_SHARERS))
    for (field,) in placeholders.select("field").distinct().collect():
        values = placeholders.where(F.col("field") == field).select(
            F.col("value").alias(field), "count"
        )
        cleaned_value = F.when(F.isnull("count"), F.col(field))
        records = (
            join_lookup(records, values, [field])
            .withColumn(field, cleaned_value)
            .drop("count")
        )
    return records


def _pairs_with_leader(records: DataFrame) -> DataFrame:
    """Generate candidate pairs of each ``block``'s leader (``a``, its first record) and its other records (``b``).

    Records are blocked by identifier, and also by identifier plus the Soundex code of the first name.
    """
    identifiers = F.array(
        "mrn",
        "home_phone",
        "cell_phone",
        "email",
        "address",
        F.concat("born", "last_name"),
    )
    exploded = records.withColumn(
        "identifier", F.explode(F.array_distinct(F.array_compact(identifiers)))
    )
    members = exploded.select(
        F.xxhash64("identifier"), F.soundex("first_name"), "record"
    ).toDF("key", "sound", "b")
    if not (hot_buckets := find_hot_buckets(members, ["key"])):
        return _pairs_in_distinct_blocks(members)
    is_hot = key_bucket(["key"]).isin(*hot_buckets)
    return union_by_name(
        [
            _pairs_in_distinct_blocks(members.where(~is_hot)),
            _pairs_in_hot_blocks(members.where(is_hot)),
        ]
    )


def _pairs_in_distinct_blocks(members: DataFrame) -> DataFrame:
    """Generate candidate pairs, deduplicating blocks that have identical members.

    A person's records can share up to twelve blocks, so each block is keyed by a hash of its members.
    """

    def block_with_leader(*keys: str) -> Column:
        window = Window.partitionBy(*keys)
        record_hash = F.xxhash64("b")
        sums = (
            F.sum(half).over(window)
            for half in (
                F.shiftright(record_hash, 32),
                record_hash.bitwiseAND(0xFFFFFFFF),
            )
        )
        return F.struct(
            F.xxhash64(*sums).alias("block"), F.min("b").over(window).alias("a")
        )

    # In this order, both windows share a single shuffle and sort.
    soundex_df = members.repartition("key").withColumn(
        "alike", F.when(F.isnotnull("sound"), block_with_leader("key", "sound"))
    )
    pairs = soundex_df.withColumn("whole", block_with_leader("key")).select(
        F.inline(F.array("whole", "alike")), "b"
    )
    return pairs.where(F.col("a") < F.col("b")).distinct()


def _pairs_in_hot_blocks(members: DataFrame) -> DataFrame:
    """Generate pairs for skewed blocks that may be too large for one task, joining the leaders as a lookup table."""
    block_keys = F.array_distinct(
        F.array(F.xxhash64("key"), F.xxhash64("key", "sound"))
    )
    members = members.select(F.explode(block_keys).alias("block"), "b")
    leaders = materialize(members.groupBy("block").agg(F.min("b").alias("a")))
    return join_lookup(members, leaders, ["block"], "inner").where(
        F.col("a") < F.col("b")
    )


def _compare_with_leaders(members: DataFrame, n_leaders: int) -> DataFrame:
    """Compare each member with those of its block's first ``n_leaders`` records (``a``) that sort before it.

    ``members`` must include the comparison fields as ``fields_b``.
    """
    leaders = top_per_group(members, ["block"], ["b"], n_leaders).select(
        "block", "b", "fields_b"
    )
    pairs = join_lookup(
        members, materialize(leaders).toDF("block", "a", "fields_a"), ["block"], "inner"
    )
    return _compare_fields(pairs.where(F.col("a") < F.col("b")))


def _agreement_level(field: str) -> Column:
    """Return the field's agreement level as an index into ``LEVELS``, or -1 if either value is null."""
    left = F.col("fields_a")[field]
    right = F.col("fields_b")[field]
    is_near = (
        F.levenshtein(left, right, 1) >= 0 if field.endswith("_name") else F.lit(False)
    )
    return (
        F.when(left == right, 0).when(is_near, 1).when(left != right, 2).otherwise(-1)
    )


def _compare_fields(pairs: DataFrame) -> DataFrame:
    pattern = F.array(*map(_agreement_level, STARTING_AGREEMENT))
    return pairs.withColumns(
        {"pattern": pattern, "is_copy": F.col("fields_a") == F.col("fields_b")}
    ).drop("fields_a")


def with_agreement_pattern(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``pattern`` (each field's agreement level), ``fields_b`` and ``is_copy`` (whether b duplicates a)."""
    fields = records.select("record", F.struct(*STARTING_AGREEMENT))
    # Only block leaders can appear in many pairs, so only the join on "a" needs skew handling.
    pairs = join_lookup(pairs, fields.toDF("a", "fields_a"), ["a"], "inner").join(
        fields.toDF("b", "fields_b"), "b"
    )
    return _compare_fields(pairs)


def fit_mixture(comparisons: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the class priors and the likelihoods, indexed by field, level and class, by expectation-maximization.

    Spark aggregates the pairs to counts per pattern, so at most 4^2 * 3^6 rows are collected to the driver.
    """
    count_rows = comparisons.groupBy("pattern").count().collect()
    patterns = np.array([row["pattern"] for row in count_rows], int).reshape(
        len(count_rows), len(STARTING_AGREEMENT)
    )
    counts = np.array([row["count"] for row in count_rows], float)
    one_hot = (patterns[:, :, None] == np.arange(len(LEVELS))).astype(float)

    p_equal = np.array(list(STARTING_AGREEMENT.values()))
    p_near = (1 - p_equal) * np.array([0.5, 0.01, 0.01])
    initial_likelihoods = np.stack([p_equal, p_near, 1 - p_equal - p_near], axis=1)
    is_personal = np.isin(list(STARTING_AGREEMENT), _PERSONAL_FIELDS)
    priors = np.full(len(CLASSES), 1 / len(CLASSES))
    likelihoods = initial_likelihoods
    for _ in range(_EM_STEPS):
        joint = priors * np.exp(np.einsum("pfl,flc->pc", one_hot, np.log(likelihoods)))
        expected_counts = joint / joint.sum(axis=1, keepdims=True) * counts[:, None]
        priors = (expected_counts.sum(axis=0) + _PRIOR_PAIRS) / (
            counts.sum() + _PRIOR_PAIRS * len(CLASSES)
        )
        likelihoods = (
            np.einsum("pfl,pc->flc", one_hot, expected_counts)
            + _PRIOR_PAIRS * initial_likelihoods
        )
        likelihoods /= likelihoods.sum(axis=1, keepdims=True)
        likelihoods[is_personal, :, -1] = initial_likelihoods[is_personal, :, -1]
    return priors, likelihoods


def match_probability(priors: np.ndarray, likelihoods: np.ndarray) -> Column:
    """Return the posterior probability of the ``same_person`` class, given a pair's ``pattern``."""

    def joint_probability(class_index: int) -> Column:
        probability = F.lit(float(priors[class_index]))
        for field_index, by_level in enumerate(likelihoods[:, :, class_index].tolist()):
            probability = probability * F.coalesce(
                F.get(F.lit(by_level), F.col("pattern")[field_index]), F.lit(1.0)
            )
        return probability

    return joint_probability(0) / sum(
        joint_probability(class_index) for class_index in range(len(CLASSES))
    )


def link_records(
    records: DataFrame, min_chance: float = MIN_CHANCE
) -> tuple[DataFrame, DataFrame]:
    """Return the records with a ``person_id``, and the learned probability of each field's levels in each class.

    Records are first compared with their block's leader. Those that match no leader form the block for the next
    pass, which uses twice as many leaders. Many records of one person therefore take a single pass, and no record
    is left unmatched until it has been compared with every other remaining record. Later passes shuffle only the
    remaining records.
    """
    n_leaders = 1
    comparisons = materialize(
        with_agreement_pattern(materialize(_pairs_with_leader(records)), records)
    )
    priors, likelihoods = fit_mixture(
        comparisons.select("a", "b", "pattern").distinct()
    )
    is_match = match_probability(priors, likelihoods) >= min_chance
    matches = [comparisons.where(is_match)]
    while not comparisons.isEmpty():
        # An exact duplicate of a leader that does not match it has too little information to match any record.
        unmatched = (
            comparisons.where(~is_match & ~F.col("is_copy"))
            .groupBy("block", "b", "fields_b")
            .count()
        )
        members = materialize(
            unmatched.where(F.col("count") >= n_leaders).drop("count")
        )
        n_leaders *= 2
        comparisons = materialize(_compare_with_leaders(members, n_leaders))
        matches.append(comparisons.where(is_match))
    persons = records.join(
        connected_components(union_by_name(matches)).toDF("record", "person_id"),
        "record",
        "left",
    )
    weights = [
        (field, level, *likelihoods[field_index, level_index].tolist())
        for field_index, field in enumerate(STARTING_AGREEMENT)
        for level_index, level in enumerate(LEVELS)
    ]
    return (
        persons.withColumn("person_id", F.coalesce("person_id", "record")),
        records.sparkSession.createDataFrame(weights, ["field", "level", *CLASSES]),
    )


def _given_name_first(name: ColumnOrName) -> Column:
    return F.regexp_replace(normalize_text(name), r"^([^,]*), *(.*)$", "$2 $1")


def link_warehouse(
    patients: DataFrame, persons: DataFrame, ages_as_of: date
) -> DataFrame:
    """Return ``record`` and ``person_id`` for warehouse patients, who have only a name and an age to match on.

    A patient is linked if exactly one person has the same name and an age within one year. If either age is
    unknown, the name must be unique to one person. Unmatched patients use their own record key as ``person_id``.
    """
    age = F.floor(
        F.months_between(F.lit(ages_as_of), F.col("born").try_cast("date")) / 12
    ).cast("int")
    names = persons.select(
        "person_id", full_name("first_name", "last_name").alias("name")
    ).dropna()
    # A birth date on any of a person's records applies to every spelling of their name.
    ages = persons.groupBy("person_id").agg(F.min(age).alias("age"))
    candidates = materialize(join_lookup(names, ages, ["person_id"]).distinct())
    unique_person_id = F.when(
        F.min("person_id") == F.max("person_id"), F.min("person_id")
    )
    name_lookup = candidates.groupBy("name").agg(
        unique_person_id.alias("by_name"), (F.count("age") == 0).alias("ageless")
    )
    expanded_ages = candidates.withColumn(
        "age", F.explode(F.sequence(F.col("age") - 1, F.col("age") + 1))
    )
    name_age_lookup = expanded_ages.groupBy("name", "age").agg(
        unique_person_id.alias("by_age")
    )

    patient_records = patients.select(
        record_key("patients", "patient_id"),
        _given_name_first("patient_name").alias("name"),
        valid_age_or_null().alias("age"),
    )
    name_only_match = F.when(F.isnull("age") | F.col("ageless"), F.col("by_name"))
    joined = join_lookup(
        join_lookup(patient_records, name_age_lookup, ["name", "age"]),
        name_lookup,
        ["name"],
    )
    return joined.select(
        "record", F.coalesce("by_age", name_only_match, "record").alias("person_id")
    )
