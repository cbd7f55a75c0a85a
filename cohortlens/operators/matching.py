"""Company-name matching against the account roster.

A company spelling from a cohort, the directory or the consumption export is
resolved to an account status and an account owner by tiers: the exact key,
then the accent-folded key, then substring containment of folded keys of at
least ``min_substring_len`` characters.

Matching runs once per *distinct* spelling, never per fact row; the fact
tables later join to the resulting dimension.  Containment is the costly
tier.  Instead of a nested-loop join of names against account keys it uses a
lossless blocking join: when a key of length >= n occurs inside a name, every
n-gram of the key occurs in the name too, so each key is indexed under one
of its n-grams (the one rarest among the names) and the names' own n-grams
are equi-joined to that index before ``contains`` confirms the hit.  Names
shorter than n can only occur inside keys; they equi-join to the set of all
key substrings of their length.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import exact_key, fold_key, is_blank
from cohortlens.operators.accounts import (
    company_status_sets,
    folded_status_sets,
    owner_by_folded_name,
    owner_by_name,
)
from cohortlens.rules import Rules

# Largest table of account-key substrings, in rows, that is shipped to every executor.
INDEX_ROW_LIMIT = 1_000_000


def ngrams(col: Column, n: int) -> Column:
    """Distinct substrings of length ``n`` of a string (empty when shorter)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(col) - F.lit(n - 1), F.lit(1)))
    grams = F.transform(starts, lambda i: F.substring(col, i, n))
    return F.array_distinct(F.filter(grams, lambda g: F.length(g) == F.lit(n)))


def short_substrings(col: Column, max_len: int) -> Column:
    """Distinct substrings of length 0 to ``max_len`` of a string, '' included."""
    lengths = F.sequence(F.lit(1), F.lit(max_len))
    per_len = F.transform(
        lengths,
        lambda k: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(col) - k + F.lit(1), F.lit(1))),
            lambda i: F.substring(col, i, k),
        ),
    )
    subs = F.filter(F.flatten(per_len), lambda s: F.length(s) > F.lit(0))
    return F.array_distinct(F.concat(F.array(F.lit("")), subs))


def _cached(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _side(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def key_block(key_grams: DataFrame, gram_weight: DataFrame) -> DataFrame:
    """(key, gram): each key's indexing gram, the one of least weight (ties by gram).

    Keys whose every gram has weight 0 are dropped: no name holds that gram,
    so no name can contain the key.
    """
    return (
        key_grams.join(gram_weight, "gram", "left")
        .select("key", F.struct(F.coalesce("weight", F.lit(0)).alias("w"), "gram").alias("wg"))
        .groupBy("key")
        .agg(F.min("wg").alias("wg"))
        .where(F.col("wg.w") > 0)
        .select("key", F.col("wg.gram").alias("gram"))
    )


def gram_weights(grams: DataFrame) -> DataFrame:
    """(gram, weight): how many rows of an exploded (…, gram) table hold each gram."""
    return grams.groupBy("gram").agg(F.count(F.lit(1)).alias("weight"))


def contained_keys(
    names: DataFrame,
    keys: DataFrame,
    n: int,
    small_keys: bool = False,
    block: DataFrame | None = None,
) -> DataFrame:
    """Pairs (folded, key) where ``key`` (length >= n) occurs inside ``folded``.

    ``names`` has a ``folded`` column, ``keys`` a ``key`` column plus any
    payload columns, which are carried into the result.  Each key is indexed
    under one of its n-grams; a name can only contain the key if it contains
    that gram.  With ``small_keys`` (a checked bound on the key table) the
    index is broadcast and the names are never shuffled, and the gram is the
    one rarest among the keys; otherwise the gram is the one rarest among the
    names and both sides are shuffled on the gram.  ``block`` is a prebuilt
    (key, gram) index for ``keys``, when the caller keeps one.
    """
    name_grams = names.select("folded", F.explode(ngrams(F.col("folded"), n)).alias("gram"))
    if block is None:
        key_grams = keys.select("key", F.explode(ngrams(F.col("key"), n)).alias("gram"))
        block = key_block(key_grams, gram_weights(key_grams if small_keys else name_grams))
    # Grams are distinct per name and each key has one block gram, so every
    # (name, key) pair appears once.
    hits = (
        name_grams.join(_side(block, small_keys), "gram")
        .where(F.instr(F.col("folded"), F.col("key")) > 0)
        .select("folded", "key")
    )
    return hits.join(_side(keys, small_keys), "key")


def key_substrings(keys: DataFrame, n: int) -> DataFrame:
    """(key, folded): every substring shorter than ``n`` of every key, '' included."""
    return keys.select("key", F.explode(short_substrings(F.col("key"), n - 1)).alias("folded"))


def containing_keys(
    names: DataFrame,
    keys: DataFrame,
    n: int,
    small_keys: bool = False,
    key_grams: DataFrame | None = None,
    gram_weight: DataFrame | None = None,
    key_subs: DataFrame | None = None,
) -> DataFrame:
    """Pairs (folded, key) where ``folded`` occurs inside ``key`` (length >= n).

    ``key_grams``, ``gram_weight`` and ``key_subs`` are prebuilt key-side
    tables for ``keys``, when the caller keeps them.
    """
    long_names = names.where(F.length("folded") >= n)
    short_names = names.where(F.length("folded") < n)
    # Long names: index each name under its gram rarest among the keys.
    if key_grams is None:
        key_grams = keys.select("key", F.explode(ngrams(F.col("key"), n)).alias("gram"))
    if gram_weight is None:
        gram_weight = gram_weights(key_grams)
    name_block = (
        long_names.select("folded", F.explode(ngrams(F.col("folded"), n)).alias("gram"))
        .join(_side(gram_weight, small_keys), "gram", "left")
        .select("folded", F.struct(F.coalesce("weight", F.lit(0)).alias("w"), "gram").alias("wg"))
        .groupBy("folded")
        .agg(F.min("wg").alias("wg"))
        .where(F.col("wg.w") > 0)
        .select("folded", F.col("wg.gram").alias("gram"))
    )
    long_hits = (
        name_block.join(_side(key_grams, small_keys), "gram")
        .where(F.instr(F.col("key"), F.col("folded")) > 0)
        .select("folded", "key")
    )
    # Short names: equi-join to every short substring of every key.
    if key_subs is None:
        key_subs = key_substrings(keys, n)
    short_hits = short_names.join(_side(key_subs, small_keys), "folded").select("folded", "key")
    hits = long_hits.unionByName(short_hits)
    return hits.join(_side(keys, small_keys), "key")


@dataclass
class KeyIndex:
    """Roster-side tables of the containment tiers, built once per roster.

    They depend on the account keys only, so every match over the same
    roster (members, consumption, each streamed batch) reuses them.
    """

    status_keys: DataFrame  # key: folded account keys of min length
    status_block: DataFrame  # key, gram
    owner_keys: DataFrame  # key: folded owner keys of min length
    owner_grams: DataFrame  # key, gram
    owner_gram_weight: DataFrame  # gram, weight
    owner_subs: DataFrame  # key, folded
    earliest: DataFrame  # key, pick (first_row, owner)
    small: bool  # whether even the largest of them can be broadcast


@dataclass
class AccountDimensions:
    """Status and owner lookups derived from the account roster."""

    status_sets: DataFrame  # exact_key, active
    folded_status: DataFrame  # folded_key, active
    owners: DataFrame  # exact_key, owner, first_row
    folded_owners: DataFrame  # folded_key, owner
    # True when the roster-derived tables are known to be within the
    # broadcast bound, so joins ship them to every executor.
    small: bool = False
    _indexes: dict = field(default_factory=dict, repr=False)

    def key_index(self, n: int) -> KeyIndex:
        """The containment tables for substring length ``n``, cached.

        Only built for rosters within the broadcast bound.  A key has more
        substrings than n-grams, so counting these rows bounds every table.
        """
        if n not in self._indexes:
            status_keys = self.folded_status.where(F.length("folded_key") >= n).select(
                F.col("folded_key").alias("key")
            )
            status_grams = status_keys.select(
                "key", F.explode(ngrams(F.col("key"), n)).alias("gram")
            )
            owner_rows = _owner_keys(self, n)
            owner_keys = owner_rows.select("key").distinct()
            owner_grams = owner_keys.select("key", F.explode(ngrams(F.col("key"), n)).alias("gram"))
            earliest = owner_rows.groupBy("key").agg(
                F.min(F.struct("first_row", "owner")).alias("pick")
            )
            subs = _cached(key_substrings(owner_keys, n))
            self._indexes[n] = KeyIndex(
                status_keys=_cached(status_keys),
                status_block=_cached(key_block(status_grams, gram_weights(status_grams))),
                owner_keys=_cached(owner_keys),
                owner_grams=_cached(owner_grams),
                owner_gram_weight=_cached(gram_weights(owner_grams)),
                owner_subs=subs,
                earliest=_cached(earliest),
                small=subs.count() <= INDEX_ROW_LIMIT,
            )
        return self._indexes[n]

    @staticmethod
    def build(accounts: DataFrame, rules: Rules) -> "AccountDimensions":
        status = company_status_sets(accounts, rules)
        owners = owner_by_name(accounts, rules)
        return AccountDimensions(
            status_sets=status,
            folded_status=folded_status_sets(status),
            owners=owners,
            folded_owners=owner_by_folded_name(owners),
        )


def _name_frame(names: DataFrame) -> DataFrame:
    return names.where(F.col("name").isNotNull()).distinct().select(
        "name",
        exact_key(F.col("name")).alias("exact_key"),
        fold_key(F.col("name")).alias("folded"),
        is_blank(F.col("name")).alias("blank"),
    )


def _tiered(base: DataFrame, dims: AccountDimensions) -> DataFrame:
    """Names with their exact and folded status and owner hits (null when none)."""
    exact_status = dims.status_sets.select("exact_key", F.col("active").alias("exact_active"))
    folded_status = dims.folded_status.select(
        F.col("folded_key").alias("folded"), F.col("active").alias("folded_active")
    )
    exact_owner = dims.owners.select("exact_key", F.col("owner").alias("exact_owner"))
    folded_owner = dims.folded_owners.select(
        F.col("folded_key").alias("folded"), F.col("owner").alias("folded_owner")
    )
    small = dims.small
    return (
        base.join(_side(exact_status, small), "exact_key", "left")
        .join(_side(exact_owner, small), "exact_key", "left")
        .join(_side(folded_status, small), "folded", "left")
        .join(_side(folded_owner, small), "folded", "left")
    )


def _owner_keys(dims: AccountDimensions, n: int) -> DataFrame:
    """Owner keys eligible for containment: (key, exact_key, owner, first_row)."""
    return dims.owners.select(
        fold_key(F.col("exact_key")).alias("key"), "exact_key", "owner", "first_row"
    ).where(F.length("key") >= n)


def _needs_status(tiered: DataFrame) -> Column:
    return ~F.col("blank") & F.col("exact_active").isNull() & F.col("folded_active").isNull()


def _needs_owner(tiered: DataFrame) -> Column:
    return ~F.col("blank") & F.col("exact_owner").isNull() & F.col("folded_owner").isNull()


def _containment(tiered: DataFrame, dims: AccountDimensions, rules: Rules):
    """Candidate pairs for the containment tiers of status and owner.

    Returns (status_pairs, owner_pairs): status_pairs is (folded, key) with an
    account folded key inside the name; owner_pairs is (folded, key) with an
    owner key inside the name or the name inside it.  Both come from one
    blocked join over the names that still need either answer.
    """
    n = rules.min_substring_len
    open_names = (
        tiered.where(_needs_status(tiered) | _needs_owner(tiered)).select("folded").distinct()
    )
    small = dims.small
    if small:
        idx = dims.key_index(n)
        status_keys, owner_keys = idx.status_keys, idx.owner_keys
        inside = contained_keys(open_names, status_keys, n, True, block=idx.status_block)
        around = containing_keys(
            open_names, owner_keys, n, idx.small,
            key_grams=idx.owner_grams, gram_weight=idx.owner_gram_weight, key_subs=idx.owner_subs,
        )
    else:
        status_keys = dims.folded_status.where(F.length("folded_key") >= n).select(
            F.col("folded_key").alias("key")
        )
        owner_keys = _owner_keys(dims, n).select("key").distinct()
        inside = contained_keys(open_names, status_keys, n, False)
        around = containing_keys(open_names, owner_keys, n, False)
    inside = inside.select("folded", "key")
    around = around.select("folded", "key")
    # Owner keys are folded keys of active accounts, so they are among the
    # status keys; one forward join serves both tiers.
    owner_pairs = inside.join(_side(owner_keys, small), "key").unionByName(around).distinct()
    return inside, owner_pairs


def match_dimension(
    names: DataFrame, dims: AccountDimensions, rules: Rules
) -> DataFrame:
    """(name, folded_key, active, owner) for each distinct non-null ``name``.

    Status, first rule that applies: blank is active; exact key known; folded
    key known; an active folded key of min length inside the name; an
    excluded one inside it; otherwise active.  Owner: blank gives ''; exact
    key; folded key; else among owner keys of min length containing or
    contained in the folded name, the earliest account; else ''.
    """
    n = rules.min_substring_len
    # The tiered names feed the containment branches and the final join;
    # caching them computes the four lookups once.
    tiered = _tiered(_name_frame(names), dims).persist(StorageLevel.MEMORY_AND_DISK)
    status_pairs, owner_pairs = _containment(tiered, dims, rules)
    key_status = dims.folded_status.select(F.col("folded_key").alias("key"), "active")
    contained_status = (
        status_pairs.join(_side(key_status, dims.small), "key")
        .groupBy("folded")
        .agg(
            F.bool_or("active").alias("any_active"),
            F.bool_or(~F.col("active")).alias("any_excluded"),
        )
    )
    if dims.small:
        earliest = dims.key_index(n).earliest
    else:
        earliest = _owner_keys(dims, n).groupBy("key").agg(
            F.min(F.struct("first_row", "owner")).alias("pick")
        )
    contained_owner = (
        owner_pairs.join(_side(earliest, dims.small), "key")
        .groupBy("folded")
        .agg(F.min("pick").alias("pick"))
        .select("folded", F.col("pick.owner").alias("contained_owner"))
    )
    result = tiered.join(contained_status, "folded", "left").join(
        contained_owner, "folded", "left"
    )
    active = (
        F.when(F.col("blank"), F.lit(True))
        .when(F.col("exact_active").isNotNull(), F.col("exact_active"))
        .when(F.col("folded_active").isNotNull(), F.col("folded_active"))
        .when(F.col("any_active"), F.lit(True))
        .when(F.col("any_excluded"), F.lit(False))
        .otherwise(F.lit(True))
    )
    owner = F.when(F.col("blank"), F.lit("")).otherwise(
        F.coalesce("exact_owner", "folded_owner", "contained_owner", F.lit(""))
    )
    return result.select(
        "name", F.col("folded").alias("folded_key"), active.alias("active"), owner.alias("owner")
    )


def status_match(names: DataFrame, dims: AccountDimensions, rules: Rules) -> DataFrame:
    """(name, active) for each distinct non-null ``name``."""
    return match_dimension(names, dims, rules).select("name", "active")


def owner_match(names: DataFrame, dims: AccountDimensions, rules: Rules) -> DataFrame:
    """(name, owner) for each distinct non-null ``name``; '' when nothing matches."""
    return match_dimension(names, dims, rules).select("name", "owner")


def owner_candidates(names: DataFrame, dims: AccountDimensions, rules: Rules) -> DataFrame:
    """Containment candidates of names without an exact or folded owner.

    Returns (name, exact_key, owner, first_row) for every owner key whose
    folded key has min length and contains, or is contained in, the name's
    folded key.
    """
    n = rules.min_substring_len
    tiered = _tiered(_name_frame(names), dims)
    _, owner_pairs = _containment(tiered, dims, rules)
    open_names = tiered.where(_needs_owner(tiered)).select("name", "folded")
    return (
        open_names.join(owner_pairs, "folded")
        .join(_owner_keys(dims, n), "key")
        .select("name", "exact_key", "owner", "first_row")
    )


def ambiguous_owner_matches(names: DataFrame, dims: AccountDimensions, rules: Rules) -> DataFrame:
    """Names whose containment candidates carry two or more distinct owners."""
    return (
        owner_candidates(names, dims, rules)
        .groupBy("name")
        .agg(
            F.count_distinct("exact_key").alias("keys"),
            F.array_sort(F.collect_set("owner")).alias("owners"),
            F.min(F.struct("first_row", "owner")).alias("pick"),
        )
        .where(F.size("owners") >= 2)
        .select("name", "keys", "owners", F.col("pick.owner").alias("chosen"))
    )


def apply_overrides(owners: DataFrame, overrides: DataFrame) -> DataFrame:
    """(name, owner, overridden): a manual owner per exact key replaces the match.

    The override table is keyed by lower-cased company name.  A key should occur
    once; of several owners the one with the smallest ``_ord`` wins, a column
    numbering the table's lines, or the smallest name where there is none.
    """
    order = "_ord" if "_ord" in overrides.columns else "owner"
    first = overrides.groupBy("company_key").agg(F.min_by("owner", order).alias("override_owner"))
    keyed = owners.withColumn("_key", exact_key(F.col("name")))
    joined = keyed.join(first, keyed["_key"] == first["company_key"], "left")
    return joined.select(
        "name",
        F.coalesce("override_owner", "owner").alias("owner"),
        F.col("override_owner").isNotNull().alias("overridden"),
    )


def unknown_names(names: DataFrame, dims: AccountDimensions, rules: Rules) -> DataFrame:
    """(name, folded) of the names that no account matches, so that they count as active."""
    tiered = _tiered(_name_frame(names), dims)
    open_names = tiered.where(_needs_status(tiered)).select("name", "folded")
    n = rules.min_substring_len
    keys = dims.folded_status.where(F.length("folded_key") >= n).select(F.col("folded_key").alias("key"))
    inside = contained_keys(open_names.select("folded").distinct(), keys, n, dims.small)
    return open_names.join(inside.select("folded").distinct(), "folded", "left_anti")


def owner_accounts(names: DataFrame, dims: AccountDimensions, rules: Rules) -> DataFrame:
    """(name, account): the folded key of the account that gives each name its owner.

    Names that no account gives an owner are left out.
    """
    tiered = _tiered(_name_frame(names), dims).where(~F.col("blank")).persist(StorageLevel.MEMORY_AND_DISK)
    _, pairs = _containment(tiered, dims, rules)
    first = _owner_keys(dims, rules.min_substring_len).groupBy("key").agg(F.min("first_row").alias("first_row"))
    contained = (
        pairs.join(_side(first, dims.small), "key")
        .groupBy("folded").agg(F.min_by("key", "first_row").alias("contained"))
    )
    account = (
        F.when(F.col("exact_owner").isNotNull(), fold_key(F.col("exact_key")))
        .when(F.col("folded_owner").isNotNull(), F.col("folded"))
        .otherwise(F.col("contained"))
    )
    return tiered.join(contained, "folded", "left").select("name", account.alias("account")).where(F.col("account").isNotNull())


def nearby_keys(names: DataFrame, keys: DataFrame, edits: int = 2, min_len: int = 6) -> DataFrame:
    """Pairs (folded, key, distance) at most ``edits`` single-character edits apart.

    ``names`` has a ``folded`` and ``keys`` a ``key`` column, both of distinct
    texts; texts under ``min_len`` characters take no part.  A key is cut into
    ``edits`` + 1 parts.  Edits can't touch them all, so a nearby name holds one
    part as it is, moved by at most ``edits`` places: names and keys are joined
    on the key's length and such a part, and only these pairs are measured.
    """
    parts = edits + 1

    def begin(length, part):
        return F.floor(length * part / parts).cast("int")

    part = F.explode(F.array(*[F.lit(n) for n in range(parts)])).alias("part")
    cut = keys.where(F.length("key") >= min_len).select("key", F.length("key").alias("length"), part).withColumn(
        "text", F.substring("key", begin(F.col("length"), F.col("part")) + 1, begin(F.col("length"), F.col("part") + 1) - begin(F.col("length"), F.col("part")))
    )
    moves = [
        F.struct(F.lit(longer).alias("longer"), F.lit(n).alias("part"), F.lit(move).alias("move"))
        for longer in range(-edits, edits + 1) for n in range(parts) for move in range(-edits, edits + 1)
    ]
    asked = names.where(F.length("folded") >= min_len).select("folded", F.inline(F.array(*moves))).withColumn(
        "length", F.length("folded") + F.col("longer")
    )
    at = begin(F.col("length"), F.col("part"))
    size = begin(F.col("length"), F.col("part") + 1) - at
    held = asked.where((at + F.col("move") >= 0) & (at + F.col("move") + size <= F.length("folded"))).select(
        "folded", "length", "part", F.substring("folded", at + F.col("move") + 1, size).alias("text")
    )
    pairs = held.distinct().join(cut, ["length", "part", "text"]).select("folded", "key").distinct()
    return pairs.withColumn("distance", F.levenshtein("folded", "key", edits).cast("bigint")).where(F.col("distance") >= 0)


def status_accounts(names: DataFrame, dims: AccountDimensions, rules: Rules) -> DataFrame:
    """(name, account): the folded key of the account, active or not, that decides each name's status.

    Of several accounts inside a name, active ones come first, then longer keys.
    Names that no account matches are left out.
    """
    tiered = _tiered(_name_frame(names), dims).where(~F.col("blank"))
    n = rules.min_substring_len
    keys = dims.folded_status.where(F.length("folded_key") >= n).select(F.col("folded_key").alias("key"), "active")
    open_names = tiered.where(_needs_status(tiered)).select("folded").distinct()
    contained = contained_keys(open_names, keys, n, dims.small).groupBy("folded").agg(
        F.max(F.struct("active", F.length("key").alias("length"), "key")).alias("best")
    )
    account = (
        F.when(F.col("exact_active").isNotNull(), fold_key(F.col("exact_key")))
        .when(F.col("folded_active").isNotNull(), F.col("folded"))
        .otherwise(F.col("best.key"))
    )
    return tiered.join(contained, "folded", "left").select("name", account.alias("account")).where(F.col("account").isNotNull())
