"""Identity resolution for employees with multiple ids (renumbered, outdated or mistyped)."""

import json
from decimal import Decimal
from functools import cache, reduce
from itertools import count
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.text import extract_family_number
from paytally.model import (
    ACCOUNT_KEY,
    AGREEMENT_KEY,
    INVOICE_KEY,
    STATUS_INVOICE_ONLY,
    STATUS_LEDGER_ONLY,
    TOLERANCE,
    TOTAL,
)
from paytally.operators.components import connected_components
from paytally.operators.matching import has_employee_id
from paytally.operators.skew import lookup_join, salted_join, repartition_by_keys
from paytally.sources.workspace import stage

# Pools up to this size are searched by comparing a charge with every candidate.
DIRECT_COMPARISONS = 256

_COMPARISONS_PER_SALT = 250_000
_MAX_PATTERNS = 100_000
_BAND = [*INVOICE_KEY, "band"]
_POOL = [*_BAND, "cell", "length"]
_SMALLEST_AMOUNT = Decimal("0.000001")
_ID_LENGTHS = range(len(str(-(2**63))) + 1)

_Templates = dict[tuple[int, int], list[str]]


def find_linked_employee_ids(lines: DataFrame) -> DataFrame:
    """Group employee ids that are linked, directly or transitively, by shared certificates."""
    family_key = [*AGREEMENT_KEY, "family"]
    members = (
        lines.where(has_employee_id())
        .select(
            *AGREEMENT_KEY,
            extract_family_number(F.col("certif")).alias("family"),
            "matricula",
        )
        .where(F.col("family").isNotNull())
        .distinct()
    )
    shared_families = (
        members.groupBy(family_key)
        .agg(F.min("matricula").alias("other"), F.count("*").alias("ids"))
        .where(F.col("ids") > 1)
    )
    edges = lookup_join(members, shared_families, family_key).withColumnRenamed(
        "matricula", "node"
    )
    components = connected_components(edges, ["empresa_id"])
    grouped = components.toDF("empresa_id", "matricula", "group_id")
    group_key = ["empresa_id", "group_id"]
    group_sizes = grouped.groupBy(group_key).agg(F.count("*").alias("group_size"))
    return lookup_join(grouped, group_sizes, group_key).select(
        *grouped.columns, "group_size"
    )


def suggest_id_matches(
    results: DataFrame, tolerance: Decimal = TOLERANCE, direct: int = DIRECT_COMPARISONS
) -> DataFrame:
    """For each invoice-only charge, suggest the closest ledger-only id with a matching amount.

    Thousands of employees can share a tariff, so an all-pairs comparison is avoided. Candidates are
    grouped into pools of equal id length, such that a charge's amount matches all of a pool or none
    of it. Large pools are searched with wildcard patterns such as ``12?4``, which cover all ids at
    a given edit distance. That distance starts at the length difference and grows until an id is
    found or the patterns would outnumber the pool. The result is exact in both cases.
    """
    amount = (
        (F.col("desconto_fatura") + F.col("desconto_esperado"))
        .cast(TOTAL)
        .alias("amount")
    )
    one_sided = results.where(
        F.col("status").isin(STATUS_INVOICE_ONLY, STATUS_LEDGER_ONLY)
    )
    unmatched = stage(one_sided.select(*ACCOUNT_KEY, "status", amount).distinct())
    candidate_ranges = _build_candidate_ranges(
        unmatched.where(F.col("status") == STATUS_LEDGER_ONLY), tolerance
    )
    charges = unmatched.where(F.col("status") == STATUS_INVOICE_ONLY).drop("status")
    charges = charges.withColumn("band", _amount_bucket("amount", tolerance))
    charge_pools, candidate_pools = _build_candidate_pools(charges, candidate_ranges)

    pending, pairs = charge_pools, []
    for extra_edits in count():
        templates = _select_templates(pending, extra_edits, direct)
        thresholds = {
            lengths: _direct_comparison_threshold(group, direct)
            for lengths, group in templates.items()
        }
        is_large = F.col("crowd") > _lookup_by_lengths(
            lambda *lengths: thresholds.get(lengths), "double"
        )
        direct_charges = pending.where(~is_large.eqNullSafe(True))
        pending = pending.where(is_large)
        pairs.append(
            salted_join(
                direct_charges,
                candidate_pools,
                _POOL,
                "matricula",
                _COMPARISONS_PER_SALT,
            )
        )
        if not templates:
            break
        best_matches = stage(
            _nearest(
                *pairs, _find_nearest_candidates(pending, candidate_pools, templates)
            )
        )
        searched_distance = _lookup_by_lengths(
            lambda *lengths: _max_edit_distance(*lengths, extra_edits), "int"
        )
        pending = pending.join(best_matches, ACCOUNT_KEY, "left").where(
            F.col("id_distance").isNull() | (F.col("id_distance") > searched_distance)
        )
        pending = stage(pending.select(charge_pools.columns))
        pairs = [best_matches]
    candidate_counts = charge_pools.groupBy(*ACCOUNT_KEY, "amount").agg(
        F.sum("crowd").alias("candidates")
    )
    return candidate_counts.join(_nearest(*pairs), ACCOUNT_KEY).select(
        *ACCOUNT_KEY,
        F.col("amount").alias("desconto_fatura"),
        F.col("candidate").alias("suggested_matricula"),
        "id_distance",
        "candidates",
    )


def _amount_bucket(amount: str, tolerance: Decimal) -> Column:
    """Return an amount's bucket index. Buckets are twice the tolerance wide, and at least 0.01."""
    return F.floor(F.col(amount) / F.lit(max(2 * tolerance, Decimal("0.01")))).try_cast(
        "bigint"
    )


def _build_candidate_ranges(ledger_only: DataFrame, tolerance: Decimal) -> DataFrame:
    """Return each ``candidate``'s amount range, ``low`` to ``high``, once per bucket it overlaps.

    If an employee is listed with several amounts, their ranges are trimmed so they do not overlap.
    """
    buckets = F.sequence(
        _amount_bucket("low", tolerance), _amount_bucket("high", tolerance)
    )
    previous_high = F.lag("high").over(
        Window.partitionBy(*_BAND, "matricula").orderBy("amount")
    )
    return (
        ledger_only.withColumn("low", F.col("amount") - tolerance)
        .withColumn("high", F.col("amount") + tolerance)
        .withColumn("band", F.explode(buckets))
        .select(
            *_BAND,
            F.col("matricula").alias("candidate"),
            F.greatest("low", previous_high + _SMALLEST_AMOUNT).alias("low"),
            "high",
        )
    )


def _build_candidate_pools(
    charges: DataFrame, candidate_ranges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each charge's matching pools, with their size (``crowd``), and each candidate's pools.

    The charged amounts in a bucket are ranked and form the leaves of a segment tree. A candidate
    range decomposes into a few complete subtrees (cells), while a charge belongs to one cell per
    level. A single tariff produces a single cell.
    """
    range_bounds = F.explode(F.array("low", F.col("high") + _SMALLEST_AMOUNT))
    bucket_window = Window.partitionBy(_BAND)
    amount_rank = F.sum("charged").over(bucket_window.orderBy("amount")) - F.col(
        "charged"
    )
    ranks = stage(
        charges.select(*_BAND, "amount", F.lit(1).alias("charged"))
        .union(candidate_ranges.select(*_BAND, range_bounds, F.lit(0)))
        .groupBy(*_BAND, "amount")
        .agg(F.max("charged").alias("charged"))
        .select(
            *_BAND,
            "amount",
            amount_rank.alias("rank"),
            F.sum("charged").over(bucket_window).alias("ranks"),
        )
    )

    def add_rank(df: DataFrame, amount: Column, rank_col: str) -> DataFrame:
        ranked = lookup_join(
            df.drop("ranks").withColumn("amount", amount), ranks, [*_BAND, "amount"]
        )
        return ranked.withColumnRenamed("rank", rank_col)

    def explode_levels(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "level", F.explode(F.expr("sequence(0, length(bin(ranks)) - 1)"))
        )

    rank_ranges = add_rank(
        add_rank(candidate_ranges, F.col("low"), "first"),
        F.col("high") + _SMALLEST_AMOUNT,
        "past",
    )
    start = -F.expr("shiftright(-first, level)")
    end = F.expr("shiftright(past, level)")
    boundary_nodes = F.array(
        F.when(start % 2 == 1, start), F.when(end % 2 == 1, end - 1)
    )
    candidate_pools = stage(
        explode_levels(rank_ranges)
        .where(start < end)
        .withColumn("node", F.explode(F.array_compact(boundary_nodes)))
        .select(*_BAND, "candidate", F.struct("level", "node").alias("cell"))
        .withColumn("length", F.length(F.col("candidate").cast("string")))
    )
    charge_cells = (
        explode_levels(add_rank(charges, F.col("amount"), "rank"))
        .withColumn("node", F.expr("shiftright(rank, level)"))
        .select(*_BAND, "matricula", "amount", F.struct("level", "node").alias("cell"))
        .withColumn("own_length", F.length(F.col("matricula").cast("string")))
    )
    pool_sizes = candidate_pools.groupBy(_POOL).agg(F.count("*").alias("crowd"))
    return (
        stage(lookup_join(charge_cells, pool_sizes, [*_BAND, "cell"])),
        candidate_pools,
    )


def _max_edit_distance(own_length: int, length: int, extra_edits: int) -> int:
    return max(abs(own_length - length), 1) + extra_edits


@cache
def _count_edit_scripts(own_length: int, length: int, edits: int) -> int:
    """Count the edit scripts of at most ``edits`` edits between ids of the two given lengths."""
    if abs(own_length - length) > edits:
        return 0
    if not own_length or not length:
        return 1
    operations = ((1, 1, 0), (1, 1, 1), (0, 1, 1), (1, 0, 1))
    return sum(
        _count_edit_scripts(own_length - a, length - b, edits - cost)
        for a, b, cost in operations
    )


def _generate_edit_templates(own_length: int, length: int, distance: int) -> list[str]:
    """Return templates exactly ``distance`` edits from id ``ABC...``; ``?`` is a new character."""

    @cache
    def generate_variants(letters: str, length: int, edits: int) -> frozenset[str]:
        if abs(len(letters) - length) > edits:
            return frozenset()
        if not letters or not length:
            return frozenset(["?" * length])
        rest = letters[1:]
        head_unchanged = {
            letters[0] + tail for tail in generate_variants(rest, length - 1, edits)
        }
        tails = generate_variants(rest, length - 1, edits - 1) | generate_variants(
            letters, length - 1, edits - 1
        )
        return (
            generate_variants(rest, length, edits - 1)
            | head_unchanged
            | {"?" + tail for tail in tails}
        )

    source = ascii_uppercase[:own_length]
    return sorted(
        generate_variants(source, length, distance)
        - generate_variants(source, length, distance - 1)
    )


def _lookup_by_lengths(value_fn, data_type: str) -> Column:
    """Look up ``value_fn(own_length, length)`` for each row in a precomputed literal table."""
    table_json = json.dumps(
        [
            [value_fn(own_length, length) for length in _ID_LENGTHS]
            for own_length in _ID_LENGTHS
        ]
    )
    table = F.from_json(F.lit(table_json), f"array<array<{data_type}>>")
    return F.get(F.get(table, "own_length"), "length")


def _direct_comparison_threshold(templates: list[str], direct: int) -> float:
    """Return the pool size up to which direct comparison is cheaper than pattern search."""
    return direct * max(1, len(templates) / DIRECT_COMPARISONS)


def _select_templates(
    charge_pools: DataFrame, extra_edits: int, direct: int
) -> _Templates:
    """Return templates for each pair of id lengths with a pool large enough for pattern search."""
    selected = {}
    for *lengths, pool_size in (
        charge_pools.groupBy("own_length", "length").max("crowd").collect()
    ):
        distance = _max_edit_distance(*lengths, extra_edits)
        if (
            pool_size > direct
            and _count_edit_scripts(*lengths, distance) < _MAX_PATTERNS
        ):
            if pool_size > _direct_comparison_threshold(
                templates := _generate_edit_templates(*lengths, distance), direct
            ):
                selected[tuple(lengths)] = templates
    return selected


def _find_nearest_candidates(
    charge_pools: DataFrame, candidate_pools: DataFrame, templates: _Templates
) -> DataFrame:
    """Find the nearest lower and higher candidate ids matching a pattern, per charge and id length.

    All pattern matches have the same edit distance, so the others need not be compared.
    """
    masks = [set() for _ in _ID_LENGTHS]
    for (_, length), template_group in templates.items():
        for template in template_group:
            char_pairs = zip(template, ascii_uppercase)
            masks[length].add(
                "".join("?" if char == "?" else letter for char, letter in char_pairs)
            )
    masks_by_length = F.from_json(
        F.lit(json.dumps(list(map(sorted, masks)))), "array<array<string>>"
    )

    def explode_patterns(
        df: DataFrame, id_col: str, template_array: Column
    ) -> DataFrame:
        pattern = F.call_function(
            "translate",
            F.col("template"),
            F.lit(ascii_uppercase),
            F.col(id_col).cast("string"),
        )
        # Repartition first: each id explodes into many rows, which Spark's size estimates miss.
        exploded = repartition_by_keys(df, *_POOL, id_col).withColumn(
            "template", F.explode(template_array)
        )
        return exploded.select(*_POOL, pattern.alias("pattern"), id_col)

    join_key = [*_POOL, "pattern"]
    charge_templates = _lookup_by_lengths(
        lambda *lengths: templates.get(lengths), "array<string>"
    )
    charge_patterns = explode_patterns(
        charge_pools, "matricula", charge_templates
    ).hint("merge")
    relevant_candidates = lookup_join(
        candidate_pools, charge_pools.select(_POOL).distinct(), _POOL, "semi"
    )
    candidate_patterns = explode_patterns(
        relevant_candidates, "candidate", F.get(masks_by_length, "length")
    )
    bounds = F.min("candidate").alias("least"), F.max("candidate").alias("greatest")
    matched = stage(
        lookup_join(
            charge_patterns, candidate_patterns.groupBy(join_key).agg(*bounds), join_key
        )
    )
    is_in_range = F.col("matricula").between(F.col("least"), F.col("greatest"))
    nearest_bound = F.least(F.greatest("matricula", "least"), "greatest").alias(
        "candidate"
    )

    # Only ids of the same length as the candidates can be in range, and few share a pattern.
    in_range = matched.where(is_in_range).select(*join_key, "matricula")
    range_candidates = lookup_join(
        candidate_patterns, in_range.select(join_key).distinct(), join_key, "semi"
    )
    sort_key = F.coalesce("matricula", "candidate")
    neighbor_cols = (
        F.last("candidate", True).over(Window.partitionBy(join_key).orderBy(order))
        for order in (sort_key.asc(), sort_key.desc())
    )
    combined = in_range.unionByName(range_candidates, allowMissingColumns=True)
    with_neighbors = combined.withColumn("sides", F.array(*neighbor_cols)).dropna(
        subset="matricula"
    )
    neighbors = with_neighbors.select(*ACCOUNT_KEY, "length", F.explode("sides"))

    pairs = (
        matched.where(~is_in_range)
        .select(*ACCOUNT_KEY, "length", nearest_bound)
        .union(neighbors)
    )
    predecessor = F.max(
        F.when(F.col("candidate") < F.col("matricula"), F.col("candidate"))
    )
    successor = F.min(
        F.when(F.col("candidate") > F.col("matricula"), F.col("candidate"))
    )
    nearest = pairs.groupBy(*ACCOUNT_KEY, "length").agg(
        F.array(predecessor, successor).alias("sides")
    )
    return nearest.select(
        *ACCOUNT_KEY, F.explode(F.array_compact("sides")).alias("candidate")
    )


def _nearest(*pairs: DataFrame) -> DataFrame:
    """Pick each charge's best candidate by edit distance, then numeric distance, then lowest id."""
    charged_id = F.col("matricula")
    candidate_id = F.col("candidate")
    sort_key = F.struct(
        F.levenshtein(charged_id.cast("string"), candidate_id.cast("string")).alias(
            "id_distance"
        ),
        F.abs(charged_id.cast("decimal(20,0)") - candidate_id).alias("apart"),
        candidate_id,
    )
    all_pairs = reduce(
        DataFrame.union, (df.select(*ACCOUNT_KEY, "candidate") for df in pairs)
    )
    best_matches = all_pairs.groupBy(ACCOUNT_KEY).agg(F.min(sort_key).alias("best"))
    return best_matches.select(*ACCOUNT_KEY, "best.candidate", "best.id_distance")
